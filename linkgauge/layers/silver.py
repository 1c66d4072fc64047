"""Silver layer: aggregate readings into KPI windows, deduplicate them and build rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, try_divide, when

from linkgauge.functions.numeric import finite_or_null, is_finite
from linkgauge.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    add_duration,
    to_epoch_minute,
    time_bucket_start,
    utc_date,
)
from linkgauge.schema import MEAN_COLUMNS, METRICS, SILVER_KEY, SILVER_VALUES

WINDOW_START = "time_window.start"


def window_minute() -> Column:
    """Return a Silver row's window start as an epoch minute, aliased to ``minute``."""
    return to_epoch_minute(WINDOW_START).alias("minute")


def aggregate_window_kpis(
    readings: DataFrame,
    keys: Sequence[str] = ("client_id", "device_id"),
    window_duration: str = "1 minute",
    slide_duration: str | None = None,
) -> DataFrame:
    """Average the finite metric values and count labelled anomalies and readings per window.

    Readings without an event time are dropped. ``anomaly_count`` is null, not zero, when
    no reading in the window has a label.
    """
    return (
        readings.groupBy(*keys, F.window("event_time", window_duration, slide_duration))
        .agg(
            *(
                avg(finite_or_null(metric.reading)).alias(metric.mean)
                for metric in METRICS
            ),
            F.sum(col("is_anomaly").cast("int")).alias("anomaly_count"),
            count("*").alias("reading_count"),
        )
        .withColumnRenamed("window", "time_window")
    )


def with_window_start(windows: DataFrame) -> DataFrame:
    """Replace the window struct with its start time, for consumers that do not support structs."""
    return windows.withColumn("time_window", col(WINDOW_START)).withColumnRenamed(
        "time_window", "window_start"
    )


def with_window_struct(windows: DataFrame) -> DataFrame:
    """Reverse :func:`with_window_start` so that reports can run on serving-layer Silver data."""
    start = col("window_start")
    window = struct(start.alias("start"), add_duration(start, MINUTE).alias("end"))
    return windows.withColumn("window_start", window).withColumnRenamed(
        "window_start", "time_window"
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the window struct with leading ``window_start`` and ``window_end`` columns."""
    start = col(WINDOW_START)
    end = col("time_window.end")
    with_bounds = windows.select(
        start.alias("window_start"), end.alias("window_end"), "*"
    )
    return with_bounds.drop("time_window")


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add ``window_date``, the UTC date used as the partition column for stored windows."""
    return windows.withColumn("window_date", utc_date(WINDOW_START))


def deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Keep one complete row per date, client, device and window, summing ``copies``.

    The row with the most readings is kept. The other value columns break ties deterministically.
    """
    tiebreakers = [name for name in SILVER_VALUES if name != "reading_count"]
    best_row = F.max(struct("reading_count", *tiebreakers))
    return (
        windows.groupBy("window_date", *SILVER_KEY)
        .agg(best_row.alias("best"), F.sum("copies").alias("copies"))
        .select(
            *SILVER_KEY,
            *(f"best.{name}" for name in SILVER_VALUES),
            "window_date",
            "copies",
        )
    )


def build_rollups(silver: DataFrame) -> DataFrame:
    """Build hourly and daily KPIs per client and device, with means weighted by reading count.

    Daily rollups are derived from the hourly ones, so minute rows are scanned and shuffled once.
    """
    weight = col("reading_count")
    additive_measures = {
        **{f"{name}_total": finite_or_null(name) * weight for name in MEAN_COLUMNS},
        **{f"{name}_weight": when(is_finite(name), weight) for name in MEAN_COLUMNS},
        "anomaly_count": col("anomaly_count"),
        "reading_count": weight,
        "window_count": lit(1),
    }

    def roll_up(df: DataFrame, grain: str, period_start: Column) -> DataFrame:
        return (
            df.groupBy(period_start.alias("period_start"), "client_id", "device_id")
            .agg(
                F.max("peak_latency").alias("peak_latency"),
                *(F.sum(name).alias(name) for name in additive_measures),
            )
            .withColumn("grain", lit(grain))
        )

    per_minute = silver.withColumns(
        {**additive_measures, "peak_latency": finite_or_null("avg_latency")}
    )
    hourly = roll_up(per_minute, "hour", time_bucket_start(WINDOW_START, HOUR))
    daily = roll_up(hourly, "day", time_bucket_start("period_start", DAY))
    return hourly.unionByName(daily).select(
        "grain",
        "period_start",
        "client_id",
        "device_id",
        *(
            try_divide(f"{name}_total", f"{name}_weight").alias(name)
            for name in MEAN_COLUMNS
        ),
        "peak_latency",
        "anomaly_count",
        "reading_count",
        "window_count",
    )
