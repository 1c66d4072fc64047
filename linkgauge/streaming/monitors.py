"""Streaming monitors. Each produces finalized rows for an append-mode sink."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct, window

from linkgauge.functions.metrics import unpivot_metrics
from linkgauge.functions.numeric import (
    all_finite,
    finite_or_null,
    all_not_null,
    round_stable,
)
from linkgauge.functions.time import MINUTE
from linkgauge.layers.silver import aggregate_window_kpis, with_window_start
from linkgauge.operators.rules import find_rule_violations
from linkgauge.outliers.forest import score_rows
from linkgauge.schema import MEAN_COLUMNS, METRICS, SILVER_KEY, Metric
from linkgauge.streaming.clock import (
    prepare_session_window,
    unshift_window,
    with_shifted_watermark,
)
from linkgauge.streaming.ingest import WATERMARK_DELAY

SCORE_CUTOFF = 0.6


def sliding_client_kpis(
    readings: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate KPIs per client over a sliding window, weighting all readings equally."""
    windows = aggregate_window_kpis(
        with_shifted_watermark(readings, delay),
        ["client_id"],
        window_duration,
        slide_duration,
    )
    return windows.withColumn("time_window", unshift_window("time_window"))


def threshold_alerts(
    readings: DataFrame, rules: DataFrame, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Emit one alert per rule violation in each device's finalized one-minute windows."""

    def aggregate_metric(metric: Metric) -> Column:
        value = finite_or_null(metric.reading)
        mean = round_stable(avg(value)).alias("mean")
        count = F.count(value).alias("count")
        return struct(mean, count).alias(metric.name)

    def get_metric_fields(metric: Metric) -> dict[str, Column]:
        stats = col(metric.name)
        return {"mean_value": stats["mean"], "value_count": stats["count"]}

    means = (
        with_shifted_watermark(readings.filter(all_not_null("device_id")), delay)
        .groupBy("device_id", window("event_time", "1 minute"))
        .agg(*map(aggregate_metric, METRICS))
        .withColumn("window_start", unshift_window("window")["start"])
        .select("device_id", "window_start", unpivot_metrics(get_metric_fields))
    )
    return find_rule_violations(means, rules, "mean_value").drop("metric", "direction")


def detect_anomaly_bursts(
    readings: DataFrame, gap: timedelta = MINUTE, delay: timedelta = 2 * MINUTE
) -> DataFrame:
    """Sessionize each device's anomalous readings into bursts separated by more than ``gap``.

    A burst is finalized once the stream's latest anomalous reading is ``gap + delay`` past the
    burst's last reading.
    """
    anomalies = readings.filter(
        col("is_anomaly") & all_not_null("device_id", "event_time")
    )
    watermarked_df, session_window = prepare_session_window(anomalies, gap, delay)
    return (
        watermarked_df.groupBy("device_id", session_window)
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("anomaly_count"),
            F.max(finite_or_null("latency_ms")).alias("peak_latency"),
        )
        .drop("session_window")
    )


def detect_outlier_windows(
    silver: DataFrame, forest_nodes: DataFrame, cutoff: float = SCORE_CUTOFF
) -> DataFrame:
    """Return windows that a saved isolation forest scores above ``cutoff``. This is stateless."""
    windows = silver.filter(all_finite(*MEAN_COLUMNS)).select(
        *SILVER_KEY, *MEAN_COLUMNS
    )
    return score_rows(with_window_start(windows), forest_nodes).filter(
        col("score") > cutoff
    )
