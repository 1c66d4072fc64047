"""Data quality reports: table profiles, invalid readings per device and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from linkgauge.functions.limits import reading_is_impossible, reading_is_incomplete
from linkgauge.functions.numeric import (
    finite_or_null,
    percent,
    all_not_null,
    zero_if_null,
)
from linkgauge.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    elapsed,
    to_epoch_minute,
    time_bucket_number,
    time_bucket_start,
)
from linkgauge.layers.silver import with_window_bounds, with_window_start
from linkgauge.operators.joins import join_group_stats, null_safe_join
from linkgauge.operators.quantiles import exact_quantiles
from linkgauge.schema import READING_DEDUP_KEY, SILVER_VALUES

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per numeric column.

    Null, NaN and infinite values count only towards ``row_count``.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_df = df.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in numeric_cols)
    )
    stats = numeric_df.agg(
        array(
            *(
                struct(
                    lit(name).alias("column_name"),
                    count("*").alias("row_count"),
                    count(name).alias("value_count"),
                    avg(name).alias("mean_value"),
                    stddev_samp(name).alias("stddev_value"),
                    F.min(name).alias("min_value"),
                    F.max(name).alias("max_value"),
                )
                for name in numeric_cols
            )
        ).alias("columns")
    ).select(inline("columns"))
    values = numeric_df.unpivot([], numeric_cols, "column_name", "value")
    quartiles = exact_quantiles(values, ["column_name"], "value", _QUARTILES).drop(
        "value_count"
    )
    leading_cols = [name for name in stats.columns if name != "max_value"]
    return stats.join(quartiles, "column_name", "left").select(
        *leading_cols, *_QUARTILES, "max_value"
    )


def preview_rows(silver: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the earliest rows, sorting on every column so the result is independent of file layout."""
    key_cols = ["window_start", "window_end", "client_id", "device_id"]
    sort_order = [asc_nulls_last(name) for name in (*key_cols, *SILVER_VALUES)]
    earliest_rows = with_window_bounds(silver).orderBy(*sort_order).limit(num_rows)
    row_number = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return earliest_rows.select(row_number.alias("seq_no"), *key_cols, *SILVER_VALUES)


def summarize_reading_quality(readings: DataFrame) -> DataFrame:
    """Count incomplete, out-of-range and duplicate readings per device, with median delivery lag."""
    occurrences = col("count")
    quality_checks = {
        "untimed_count": isnull("event_time"),
        "incomplete_count": reading_is_incomplete(),
        "out_of_range_count": reading_is_impossible(),
        "unlabelled_count": isnull("is_anomaly"),
    }
    counts = (
        readings.groupBy(*READING_DEDUP_KEY)
        .count()
        .groupBy("device_id")
        .agg(
            F.sum(occurrences).alias("reading_count"),
            *(
                F.sum(when(cond, occurrences).otherwise(0)).alias(name)
                for name, cond in quality_checks.items()
            ),
            F.sum(occurrences - 1).alias("repeat_count"),
        )
    )
    lags = readings.withColumn("lag", elapsed("event_time", "arrived_at", SECOND))
    medians = exact_quantiles(lags, ["device_id"], "lag", {"median_lag_seconds": 0.5})
    return null_safe_join(counts, medians.drop("value_count"), ["device_id"])


def reconcile_layer_counts(readings: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare Bronze and Silver reading counts per event minute.

    Differences come from windows that are still open or data that arrived too late. Readings
    without a parseable event time are counted under a null minute.
    """
    bronze_rows = readings.select(
        time_bucket_start("event_time", MINUTE).alias("window_start"),
        lit(1).alias("landed"),
    )
    silver_counts = with_window_start(silver).select("window_start", "reading_count")
    return (
        bronze_rows.unionByName(silver_counts, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            count("landed").alias("bronze_readings"),
            zero_if_null(F.sum("reading_count")).alias("silver_readings"),
            count("reading_count").alias("silver_windows"),
        )
    )


def simulate_watermark_drops(
    readings: DataFrame,
    delays_in_minutes: Sequence[int] = (1, 2, 5, 10, 30),
    trigger_interval: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Count the readings per client that the Silver stream would drop under each watermark delay.

    Arrivals are grouped into micro-batches by the trigger interval. A reading is dropped if its
    window ends at or before the watermark: the maximum event time of all earlier batches minus
    the delay.
    """
    arrivals = readings.filter(all_not_null("event_time")).select(
        "client_id",
        time_bucket_start("arrived_at", trigger_interval).alias("batch"),
        to_epoch_minute("event_time").alias("minute"),
    )
    minutes_late = col("newest_before") - (col("minute") + 1)
    drop_stats = (
        struct(
            lit(delay).alias("delay_minutes"),
            count("*").alias("reading_count"),
            count_if(minutes_late >= delay).alias("lost_count"),
        )
        for delay in delays_in_minutes
    )
    return (
        join_group_stats(arrivals, _max_prior_event_minute(arrivals), ["batch"])
        .groupBy("client_id")
        .agg(array(*drop_stats).alias("losses"))
        .select("client_id", inline("losses"))
        .withColumn("lost_pct", percent("lost_count", "reading_count"))
    )


def find_fast_clocks(readings: DataFrame) -> DataFrame:
    """Find devices whose event times are ahead of arrival times, with the clock skew in seconds.

    All devices share one watermark, so the fastest clock reduces the allowed lateness for all
    others. :func:`simulate_watermark_drops` shows the affected clients; this shows the cause.
    """
    lead_seconds = elapsed("arrived_at", "event_time", SECOND)
    positive_lead = when(lead_seconds > 0, lead_seconds)
    return (
        readings.filter(all_not_null("event_time"))
        .groupBy("device_id")
        .agg(
            count("*").alias("timed_count"),
            count(positive_lead).alias("early_count"),
            avg(positive_lead).alias("mean_lead_seconds"),
            F.max(positive_lead).alias("max_lead_seconds"),
        )
        .filter(col("early_count") > 0)
    )


def _max_prior_event_minute(arrivals: DataFrame) -> DataFrame:
    """Return, for each batch, the maximum event minute across all earlier batches.

    The running maximum is partitioned by day, then combined with the maximum of each earlier day.
    """
    batch_maxima = (
        arrivals.groupBy("batch")
        .agg(F.max("minute").alias("newest"))
        .withColumn("day", time_bucket_number("batch", DAY))
    )
    daily_maxima = batch_maxima.groupBy("day").agg(F.max("newest").alias("newest"))
    daily_maxima_array = daily_maxima.agg(
        collect_list(struct("day", "newest"))
    ).scalar()
    prior_day_maxima = F.filter("days", lambda entry: entry["day"] < col("day"))[
        "newest"
    ]
    prior_batches_window = (
        Window.partitionBy("day")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prior_minute = greatest(
        array_max(prior_day_maxima), F.max("newest").over(prior_batches_window)
    )
    with_daily_maxima = batch_maxima.withColumn("days", daily_maxima_array)
    return with_daily_maxima.select("batch", max_prior_minute.alias("newest_before"))
