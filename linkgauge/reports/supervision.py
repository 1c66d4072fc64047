"""Per-device summary tables and chart series for the supervision page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    lag,
    lit,
    pmod,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from linkgauge.functions.numeric import (
    finite_or_null,
    is_finite,
    all_not_null,
    round_half_even,
    zero_if_null,
)
from linkgauge.functions.time import from_epoch_minute
from linkgauge.layers.silver import WINDOW_START, window_minute
from linkgauge.operators.frames import has_skewed_day, with_rolling_windows
from linkgauge.operators.joins import join_group_stats, salted_join
from linkgauge.operators.numbering import add_row_numbers
from linkgauge.reports.selection import validate_column
from linkgauge.schema import MEAN_COLUMNS

# A latency must exceed its threshold by more than floating-point error to count as a spike.
_SPIKE_TOLERANCE = 1e-9


def device_statistics(silver_df: DataFrame) -> DataFrame:
    """Return mean metrics (1 decimal) and the labelled anomaly count per device, across clients."""
    return (
        silver_df.filter(all_not_null("device_id"))
        .groupBy("device_id")
        .agg(
            *(
                round_half_even(avg(finite_or_null(name)), 1).alias(name)
                for name in MEAN_COLUMNS
            ),
            zero_if_null(F.sum("anomaly_count")).alias("anomaly_count"),
        )
    )


def metric_series(silver_df: DataFrame, metric: str) -> DataFrame:
    """Return the time series of one mean metric, with per-device sequence numbers for plotting."""
    points_df = silver_df.filter(all_not_null("device_id")).select(
        "client_id",
        "device_id",
        col(WINDOW_START).alias("window_start"),
        finite_or_null(validate_column(metric, MEAN_COLUMNS)).alias("metric_value"),
    )
    order_by = [
        "window_start",
        asc_nulls_last("metric_value"),
        asc_nulls_last("client_id"),
    ]
    return add_row_numbers(points_df, order_by, "seq_no", keys=["device_id"]).select(
        "client_id", "device_id", "seq_no", "window_start", "metric_value"
    )


def rank_worst_devices(silver_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` devices per client by labelled anomaly rate.

    Spark also applies the rank filter before the shuffle, so a large client's devices are never
    all shuffled to one task.
    """
    rank_window = Window.partitionBy("client_id").orderBy(
        desc("anomaly_rate"), desc("anomaly_count"), "device_id"
    )
    return (
        silver_df.filter(all_not_null("client_id", "device_id", "anomaly_count"))
        .groupBy("client_id", "device_id")
        .agg(
            F.sum("anomaly_count").alias("anomaly_count"),
            F.sum("reading_count").alias("reading_count"),
        )
        .filter((col("anomaly_count") > 0) & (col("reading_count") > 0))
        .withColumn("anomaly_rate", col("anomaly_count") / col("reading_count"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "client_id",
            col("rank_no").cast("bigint"),
            "device_id",
            "anomaly_count",
            "reading_count",
            "anomaly_rate",
        )
    )


def _select_valid_latencies(silver_df: DataFrame) -> DataFrame:
    valid_df = silver_df.filter(all_not_null("device_id") & is_finite("avg_latency"))
    return valid_df.select("device_id", window_minute(), "avg_latency")


def downsample_latency(silver_df: DataFrame, max_points: int = 100) -> DataFrame:
    """Return min, mean and max latency in at most ``max_points`` equal-width buckets per device."""
    latency_df = _select_valid_latencies(silver_df)
    bucket_params_df = latency_df.groupBy("device_id").agg(
        F.min("minute").alias("origin"),
        ceil((F.max("minute") - F.min("minute") + 1) / max_points).alias(
            "bucket_minutes"
        ),
    )
    bucket_offset = pmod(col("minute") - col("origin"), "bucket_minutes")
    bucket_start = from_epoch_minute(col("minute") - bucket_offset).alias(
        "bucket_start"
    )
    return (
        join_group_stats(latency_df, bucket_params_df, ["device_id"])
        .groupBy("device_id", bucket_start, "bucket_minutes")
        .agg(
            count("*").alias("window_count"),
            F.min("avg_latency").alias("min_latency"),
            avg("avg_latency").alias("mean_latency"),
            F.max("avg_latency").alias("max_latency"),
        )
    )


def latency_baselines(
    silver_df: DataFrame,
    lookback_minutes: int = 30,
    min_rows: int = 10,
    deviations: float = 3.0,
) -> DataFrame:
    """Return each window's latency with its device's trailing mean and standard deviation.

    A spike is more than ``deviations`` standard deviations above a baseline of at least
    ``min_rows`` rows. Baselines are computed with a single shuffle by device and day. Only devices
    with a skewed day are pre-aggregated to per-minute moments and joined back to their rows.
    """

    def trailing_aggregates(in_order: WindowSpec) -> dict[str, Column]:
        return _frame_aggregates(in_order.rangeBetween(-lookback_minutes, -1))

    latency_df = _select_valid_latencies(silver_df)
    is_skewed = has_skewed_day(latency_df, ["device_id"])
    windowed_df = with_rolling_windows(
        latency_df.filter(~is_skewed),
        ["device_id"],
        _minute_moments,
        trailing_aggregates,
        back=lookback_minutes,
    ).select(*latency_df.columns, *_pooled_moments())

    skewed_df = latency_df.filter(is_skewed)
    join_keys = ["device_id", "minute"]
    moments_df = skewed_df.groupBy(*join_keys).agg(
        count("*").alias("weight"),
        avg("avg_latency").alias("mean"),
        (var_pop("avg_latency") * count("*")).alias("scatter"),
    )
    baselines_df = with_rolling_windows(
        moments_df, ["device_id"], trailing_aggregates, back=lookback_minutes
    )
    joined_df = salted_join(
        skewed_df, baselines_df.select(*join_keys, *_pooled_moments()), join_keys
    )

    excess = col("avg_latency") - (
        col("baseline_mean") + deviations * col("baseline_stddev")
    )
    is_spike = (col("baseline_count") >= min_rows) & (excess > _SPIKE_TOLERANCE)
    return windowed_df.unionByName(joined_df).select(
        "device_id",
        from_epoch_minute("minute").alias("window_start"),
        "avg_latency",
        "baseline_count",
        "baseline_mean",
        "baseline_stddev",
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )


def _minute_moments(in_order: WindowSpec) -> dict[str, Column]:
    """Return each minute's moments on its first row. Other rows get null, which aggregates skip."""
    minute_window = in_order.rangeBetween(0, 0)
    is_first = ~lag("minute").over(in_order).eqNullSafe(col("minute"))
    weight = count("*").over(minute_window)
    return {
        "weight": when(is_first, weight),
        "mean": when(is_first, avg("avg_latency").over(minute_window)),
        "scatter": when(is_first, var_pop("avg_latency").over(minute_window) * weight),
    }


def _frame_aggregates(window_spec: WindowSpec) -> dict[str, Column]:
    """Aggregate per-minute moments over a window frame, as named columns to avoid recomputation."""
    weight, mean = col("weight"), col("mean")
    aggregates = {
        "frame_rows": F.sum(weight),
        "frame_minutes": count(weight),
        "frame_total": F.sum(weight * mean),
        "frame_scatter": F.sum("scatter"),
        "mean_of_means": avg(mean),
        "weight_covariance": covar_pop(weight, mean),
        "total_covariance": covar_pop(weight * mean, mean),
    }
    return {name: aggregate.over(window_spec) for name, aggregate in aggregates.items()}


def _pooled_moments() -> list[Column]:
    """Derive the pooled count, mean and sample standard deviation from the frame aggregates.

    The weighted between-minute sum of squared deviations is expressed as covariances for numerical
    stability. Spark updates those around a running mean, so a constant series gives zero where a
    naive sum of squares would leave rounding error.
    """
    row_count = col("frame_rows")
    minute_count = col("frame_minutes")
    weight_comoment = minute_count * col("weight_covariance")
    ss_between = (
        minute_count * col("total_covariance")
        - col("mean_of_means") * weight_comoment
        - weight_comoment * weight_comoment / row_count
    )
    ss_total = col("frame_scatter") + greatest(ss_between, lit(0.0))
    return [
        zero_if_null(row_count).alias("baseline_count"),
        (col("frame_total") / row_count).alias("baseline_mean"),
        sqrt(try_divide(ss_total, row_count - 1)).alias("baseline_stddev"),
    ]
