"""Drift between recent and historical metrics, used to decide when to refit the models."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from linkgauge.functions.metrics import unpivot_metrics
from linkgauge.functions.numeric import is_finite, zero_if_null
from linkgauge.layers.silver import window_minute
from linkgauge.operators.joins import null_safe_join
from linkgauge.schema import METRICS, Metric
from linkgauge.session import shuffle_partitions
from linkgauge.sources.scratch import materialize

# Sorting the metric values of this many Silver rows takes about 60 MB.
ROWS_PER_TASK = 150_000

_PERIODS = ("history", "recent")
_SERIES_KEY = ("client_id", "metric")
_STAT_COLUMNS = tuple(
    f"{period}_{stat}" for stat in ("count", "mean") for period in _PERIODS
)


def drift_by_client(silver: DataFrame, recent_minutes: int = 60) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between recent and historical window means.

    Returns one row per client and metric. Values are sorted once, with a partition count that
    scales with the table. To handle skew, a client with more than one partition's share of the
    rows is split into quantile slices, so no single task sorts all of its values.
    """
    windows = silver.select("*", window_minute())
    client_stats = materialize(
        windows.groupBy("client_id")
        .agg(F.max("minute").alias("latest"), F.count("*").alias("rows"))
        .withColumn("client_no", monotonically_increasing_id())
    )
    latest_minute, row_count = client_stats.agg(
        F.max("latest"), zero_if_null(F.sum("rows"))
    ).first()
    num_partitions = max(
        shuffle_partitions(silver.sparkSession), row_count // ROWS_PER_TASK
    )
    windows = windows.withColumn(
        "is_recent", lit(latest_minute) - col("minute") < recent_minutes
    )

    # Safe to broadcast: there are fewer skewed clients than partitions.
    skewed = broadcast(
        client_stats.filter(col("rows") > row_count / num_partitions).drop(
            "latest", "rows"
        )
    )
    unsliced_gaps = _unsliced_cdf_gaps(
        null_safe_join(windows, skewed, ["client_id"], "left_anti"), num_partitions
    )
    sliced_gaps = _sliced_cdf_gaps(
        null_safe_join(windows, skewed, ["client_id"]), num_partitions
    )
    return (
        unsliced_gaps.unionByName(sliced_gaps)
        .groupBy(*_SERIES_KEY)
        .agg(
            *(F.max(name).alias(name) for name in _STAT_COLUMNS),
            F.max("gap").alias("distance"),
        )
    )


def _unsliced_cdf_gaps(windows: DataFrame, num_partitions: int) -> DataFrame:
    """Compute the CDF gap at every value, shuffling rows by client before unpivoting the metrics."""
    values = _unpivot_metrics(windows.repartition(num_partitions, "client_id"))
    return _compute_cdf_gaps(
        _with_cumulative_counts(values.withColumns(_period_increments()), "value")
    )


def _sliced_cdf_gaps(windows: DataFrame, num_partitions: int) -> DataFrame:
    """Compute CDF gaps from running counts within each slice, offset by the preceding slices."""
    # Encode the client id and metric name as one integer key to reduce the shuffle size.
    series_no = col("client_no") * len(METRICS) + col("metric_no")
    values = _with_quantile_slices(
        _unpivot_metrics(windows), num_partitions
    ).withColumn("series_no", series_no)
    slice_key = ["slice", "series_no"]
    sum_exprs = (
        F.sum(increment).alias(name) for name, increment in _period_increments().items()
    )
    slice_totals = _with_cumulative_counts(
        values.groupBy(*_SERIES_KEY, *slice_key).agg(*sum_exprs), "slice"
    )

    slice_window = Window.partitionBy(*slice_key).orderBy("value")
    local_counts, cumulative_counts = [], {}
    for period in _PERIODS:
        local_counts.append(
            F.sum(_period_increments()[period])
            .over(slice_window)
            .alias(f"{period}_in_part")
        )
        offset = col(f"{period}_so_far") - col(period)
        cumulative_counts[f"{period}_so_far"] = offset + col(f"{period}_in_part")
    # A slice of equal values has only one gap, given by its totals, so its rows skip the shuffle.
    row_level_counts = (
        values.filter(~col("all_equal"))
        .repartition(num_partitions, *slice_key)
        .select(*slice_key, *local_counts)
        .join(slice_totals, slice_key)
        .withColumns(cumulative_counts)
    )
    return _compute_cdf_gaps(row_level_counts).unionByName(
        _compute_cdf_gaps(slice_totals)
    )


def _unpivot_metrics(windows: DataFrame) -> DataFrame:
    def build_fields(metric: Metric) -> dict[str, Column]:
        return {
            "metric_no": lit(METRICS.index(metric)),
            "value": col(metric.mean) + 0.0,
        }

    return windows.select("*", unpivot_metrics(build_fields)).filter(is_finite("value"))


def _period_increments() -> dict[str, Column]:
    """Return a row's contribution to the count and sum of each period."""
    is_recent = col("is_recent").cast("long")
    counts = {"history": 1 - is_recent, "recent": is_recent}
    return counts | {
        f"{period}_sum": count * col("value") for period, count in counts.items()
    }


def _with_cumulative_counts(increments: DataFrame, order_col: str) -> DataFrame:
    """Add each period's cumulative count, plus its count and mean over the whole series."""
    running_window = Window.partitionBy(*_SERIES_KEY).orderBy(order_col)
    stat_cols = {}
    series_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for period in _PERIODS:
        count = F.sum(period).over(series_window)
        stat_cols[f"{period}_so_far"] = F.sum(period).over(running_window)
        stat_cols[f"{period}_count"] = count
        stat_cols[f"{period}_mean"] = try_divide(
            F.sum(f"{period}_sum").over(series_window), count
        )
    return increments.withColumns(stat_cols)


def _compute_cdf_gaps(cumulative_counts: DataFrame) -> DataFrame:
    """Compute the absolute difference between the two periods' empirical CDFs at each row."""
    history_cdf, recent_cdf = (
        try_divide(f"{period}_so_far", f"{period}_count") for period in _PERIODS
    )
    return cumulative_counts.select(
        *_SERIES_KEY, *_STAT_COLUMNS, F.abs(history_cdf - recent_cdf).alias("gap")
    )


def _with_quantile_slices(values: DataFrame, num_quantiles: int) -> DataFrame:
    """Bucket the values at ``num_quantiles`` quantiles, which include any very frequent value.

    Each quantile value gets its own slice, flagged ``all_equal``.
    """
    quantiles = values.approxQuantile(
        "value", [i / num_quantiles for i in range(num_quantiles)], 0.5 / num_quantiles
    )
    upper_bounds = (math.nextafter(quantile, math.inf) for quantile in quantiles)
    splits = sorted({-math.inf, 0.0, *quantiles, *upper_bounds, math.inf})
    # Keep invalid values because Spark may evaluate the bucketizer before the NaN filter.
    bucketizer = Bucketizer(
        splits=splits, inputCol="value", outputCol="slice", handleInvalid="keep"
    )
    return bucketizer.transform(values).withColumns(
        {"slice": col("slice").cast("int"), "all_equal": col("value").isin(quantiles)}
    )
