"""Least-squares linear regression per device and metric, as a single built-in aggregation.

The aggregation state is a few running moments per device that can be merged in any order. It
therefore works both in batch, with partial aggregation before the shuffle, and in streaming,
where it never rereads a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, struct, when

from linkgauge.functions.numeric import finite_or_null, is_finite, all_not_null
from linkgauge.functions.time import to_epoch_minute
from linkgauge.layers.silver import WINDOW_START
from linkgauge.schema import DEVICE_KEY, METRICS, MIN_HISTORY_ROWS, Metric

# Count minutes from 2025, since smaller values preserve precision in the running moments.
_ORIGIN_MINUTE = 28_928_160


def fit_linear_trends(silver: DataFrame, keys: Sequence[str] = DEVICE_KEY) -> DataFrame:
    """Return ``last_minute`` and a linear trend per metric for each device with enough history.

    A trend is null when its metric has finite values at fewer than two distinct timestamps.
    """
    minute = to_epoch_minute(WINDOW_START)

    def fit_trend(metric: Metric) -> Column:
        y = finite_or_null(metric.mean)
        x = when(is_finite(metric.mean), minute - _ORIGIN_MINUTE)
        has_variance = F.min(y) < F.max(y)
        trend = struct(
            avg(x).alias("x"),
            when(has_variance, avg(y)).otherwise(F.min(y)).alias("y"),
            when(has_variance, regr_slope(y, x)).otherwise(0.0).alias("slope"),
        )
        return when(F.min(x) < F.max(x), trend).alias(metric.name)

    return (
        silver.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.max(minute).alias("last_minute"),
            count("*").alias("rows"),
            *map(fit_trend, METRICS),
        )
        .filter(col("rows") >= MIN_HISTORY_ROWS)
        .drop("rows")
    )


def predict(line: Column, minute: Column) -> Column:
    return line["y"] + line["slope"] * (minute - _ORIGIN_MINUTE - line["x"])
