"""A piecewise-linear trend plus daily, weekly and yearly seasonality for every device and metric.

The model is that of Taylor and Letham, "Forecasting at Scale" (2018). Silver is scanned once and
aggregated by minute before being repartitioned by device. Each weekly block is then reduced to a
short vector of sufficient statistics, and the model is fitted on the sum of those vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    nullifzero,
    sequence,
    sin,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from linkgauge.forecasting.batches import (
    POINT_FIELDS,
    POINTS_PER_ROW,
    SOLVED_SCHEMA,
    Block,
    fit_series,
)
from linkgauge.forecasting.cycles import SEASONALITIES, FREQUENCIES, PHASES, Seasonality
from linkgauge.forecasting.solver import MAX_CHANGEPOINTS
from linkgauge.functions.numeric import (
    array_sum,
    double_array,
    finite_or_null,
    all_not_null,
    zero_if_null,
)
from linkgauge.functions.time import MINUTES_PER_DAY
from linkgauge.layers.silver import window_minute
from linkgauge.schema import DEVICE_KEY, METRICS, MIN_HISTORY_ROWS, Metric

BLOCK_MINUTES = 7 * MINUTES_PER_DAY

_EXTENT_COLUMNS = ("point_count", "first_minute", "last_minute", "least", "greatest")
_DEVICE_COLUMNS = ("owner", "newest_minute")
_SERIES_COLUMNS = (
    "metric",
    *_DEVICE_COLUMNS,
    *_EXTENT_COLUMNS,
    "value_scale",
    "line",
    "cycle_terms",
)


def fit_models(
    silver: DataFrame,
    keys: Sequence[str] = DEVICE_KEY,
    block_minutes: int = BLOCK_MINUTES,
) -> DataFrame:
    """Fit one model per device and metric.

    The device must have enough rows, and the metric must have finite means at two or more times.

    Each output row holds everything needed to forecast. ``offset``, ``slope``, ``changepoints``,
    ``slope_changes`` and ``cycle_weights`` are in scaled units: time runs from 0 at
    ``first_minute`` to 1 at ``last_minute``, and values are divided by ``value_scale``.
    ``end_level``, ``end_slope`` (per minute), ``mean_value`` and ``rmse`` are in the metric's
    original unit.
    """
    series_df = fit_all_series(silver, keys, block_minutes)
    return series_df.filter("has_model").drop("has_model", *_DEVICE_COLUMNS)


def fit_all_series(
    silver: DataFrame,
    keys: Sequence[str] = DEVICE_KEY,
    block_minutes: int = BLOCK_MINUTES,
) -> DataFrame:
    """Like :func:`fit_models`, but return a row for every metric of every device with enough rows.

    ``has_model`` flags the series that were fitted. ``owner`` is the minimum client ID in the
    device's earliest window, and ``newest_minute`` is the minute of its latest window.
    """
    passthrough_cols = [*keys, *_SERIES_COLUMNS]
    chunks_df = _chunk_block_points(
        _build_series_blocks(_aggregate_blocks(silver, keys, block_minutes), keys)
    )
    chunks_df = chunks_df.select(
        *dict.fromkeys([*passthrough_cols, *Block._fields]), "ends_block", "ends_series"
    )
    schema = StructType([chunks_df.schema[name] for name in passthrough_cols]).add(
        "fitted", SOLVED_SCHEMA
    )
    return _to_model_table(
        chunks_df.mapInArrow(partial(fit_series, kept=passthrough_cols), schema), keys
    )


def predict(model: Column, minute: Column) -> Column:
    """Predict the value at a minute at or after ``last_minute``. See :func:`forecast_terms`."""
    elapsed = minute - model["first_minute"]

    def fourier_term(weight: Column, index: Column) -> Column:
        angle = double_array(FREQUENCIES)[index] * elapsed + double_array(PHASES)[index]
        return weight * sin(angle)

    trend = model["end_level"] + model["end_slope"] * (minute - model["last_minute"])
    return trend + model["value_scale"] * array_sum(
        transform(model["cycle_weights"], fourier_term)
    )


def forecast_terms() -> Column:
    """Return a struct of the model columns that :func:`predict` needs."""
    return struct(
        "first_minute",
        "last_minute",
        "end_level",
        "end_slope",
        "value_scale",
        "cycle_weights",
    )


def _span_minutes() -> Column:
    return col("last_minute") - col("first_minute")


def _has_history_for_cycle(seasonality: Seasonality) -> Column:
    return _span_minutes() >= seasonality.min_span_days * MINUTES_PER_DAY


def _cycle_term_count() -> Column:
    return sum(
        when(_has_history_for_cycle(seasonality), 2 * seasonality.order).otherwise(0)
        for seasonality in SEASONALITIES
    )


def _value_scale() -> Column:
    return coalesce(nullifzero(greatest(F.abs("least"), F.abs("greatest"))), lit(1.0))


def _aggregate_blocks(
    silver: DataFrame, keys: Sequence[str], block_minutes: int
) -> DataFrame:
    """Aggregate to one row per device and block.

    Each row holds at most one point per minute, plus summary statistics for each metric.
    """
    minute_aggs, block_aggs = {}, []
    for metric in METRICS:
        value = finite_or_null(metric.mean)
        mean = col(f"{metric.name}_mean")
        minute_aggs[f"{metric.name}_weight"] = count(value)
        minute_aggs[f"{metric.name}_mean"] = avg(value)
        minute_aggs[f"{metric.name}_scatter"] = zero_if_null(
            var_pop(value) * count(value)
        )
        minute_aggs[f"{metric.name}_least"] = F.min(value)
        minute_aggs[f"{metric.name}_greatest"] = F.max(value)
        minute = when(mean.isNotNull(), col("minute"))
        block_stats = struct(
            F.sum(f"{metric.name}_weight").alias("rows"),
            F.sum(f"{metric.name}_scatter").alias("scatter"),
            F.min(f"{metric.name}_least").alias("least"),
            F.max(f"{metric.name}_greatest").alias("greatest"),
            F.min(minute).alias("first_minute"),
            F.max(minute).alias("last_minute"),
            min_by(mean, minute).alias("first_mean"),
            max_by(mean, minute).alias("last_mean"),
        )
        block_aggs.append(block_stats.alias(f"{metric.name}_block"))
    point = struct(
        "minute", *(name for name in minute_aggs if name.endswith(("_weight", "_mean")))
    )
    return (
        silver.filter(all_not_null(*keys))
        .groupBy(*keys, window_minute())
        .agg(
            count("*").alias("rows"),
            F.min("client_id").alias("owner"),
            *(agg_expr.alias(name) for name, agg_expr in minute_aggs.items()),
        )
        .repartition(*keys)
        .groupBy(*keys, floor(col("minute") / block_minutes).alias("block"))
        .agg(
            F.sum("rows").alias("rows"),
            min_by("owner", "minute").alias("owner"),
            F.max("minute").alias("newest_minute"),
            sort_array(collect_list(point)).alias("points"),
            *block_aggs,
        )
    )


def _build_series_blocks(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the :class:`Block` fields for each metric and block of each device with enough rows.

    A device's blocks are contiguous within one partition and sorted by time.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("block")
    device_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_series_struct(metric: Metric) -> Column:
        block_stats = col(f"{metric.name}_block")
        series_aggs = {
            "point_count": F.sum(block_stats["rows"]),
            "first_minute": F.min(block_stats["first_minute"]),
            "last_minute": F.max(block_stats["last_minute"]),
            "least": F.min(block_stats["least"]),
            "greatest": F.max(block_stats["greatest"]),
            "first_mean": min_by(
                block_stats["first_mean"], block_stats["first_minute"]
            ),
            "last_mean": max_by(block_stats["last_mean"], block_stats["last_minute"]),
        }
        return struct(
            lit(metric.name).alias("metric"),
            *(
                agg_expr.over(device_window).alias(name)
                for name, agg_expr in series_aggs.items()
            ),
            (
                F.sum(block_stats["rows"]).over(cumulative_window) - block_stats["rows"]
            ).alias("rows_before"),
            block_stats["scatter"].alias("scatter"),
            *(
                col(f"points.{metric.name}_{name}").alias(name)
                for name in ("weight", "mean")
            ),
        )

    first_scaled, last_scaled = (
        col(name) / _value_scale() for name in ("first_mean", "last_mean")
    )
    return (
        blocks_df.select(
            *keys,
            "block",
            "points.minute",
            F.sum("rows").over(device_window).alias("rows"),
            min_by("owner", "block").over(device_window).alias("owner"),
            F.max("newest_minute").over(device_window).alias("newest_minute"),
            (col("block") == F.max("block").over(device_window)).alias("ends_series"),
            array(*map(build_series_struct, METRICS)).alias("series"),
        )
        .filter(col("rows") >= MIN_HISTORY_ROWS)
        .sortWithinPartitions(*keys, "block")
        .select(*keys, *_DEVICE_COLUMNS, "ends_series", "minute", inline("series"))
        .withColumns(
            {
                "value_scale": _value_scale(),
                "line": array(first_scaled, last_scaled - first_scaled),
                "cycle_terms": when(_span_minutes() > 0, _cycle_term_count()),
            }
        )
    )


def _chunk_block_points(blocks_df: DataFrame) -> DataFrame:
    """Split each block's points across consecutive rows, flagging the last with ``ends_block``."""
    num_points = size("minute")

    def build_chunk(start: Column) -> Column:
        points = (
            F.slice(name, start, POINTS_PER_ROW).alias(name) for name in POINT_FIELDS
        )
        return struct(
            *points, (start + POINTS_PER_ROW > num_points).alias("ends_block")
        )

    chunks = transform(sequence(lit(1), num_points, lit(POINTS_PER_ROW)), build_chunk)
    return blocks_df.select(*blocks_df.drop(*POINT_FIELDS).columns, inline(chunks))


def _to_model_table(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the fitted series to the model table schema.

    A constant series is set to its exact value. Otherwise the priors would shrink it slightly
    towards zero, causing it to cross any threshold equal to that value.
    """
    is_non_constant = col("least") < col("greatest")
    scale = col("value_scale")
    changepoint_count = least(
        floor(col("point_count") * 4 / 5) - 1, lit(MAX_CHANGEPOINTS)
    )
    changepoint_count = changepoint_count.cast("int")

    def zero_if_constant(value: Column) -> Column:
        return when(is_non_constant, value).otherwise(0.0)

    slope_changes = transform(
        F.slice("fitted.slope_changes", 1, changepoint_count), zero_if_constant
    )
    level_changes = zip_with(
        "slope_changes",
        "changepoints",
        lambda delta, changepoint: delta * (1 - changepoint),
    )
    return series.select(
        *keys,
        *_DEVICE_COLUMNS,
        col("cycle_terms").isNotNull().alias("has_model"),
        "metric",
        "point_count",
        changepoint_count.alias("changepoint_count"),
        *(
            _has_history_for_cycle(seasonality).alias(f"has_{seasonality.name}")
            for seasonality in SEASONALITIES
        ),
        "first_minute",
        "last_minute",
        "value_scale",
        when(is_non_constant, col("fitted.offset"))
        .otherwise(col("least") / scale)
        .alias("offset"),
        zero_if_constant(col("fitted.slope")).alias("slope"),
        F.slice("fitted.changepoints", 1, changepoint_count).alias("changepoints"),
        slope_changes.alias("slope_changes"),
        transform("fitted.cycle_weights", zero_if_constant).alias("cycle_weights"),
        (col("fitted.scaled_mean") * scale).alias("mean_value"),
        zero_if_constant(col("fitted.scaled_rmse") * scale).alias("rmse"),
    ).withColumns(
        {
            "end_level": (col("offset") + col("slope") + array_sum(level_changes))
            * scale,
            "end_slope": (col("slope") + array_sum("slope_changes"))
            * scale
            / _span_minutes(),
        }
    )
