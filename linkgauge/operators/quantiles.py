"""Exact quantiles for groups of any size, without sorting a group or loading it into one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from linkgauge.functions.numeric import clamp, double_array
from linkgauge.operators.joins import join_group_stats, lookup_join
from linkgauge.sources.scratch import materialize

# Maximum number of distinct values per group that the final exact aggregation holds in memory.
MAX_EXACT_VALUES = 250_000

# Each pass uses a quantile sketch to split a bracket into _STEPS equal-frequency bins. It keeps the
# bins containing the quantile, plus _MARGIN on each side to cover the sketch's half-bin error.
_STEPS = 512
_MARGIN = 2
_SHRINK_FACTOR = _STEPS // (2 * _MARGIN + 4)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    max_exact_values: int | None = None,
) -> DataFrame:
    """Return one row per group, with ``value_count`` and a column for each named quantile.

    Values must be finite or null. Quantile q is interpolated at index q(n - 1) of the group's
    sorted values. Spark's ``percentile`` does the same, but holds all of a group's distinct values
    in one task. To bound memory, groups are counted first, and for large groups a bracket around
    the quantile is narrowed by a factor of 64 per pass. Clamping the values to that bracket
    preserves the quantile while reducing their cardinality.
    """
    limit = max_exact_values or MAX_EXACT_VALUES
    values_df = rows.select(*keys, col(value).cast("double").alias("_value"))
    value_count = count("_value").alias("value_count")

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        percentiles = percentile("_value", list(quantiles.values()))
        quantile_cols = (
            percentiles[index].alias(name) for index, name in enumerate(quantiles)
        )
        return df.groupBy(*keys).agg(value_count, *quantile_cols)

    group_sizes = values_df.groupBy(*keys).count()
    max_bracket_size = group_sizes.agg(F.max("count")).first()[0] or 0
    if max_bracket_size <= limit:
        return aggregate_small_groups(values_df)

    large_groups = materialize(group_sizes.filter(col("count") > limit))
    unbounded = struct(lit(-math.inf).alias("low"), lit(math.inf).alias("high"))
    stats_df, brackets = large_groups, dict.fromkeys(quantiles, unbounded)
    while max_bracket_size > limit:
        narrowed = (
            _narrow_bracket(brackets[name], q).alias(name)
            for name, q in quantiles.items()
        )
        stats_df = (
            join_group_stats(values_df, stats_df, keys).groupBy(*keys).agg(*narrowed)
        )
        brackets = {name: col(name) for name in quantiles}
        max_bracket_size //= _SHRINK_FACTOR

    def compute_clamped_quantile(name: str) -> Column:
        clamped = clamp(col("_value"), brackets[name]["low"], brackets[name]["high"])
        return percentile(clamped, quantiles[name]).alias(name)

    bracketed_df = join_group_stats(values_df, stats_df, keys)
    result_df = bracketed_df.groupBy(*keys).agg(
        value_count, *map(compute_clamped_quantile, quantiles)
    )
    return (
        result_df.union(
            aggregate_small_groups(
                lookup_join(values_df, large_groups, keys, "left_anti")
            )
        )
        if keys
        else result_df
    )


def _narrow_bracket(bracket: Column, quantile: float) -> Column:
    """Return an aggregate for a narrower bracket containing both values adjacent to the quantile.

    Values equal to either bound are excluded from the sketch, so ties cannot stall convergence.
    """
    value = col("_value")
    low = bracket["low"]
    high = bracket["high"]
    interior_value = when((value > low) & (value < high), value)
    fractions = double_array(step / _STEPS for step in range(_STEPS + 1))
    bin_edges = percentile_approx(interior_value, fractions, 2 * _STEPS)
    target_rank = quantile * (count(value) - 1) - count_if(value <= low)

    def rank_to_bin(rank: Column) -> Column:
        return try_divide(rank * _STEPS, count(interior_value))

    low_index = floor(rank_to_bin(floor(target_rank))) - _MARGIN
    high_index = ceil(rank_to_bin(ceil(target_rank) + 1)) + _MARGIN
    new_low = when(low_index >= 0, bin_edges[least(low_index, lit(_STEPS))])
    new_high = when(high_index <= _STEPS, bin_edges[greatest(high_index, lit(0))])
    return struct(
        new_low.otherwise(F.min(low)).alias("low"),
        new_high.otherwise(F.max(high)).alias("high"),
    )
