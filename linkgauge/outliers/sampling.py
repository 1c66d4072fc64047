"""Per-tree sampling that is independent of row order and does not shuffle the full input.

Each tree selects candidates by Bernoulli sampling of the distinct rows, with a probability that
yields about twice the rows it needs, and draws its sample from those. A single hash of each row
determines the first tree that selects it. Rows that no tree selects are therefore filtered out
during the scan, and the number of candidates does not grow with the table.

Duplicate rows share that hash, so a quantile sketch first detects potential heavy hitters: rows
that make up a significant fraction of the table. These are always counted, and each of their
occurrences is sampled independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_distinct,
    col,
    count,
    get,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from linkgauge.functions.numeric import double_array
from linkgauge.operators.joins import join_group_stats

# Columns that distinguish rows with identical features, used when present in the input.
_IDENTITY_COLUMNS = ("client_id", "device_id", "window_start", "time_window.start")
# A row making up this fraction of its group spans at least two of the sketch's quantiles.
_HEAVY_HITTER_FRACTION = 1 / 256
_MARKS = 1024
CANDIDATE_COLUMNS = ("_rows", "_chance", "_draw")


def with_sampling_columns(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Add a hash-based uniform ``_draw`` in [0, 1) and the group's sampling statistics to each row.

    These are the row count (``_rows``), the sampling probability (``_chance``) and the draws of
    potential heavy hitters (``_floods``).
    """
    identity_cols = [
        name for name in _IDENTITY_COLUMNS if name.partition(".")[0] in df.columns
    ]
    row_hash = xxhash64(lit(seed), *identity_cols, *features)
    hashed_df = df.withColumn("_draw", shiftrightunsigned(row_hash, 11) / 2.0**53)
    fractions = double_array(step / _MARKS for step in range(_MARKS + 1))
    stats_df = hashed_df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        approx_count_distinct("_draw").alias("distinct"),
        percentile_approx("_draw", fractions, 4 * _MARKS).alias("marks"),
    )
    probability = least(try_divide(lit(2 * sample_size + 64), "distinct"), lit(1.0))
    repeated_quantiles = F.filter(
        "marks", lambda value, index: value == get("marks", index + 1)
    )
    heavy_hitters = when(probability < 1, array_distinct(repeated_quantiles))
    stats_df = stats_df.select(
        *keys, "_rows", probability.alias("_chance"), heavy_hitters.alias("_floods")
    )
    return join_group_stats(hashed_df, stats_df, keys)


def is_candidate(tree_count: int) -> Column:
    """Return a predicate for rows any tree may sample, with one extra tree for rounding error."""
    is_selected = 1 - col("_draw") > F.pow(1 - col("_chance"), lit(tree_count + 1))
    return is_selected | array_contains("_floods", col("_draw"))


def draw_samples(
    candidates: pa.Table, tree_count: int, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each tree's sample as indices into a group's candidates, weighted by ``copies``."""
    row_count, probability = (
        candidates[name][0].as_py() for name in ("_rows", "_chance")
    )
    draws = candidates["_draw"].to_numpy()
    counts = candidates["copies"].to_numpy()
    first_tree = (
        np.log1p(-draws) // np.log1p(-probability)
        if probability < 1
        else np.zeros(len(draws))
    )
    is_heavy_hitter = counts >= row_count * _HEAVY_HITTER_FRACTION
    sorted_indices = np.argsort(draws)
    heavy_hitters = sorted_indices[is_heavy_hitter[sorted_indices]]
    regular_rows = sorted_indices[
        (~is_heavy_hitter & (first_tree < tree_count))[sorted_indices]
    ]
    row_indices = np.concatenate([heavy_hitters, regular_rows])
    first_tree = first_tree[regular_rows]

    samples = []
    cum_counts = np.cumsum(counts[row_indices])
    for tree_id in range(tree_count):
        if probability < 1:
            is_reselected = (first_tree < tree_id) & (
                rng.random(len(regular_rows)) < probability
            )
            selected_counts = counts[regular_rows] * (
                (first_tree == tree_id) | is_reselected
            )
            cum_counts = np.cumsum(
                np.concatenate(
                    [rng.binomial(counts[heavy_hitters], probability), selected_counts]
                )
            )
        positions = rng.choice(
            cum_counts[-1], min(sample_size, row_count), replace=False
        )
        samples.append(row_indices[np.searchsorted(cum_counts, positions, "right")])
    return np.array(samples)
