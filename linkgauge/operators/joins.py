"""Null-safe and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from linkgauge.functions.numeric import zero_if_null
from linkgauge.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_ROWS_PER_KEY = 100_000
MAX_HOT_KEYS = 500_000
_ROW_OVERHEAD_BYTES = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salt(rows: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in ``[0, num_buckets)`` that distributes rows evenly, including duplicates.

    The salt depends on a row's content and input partition, never on row order, so a retried
    task assigns each row to the same bucket.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return pmod(xxhash64(*hashable_cols, spark_partition_id()), lit(num_buckets))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for the top 10,000 hot keys, estimated by sampling."""
    return xxhash64(*keys).isin(
        [key_hash for key_hash, _ in _find_hot_keys(rows, keys).take(10_000)]
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the rows and return each hot key's hash and salt bucket count, largest first."""
    fraction = min(100 / MAX_ROWS_PER_KEY, 1.0)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("_hot_key"))
        .agg(ceil(count("*") / (fraction * MAX_ROWS_PER_KEY)).alias("_ways"))
        .filter(col("_ways") > 1)
        .orderBy(desc("_ways"))
    )


def estimate_broadcast_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the rows in bytes.

    Variable-length columns are measured because IDs can be arbitrarily long.
    """
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns))
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += zero_if_null(octet_length(col(name).cast("string")))
        if dtype.startswith("array"):
            row_bytes += 8 * zero_if_null(array_size(name))
    return zero_if_null(F.sum(row_bytes))


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated size of ``table`` is within the broadcast limit.

    This triggers a Spark job. Materialize the table first to avoid recomputing it later.
    """
    limit = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    return table.agg(estimate_broadcast_bytes(table)).first()[0] <= limit


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a materialized lookup table with few rows per key.

    The join is null-safe, and ``how`` must be inner, left, left_semi or left_anti. The table is
    broadcast if it is small enough; otherwise this falls back to :func:`salted_join`.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across several tasks.

    Rows of ``table`` with a hot key are replicated to each of that key's salt buckets. Hot keys
    are detected by sampling, which does not affect the result.
    """
    # Hot keys are stored as hashes, so this broadcast is bounded in bytes as well as in rows.
    key_hash = xxhash64(*(col(key).cast(dict(rows.dtypes)[key]) for key in keys))
    hot_keys = materialize(_find_hot_keys(rows, keys).limit(MAX_HOT_KEYS))
    num_buckets = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined_df.select(*df.columns, salt_expr.alias("_way"))

    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return null_safe_join(
        add_salt(rows, salt(rows, num_buckets)),
        add_salt(table, all_salts),
        [*keys, "_way"],
        how,
    ).drop("_way")


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics in ``stats_df``, which is computed only once.

    This uses an inner ``lookup_join``, so a skewed group is never shuffled to a single task.
    Without keys, the single row of statistics is attached through a scalar subquery.
    """
    if not keys:
        stats_struct = stats_df.select(struct(*stats_df.columns)).scalar()
        return rows.withColumn("_figures", stats_struct).select(
            *rows.columns, "_figures.*"
        )
    return lookup_join(rows, materialize(stats_df), keys)
