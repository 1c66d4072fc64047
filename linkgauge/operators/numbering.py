"""Row numbering for whole tables and very large groups without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from linkgauge.functions.time import DAY, time_bucket_number
from linkgauge.operators.joins import null_safe_join
from linkgauge.operators.sorting import balanced_range_sort
from linkgauge.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers in the given order within each group of ``keys``.

    Rows are sorted into balanced range partitions, which can split a hot key and even tied rows.
    A row's number is its position in its partition plus the row count of preceding partitions.
    Partition boundaries come from sampling, so the sorted rows are materialized before counting.
    """
    sorted_df = materialize(
        balanced_range_sort(df, *keys, *order_by).select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    if keys:
        preceding_rows = F.sum("_rows").over(
            Window.partitionBy(*keys).orderBy("_slice")
        ) - col("_rows")
        offsets = partition_stats.select(
            *keys, "_slice", (preceding_rows - col("_first_id")).alias("_shift")
        )
        with_offsets = null_safe_join(sorted_df, offsets, [*keys, "_slice"])
    else:
        with_offsets = sorted_df.withColumn(
            "_shift", _partition_offsets(partition_stats)[col("_slice")]
        )
    return with_offsets.select(
        *df.columns, (col("_id") + col("_shift") + 1).alias(output_col)
    )


def _partition_offsets(partition_stats: DataFrame) -> Column:
    """Return an array literal with one offset per shuffle partition, regardless of table size."""
    offsets, preceding_rows = {}, 0
    for partition_id, row_count, first_id in sorted(
        partition_stats.select("_slice", "_rows", "_first_id").collect()
    ):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    return lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )


def add_row_numbers_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key, ordered by a timestamp that must be unique within the key.

    Rows are numbered within each day and then offset by the row count of earlier days. Day
    boundaries are deterministic, so this needs neither sampling nor materialization.
    """
    # A struct join key is null-safe in its fields and lets the window reuse the join's shuffle.
    bucketed_df = df.withColumn(
        "_slice", struct(*keys, time_bucket_number(time_col, DAY).alias("_day"))
    )
    key_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._day"
    )
    preceding_rows = F.sum("count").over(key_window) - col("count")
    day_offsets = (
        bucketed_df.groupBy("_slice")
        .count()
        .select("_slice", preceding_rows.alias("_before"))
    )
    row_in_day = row_number().over(Window.partitionBy("_slice").orderBy(time_col))
    return bucketed_df.join(day_offsets, "_slice").select(
        *df.columns, (col("_before") + row_in_day).alias(output_col)
    )
