"""Global sort that keeps partitions balanced when many rows share a sort key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id


def balanced_range_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort into range partitions of similar size.

    A plain sort puts all tied rows in one partition. This uses the input partition ID as a
    tiebreaker, which is stable across task retries.
    """
    with_tiebreaker = df.withColumn("_origin", spark_partition_id())
    return with_tiebreaker.orderBy(*order_by, "_origin").drop("_origin")
