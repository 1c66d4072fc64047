"""Evaluate metric values against a table of threshold rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from linkgauge.functions.limits import DIRECTIONS, Limit, any_of
from linkgauge.functions.numeric import is_finite
from linkgauge.operators.joins import fits_broadcast, salt

RULE_SCHEMA = "rule_id bigint, metric string, direction string, threshold double"

# There are only three metrics to join on, so a shuffle join salts each into this many buckets.
_RULE_REPLICATION_FACTOR = 64


def rules_from_limits(spark: SparkSession, limits: Sequence[Limit]) -> DataFrame:
    """Convert fixed limits to a rule table, with rule IDs starting at 1."""
    rows = [
        (rule_id, limit.metric.name, limit.direction, float(limit.threshold))
        for rule_id, limit in enumerate(limits, start=1)
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def find_rule_violations(
    values: DataFrame,
    rules: DataFrame,
    value_col: str,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Return one row per input row and rule for its ``metric`` that ``value_col`` violates.

    The rule's ``rule_id`` and ``direction`` are added. Rules with an unknown metric or direction,
    or without a finite threshold, never match. ``values`` may be a streaming DataFrame.
    """
    rules = rules.filter(is_finite("threshold")).select(
        "rule_id", "metric", "direction", "threshold"
    )
    values = values.filter(is_finite(value_col))
    if fits_broadcast(rules, max_broadcast_bytes):
        joined_df = values.join(broadcast(rules), "metric")
    else:
        replicated_rules = rules.withColumn(
            "_copy", explode(sequence(lit(0), lit(_RULE_REPLICATION_FACTOR - 1)))
        )
        salted_df = values.withColumn("_copy", salt(values, _RULE_REPLICATION_FACTOR))
        joined_df = salted_df.join(replicated_rules, ["metric", "_copy"])
    is_violation = any_of(
        (col("direction") == direction) & compare(col(value_col), col("threshold"))
        for direction, compare in DIRECTIONS.items()
    )
    return joined_df.filter(is_violation).select(
        "rule_id", "direction", *values.columns
    )
