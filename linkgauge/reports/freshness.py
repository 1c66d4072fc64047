"""Freshness checks for layers and devices, and a small-file report for the object store.

A listing has one row per stored object: ``layer``, ``object_key``, ``modified_at`` and
``size_bytes``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    substring_index,
    when,
)

from linkgauge.functions.numeric import all_not_null, zero_if_null
from linkgauge.functions.time import (
    MINUTE,
    elapsed,
    timestamp_or_now,
    add_duration,
    from_epoch_minute,
    utc_date,
)
from linkgauge.layers.silver import window_minute
from linkgauge.operators.runs import find_presence_runs, find_event_gaps

MEBIBYTE = 1024 * 1024


@dataclass(frozen=True)
class FreshnessPolicy:
    """Maximum allowed age of a layer's latest object under a key prefix."""

    layer: str
    prefix: str
    max_age: float
    unit: str

    @property
    def limit(self) -> timedelta:
        return timedelta(**{self.unit: self.max_age})

    def covers(self) -> Column:
        return (col("layer") == self.layer) & col("object_key").startswith(self.prefix)


SILVER_FRESHNESS_POLICY = FreshnessPolicy("silver", "kpi-windows/", 5, "minutes")
GOLD_FRESHNESS_POLICY = FreshnessPolicy("gold", "", 24, "hours")


def check_layer_freshness(
    listing: DataFrame, policy: FreshnessPolicy, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with the latest matching object, its age and the layer's status.

    The status is ``missing``, ``stale`` or ``fresh``.
    """
    latest_object = F.max(struct("modified_at", "object_key"))
    age = elapsed(
        latest_object["modified_at"],
        timestamp_or_now(as_of),
        timedelta(**{policy.unit: 1}),
    )
    status = (
        when(age.isNull(), "missing")
        .when(age > policy.max_age, "stale")
        .otherwise("fresh")
    )
    return listing.filter(policy.covers()).agg(
        lit(policy.layer).alias("layer"),
        count("*").alias("object_count"),
        latest_object["object_key"].alias("newest_key"),
        latest_object["modified_at"].alias("newest_modified_at"),
        age.alias(f"age_{policy.unit}"),
        status.alias("status"),
    )


def find_stale_periods(
    listing: DataFrame,
    policies: Sequence[FreshnessPolicy] = (
        SILVER_FRESHNESS_POLICY,
        GOLD_FRESHNESS_POLICY,
    ),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the stale periods of each policy's layer up to ``as_of``; the last may be ongoing."""
    now = timestamp_or_now(as_of)

    def find_periods_for_policy(policy: FreshnessPolicy) -> DataFrame:
        writes = listing.filter(policy.covers() & (col("modified_at") <= now))
        stale_from = add_duration("last_seen", policy.limit)
        return find_event_gaps(writes, ["layer"], "modified_at", policy.limit).select(
            "layer",
            col("last_seen").alias("last_write"),
            stale_from.alias("stale_from"),
            col("next_seen").alias("next_write"),
            elapsed(stale_from, coalesce("next_seen", now), MINUTE).alias(
                "stale_minutes"
            ),
        )

    periods = reduce(DataFrame.unionByName, map(find_periods_for_policy, policies))
    return periods.filter(col("stale_minutes") > 0)


def check_device_freshness(silver: DataFrame, max_age_minutes: int = 5) -> DataFrame:
    """Return each device's lag behind the table's latest window, status and reporting gaps."""
    device_minutes = silver.select("device_id", window_minute())
    latest_minute = device_minutes.agg(F.max("minute")).scalar()
    gap_minutes = zero_if_null(col("next_first") - col("last") - 1)
    is_stale = col("age_minutes") > max_age_minutes
    return (
        find_presence_runs(
            device_minutes.filter(all_not_null("device_id")), ["device_id"]
        )
        .groupBy("device_id")
        .agg(
            F.max("last").alias("last"),
            F.sum("length").alias("reported_minutes"),
            F.sum(gap_minutes).alias("missing_minutes"),
            F.max(gap_minutes).alias("longest_gap_minutes"),
        )
        .withColumn("age_minutes", latest_minute - col("last"))
        .select(
            "device_id",
            from_epoch_minute("last").alias("last_window_start"),
            "age_minutes",
            when(is_stale, "stale").otherwise("fresh").alias("status"),
            "reported_minutes",
            "missing_minutes",
            "longest_gap_minutes",
        )
    )


def summarize_small_files(
    listing: DataFrame,
    small_file_bytes: int = MEBIBYTE,
    target_bytes: int = 128 * MEBIBYTE,
) -> DataFrame:
    """Summarize Parquet files per top-level folder and UTC day, with the file count after compaction."""
    object_key = col("object_key")
    total_bytes = F.sum("size_bytes")
    folder = when(
        object_key.contains("/"), substring_index(object_key, "/", 1)
    ).otherwise("")
    return (
        listing.filter(object_key.endswith(".parquet"))
        .groupBy(
            "layer", folder.alias("folder"), utc_date("modified_at").alias("write_date")
        )
        .agg(
            count("*").alias("file_count"),
            total_bytes.alias("total_bytes"),
            count_if(col("size_bytes") < small_file_bytes).alias("small_count"),
            greatest(ceil(total_bytes / target_bytes), lit(1)).alias(
                "target_file_count"
            ),
        )
    )
