"""Fleet reports: device ownership history, active device counts and tail latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from linkgauge.functions.numeric import is_finite, all_not_null
from linkgauge.functions.time import DAY, HOUR, from_epoch_minute, time_bucket_start
from linkgauge.layers.silver import WINDOW_START, window_minute
from linkgauge.operators.runs import merge_consecutive_minutes

# A sketch keeps the 2^14 smallest hashes, which gives a standard error of 0.8%.
_SKETCH_BITS = 14
_LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_ownership_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of device ownership; the current row has a null ``valid_to``.

    Reporting gaps do not end a period. If a device has multiple clients in one minute, the
    smallest client id is used.
    """
    owners = (
        silver.filter(all_not_null("client_id", "device_id"))
        .groupBy("device_id", window_minute())
        .agg(F.min("client_id").alias("client_id"))
    )
    return merge_consecutive_minutes(
        owners, ["device_id"], label="client_id", across_gaps=True
    ).select(
        "device_id",
        "client_id",
        from_epoch_minute("first").alias("valid_from"),
        from_epoch_minute("next_first").alias("valid_to"),
        col("length").alias("reported_minutes"),
    )


def estimate_active_devices(silver: DataFrame) -> DataFrame:
    """Estimate distinct counts of active and anomalous devices per hour, per day and overall.

    Only the hourly aggregation scans Silver; daily and overall counts union the hourly theta
    sketches. Their estimate depends only on the set of ids, whereas a HyperLogLog estimate also
    depends on row order.
    """
    # Hash the ids first because sketches ignore the empty string, which is a valid id.
    device_hash = xxhash64("device_id")
    sketch_inputs = {
        "active_devices": device_hash,
        "anomalous_devices": when(col("anomaly_count") > 0, device_hash),
    }
    hourly_sketches = (
        silver.filter(all_not_null("device_id"))
        .groupBy(time_bucket_start(WINDOW_START, HOUR).alias("hour"))
        .agg(
            count("*").alias("window_count"),
            *(
                theta_sketch_agg(ids, _SKETCH_BITS).alias(name)
                for name, ids in sketch_inputs.items()
            ),
        )
    )
    grain = (
        when(all_not_null("hour"), "hour")
        .when(all_not_null("day"), "day")
        .otherwise("all")
    )
    return (
        hourly_sketches.withColumn("day", time_bucket_start("hour", DAY))
        .rollup("day", "hour")
        .agg(
            F.sum("window_count").alias("window_count"),
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
                for name in sketch_inputs
            ),
        )
        .filter(col("window_count") > 0)
        .select(
            grain.alias("grain"),
            coalesce("hour", "day").alias("period_start"),
            "window_count",
            *sketch_inputs,
        )
    )


def latency_percentiles(readings: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p95 and p99 latency per client, with a relative rank error of ``1 / accuracy``."""
    percentiles = percentile_approx(
        "latency_ms", list(_LATENCY_QUANTILES.values()), accuracy
    )
    return (
        readings.filter(is_finite("latency_ms"))
        .groupBy("client_id")
        .agg(
            count("*").alias("value_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ),
        )
    )
