"""Reports on service limit breaches: episodes, reliability, incidents and correlated failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from linkgauge.functions.limits import (
    SERVICE_LIMITS,
    Limit,
    breaches_limits,
    window_breaches,
)
from linkgauge.functions.numeric import finite_or_null, is_finite, percent, all_not_null
from linkgauge.functions.time import from_epoch_minute, utc_date
from linkgauge.layers.silver import WINDOW_START, window_minute
from linkgauge.operators.components import connected_components
from linkgauge.operators.joins import join_group_stats
from linkgauge.operators.runs import find_presence_runs, merge_consecutive_minutes
from linkgauge.schema import METRICS
from linkgauge.sources.scratch import materialize

_ID_COLUMNS = ("client_id", "device_id")


def _period_columns(prefix: str) -> list[Column]:
    """Return the start, exclusive end and duration columns for a run of consecutive minutes."""
    return [
        from_epoch_minute("first").alias(f"{prefix}_start"),
        from_epoch_minute(col("last") + 1).alias(f"{prefix}_end"),
        col("length").alias("duration_minutes"),
    ]


def _breaching_minutes(silver: DataFrame, limits: Sequence[Limit]) -> DataFrame:
    return silver.filter(all_not_null(*_ID_COLUMNS) & window_breaches(limits)).select(
        *_ID_COLUMNS, window_minute()
    )


def find_breach_episodes(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Find each device's runs of consecutive breaching minutes, with each metric's worst value."""
    worst_value_aggs = {
        "peak_latency": (F.max, "avg_latency"),
        "least_throughput": (F.min, "avg_throughput"),
        "least_availability": (F.min, "avg_availability"),
    }
    breach_minutes = (
        silver.filter(all_not_null("device_id") & window_breaches(limits))
        .groupBy("device_id", window_minute())
        .agg(
            *(
                agg_func(finite_or_null(source)).alias(name)
                for name, (agg_func, source) in worst_value_aggs.items()
            )
        )
    )
    agg_funcs = {name: agg_func for name, (agg_func, _) in worst_value_aggs.items()}
    runs = merge_consecutive_minutes(breach_minutes, ["device_id"], combine=agg_funcs)
    return runs.select("device_id", *_period_columns("episode"), *worst_value_aggs)


def compute_daily_service_levels(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Compute breach counts and the percentage of compliant device minutes per client and UTC day."""
    window_count = count("*")
    breach_count = count_if(window_breaches(limits))
    weight = when(is_finite("avg_availability"), col("reading_count"))
    weighted_availability = try_divide(
        F.sum(col("avg_availability") * weight), F.sum(weight)
    )
    return silver.groupBy(
        "client_id", utc_date(WINDOW_START).alias("service_date")
    ).agg(
        window_count.alias("window_count"),
        *(
            count_if(breaches_limits(metric, metric.mean, limits)).alias(
                f"{metric.name}_breaches"
            )
            for metric in METRICS
        ),
        breach_count.alias("breach_count"),
        percent(window_count - breach_count, window_count).alias("compliance_pct"),
        weighted_availability.alias("weighted_availability"),
    )


def compute_reliability(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Compute each device's mean time between failures (MTBF) and mean time to recovery (MTTR).

    A failure is a run of consecutive down minutes. Missing minutes count as neither up nor down.
    """
    # Find two sets of runs: all reported minutes (down=False) and breaching minutes (down=True).
    down_flags = when(window_breaches(limits), lit([False, True])).otherwise(
        lit([False])
    )
    device_minutes = silver.filter(all_not_null("device_id")).select(
        "device_id", window_minute(), explode(down_flags).alias("down")
    )
    is_down = col("down")
    run_length = col("length")
    return (
        find_presence_runs(device_minutes, ["device_id", "down"])
        .groupBy("device_id")
        .agg(
            F.sum(when(is_down, -run_length).otherwise(run_length)).alias("up_minutes"),
            F.sum(when(is_down, run_length).otherwise(0)).alias("down_minutes"),
            count_if(is_down).alias("failure_count"),
        )
        .withColumns(
            {
                "mtbf_minutes": try_divide("up_minutes", "failure_count"),
                "mttr_minutes": try_divide("down_minutes", "failure_count"),
            }
        )
    )


def find_incidents(
    silver: DataFrame,
    limits: Sequence[Limit] = SERVICE_LIMITS,
    min_devices: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Find each client's runs of consecutive minutes with concurrent device outages.

    In each minute, at least ``min_devices`` and ``min_share`` of the reporting devices must be down.
    """
    down_devices = col("peak_devices")
    incident_minutes = (
        silver.filter(all_not_null(*_ID_COLUMNS))
        .groupBy(*_ID_COLUMNS, window_minute())
        .agg(bool_or(window_breaches(limits)).alias("down"))
        .groupBy("client_id", "minute")
        .agg(count_if("down").alias("peak_devices"), count("*").alias("reporting"))
        .filter(
            (down_devices >= min_devices)
            & (down_devices >= col("reporting") * min_share)
        )
    )
    runs = merge_consecutive_minutes(
        incident_minutes, ["client_id"], combine={"peak_devices": F.max}
    )
    run_minutes = runs.withColumn("minute", explode(sequence("first", "last")))
    return (
        _breaching_minutes(silver, limits)
        .distinct()
        .join(run_minutes, ["client_id", "minute"])
        .groupBy("client_id", *_period_columns("incident"), "peak_devices")
        .agg(count_distinct("device_id").alias("affected_devices"))
    )


def find_co_failing_devices(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS, min_minutes: int = 3
) -> DataFrame:
    """Find connected components of a client's devices, linked by episodes with the same start and end.

    Each device in an episode is linked to the episode's smallest device id. This gives the same
    components with one edge per device instead of one per pair.
    """
    episode_key = ["client_id", "first", "last"]
    outages = materialize(
        find_presence_runs(_breaching_minutes(silver, limits), _ID_COLUMNS)
        .filter(col("length") >= min_minutes)
        .select(*episode_key, col("device_id").alias("node"))
    )
    hubs = outages.groupBy(*episode_key).agg(F.min("node").alias("other"))
    edges = join_group_stats(outages, hubs, episode_key)
    components = connected_components(edges, ["client_id"])

    component_key = ["client_id", "root"]
    component_sizes = components.groupBy(*component_key).agg(
        count("*").alias("group_size")
    )
    return join_group_stats(components, component_sizes, component_key).select(
        "client_id",
        col("node").alias("device_id"),
        col("root").alias("group_id"),
        "group_size",
    )
