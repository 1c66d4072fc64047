"""Gold layer: per-client and per-device summaries over the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from linkgauge.functions.numeric import finite_or_null, all_not_null, round_half_up
from linkgauge.layers.silver import WINDOW_START
from linkgauge.schema import DEVICE_KEY, MEAN_COLUMNS, MIN_HISTORY_ROWS


def client_summary(silver: DataFrame) -> DataFrame:
    """Compute each client's metric means (to 2 decimals) and labelled anomaly and reading totals.

    Windows are weighted equally regardless of reading count. Null client IDs form their own group.
    """
    return silver.groupBy("client_id").agg(
        *(
            round_half_up(avg(finite_or_null(name)), 2).alias(name)
            for name in MEAN_COLUMNS
        ),
        F.sum("anomaly_count").alias("total_anomalies"),
        F.sum("reading_count").alias("total_readings"),
    )


def summarise_devices(silver: DataFrame, keys: Sequence[str] = DEVICE_KEY) -> DataFrame:
    """Return each device's client, its history range and whether it has enough rows to forecast.

    A device is attributed to the client on its earliest window, with ties broken by the lowest
    client ID, nulls last. Comparing clients requires a sort, so rows are first pre-aggregated by
    device and client.
    """
    client = col("client_id")
    other_keys = [key for key in keys if key != "client_id"]
    return (
        silver.filter(all_not_null(*keys))
        .groupBy(*other_keys, client)
        .agg(
            F.min(WINDOW_START).alias("first"),
            F.max(WINDOW_START).alias("last"),
            count("*").alias("rows"),
        )
        .groupBy(*keys)
        .agg(
            F.min(struct("first", client.isNull(), client)).alias("earliest"),
            F.max("last").alias("last_window_start"),
            F.sum("rows").alias("window_count"),
        )
        .select(
            *other_keys,
            "earliest.client_id",
            col("earliest.first").alias("first_window_start"),
            "last_window_start",
            "window_count",
            (col("window_count") >= MIN_HISTORY_ROWS).alias("can_forecast"),
        )
    )
