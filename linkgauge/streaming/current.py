"""Current-state tables, maintained by upserting the rows changed in each micro-batch.

Running aggregates live in Spark's state store, which rolls back with the checkpoint. Each batch
therefore emits complete rows rather than increments, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from linkgauge.forecasting import linear
from linkgauge.forecasting.horizon import HORIZON_MINUTES, add_step_forecasts
from linkgauge.functions.limits import SERVICE_LIMITS, Limit
from linkgauge.functions.numeric import finite_or_null, all_not_null
from linkgauge.schema import FORECAST_COLUMNS, READING_COLUMNS
from linkgauge.sources.upsert import KeyedTable
from linkgauge.streaming.runner import StreamJob


def upsert_stream(
    name: str, stream_df: DataFrame, table: KeyedTable, job: StreamJob
) -> None:
    """Upsert a streaming aggregate into ``table`` by key, checkpointing under ``name``."""
    job.run(job.updating(name, stream_df, table.upsert))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per device.

    Rows are totally ordered, so a late or duplicate row never replaces a newer one.
    """
    metrics = (finite_or_null(name).alias(name) for name in READING_COLUMNS)
    return (
        readings.filter(all_not_null("device_id", "event_time"))
        .groupBy("device_id")
        .agg(
            F.max(struct("event_time", "arrived_at", *metrics, "client_id")).alias(
                "latest"
            )
        )
        .select("device_id", "latest.*")
        .select("device_id", "client_id", "event_time", *READING_COLUMNS)
    )


def half_hour_outlook(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Return each device's linear forecast and alert flag for 30 minutes after its last window."""
    forecasts_df = add_step_forecasts(
        linear.fit_linear_trends(silver), linear.predict, HORIZON_MINUTES, limits
    )
    return forecasts_df.select(
        "device_id", "forecast_time", *FORECAST_COLUMNS, "any_alert"
    )
