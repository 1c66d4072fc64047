"""Detect device inactivity from gaps between arrivals."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from linkgauge.functions.numeric import all_not_null
from linkgauge.functions.time import MINUTE, elapsed, to_micros, time_bucket_number
from linkgauge.sources.tables import Table
from linkgauge.sources.upsert import KeyedTable
from linkgauge.streaming.runner import StreamJob

SILENCE_THRESHOLD = timedelta(minutes=5)
_KEY = ("device_id", "resumed_at")


def track_silences(
    readings: DataFrame,
    table: Table,
    job: StreamJob,
    threshold: timedelta = SILENCE_THRESHOLD,
) -> None:
    """Upsert each device's completed inactivity periods and latest arrival time.

    Micro-batches are assumed to be in arrival order. The only state is each device's latest
    arrival, and earlier arrivals have no effect. A batch writes rows only for the devices in it.
    """
    threshold_micros = to_micros(threshold)

    def update_device_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        bounds = np.concatenate(
            [(pdf["first"], pdf["last"]) for pdf in pdf_iter], axis=1
        )
        first_arrivals, last_arrivals = bounds[:, np.argsort(bounds[0])]
        running_max = np.maximum.accumulate(
            np.append(state.getOption or first_arrivals[0], last_arrivals)
        )
        state.update((int(running_max[-1]),))
        is_gap = first_arrivals - running_max[:-1] > threshold_micros
        gap_starts = [*running_max[:-1][is_gap], running_max[-1]]
        gap_ends = pd.array([*first_arrivals[is_gap], None], "Int64")
        yield pd.DataFrame(
            {"device_id": key[0], "since": gap_starts, "until": gap_ends}
        )

    periods = (
        readings.where(all_not_null("device_id"))
        .select(
            "device_id",
            time_bucket_number("arrived_at", threshold).alias("slot"),
            unix_micros("arrived_at").alias("time"),
        )
        .mapInArrow(_reduce_to_slot_bounds, "device_id string, first long, last long")
        .groupBy("device_id")
        .applyInPandasWithState(
            update_device_state,
            "device_id string, since long, until long",
            "last_arrival long",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "device_id",
            timestamp_micros("since").alias("silent_since"),
            timestamp_micros("until").alias("resumed_at"),
        )
    )
    job.run(job.updating("silences", periods, KeyedTable(table, _KEY).upsert))


def read_silences(
    spark: SparkSession, table: Table, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Return inactivity periods, measuring ongoing ones up to the latest arrival of any device."""
    schema = StructType.fromDDL(
        "device_id string, silent_since timestamp, resumed_at timestamp"
    )
    periods = KeyedTable(table, _KEY).read(spark, schema)
    latest_arrival = (
        table.read_or_empty(spark, schema).agg(F.max("silent_since")).scalar()
    )
    minutes = elapsed("silent_since", coalesce("resumed_at", latest_arrival), MINUTE)
    return periods.withColumn("silent_minutes", minutes).where(
        minutes > threshold / MINUTE
    )


def _reduce_to_slot_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to the first and last arrival per device and time bucket.

    This limits shuffle size for high-volume devices. It is safe because a gap longer than the
    threshold cannot fit inside one bucket.
    """
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            ["device_id", "slot"], use_threads=False
        )
        bounds = grouped.aggregate([("time", "min"), ("time", "max")]).drop_columns(
            "slot"
        )
        yield from bounds.rename_columns(
            {"time_min": "first", "time_max": "last"}
        ).to_batches()
