"""Streaming ingestion of messages into Bronze and Silver, with validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkgauge.functions.numeric import all_not_null
from linkgauge.functions.time import HOUR, time_bucket_number, utc_date
from linkgauge.layers.bronze import parse_messages, split_by_validity
from linkgauge.layers.silver import aggregate_window_kpis, with_window_date
from linkgauge.operators.joins import null_safe_join
from linkgauge.schema import READING_DEDUP_KEY
from linkgauge.sources.scratch import stored_for_now
from linkgauge.sources.tables import Table
from linkgauge.streaming.clock import unshift_window, with_shifted_watermark
from linkgauge.streaming.runner import StreamOutput, StreamJob

# How long a window accepts late readings after it ends, relative to the latest event time seen.
WATERMARK_DELAY = "2 minutes"


def bronze_output(readings: DataFrame, bronze: Table, job: StreamJob) -> StreamOutput:
    """Build the Bronze sink, partitioned by arrival date because device clocks can be wrong."""
    bronze_df = readings.withColumn("arrival_date", utc_date("arrived_at"))
    return job.appending("bronze", bronze_df, bronze, "arrival_date")


def silver_output(
    readings: DataFrame, silver: Table, job: StreamJob, delay: str = WATERMARK_DELAY
) -> StreamOutput:
    """Build the Silver sink, which appends finalized one-minute windows and drops late readings."""
    windows = aggregate_window_kpis(with_shifted_watermark(readings, delay))
    windows = windows.withColumn("time_window", unshift_window("time_window"))
    return job.appending("silver", with_window_date(windows), silver, "window_date")


def ingest_readings(
    readings: DataFrame,
    bronze: Table,
    silver: Table,
    job: StreamJob,
    delay: str = WATERMARK_DELAY,
) -> None:
    """Write one stream to Bronze and Silver. Readings too late for Silver still land in Bronze."""
    job.run(
        silver_output(readings, silver, job, delay),
        bronze_output(readings, bronze, job),
    )


def ingest_messages(
    messages: DataFrame,
    bronze: Table,
    silver: Table,
    job: StreamJob,
    delay: str = WATERMARK_DELAY,
) -> None:
    """Parse the message stream, writing readings to Bronze and finalized windows to Silver."""
    ingest_readings(parse_messages(messages), bronze, silver, job, delay)


def quarantine_messages(
    messages: DataFrame, accepted: Table, quarantine: Table, job: StreamJob
) -> None:
    """Append parsed valid messages and quarantine invalid ones with their payload and reason."""
    valid_df, invalid_df = split_by_validity(messages)
    job.run(
        job.appending("accepted", valid_df, accepted),
        job.appending("faulty", invalid_df, quarantine),
    )


def write_deduplicated_readings(
    readings: DataFrame, table: Table, job: StreamJob
) -> None:
    """Deduplicate and append readings, skipping those with a null device ID or event time.

    Deduplication runs against the target table, so no state expires and no reading is dropped as
    late. The table is partitioned by ``event_hour`` (hours since the Unix epoch), and each
    micro-batch is compared only with the partitions it touches. Retries are idempotent: a
    reprocessed batch appends only the missing rows.
    """

    def append_new_readings(batch_df: DataFrame, _: int) -> None:
        with stored_for_now(batch_df.distinct()) as distinct_df:
            hours = [
                hour
                for (hour,) in distinct_df.select("event_hour").distinct().collect()
            ]
            target_df = table.read_or_empty(batch_df.sparkSession, distinct_df.schema)
            existing_df = target_df.filter(col("event_hour").isin(hours))
            new_df = null_safe_join(
                distinct_df, existing_df, distinct_df.columns, "left_anti"
            )
            table.append(new_df, "event_hour")

    valid_df = readings.filter(all_not_null("device_id", "event_time"))
    keyed_df = valid_df.select(
        *READING_DEDUP_KEY, time_bucket_number("event_time", HOUR).alias("event_hour")
    )
    job.run(job.updating("distinct-readings", keyed_df, append_new_readings))
