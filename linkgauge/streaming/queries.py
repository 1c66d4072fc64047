"""Streaming queries over the tables in a data directory. Each takes ``(spark, data_dir)``.

Each query processes all available input and returns the rows its job wrote. Calling it again with
the same ``output`` resumes from the checkpoint. Some queries process the whole table in one run.
Others replay it in several batches, stopping after each and restarting from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linkgauge.functions.time import time_bucket_number
from linkgauge.layers.bronze import parse_messages
from linkgauge.layers.gold import client_summary
from linkgauge.layers.silver import with_window_bounds
from linkgauge.reports.quality import reconcile_layer_counts
from linkgauge.schema import READING_DEDUP_KEY
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.lake import Lake, read_silver
from linkgauge.sources.messages import MessageFolder, Topic
from linkgauge.sources.upsert import KeyedTable
from linkgauge.streaming import current, ingest, monitors, silence
from linkgauge.streaming.live import run_live
from linkgauge.streaming.replay import replay_batches, replay_even_batches
from linkgauge.streaming.runner import DEFAULT_TRIGGER, StreamJob

RESTART_INTERVAL = timedelta(minutes=10)


def _backlog_job(lake: Lake) -> StreamJob:
    return StreamJob(lake.checkpoints, trigger=None)


def _append_and_read(rows: DataFrame, name: str, output: str | None) -> DataFrame:
    lake = Lake.at(rows.sparkSession, output)
    job, table = _backlog_job(lake), lake.table(name)
    job.run(job.appending(name, rows, table))
    return table.read(rows.sparkSession, rows.schema)


def _upsert_and_read(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    key: str,
    runs: int,
    output: str | None,
) -> DataFrame:
    lake = Lake.at(rows.sparkSession, output)
    name = aggregate.__name__.replace("_", "-")
    table = KeyedTable(lake.table(name), [key])
    for stream in replay_even_batches(rows, runs, lake, name):
        current.upsert_stream(name, aggregate(stream), table, _backlog_job(lake))
    return table.read(rows.sparkSession, aggregate(rows).schema)


def telemetry_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the messages into Bronze and Silver, and return the finalized Silver windows."""
    lake = Lake.at(spark, output)
    messages = Dataset(spark, data_dir, streaming=True).messages
    ingest.ingest_messages(messages, lake.bronze, lake.silver, _backlog_job(lake))
    return with_window_bounds(read_silver(spark, lake.silver))


def live_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: Topic | MessageFolder | None = None,
    table_format: str = "parquet",
    trigger: str | None = None,
) -> DataFrame:
    """Run live ingestion and return the per-minute reading counts for each layer.

    With a ``source``, such as a topic read from its latest offset, the job runs until stopped,
    triggering every 30 seconds by default. Pass ``delta`` and an ``s3a://`` output for
    transactional tables on an object store. Without a ``source``, the job processes the stored
    messages with a short trigger interval and exits.
    """
    lake = Lake(Lake.at(spark, output).root, table_format)
    if source:
        run_live(source.stream(spark), lake, trigger or DEFAULT_TRIGGER)
    else:
        stored_messages = Dataset(spark, data_dir, streaming=True).messages
        run_live(stored_messages, lake, trigger or "250 milliseconds", until_idle=True)
    readings = lake.bronze.read(spark, "event_time timestamp")
    return reconcile_layer_counts(readings, read_silver(spark, lake.silver))


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest every message into Bronze exactly once, restarting the job halfway through."""
    lake = Lake.at(spark, output)
    job = _backlog_job(lake)
    backlog = Dataset(spark, data_dir, streaming=True).messages
    for messages in replay_even_batches(backlog, 2, lake, "messages"):
        readings = parse_messages(messages)
        job.run(ingest.bronze_output(readings, lake.bronze, job))
    return lake.bronze.read(spark, readings.schema).drop("arrived_at", "arrival_date")


def stream_silver_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build Silver in one run per ten-minute arrival bucket, keeping window state across runs."""
    lake = Lake.at(spark, output)
    arrival_bucket = time_bucket_number("arrived_at", RESTART_INTERVAL)
    backlog = Dataset(spark, data_dir, streaming=True).readings
    for readings in replay_batches(backlog, arrival_bucket, lake, "readings"):
        ingest.ingest_readings(readings, lake.bronze, lake.silver, _backlog_job(lake))
    return with_window_bounds(read_silver(spark, lake.silver))


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route messages to the accepted or quarantine table and return the rejects with reasons."""
    lake = Lake.at(spark, output)
    accepted = lake.table("accepted")
    quarantine = lake.table("quarantine")
    messages = Dataset(spark, data_dir, streaming=True).messages
    ingest.quarantine_messages(messages, accepted, quarantine, _backlog_job(lake))
    return quarantine.read(
        spark, "message_id bigint, reason string, payload_bytes bigint"
    )


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream of readings and return the stored rows."""
    readings = Dataset(spark, data_dir, streaming=True).readings
    lake = Lake.at(spark, output)
    table = lake.table("distinct-readings")
    ingest.write_deduplicated_readings(readings, table, _backlog_job(lake))
    return table.read_or_empty(spark, readings.schema).select(*READING_DEDUP_KEY)


def stream_sliding_client_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute KPIs per client over a five-minute window that slides every minute."""
    readings = Dataset(spark, data_dir, streaming=True).readings
    windows = monitors.sliding_client_kpis(readings)
    return _append_and_read(with_window_bounds(windows), "sliding-client-kpis", output)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for finalized one-minute device windows that violate a configured rule."""
    readings = Dataset(spark, data_dir, streaming=True).readings
    alerts = monitors.threshold_alerts(readings, Dataset(spark, data_dir).alert_rules)
    return _append_and_read(alerts, "threshold-alerts", output)


def stream_anomaly_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one row for each finalized burst of a device's anomalous readings."""
    readings = Dataset(spark, data_dir, streaming=True).readings
    return _append_and_read(
        monitors.detect_anomaly_bursts(readings), "anomaly-bursts", output
    )


def stream_outlier_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: float = monitors.SCORE_CUTOFF,
) -> DataFrame:
    """Score incoming Silver windows with the saved forest and return those above ``cutoff``."""
    silver = Dataset(spark, data_dir, streaming=True).silver
    outliers = monitors.detect_outlier_windows(
        silver, Dataset(spark, data_dir).forest_nodes, cutoff
    )
    return _append_and_read(outliers, "outlying-windows", output)


def stream_client_summary_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the Gold client summary over three Silver batches without rereading earlier ones."""
    silver = Dataset(spark, data_dir, streaming=True).silver
    return _upsert_and_read(silver, client_summary, "client_id", runs=3, output=output)


def stream_device_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each device's latest reading over two out-of-order batches."""
    readings = Dataset(spark, data_dir, streaming=True).readings
    return _upsert_and_read(
        readings, current.latest_readings, "device_id", runs=2, output=output
    )


def stream_forecast_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each device's linear forecast over two Silver batches."""
    silver = Dataset(spark, data_dir, streaming=True).silver
    return _upsert_and_read(
        silver, current.half_hour_outlook, "device_id", runs=2, output=output
    )


def stream_silent_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each device's inactivity periods longer than five minutes, including ongoing ones."""
    lake = Lake.at(spark, output)
    table = lake.table("quiet-periods")
    readings = Dataset(spark, data_dir, streaming=True).readings
    silence.track_silences(readings, table, _backlog_job(lake))
    return silence.read_silences(spark, table)
