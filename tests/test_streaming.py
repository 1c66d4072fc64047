"""Tests for how streaming jobs handle restarts, failures, late data and redeliveries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import UTC, datetime, timedelta
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error

from linkgauge.functions.limits import SERVICE_LIMITS
from linkgauge.layers.gold import client_summary
from linkgauge.operators.rules import find_rule_violations, rules_from_limits
from linkgauge.plans.queries import messages_to_client_summary
from linkgauge.sources.lake import (
    Lake,
    read_bronze_stream,
    read_silver_stream,
    read_silver,
)
from linkgauge.sources.upsert import KeyedTable
from linkgauge.streaming import current, ingest, live, monitors, queries, silence
from linkgauge.streaming.runner import STREAM_DEFAULTS, StreamJob
from tests.build import (
    NAN,
    FileStreamFeed,
    at,
    messages,
    payload,
    reading,
    window,
    write_dataset,
)
from tests.compare import assert_same_rows, to_sorted_tuples


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def job(lake) -> StreamJob:
    return StreamJob(lake.checkpoints, trigger=None)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamFeed:
    return FileStreamFeed(spark, tmp_path, "bronze_readings")


def test_watermark_closes_windows_across_restarts(spark, feed, lake, job):
    def ingest_and_read_windows(*seconds: int) -> list[tuple]:
        feed.add(reading(at(0, second)) for second in seconds)
        ingest.ingest_readings(feed.stream, lake.bronze, lake.silver, job)
        return to_sorted_tuples(
            read_silver(spark, lake.silver), "time_window.start", "reading_count"
        )

    assert ingest_and_read_windows(10, 50, 60) == []
    assert ingest_and_read_windows(210) == [(at(0), 2)]
    assert ingest_and_read_windows(20, 70) == [(at(0), 2)]
    assert ingest_and_read_windows(240) == [(at(0), 2), (at(1), 2)]
    assert ingest_and_read_windows(600) == [
        (at(0), 2),
        (at(1), 2),
        (at(3), 1),
        (at(4), 1),
    ]
    assert lake.bronze.read(spark).count() == 8
    assert {spark.conf.get(key, None) for key in STREAM_DEFAULTS} == {None}


@pytest.mark.parametrize(
    "query",
    [
        queries.telemetry_stream_job,
        queries.message_quarantine,
        queries.stream_sliding_client_kpis,
        queries.stream_threshold_alerts,
        queries.stream_outlier_scoring,
        queries.stream_dedup_readings,
        queries.stream_bronze_ingest,
        queries.stream_silver_restart,
        queries.stream_client_summary_upsert,
        queries.stream_device_status,
        queries.stream_forecast_update,
        queries.stream_silent_devices,
    ],
)
def test_restart_without_new_data_leaves_output_unchanged(
    spark, awkward_dir, tmp_path, query
):
    first_result = query(spark, awkward_dir, str(tmp_path)).toArrow()
    files_before = set(tmp_path.rglob("*.parquet"))
    assert first_result.num_rows > 0
    assert_same_rows(query(spark, awkward_dir, str(tmp_path)), first_result)
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_redelivered_readings_are_deduplicated(spark, feed, lake, job):
    table = lake.table("distinct")
    for latencies in ([NAN, -NAN, None, None, 0.0], [NAN, -NAN, None, -0.0, 1.0]):
        feed.add(reading(at(0), latency) for latency in latencies)
        ingest.write_deduplicated_readings(feed.stream, table, job)
    stored_df = table.read(spark).select(col("latency_ms").cast("string"))
    assert to_sorted_tuples(stored_df) == [(None,), ("0.0",), ("1.0",), ("NaN",)]


def test_deduplication_keeps_distinct_readings_despite_clock_skew(
    spark, feed, lake, job
):
    table = lake.table("distinct")
    years = [2099, 2025, 1969]
    for minute, year in enumerate(years):
        feed.add([reading(at(0).replace(year=year), arrived=at(minute))])
        ingest.write_deduplicated_readings(feed.stream, table, job)
    assert [
        time.year for (time,) in to_sorted_tuples(table.read(spark), "event_time")
    ] == sorted(years)


def test_deduplication_state_does_not_expire(spark, feed, lake, job):
    first = reading(at(0), 1.0)
    latest = reading(at(3000), 2.0)
    out_of_order = reading(at(1), 3.0)
    for batch in ([first], [latest], [first, out_of_order]):
        feed.add(batch)
        ingest.write_deduplicated_readings(feed.stream, lake.table("distinct"), job)
    assert to_sorted_tuples(lake.table("distinct").read(spark), "latency_ms") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.telemetry_stream_job, 2),
        (messages_to_client_summary, 1),
        (queries.stream_silver_restart, 2),
        (queries.stream_sliding_client_kpis, 10),
        (queries.stream_threshold_alerts, 2),
        (queries.stream_anomaly_bursts, 2),
    ],
)
def test_pre_epoch_readings_are_not_dropped_as_late(spark, tmp_path, query, rows):
    pre_epoch = [
        datetime(1901, 12, 13, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 0, 5, tzinfo=UTC),
    ]
    event_times = [*pre_epoch, at(0)]
    data_dir = write_dataset(
        tmp_path,
        kpi_messages=messages(map(payload, event_times)),
        bronze_readings=[
            reading(time, label=True, arrived=at(0)) for time in event_times
        ],
        alert_rules=[(1, "latency", "above", 0.0)],
    )
    assert query(spark, data_dir).count() == rows


@pytest.mark.parametrize(("micros_short", "finished"), [(0, 1), (1, 0)])
def test_burst_closes_with_microsecond_precision(
    spark, tmp_path, micros_short, finished
):
    latest_time = at(3, 0.0005) - timedelta(microseconds=micros_short)
    readings = [
        reading(at(0, 0.0005), label=True),
        reading(latest_time, device="e", label=True),
    ]
    data_dir = write_dataset(tmp_path, bronze_readings=readings)
    assert queries.stream_anomaly_bursts(spark, data_dir).count() == finished


def test_open_burst_is_restored_from_checkpoint(spark, feed, lake, job):
    def ingest_and_read_bursts(*seconds: int) -> list[tuple]:
        feed.add(reading(at(0, second), label=True) for second in seconds)
        table = lake.table("bursts")
        job.run(
            job.appending("bursts", monitors.detect_anomaly_bursts(feed.stream), table)
        )
        return to_sorted_tuples(
            table.read(spark, "last_event_time timestamp, anomaly_count bigint")
        )

    assert ingest_and_read_bursts(0, 60) == []
    assert ingest_and_read_bursts(120, 181, 299) == []
    assert ingest_and_read_bursts(300) == [(at(2), 3)]


def test_device_silence_is_reported_while_ongoing(spark, feed, lake, job):
    def ingest_and_read_silences(**arrivals: list[int]) -> list[tuple]:
        feed.add(
            reading(at(m), device=name)
            for name, minutes in arrivals.items()
            for m in minutes
        )
        silence.track_silences(feed.stream, lake.table("quiet"), job)
        return to_sorted_tuples(silence.read_silences(spark, lake.table("quiet")))

    assert ingest_and_read_silences(quiet=[0], busy=[0, 5]) == []
    assert ingest_and_read_silences(busy=[6]) == [("quiet", at(0), None, 6.0)]
    assert ingest_and_read_silences(busy=[9], quiet=[8]) == [
        ("quiet", at(0), at(8), 8.0)
    ]
    assert ingest_and_read_silences(busy=[1]) == [("quiet", at(0), at(8), 8.0)]


def test_batch_replay_after_failure_is_idempotent(
    spark, tmp_path, lake, job, monkeypatch
):
    feed = FileStreamFeed(spark, tmp_path, "silver_windows")
    table = KeyedTable(lake.table("summary"), ["client_id"])
    original_upsert = KeyedTable.upsert

    def run_job() -> None:
        current.upsert_stream("summary", client_summary(feed.stream), table, job)

    def upsert_then_fail(self, changes_df, batch_id) -> None:
        original_upsert(self, changes_df, batch_id)
        raise OSError("stopped before the batch was committed")

    feed.add([window(0, 10.0), window(0, 7.0, client=None)])
    run_job()
    feed.add([window(1, 20.0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_job()
    run_job()
    stored_rows = to_sorted_tuples(
        table.read(spark), "client_id", "avg_latency", "total_readings"
    )
    assert stored_rows == [(None, 7.0, 1), ("c", 15.0, 2)]


def test_monitor_can_start_before_first_reading(spark, feed, lake, job):
    ingest.ingest_readings(feed.stream, lake.bronze, lake.silver, job)
    streams = {
        "b": read_bronze_stream(spark, lake.bronze),
        "s": read_silver_stream(spark, lake.silver),
    }
    monitor_job = StreamJob(lake.checkpoints, "100 milliseconds")
    with ExitStack() as stack:
        active_queries = [
            monitor_job.appending(n, df, lake.table(n)).start()
            for n, df in streams.items()
        ]
        for query in active_queries:
            stack.callback(query.stop)
            query.processAllAvailable()
        feed.add([reading(at(0)), reading(at(3))])
        ingest.ingest_readings(feed.stream, lake.bronze, lake.silver, job)
        # Wait twice: the first wait may end on a trigger that listed files before new data arrived.
        for query in active_queries * 2:
            query.processAllAvailable()
    assert [lake.table(name).read(spark).count() for name in streams] == [2, 1]


def test_stream_joins_rules_too_large_to_broadcast(spark, feed, lake, job):
    feed.add([reading(at(0), 100.0), reading(at(0), 101.0)])
    metrics_df = feed.stream.select(lit("latency").alias("metric"), "latency_ms")
    rules_df = rules_from_limits(spark, SERVICE_LIMITS)
    violations_df = find_rule_violations(
        metrics_df, rules_df, "latency_ms", max_broadcast_bytes=0
    )
    job.run(job.appending("fired", violations_df, lake.table("fired")))
    assert to_sorted_tuples(
        lake.table("fired").read(spark), "rule_id", "latency_ms"
    ) == [(1, 101.0)]


def test_job_terminates_when_one_query_stops(spark, feed, lake):
    job = StreamJob(lake.checkpoints)
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            ingest.ingest_readings, feed.stream, lake.bronze, lake.silver, job
        )
        while len(spark.streams.active) < 2 and not future.done():
            sleep(0.05)
        spark.streams.active[0].stop()
        future.result(timeout=60)
    assert spark.streams.active == []


def test_query_failure_stops_other_queries(spark, feed, lake):
    job = StreamJob(lake.checkpoints)
    feed.add([reading(at(0))])
    failing_df = feed.stream.select(
        raise_error("made-up fault").cast("string").alias("never")
    )
    writers = job.appending("a", feed.stream, lake.bronze), job.appending(
        "b", failing_df, lake.silver
    )
    with pytest.raises(StreamingQueryException):
        job.run(*writers)
    assert spark.streams.active == []


def test_live_ingestion_resumes_after_failure(spark, tmp_path, lake, monkeypatch):
    feed = FileStreamFeed(spark, tmp_path, "kpi_messages")
    feed.add(messages([payload(at(0)), payload(at(3))]))
    [file] = feed.folder.iterdir()
    original_content = file.read_bytes()
    # Inject a fault: the file stays corrupt until the job's second restart backoff.
    file.write_bytes(bytes(len(original_content)))

    with pytest.raises(StreamingQueryException):
        live.run_live(
            feed.stream, lake, "100 milliseconds", restart_pauses=[0], until_idle=True
        )
    monkeypatch.setattr(live, "sleep", lambda _: file.write_bytes(original_content))
    live.run_live(feed.stream, lake, "100 milliseconds", until_idle=True)
    assert lake.bronze.read(spark).count() == 2
    assert to_sorted_tuples(read_silver(spark, lake.silver), "time_window.start") == [
        (at(0),)
    ]
