"""Test batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from linkgauge.functions.numeric import finite_or_null
from linkgauge.layers.silver import with_window_date
from linkgauge.plans import queries, refresh, upkeep
from linkgauge.plans.publish import PublishedTables, read_published
from linkgauge.plans.retention import RetentionManager, apply_retention
from linkgauge.reports import dashboard
from linkgauge.reports.overview import dashboard_tiles, summarize_kpis
from linkgauge.reports.queries import client_dashboard_tiles, fleet_overview
from linkgauge.schema import MEAN_COLUMNS
from linkgauge.sources import files
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.lake import Lake, read_silver
from linkgauge.sources.scratch import create_scratch_folder
from linkgauge.sources.serving import CatalogDatabase, FolderDatabase, JdbcDatabase
from linkgauge.sources.tables import Table
from tests.build import (
    FileStreamFeed,
    at,
    make_dataframe,
    reading,
    silver,
    table,
    window,
)
from tests.compare import (
    assert_same_rows,
    to_records,
    count_shuffle_records,
    to_sorted_tuples,
)


def test_rebuild_gold_overwrites_timestamps_and_registers_summary(spark, tmp_path):
    gold_table = Table(str(tmp_path / "gold"))
    started_at = datetime.now(UTC)
    refresh.rebuild_gold(silver(spark, [window(0, client="old")]), gold_table)
    gold_df = refresh.rebuild_gold(silver(spark, [window(0, client="new")]), gold_table)
    [(client, computed_at)] = to_sorted_tuples(gold_df, "client_id", "computed_at")
    assert client == "new" and started_at <= computed_at <= datetime.now(UTC)
    assert_same_rows(spark.sql("SELECT * FROM client_summary"), gold_df)


@pytest.mark.parametrize(
    "rebuild",
    [refresh.rebuild_gold, refresh.rebuild_outliers, refresh.rebuild_forecasts],
)
def test_failed_rebuild_preserves_previous_result(spark, tmp_path, rebuild):
    target = Table(str(tmp_path))
    silver_df = silver(spark, [window(m, m) for m in range(10)])
    previous_result = rebuild(silver_df, target).toArrow()
    failing_column = raise_error("made-up fault").cast("double")
    with pytest.raises(Exception, match="made-up fault"):
        rebuild(
            silver_df.repartition(2).withColumn("avg_latency", failing_column), target
        )
    assert_same_rows(target.read(spark), previous_result)


def test_gold_excludes_uncommitted_silver_files(spark, awkward_dir, tmp_path):
    expected = queries.messages_to_client_summary(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    partition = next(Path(Lake(str(tmp_path)).silver.path).glob("window_date=*"))
    pq.write_table(
        table("silver_windows", [window(0, client="stray")]), partition / "x.parquet"
    )
    assert_same_rows(
        queries.messages_to_client_summary(spark, awkward_dir, str(tmp_path)), expected
    )


def test_refresh_audits_published_tables_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    lake = Lake(str(tmp_path))
    database = CatalogDatabase.in_scratch(spark)
    first_audit, second_audit = (
        to_sorted_tuples(
            queries.hourly_refresh(spark, awkward_dir, lake.root, database)
        )
        for _ in range(2)
    )
    silver_df = Dataset(spark, awkward_dir).silver
    row_count = silver_df.count()
    client_count = silver_df.select("client_id").distinct().count()
    device_count = (
        silver_df.groupBy("device_id").count().dropna().filter("count >= 10").count()
    )
    outlier_count = lake.outliers.read(spark).filter("is_outlier").count()
    alert_count = lake.forecasts.read(spark).filter("any_alert").count()
    assert 0 < outlier_count <= 0.05 * row_count and alert_count > 0
    assert first_audit == second_audit
    assert first_audit == [
        ("gold_resume_client", client_count, None),
        ("ml_anomalies", row_count, outlier_count),
        ("ml_predictions", 30 * device_count, alert_count),
        ("silver_kpis", row_count, None),
        ("total", client_count + 2 * row_count + 30 * device_count, None),
    ]


def test_refresh_reads_single_snapshot_and_publishes_only_on_success(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamFeed(spark, tmp_path, "silver_windows")
    lake = Lake(str(tmp_path / "lake"))
    database = CatalogDatabase.in_scratch(spark)
    feed.add([window(0), window(1)])
    snapshot_df = read_silver(spark, Table(str(feed.folder)))
    feed.add([window(2, client="appended meanwhile")])
    counts = dict(
        to_sorted_tuples(
            refresh.refresh(snapshot_df, lake, database), "table_name", "row_count"
        )
    )
    assert (counts["silver_kpis"], counts["ml_anomalies"], counts["total"]) == (2, 2, 5)

    def raise_forecast_error(*_):
        raise OSError("the forecasts failed")

    monkeypatch.setattr(refresh, "additive_forecasts", raise_forecast_error)
    with pytest.raises(OSError):
        refresh.refresh(read_silver(spark, Table(str(feed.folder))), lake, database)
    assert to_sorted_tuples(read_published(spark, database).gold, "client_id") == [
        ("c",)
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_serving_tables_round_trip_through_jdbc(spark, request, folder):
    """Use Derby embedded in the Spark session's process, so no database port is opened."""
    data_dir = request.getfixturevalue(folder)
    database = JdbcDatabase(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=3
    )
    expected_counts = to_sorted_tuples(queries.publish_serving_tables(spark, data_dir))
    for _ in range(2):
        assert (
            to_sorted_tuples(queries.publish_serving_tables(spark, data_dir, database))
            == expected_counts
        )

    published = read_published(spark, database)
    silver_df = Dataset(spark, data_dir).silver
    expected_df = silver_df.withColumns(
        {name: finite_or_null(name) for name in MEAN_COLUMNS}
    )
    assert_same_rows(published.silver, expected_df, tolerance=0)
    assert_same_rows(summarize_kpis(published.gold), fleet_overview(spark, data_dir))
    tiles_df = dashboard_tiles(
        published.silver, published.outliers, published.forecasts
    )
    assert_same_rows(tiles_df, client_dashboard_tiles(spark, data_dir))


def test_jdbc_load_retries_on_row_count_mismatch(spark, monkeypatch):
    database = JdbcDatabase(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    counts = iter([7, 5, 7, 7, 7])
    monkeypatch.setattr(JdbcDatabase, "count", lambda *_: next(counts))
    database.replace("numbers", spark.range(5))
    assert database.read(spark, "numbers", split_by="id").count() == 5
    with pytest.raises(RuntimeError, match="5 rows"):
        database.replace("numbers", spark.range(5))


def test_repair_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    target = Table(str(tmp_path))
    existing_rows = [
        window(-1, 1.0),
        window(0, 2.0),
        window(0, 3.0),
        window(1, 4.0, readings=2),
    ]
    upkeep.repair_silver(
        silver(spark, existing_rows),
        make_dataframe(spark, "bronze_readings", []),
        target,
    )
    previous_day_files = set(tmp_path.glob("window_date=2025-03-17/*"))
    bronze_df = make_dataframe(
        spark, "bronze_readings", [reading(at(m), 9.0) for m in (-1, 0, 0, 1, 1, 2)]
    )

    repaired_df = upkeep.repair_silver(silver(spark, existing_rows), bronze_df, target)
    assert to_sorted_tuples(
        repaired_df, "time_window.start", "avg_latency", "merge_action"
    ) == [
        (at(-1), 1.0, "kept"),
        (at(0), 9.0, "replaced"),
        (at(1), 4.0, "kept"),
        (at(2), 9.0, "inserted"),
    ]
    assert (
        previous_day_files
        and set(tmp_path.glob("window_date=2025-03-17/*")) == previous_day_files
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    upkeep.repair_silver(silver(spark, existing_rows), bronze_df, target)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("first_minute", [-1, -5000], ids=["grown", "with a date gone"])
def test_repair_rerun_on_changed_silver_matches_fresh_repair(
    spark, tmp_path, first_minute
):
    reused_target = Table(str(tmp_path / "again"))
    fresh_target = Table(str(tmp_path / "fresh"))
    bronze_df = make_dataframe(
        spark, "bronze_readings", [reading(at(minute), 9.0) for minute in (1, 2)]
    )
    upkeep.repair_silver(
        silver(spark, [window(first_minute), window(0)]), bronze_df, reused_target
    )
    updated_df = silver(
        spark, [window(-1), window(0), window(1, readings=5), window(-3000)]
    )
    repaired_df = upkeep.repair_silver(updated_df, bronze_df, reused_target)
    assert_same_rows(
        repaired_df, upkeep.repair_silver(updated_df, bronze_df, fresh_target)
    )
    assert repaired_df.count() == 5


def test_overview_page_reads_only_published_gold(spark, awkward_dir, tmp_path):
    database = FolderDatabase(str(tmp_path))
    queries.publish_serving_tables(spark, awkward_dir, database)
    published = read_published(spark, database)
    only_gold = PublishedTables(None, published.gold, None, None)
    panels = dashboard.page(only_gold, "overview", None, "latency")
    assert_same_rows(panels["headline"], fleet_overview(spark, awkward_dir))
    with pytest.raises(ValueError, match="unknown metric"):
        dashboard.page(published, "devices", None, "jitter")


@pytest.mark.parametrize(
    "job",
    [
        queries.outlier_detection_job,
        queries.forecast_alert_job,
        queries.silver_repair_merge,
    ],
)
def test_job_cleans_up_intermediate_tables(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    """Use an isolated scratch directory because other sessions may write to the shared one."""
    scratch_dir = create_scratch_folder(spark, "watched")
    monkeypatch.setattr(
        "linkgauge.sources.scratch.shared_folder", lambda _: scratch_dir
    )
    assert job(spark, awkward_dir, str(tmp_path)).count() > 0
    assert files.list_child_names(spark, scratch_dir) == []


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_compaction_keeps_rows_intact_and_is_idempotent(
    spark, request, tmp_path, folder
):
    silver_df = Dataset(spark, request.getfixturevalue(folder)).silver
    target, shuffled_target, rerun_target = (
        Table(str(tmp_path / name)) for name in ("once", "shuffled", "twice")
    )
    partition_count = len(to_records(upkeep.compact_silver(silver_df, target)))
    upkeep.compact_silver(silver_df.repartition(5), shuffled_target)
    compacted_df = read_silver(spark, target)
    assert len(compacted_df.inputFiles()) == partition_count
    for file in tmp_path.glob("once/*/*.parquet"):
        clients = pq.ParquetFile(file).read()["client_id"].drop_null().to_pylist()
        assert clients == sorted(clients)
    assert compacted_df.exceptAll(silver_df).isEmpty()
    assert compacted_df.exceptAll(read_silver(spark, shuffled_target)).isEmpty()
    rerun_report_df = upkeep.compact_silver(compacted_df, rerun_target)
    assert rerun_report_df.filter(col("rows_before") != col("rows_after")).isEmpty()


def test_incremental_compaction_preserves_earlier_partitions(spark, tmp_path):
    source = Table(str(tmp_path / "source"))
    target = Table(str(tmp_path / "target"))
    upkeep.compact_silver(silver(spark, [window(-1), window(0)]), target)
    previous_day_files = set(tmp_path.glob("target/*-17/*"))
    today = at(0).date()
    upkeep.write_windows(
        silver(spark, [window(-2), window(0), window(1), window(1)]), source
    )

    report_df = upkeep.compact_silver(read_silver(spark, source, today), target, today)
    assert to_sorted_tuples(report_df) == [(today, 3, 2, 1, 2)]
    assert to_sorted_tuples(target.read(spark), "time_window.start") == [
        (at(-1),),
        (at(0),),
        (at(1),),
    ]
    assert set(tmp_path.glob("target/*-17/*")) == previous_day_files


def test_compaction_refuses_to_overwrite_its_input(spark, tmp_path):
    source = Table(str(tmp_path / "with space"))
    upkeep.write_windows(silver(spark, [window(0)]), source)
    with pytest.raises(ValueError, match="read from it"):
        upkeep.compact_silver(read_silver(spark, source), source)
    assert read_silver(spark, source).count() == 1


def test_compaction_shuffles_each_row_once(spark, awkward_dir):
    silver_df = with_window_date(Dataset(spark, awkward_dir).silver)
    assert (
        count_shuffle_records(upkeep.each_window_once(silver_df).select("copies"))
        == silver_df.count()
    )


@pytest.mark.parametrize("stop_in", ["archive/totals", "silver/recent"])
def test_retention_recovers_from_failure_and_counts_late_rows(
    spark, tmp_path, monkeypatch, stop_in
):
    lake = Lake(f"{tmp_path}/lake")
    fresh_lake = Lake(f"{tmp_path}/fresh")
    today = at(0).date()
    rows = [window(-1440 * days, float(days)) for days in (0, 7, 8, 20, 20)]
    apply_retention(silver(spark, rows), lake, 10, today)
    original_replace = Table.replace

    def replace_with_injected_failure(self, df, partition_by=None):
        if stop_in not in self.path:
            return original_replace(self, df, partition_by)
        original_replace(
            self,
            df.withColumn("x", raise_error("made-up fault").cast("int")),
            partition_by,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up fault"
    ):
        patch.setattr(Table, "replace", replace_with_injected_failure)
        apply_retention(silver(spark, rows), lake, 7, today)
    updated_df = silver(spark, [*rows, rows[-1], window(-1440 * 30, 1.0), window(1)])
    summary_df = apply_retention(updated_df, lake, 7, today)
    assert to_sorted_tuples(
        summary_df, "kept_count", "archived_count", "avg_latency"
    ) == [(3, 5, 12.0)]
    assert_same_rows(summary_df, apply_retention(updated_df, fresh_lake, 7, today))
    assert read_silver(spark, lake.table("archive")).count() == 5
    assert not any(
        "kpi-windows" in file
        for file in RetentionManager(spark, lake).summary().inputFiles()
    )
