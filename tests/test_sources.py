"""Tests for scratch storage, upserts and file listings."""

from __future__ import annotations

import os
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from linkgauge.session import session_settings, run_concurrently
from linkgauge.sources import files
from linkgauge.sources.lake import read_silver
from linkgauge.sources.listing import list_files
from linkgauge.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from linkgauge.sources.serving import CatalogDatabase
from linkgauge.sources.tables import Table
from linkgauge.sources.upsert import KeyedTable
from tests.build import at, window, write_dataset
from tests.compare import to_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        [materialized_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = materialized_df.inputFiles()[0]
        assert files.is_under_folder(
            file, files.qualify_path(spark, shared_folder(spark))
        )
        assert materialized_df.count() == 3
    assert files.exists(spark, unscoped_folder) and not files.exists(spark, file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


@pytest.mark.parametrize("content", ["notes.txt", "_spark_metadata"])
def test_replace_refuses_to_overwrite_non_batch_output(spark, tmp_path, content):
    (tmp_path / content).touch()
    with pytest.raises(ValueError, match="not a batch job's output"):
        Table(str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / content).exists()


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(Table(str(tmp_path)), ["id"])
    table.upsert(spark.range(100_000).selectExpr("id", "1 AS value"), 0)
    before = set(tmp_path.rglob("*.parquet"))
    table.upsert(spark.range(0, 100_000, 1000).selectExpr("id", "2 AS value"), 1)
    after = set(tmp_path.rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 100
    )
    assert to_sorted_tuples(table.read(spark).groupBy("value").count()) == [
        (1, 99_900),
        (2, 100),
    ]


def test_upsert_is_idempotent_and_recovers_from_failed_compaction(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(Table(str(tmp_path)), ["key"], slots=2)
    expected = {}
    original_replace = Table.replace

    def truncate_base_then_fail(self, df):
        if "slot=base" in self.path:
            original_replace(self, df.limit(0))
            raise OSError("stopped while the table was being folded")
        return original_replace(self, df)

    for batch_id in range(7):
        changes = {None: batch_id, f"key {batch_id}": batch_id}
        changes_df = spark.createDataFrame(list(changes.items()), KEY_VALUE_SCHEMA)
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(Table, "replace", truncate_base_then_fail)
            table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
        expected |= changes
    assert to_sorted_tuples(table.read(spark)) == list(expected.items())
    assert len(list(tmp_path.iterdir())) == 4


def test_catalog_replace_overwrites_orphaned_table_files(spark):
    database = CatalogDatabase.in_scratch(spark)
    folder = spark.catalog.getDatabase(database.name).locationUri
    spark.range(9).write.parquet(f"{folder}/numbers")
    database.replace("numbers", spark.range(2))
    assert to_sorted_tuples(database.read(spark, "numbers")) == [(0,), (1,)]


@pytest.mark.parametrize("name", ["silver_windows.parquet", "silver_*.parquet"])
def test_read_silver_filters_unpartitioned_table_by_start_date(spark, tmp_path, name):
    write_dataset(tmp_path, silver_windows=[window(-1), window(0)])
    recent_df = read_silver(spark, Table(f"{tmp_path}/{name}"), since=at(0).date())
    assert to_sorted_tuples(recent_df, "time_window.start") == [(at(0),)]


def test_list_files_includes_log_files_and_empty_files(spark, tmp_path):
    contents = {"_log/0.json": b"{}", "date=1/relevé 1.parquet": b"data", "empty": b""}
    for minute, (name, content) in enumerate(contents.items()):
        file = Path(tmp_path, name)
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, at(minute).timestamp()))
    assert to_sorted_tuples(list_files(spark, str(tmp_path), "silver", "kpis/")) == [
        (f"kpis/{name}", "silver", at(minute), len(content))
        for minute, (name, content) in enumerate(contents.items())
    ]
    assert list_files(spark, str(tmp_path / "absent"), "silver").isEmpty()


def test_list_files_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    for day in range(50):
        (folder := tmp_path / f"date={day}").mkdir()
        for file_index in range(1000):
            (folder / f"{file_index}.parquet").touch()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k)
    )
    assert list_files(spark, str(tmp_path), "silver").count() == 50_000
    assert len(calls) < 10_000


def test_session_settings_for_delta_on_an_object_store():
    settings = session_settings("delta", "http://store.example:9000")
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert "Delta" in settings["spark.sql.extensions"]
    assert "spark.sql.extensions" not in session_settings()
