"""Batch job entry points. Each takes ``(spark, data_dir)`` and reads the tables in ``data_dir``.

A job writes its result under ``output``, or to a new scratch folder, and returns the stored result.
Serving tables are written to ``database``, or to a new database in the session catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkgauge.functions.limits import SERVICE_LIMITS, Limit
from linkgauge.functions.numeric import all_not_null
from linkgauge.functions.wire import decode_reading
from linkgauge.layers.bronze import to_messages
from linkgauge.layers.silver import with_window_bounds
from linkgauge.outliers.detection import CONTAMINATION
from linkgauge.plans import refresh, upkeep
from linkgauge.plans.catch_up import run_catch_up
from linkgauge.plans.publish import PublishedTables, load, publish, read_published
from linkgauge.plans.retention import DAYS_TO_KEEP, apply_retention
from linkgauge.reports import dashboard
from linkgauge.reports.selection import find_busiest_client, get_metric
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.lake import Lake
from linkgauge.sources.messages import MessageFolder
from linkgauge.sources.scratch import create_scratch_folder
from linkgauge.sources.serving import CatalogDatabase, ServingDatabase


def client_summary_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Aggregate the full Silver history per client and overwrite the Gold table."""
    silver = Dataset(spark, data_dir).silver
    return refresh.rebuild_gold(silver, Lake.at(spark, output).gold, run_time)


def outlier_detection_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Fit one isolation forest on all Silver windows and flag the top-scoring 5% by default."""
    silver = Dataset(spark, data_dir).silver
    return refresh.rebuild_outliers(
        silver, Lake.at(spark, output).outliers, contamination
    )


def forecast_alert_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: Sequence[Limit] = SERVICE_LIMITS,
) -> DataFrame:
    """Forecast each device's metrics 30 minutes ahead and alert on service limit breaches."""
    silver = Dataset(spark, data_dir).silver
    return refresh.rebuild_forecasts(silver, Lake.at(spark, output).forecasts, limits)


def _build_serving_tables(spark: SparkSession, data_dir: str) -> PublishedTables:
    dataset = Dataset(spark, data_dir)
    gold = client_summary_job(spark, data_dir)
    return PublishedTables(dataset.silver, gold, dataset.outliers, dataset.forecasts)


def _publish_and_read(
    spark: SparkSession, data_dir: str, database: ServingDatabase | None
) -> PublishedTables:
    database = database or CatalogDatabase.in_scratch(spark)
    load(database, _build_serving_tables(spark, data_dir))
    return read_published(spark, database)


def publish_serving_tables(
    spark: SparkSession, data_dir: str, database: ServingDatabase | None = None
) -> DataFrame:
    """Load Silver, Gold and stored model outputs into the serving tables and return row counts."""
    database = database or CatalogDatabase.in_scratch(spark)
    return publish(database, _build_serving_tables(spark, data_dir)).drop(
        "flagged_count"
    )


def published_dashboard_job(
    spark: SparkSession, data_dir: str, database: ServingDatabase | None = None
) -> DataFrame:
    """Publish the serving tables and return the headline KPIs for each client filter option."""
    return dashboard.headline_kpis_by_filter(
        _publish_and_read(spark, data_dir, database)
    )


def client_device_report(
    spark: SparkSession,
    data_dir: str,
    database: ServingDatabase | None = None,
    client: str | None = None,
    metric: str = "latency",
) -> DataFrame:
    """Publish the tables and report one metric per device for a client (default: the busiest)."""
    selected_metric = get_metric(metric)
    tables = _publish_and_read(spark, data_dir, database)
    client_tables = dashboard.filter_tables_by_client(
        tables, find_busiest_client(tables.silver) if client is None else client
    )
    return dashboard.build_device_report(client_tables, selected_metric).filter(
        all_not_null("client_id")
    )


def hourly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: ServingDatabase | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild Gold, outliers, forecasts and the serving tables from one Silver snapshot."""
    silver = Dataset(spark, data_dir).silver
    database = database or CatalogDatabase.in_scratch(spark)
    return refresh.refresh(silver, Lake.at(spark, output), database, run_time)


def messages_to_client_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw messages into Bronze and Silver, then build the client summary."""
    messages = Dataset(spark, data_dir, streaming=True).messages
    return run_catch_up(messages, Lake.at(spark, output)).drop("computed_at")


def window_kpis_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the one-minute windows from Bronze in batch, including late-arriving readings."""
    target = Lake.at(spark, output).table("backfilled")
    return with_window_bounds(
        upkeep.backfill_silver(Dataset(spark, data_dir).readings, target)
    )


def silver_repair_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy Silver and upsert the windows that are missing or have more readings in Bronze."""
    dataset = Dataset(spark, data_dir)
    target = Lake.at(spark, output).table("repaired")
    repaired = upkeep.repair_silver(dataset.silver, dataset.readings, target)
    return with_window_bounds(repaired).drop("window_end")


def silver_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and compact Silver into date partitions, and return row counts per date."""
    target = Lake.at(spark, output).table("compacted")
    return upkeep.compact_silver(Dataset(spark, data_dir).silver, target)


def silver_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_to_keep: int = DAYS_TO_KEEP,
    run_date: date | None = None,
) -> DataFrame:
    """Move expired windows from a copy of Silver to an archive, and rebuild Gold from both."""
    silver = Dataset(spark, data_dir).silver
    return apply_retention(silver, Lake.at(spark, output), days_to_keep, run_date)


def kpi_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the one-minute windows to hourly and daily KPIs, weighted by reading count."""
    target = Lake.at(spark, output).table("rollups")
    return upkeep.rebuild_rollups(Dataset(spark, data_dir).silver, target)


def replay_readings_as_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish stored readings to a message folder and return the payloads and decoded fields."""
    folder = MessageFolder(output or create_scratch_folder(spark, "messages"))
    folder.publish(to_messages(Dataset(spark, data_dir).readings))
    decoded = folder.read(spark).withColumn("reading", decode_reading("payload"))
    return decoded.select(col("payload").cast("string"), "reading.*")
