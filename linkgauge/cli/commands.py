"""CLI command handlers. Each returns a summary that is printed on completion."""

from __future__ import annotations

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgauge.catalog import discover_queries
from linkgauge.forecasting.additive import fit_models
from linkgauge.functions.limits import SERVICE_LIMITS, Limit
from linkgauge.layers.bronze import to_messages
from linkgauge.layers.gold import client_summary
from linkgauge.operators.rules import rules_from_limits
from linkgauge.outliers.forest import fit_forest
from linkgauge.plans import catch_up as catch_up_plan
from linkgauge.plans import publish as publish_plan
from linkgauge.plans import refresh as refresh_plan
from linkgauge.plans import upkeep
from linkgauge.plans.retention import apply_retention
from linkgauge.reports import dashboard, quality
from linkgauge.reports.freshness import (
    GOLD_FRESHNESS_POLICY,
    SILVER_FRESHNESS_POLICY,
    check_layer_freshness,
)
from linkgauge.sources.lake import (
    STANDARD_FOLDERS,
    Lake,
    read_bronze_stream,
    read_silver_stream,
    read_bronze,
    read_silver,
)
from linkgauge.sources.listing import list_files
from linkgauge.sources.messages import MessageFolder, Topic
from linkgauge.sources.serving import (
    CatalogDatabase,
    FolderDatabase,
    JdbcDatabase,
    ServingDatabase,
)
from linkgauge.sources.tables import Table
from linkgauge.sources.upsert import KeyedTable
from linkgauge.streaming import current, monitors, silence
from linkgauge.streaming.ingest import (
    ingest_messages,
    quarantine_messages,
    write_deduplicated_readings,
)
from linkgauge.streaming.live import run_live
from linkgauge.streaming.runner import StreamJob

PASSWORD_ENV_VAR = "LINKGAUGE_JDBC_PASSWORD"
FRESHNESS_CHECKS = {
    policy.layer: policy for policy in (SILVER_FRESHNESS_POLICY, GOLD_FRESHNESS_POLICY)
}
MONITORS = (
    "distinct-readings",
    "client-kpis",
    "threshold-alerts",
    "anomaly-bursts",
    "outlying-windows",
    "client-summary",
    "device-status",
    "device-outlook",
    "silences",
)

CommandResult = dict[str, object]


def ingest(spark: SparkSession, options: Namespace) -> CommandResult:
    """Append all messages to Bronze and finalized one-minute windows to Silver."""
    lake = _build_lake(options)
    messages_df = _read_message_stream(spark, options)
    ingest_messages(
        messages_df,
        lake.bronze,
        lake.silver,
        _build_stream_job(options),
        options.watermark,
    )
    return {"bronze": lake.bronze.path, "silver": lake.silver.path}


def live(spark: SparkSession, options: Namespace) -> CommandResult:
    """Ingest continuously into transactional tables, restarting after failures."""
    lake = _build_lake(options)
    run_live(
        _read_message_stream(spark, options), lake, options.trigger, options.watermark
    )
    return {"bronze": lake.bronze.path, "silver": lake.silver.path}


def quarantine(spark: SparkSession, options: Namespace) -> CommandResult:
    """Write valid messages as readings and quarantine invalid ones with their payload and reason."""
    accepted_table = _build_lake(options).table("accepted")
    quarantine_table = _build_lake(options).table("quarantine")
    quarantine_messages(
        _read_message_stream(spark, options),
        accepted_table,
        quarantine_table,
        _build_stream_job(options),
    )
    return {"accepted": accepted_table.path, "quarantine": quarantine_table.path}


def catch_up(spark: SparkSession, options: Namespace) -> CommandResult:
    """Process the message backlog into Bronze and Silver, then rebuild Gold."""
    summary_df = catch_up_plan.run_catch_up(
        _read_message_stream(spark, options), _build_lake(options), options.run_time
    )
    return {"clients": summary_df.count()}


def monitor(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run a streaming monitor on Bronze or Silver."""
    lake = _build_lake(options)
    job = _build_stream_job(options)
    name = options.name
    table = lake.table(name)

    def stream_readings() -> DataFrame:
        return read_bronze_stream(spark, lake.bronze)

    def stream_windows() -> DataFrame:
        return read_silver_stream(spark, lake.silver)

    def append(df: DataFrame) -> None:
        job.run(job.appending(name, df, table))

    def upsert(df: DataFrame, key: str) -> None:
        current.upsert_stream(name, df, KeyedTable(table, [key]), job)

    match name:
        case "distinct-readings":
            write_deduplicated_readings(stream_readings(), table, job)
        case "client-kpis":
            append(monitors.sliding_client_kpis(stream_readings()))
        case "threshold-alerts":
            append(
                monitors.threshold_alerts(
                    stream_readings(), _load_rules(spark, options)
                )
            )
        case "anomaly-bursts":
            append(monitors.detect_anomaly_bursts(stream_readings()))
        case "outlying-windows":
            forest_df = lake.table("forest").read(spark)
            append(
                monitors.detect_outlier_windows(
                    stream_windows(), forest_df, options.cutoff
                )
            )
        case "client-summary":
            upsert(client_summary(stream_windows()), "client_id")
        case "device-status":
            upsert(current.latest_readings(stream_readings()), "device_id")
        case "device-outlook":
            upsert(current.half_hour_outlook(stream_windows()), "device_id")
        case "silences":
            silence.track_silences(stream_readings(), table, job)
    return {"table": table.path}


def gold(spark: SparkSession, options: Namespace) -> CommandResult:
    """Aggregate all Silver history per client and overwrite the Gold summary."""
    silver_df = _load_silver(spark, options)
    summary_df = refresh_plan.rebuild_gold(
        silver_df, _build_lake(options).gold, options.run_time
    )
    return {"clients": summary_df.count()}


def outliers(spark: SparkSession, options: Namespace) -> CommandResult:
    """Fit an isolation forest on all Silver windows and flag the outliers."""
    silver_df = _load_silver(spark, options)
    scored_df = refresh_plan.rebuild_outliers(
        silver_df, _build_lake(options).outliers, options.contamination
    )
    return {
        "windows": scored_df.count(),
        "flagged_windows": scored_df.filter("is_outlier").count(),
    }


def forecast(spark: SparkSession, options: Namespace) -> CommandResult:
    """Forecast each device's metrics 30 minutes ahead and alert on limit breaches."""
    silver_df = _load_silver(spark, options)
    forecasts_df = refresh_plan.rebuild_forecasts(
        silver_df, _build_lake(options).forecasts, _resolve_limits(options)
    )
    return {
        "forecasts": forecasts_df.count(),
        "alerting_rows": forecasts_df.filter("any_alert").count(),
    }


def save_models(spark: SparkSession, options: Namespace) -> CommandResult:
    """Fit and save the isolation forest and forecast models for reuse without refitting."""
    lake = _build_lake(options)
    silver_df = _load_silver(spark, options)
    return {
        "forest_nodes": lake.table("forest").replace(fit_forest(silver_df)).count(),
        "forecast_models": lake.table("forecast_models")
        .replace(fit_models(silver_df))
        .count(),
    }


def publish(spark: SparkSession, options: Namespace) -> CommandResult:
    """Publish Silver, Gold and the stored outliers and forecasts to the dashboard tables."""
    lake = _build_lake(options)
    stored_dfs = (
        table.read(spark) for table in (lake.gold, lake.outliers, lake.forecasts)
    )
    tables = publish_plan.PublishedTables(_load_silver(spark, options), *stored_dfs)
    audit_df = publish_plan.publish(_build_database(options), tables)
    return dict(audit_df.select("table_name", "row_count").collect())


def refresh(spark: SparkSession, options: Namespace) -> CommandResult:
    """Rebuild Gold, outliers, forecasts and the dashboard tables from one Silver snapshot."""
    audit_df = refresh_plan.refresh(
        _load_silver(spark, options),
        _build_lake(options),
        _build_database(options),
        options.run_time,
        _resolve_limits(options),
        options.contamination,
    )
    return {
        name: {"rows": row_count, "flagged": flagged_count}
        for name, row_count, flagged_count in audit_df.collect()
    }


def report(spark: SparkSession, options: Namespace) -> CommandResult:
    """Show or save a dashboard page from the published tables, optionally filtered by client."""
    tables = publish_plan.read_published(spark, _build_database(options))
    return _output_results(
        dashboard.page(tables, options.page, options.client, options.metric), options
    )


def describe(spark: SparkSession, options: Namespace) -> CommandResult:
    """Show or save a column profile and row preview of the Silver table written by the stream."""
    silver_df = _load_silver(spark, options)
    results = {
        "profile": quality.profile_numeric_columns(silver_df),
        "preview": quality.preview_rows(silver_df),
    }
    return _output_results(results, options)


def check_freshness(spark: SparkSession, options: Namespace) -> CommandResult:
    """Fail if the layer has no write in the last 5 minutes (Silver) or 24 hours (Gold)."""
    policy = FRESHNESS_CHECKS[options.layer]
    if options.folder:
        listing_df = list_files(spark, options.folder, policy.layer, policy.prefix)
    else:
        listing_df = Table(options.listing, options.format).read(spark)
    return (
        check_layer_freshness(listing_df, policy, options.run_time)
        .toArrow()
        .to_pylist()[0]
    )


def backfill(spark: SparkSession, options: Namespace) -> CommandResult:
    """Rebuild all windows from Bronze, including late readings that the stream dropped."""
    windows_df = upkeep.backfill_silver(
        _load_bronze(spark, options), _build_lake(options).table("backfilled")
    )
    return {"windows": windows_df.count()}


def repair(spark: SparkSession, options: Namespace) -> CommandResult:
    """Merge missing and undercounted windows from Bronze into a copy of Silver."""
    target_table = _build_lake(options).table("repaired")
    silver_df = _load_silver(spark, options)
    bronze_df = _load_bronze(spark, options)
    repaired_df = upkeep.repair_silver(
        silver_df, bronze_df, target_table, options.since
    )
    return dict(repaired_df.groupBy("merge_action").count().collect())


def compact(spark: SparkSession, options: Namespace) -> CommandResult:
    """Compact Silver into a few large files per date and deduplicate its windows."""
    target_table = _build_lake(options).table("compacted")
    report_df = upkeep.compact_silver(
        _load_silver(spark, options), target_table, options.since
    )
    totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    return report_df.agg(*totals).first().asDict()


def retire(spark: SparkSession, options: Namespace) -> CommandResult:
    """Archive old windows from a copy of Silver and rebuild Gold over retained and archived data."""
    silver_df = _load_silver(spark, options)
    lake = _build_lake(options)
    summary_df = apply_retention(silver_df, lake, options.days, options.run_date)
    totals = (F.sum(name).alias(name) for name in ("kept_count", "archived_count"))
    return summary_df.agg(*totals).first().asDict()


def rollups(spark: SparkSession, options: Namespace) -> CommandResult:
    """Roll up one-minute windows to hourly and daily grain."""
    rollups_df = upkeep.rebuild_rollups(
        _load_silver(spark, options), _build_lake(options).table("rollups")
    )
    return dict(rollups_df.groupBy("grain").count().collect())


def replay(spark: SparkSession, options: Namespace) -> CommandResult:
    """Republish Bronze readings as messages."""
    bronze_df = _load_bronze(spark, options)
    _build_channel(options).publish(to_messages(bronze_df))
    return {"messages": bronze_df.count()}


def query(spark: SparkSession, options: Namespace) -> CommandResult:
    """Run a named query against a data directory."""
    result_df = discover_queries()[options.name](spark, options.data_dir)
    return {"rows": _show_or_save(result_df, options.save, options.format)}


def _output_results(results: dict[str, DataFrame], options: Namespace) -> CommandResult:
    return {
        name: _show_or_save(
            df, options.save and f"{options.save}/{name}", options.format
        )
        for name, df in results.items()
    }


def _show_or_save(df: DataFrame, path: str | None, table_format: str) -> int:
    if path:
        df.write.save(path, format=table_format)
        df = Table(path, table_format).read(df.sparkSession)
    else:
        df.show(truncate=40)
    return df.count()


def _build_lake(options: Namespace) -> Lake:
    path_overrides = {
        name: path
        for name in STANDARD_FOLDERS
        if (path := getattr(options, name, None))
    }
    return Lake(options.lake, options.format, path_overrides)


def _build_stream_job(options: Namespace) -> StreamJob:
    return StreamJob(_build_lake(options).checkpoints, options.trigger)


def _load_bronze(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_bronze(spark, _build_lake(options).bronze, options.since)


def _load_silver(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_silver(spark, _build_lake(options).silver, options.since)


def _build_channel(options: Namespace) -> Topic | MessageFolder:
    if options.topic:
        return Topic(*options.topic, options=dict(options.topic_option))
    return MessageFolder(options.message_folder)


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    source = (
        Table(options.message_table)
        if options.message_table
        else _build_channel(options)
    )
    return source.stream(spark)


def _resolve_limits(options: Namespace) -> list[Limit]:
    overridden_metrics = {limit.metric for limit in options.limit}
    return [
        *options.limit,
        *(limit for limit in SERVICE_LIMITS if limit.metric not in overridden_metrics),
    ]


def _load_rules(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.rules:
        return Table(options.rules, options.format).read(spark)
    return rules_from_limits(spark, SERVICE_LIMITS)


def _build_database(options: Namespace) -> ServingDatabase:
    if options.serving_folder:
        return FolderDatabase(options.serving_folder, options.format)
    if options.database:
        return CatalogDatabase(options.database)
    jdbc_options = dict(options.jdbc_option)
    if PASSWORD_ENV_VAR in os.environ:
        jdbc_options["password"] = os.environ[PASSWORD_ENV_VAR]
    return JdbcDatabase(options.jdbc_url, jdbc_options)
