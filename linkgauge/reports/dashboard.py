"""Dashboard pages, built only from the published serving tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from linkgauge.functions.limits import SERVICE_LIMITS, forecast_breaches
from linkgauge.functions.numeric import (
    finite_or_null,
    percent,
    all_not_null,
    round_half_even,
    zero_if_null,
)
from linkgauge.layers.silver import WINDOW_START
from linkgauge.operators.joins import null_safe_join
from linkgauge.plans.publish import PublishedTables
from linkgauge.reports import anomalies, maintenance, overview, supervision
from linkgauge.reports.selection import filter_by_client, get_metric
from linkgauge.schema import MEAN_COLUMNS, Metric

Panel = Callable[[PublishedTables, Metric], DataFrame]

PAGES: dict[str, dict[str, Panel]] = {
    "overview": {
        "headline": lambda tables, _: overview.summarize_kpis(tables.gold),
        "clients": lambda tables, _: tables.gold.orderBy("client_id"),
        "throughput-share": lambda tables, _: overview.throughput_shares(tables.gold),
        "availability-ranking": lambda tables, _: overview.rank_by_availability(
            tables.gold
        ),
    },
    "supervision": {
        "series": lambda tables, metric: supervision.metric_series(
            tables.silver, metric.mean
        ),
        "devices": lambda tables, _: supervision.device_statistics(tables.silver),
    },
    "anomalies": {
        "headline": lambda tables, _: anomalies.summarize_outliers(tables.outliers),
        "by-device": lambda tables, _: anomalies.count_outliers_per_device(
            tables.outliers
        ),
        "detail": lambda tables, _: anomalies.flagged_windows(tables.outliers),
        "scatter": lambda tables, _: anomalies.scatter_points(tables.outliers),
    },
    "maintenance": {
        "banner": lambda tables, _: maintenance.summarize_alerts(tables.forecasts),
        "work-list": lambda tables, _: maintenance.summarize_device_alerts(
            tables.forecasts
        ),
        "series": lambda tables, m: maintenance.forecast_series(
            tables.forecasts, m.forecast
        ),
    },
    "devices": {
        "report": lambda tables, metric: build_device_report(tables, metric),
        "observed": lambda tables, metric: supervision.metric_series(
            tables.silver, metric.mean
        ),
        "forecast": lambda tables, m: maintenance.forecast_series(
            tables.forecasts, m.forecast
        ),
    },
}


def page(
    tables: PublishedTables, name: str, client: str | None, metric: str
) -> dict[str, DataFrame]:
    """Build every panel of a page for one client, or for all clients if ``client`` is ``None``."""
    panel_args = filter_tables_by_client(tables, client), get_metric(metric)
    return {title: panel(*panel_args) for title, panel in PAGES[name].items()}


def filter_tables_by_client(
    tables: PublishedTables, client: str | None
) -> PublishedTables:
    return PublishedTables(*(filter_by_client(table, client) for table in tables))


def headline_kpis_by_filter(tables: PublishedTables) -> DataFrame:
    """Return every page's headline KPIs per filter option: each client in Gold, and all clients."""

    def rollup_by_client(df: DataFrame, *aggs: Column) -> DataFrame:
        selection = when(grouping("client_id") == 1, "all").otherwise("client")
        return df.rollup("client_id").agg(selection.alias("selection"), *aggs)

    means = [round_half_even(avg(name), 1).alias(name) for name in MEAN_COLUMNS]
    gold_aggs = [*means, F.sum("total_anomalies").alias("total_anomalies")]
    clients = tables.gold.filter(all_not_null("client_id"))
    by_client = clients.groupBy(lit("client").alias("selection"), "client_id")
    kpis = by_client.agg(*gold_aggs).union(
        tables.gold.agg(lit("all"), lit(None), *gold_aggs)
    )
    outlier_count = count_if("is_outlier")
    devices = tables.silver.select("client_id", "device_id")
    rollups = (
        rollup_by_client(
            devices.distinct(), count_distinct("device_id").alias("device_count")
        ),
        rollup_by_client(
            tables.outliers,
            count("*").alias("analysed_count"),
            outlier_count.alias("outlier_count"),
            percent(outlier_count, count("*")).alias("outlier_pct"),
        ),
        rollup_by_client(
            tables.forecasts, count_if(forecast_breaches()).alias("alert_count")
        ),
    )
    for rollup in rollups:
        kpis = null_safe_join(kpis, rollup, ["selection", "client_id"], "left")
    return kpis.fillna(0, [name for name in kpis.columns if name not in MEAN_COLUMNS])


def build_device_report(tables: PublishedTables, metric: Metric) -> DataFrame:
    """Report one metric's history, latest value, outliers and forecast per client and device."""
    key_cols = ["client_id", "device_id"]
    [limit] = (limit for limit in SERVICE_LIMITS if limit.metric == metric)
    value = finite_or_null(metric.mean)
    forecast = finite_or_null(metric.forecast)
    measured_at = when(col("values") > 0, col("start"))
    history = (
        tables.silver.groupBy(*key_cols, col(WINDOW_START).alias("start"))
        .agg(
            count("*").alias("rows"),
            count(value).alias("values"),
            F.sum(value).alias("total"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("rows").alias("window_count"),
            try_divide(F.sum("total"), F.sum("values")).alias("mean_value"),
            F.max(measured_at).alias("latest_time"),
            max_by(try_divide("total", "values"), measured_at).alias("latest_value"),
        )
    )
    outlier_counts = tables.outliers.groupBy(*key_cols).agg(
        count_if("is_outlier").alias("outlier_count")
    )
    alert_time = when(limit.broken_by(forecast), col("forecast_time"))
    forecast_stats = tables.forecasts.groupBy(*key_cols).agg(
        (F.max if limit.direction == "above" else F.min)(forecast).alias(
            "worst_forecast"
        ),
        count(alert_time).alias("alert_count"),
        F.min(alert_time).alias("first_alert_time"),
    )
    # Use a struct as the join key so that rows with a null client_id still match.
    join_key = struct(*key_cols)
    summaries = (
        df.withColumn("key", join_key).drop(*key_cols)
        for df in (history, outlier_counts, forecast_stats)
    )
    joined = reduce(lambda left, right: left.join(right, "key", "full"), summaries)
    return joined.select(
        "key.*",
        *(zero_if_null(name).alias(name) for name in ("window_count", "outlier_count")),
        "mean_value",
        "latest_time",
        "latest_value",
        "worst_forecast",
        zero_if_null("alert_count").alias("alert_count"),
        "first_alert_time",
    ).filter(all_not_null("device_id"))
