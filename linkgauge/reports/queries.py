"""Query entry points that run reports on a data directory. Each takes ``(spark, data_dir)``.

Where a query takes ``client``, ``None`` selects all clients. ``as_of`` defaults to now.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkgauge.functions.numeric import all_not_null
from linkgauge.layers.gold import client_summary, summarise_devices
from linkgauge.reports import (
    anomalies,
    drift,
    fleet,
    freshness,
    maintenance,
    outages,
    overview,
    quality,
    supervision,
)
from linkgauge.reports.selection import find_busiest_client, filter_by_client
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.scratch import only_result


def _build_gold(spark: SparkSession, data_dir: str, client: str | None) -> DataFrame:
    return client_summary(filter_by_client(Dataset(spark, data_dir).silver, client))


def fleet_overview(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Average latency, throughput and availability across clients, and count labelled anomalies."""
    return overview.summarize_kpis(_build_gold(spark, data_dir, client))


def throughput_share(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Return each client's share of the summed mean throughput."""
    return overview.throughput_shares(_build_gold(spark, data_dir, client))


def availability_ranking(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Rank clients by ascending availability."""
    return overview.rank_by_availability(_build_gold(spark, data_dir, client))


def client_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client filter options, each with its device count."""
    return overview.client_filter_options(Dataset(spark, data_dir).silver)


def client_dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-client counts for all dashboard pages."""
    dataset = Dataset(spark, data_dir)
    return overview.dashboard_tiles(dataset.silver, dataset.outliers, dataset.forecasts)


def device_stats(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Return mean metrics and labelled anomaly counts per device."""
    return supervision.device_statistics(
        filter_by_client(Dataset(spark, data_dir).silver, client)
    )


def client_metric_series(
    spark: SparkSession,
    data_dir: str,
    client: str | None = None,
    metric: str = "avg_latency",
    all_clients: bool = False,
) -> DataFrame:
    """Return a metric's time series per device, defaulting to the client with the most rows."""
    silver = Dataset(spark, data_dir).silver
    if client is None and not all_clients:
        silver = silver.filter(all_not_null("client_id"))
        client = find_busiest_client(silver)
    return supervision.metric_series(filter_by_client(silver, client), metric)


def worst_devices_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top three devices by anomaly rate."""
    return supervision.rank_worst_devices(Dataset(spark, data_dir).silver)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's latency history to at most 100 points, preserving spikes."""
    return supervision.downsample_latency(Dataset(spark, data_dir).silver)


def rolling_latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's latency with the device's baseline over the preceding 30 minutes."""
    return supervision.latency_baselines(Dataset(spark, data_dir).silver)


def outlier_summary(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Return the outlier count, analysed window count and outlier percentage."""
    return anomalies.summarize_outliers(
        filter_by_client(Dataset(spark, data_dir).outliers, client)
    )


def outliers_by_device(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Count outlier windows per device, in bar chart order."""
    return anomalies.count_outliers_per_device(
        filter_by_client(Dataset(spark, data_dir).outliers, client)
    )


def outlier_detail(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Return every outlier window with its rounded means."""
    return anomalies.flagged_windows(
        filter_by_client(Dataset(spark, data_dir).outliers, client)
    )


def outlier_scatter(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Return the latency, throughput and outlier flag of every window."""
    return anomalies.scatter_points(
        filter_by_client(Dataset(spark, data_dir).outliers, client)
    )


def outlier_scatter_grid(
    spark: SparkSession, data_dir: str, cell_size: float = 5.0
) -> DataFrame:
    """Bin the latency vs. throughput scatter plot into a grid, with counts per cell."""
    return anomalies.scatter_cells(Dataset(spark, data_dir).outliers, cell_size)


def outlier_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's outlier predictions with device-reported anomaly labels."""
    return anomalies.label_agreement(Dataset(spark, data_dir).outliers)


def forecast_alert_summary(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Count the forecast minutes that breach a limit, and flag whether there are any."""
    return maintenance.summarize_alerts(
        filter_by_client(Dataset(spark, data_dir).forecasts, client)
    )


def alerts_by_device(
    spark: SparkSession, data_dir: str, client: str | None = None
) -> DataFrame:
    """Return each device's forecast alert count and the time and step of its first alert."""
    return maintenance.summarize_device_alerts(
        filter_by_client(Dataset(spark, data_dir).forecasts, client)
    )


def forecast_series(
    spark: SparkSession,
    data_dir: str,
    client: str | None = None,
    metric: str = "throughput_forecast",
) -> DataFrame:
    """Return one forecast metric as a time series per device."""
    forecasts = filter_by_client(Dataset(spark, data_dir).forecasts, client)
    return maintenance.forecast_series(forecasts, metric)


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the configured threshold rules to the stored forecasts."""
    dataset = Dataset(spark, data_dir)
    return maintenance.alerts_by_rule(dataset.forecasts, dataset.alert_rules)


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive breaching minutes into outage episodes."""
    return outages.find_breach_episodes(Dataset(spark, data_dir).silver)


def client_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of device minutes within all limits, per client and day."""
    return outages.compute_daily_service_levels(Dataset(spark, data_dir).silver)


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time between failures and mean time to recovery per device."""
    return outages.compute_reliability(Dataset(spark, data_dir).silver)


def client_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which at least half of a client's reporting devices were down at once."""
    return outages.find_incidents(Dataset(spark, data_dir).silver)


@only_result
def co_failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's devices that are linked by simultaneous failures, directly or transitively."""
    return outages.find_co_failing_devices(Dataset(spark, data_dir).silver)


def device_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's assigned client and whether it is eligible for forecasting."""
    return summarise_devices(Dataset(spark, data_dir).silver)


def device_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's ownership history with validity intervals."""
    return fleet.build_ownership_history(Dataset(spark, data_dir).silver)


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active and anomalous device counts per hour, per day and overall."""
    return fleet.estimate_active_devices(Dataset(spark, data_dir).silver)


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per client from individual readings."""
    return fleet.latency_percentiles(Dataset(spark, data_dir).readings)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and exact quartiles for every numeric Silver column."""
    return quality.profile_numeric_columns(Dataset(spark, data_dir).silver)


def metric_drift(
    spark: SparkSession, data_dir: str, recent_minutes: int = 60
) -> DataFrame:
    """Measure drift between the latest ``recent_minutes`` and earlier data, per client and metric."""
    return drift.drift_by_client(Dataset(spark, data_dir).silver, recent_minutes)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest Silver rows."""
    return quality.preview_rows(Dataset(spark, data_dir).silver)


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's incomplete, out-of-range and duplicate readings and delivery lag."""
    return quality.summarize_reading_quality(Dataset(spark, data_dir).readings)


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per client that would be dropped under several watermark delays."""
    return quality.simulate_watermark_drops(Dataset(spark, data_dir).readings)


def fast_clock_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clocks run ahead, advancing the shared watermark and closing windows early."""
    return quality.find_fast_clocks(Dataset(spark, data_dir).readings)


def silver_freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check whether the Silver table was written to in the last 5 minutes."""
    return freshness.check_layer_freshness(
        Dataset(spark, data_dir).listing, freshness.SILVER_FRESHNESS_POLICY, as_of
    )


def gold_freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check whether the Gold bucket was written to in the last 24 hours."""
    return freshness.check_layer_freshness(
        Dataset(spark, data_dir).listing, freshness.GOLD_FRESHNESS_POLICY, as_of
    )


def freshness_history(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return every past period in which Silver or Gold was stale."""
    return freshness.find_stale_periods(Dataset(spark, data_dir).listing, as_of=as_of)


def device_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-device staleness and reporting gaps, which a table-level check would miss."""
    return freshness.check_device_freshness(Dataset(spark, data_dir).silver)


def store_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count small data files per folder and day to identify compaction candidates."""
    return freshness.summarize_small_files(Dataset(spark, data_dir).listing)
