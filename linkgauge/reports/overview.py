"""Reports for the overview page: summary KPIs and client comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    rint,
)

from linkgauge.functions.limits import forecast_breaches
from linkgauge.functions.numeric import (
    percent,
    all_not_null,
    round_half_even,
    zero_if_null,
)
from linkgauge.operators.numbering import add_row_numbers
from linkgauge.schema import MEAN_COLUMNS


def summarize_kpis(gold: DataFrame) -> DataFrame:
    """Return one row with each metric's unweighted mean across clients and the total anomaly count."""
    return gold.agg(
        *(round_half_even(avg(name), 1).alias(name) for name in MEAN_COLUMNS),
        zero_if_null(F.sum("total_anomalies")).alias("total_anomalies"),
        count("*").alias("client_count"),
    )


def throughput_shares(gold: DataFrame) -> DataFrame:
    """Return each client's mean throughput as a percentage of the sum over all clients."""
    # Sum in whole hundredths to avoid floating-point error, so values that cancel give exactly zero.
    total_throughput = gold.agg(F.sum(rint(col("avg_throughput") * 100)) / 100).scalar()
    return gold.select(
        "client_id",
        "avg_throughput",
        percent("avg_throughput", total_throughput).alias("share_pct"),
    )


def rank_by_availability(gold: DataFrame) -> DataFrame:
    """Rank clients by ascending availability, with nulls last."""
    sort_order = [asc_nulls_last("avg_availability"), asc_nulls_last("client_id")]
    ranked = add_row_numbers(
        gold.select("client_id", "avg_availability"), sort_order, "rank_no"
    )
    return ranked.select("rank_no", "client_id", "avg_availability")


def client_filter_options(silver: DataFrame) -> DataFrame:
    """Return the clients numbered in id order, each with its distinct device count."""
    device_counts = (
        silver.filter(all_not_null("client_id"))
        .groupBy("client_id")
        .agg(count_distinct("device_id").alias("device_count"))
    )
    numbered = add_row_numbers(device_counts, ["client_id"], "seq_no")
    return numbered.select("client_id", "seq_no", "device_count")


def dashboard_tiles(
    silver: DataFrame, outliers: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Precompute per-client counts for all four pages, so a filter change only needs a lookup."""

    def group_by_client(df: DataFrame):
        return df.filter(all_not_null("client_id")).groupBy("client_id")

    device_stats = silver.groupBy("client_id", "device_id").agg(
        count("*").alias("window_count"),
        F.sum("reading_count").alias("total_readings"),
        F.sum("anomaly_count").alias("total_anomalies"),
    )
    client_stats = group_by_client(device_stats).agg(
        F.sum("window_count").alias("window_count"),
        count("device_id").alias("device_count"),
        F.sum("total_readings").alias("total_readings"),
        F.sum("total_anomalies").alias("total_anomalies"),
    )
    outlier_stats = group_by_client(outliers).agg(
        count("*").alias("analysed_count"),
        count_if("is_outlier").alias("outlier_count"),
        percent(count_if("is_outlier"), count("*")).alias("outlier_pct"),
    )
    alert_counts = group_by_client(forecasts).agg(
        count_if(forecast_breaches()).alias("alert_count")
    )
    return (
        client_stats.join(outlier_stats, "client_id", "full")
        .join(alert_counts, "client_id", "full")
        .fillna(0)
    )
