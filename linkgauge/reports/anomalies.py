"""Anomaly page reports, built from windows already scored by the outlier model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when

from linkgauge.functions.numeric import (
    all_finite,
    finite_or_null,
    percent,
    all_not_null,
    round_half_even,
    zero_if_null,
)
from linkgauge.operators.numbering import add_row_numbers
from linkgauge.schema import MEAN_COLUMNS


def _outlier_rate_aggregates() -> list[Column]:
    window_count = count("*")
    outlier_count = count_if("is_outlier")
    return [
        window_count.alias("window_count"),
        outlier_count.alias("outlier_count"),
        zero_if_null(percent(outlier_count, window_count)).alias("outlier_pct"),
    ]


def summarize_outliers(outliers: DataFrame) -> DataFrame:
    """Return one row with the outlier count, window count and outlier percentage (0 if empty)."""
    return outliers.agg(*_outlier_rate_aggregates()).select(
        "outlier_count", "window_count", "outlier_pct"
    )


def count_outliers_per_device(outliers: DataFrame) -> DataFrame:
    """Count outliers per device and rank by ascending count, omitting devices with none."""
    counts = (
        outliers.filter(col("is_outlier") & all_not_null("device_id"))
        .groupBy("device_id")
        .agg(count("*").alias("outlier_count"))
    )
    return add_row_numbers(counts, ["outlier_count", "device_id"], "rank_no")


def flagged_windows(outliers: DataFrame) -> DataFrame:
    """Return outlier windows with their labelled anomaly counts and means rounded to 1 decimal."""
    return outliers.filter("is_outlier").select(
        "client_id",
        "device_id",
        "window_start",
        *(
            round_half_even(finite_or_null(name), 1).alias(name)
            for name in MEAN_COLUMNS
        ),
        "anomaly_count",
    )


def scatter_points(outliers: DataFrame) -> DataFrame:
    """Return the latency, throughput and outlier flag of every window."""
    return outliers.select(
        finite_or_null("avg_latency").alias("avg_latency"),
        finite_or_null("avg_throughput").alias("avg_throughput"),
        "is_outlier",
    )


def scatter_cells(outliers: DataFrame, cell_size: float = 5.0) -> DataFrame:
    """Bin the scatter points into square cells, keyed by their lower bounds, and count them."""

    def floor_to_cell(name: str) -> Column:
        # Spark's floor is limited to the range of a long. Doubles this large are already integers.
        scaled = col(name) / cell_size
        return (
            when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled) * cell_size
        )

    return (
        outliers.filter(all_finite("avg_latency", "avg_throughput"))
        .groupBy(
            floor_to_cell("avg_latency").alias("latency_from"),
            floor_to_cell("avg_throughput").alias("throughput_from"),
            "is_outlier",
        )
        .agg(count("*").alias("window_count"))
    )


def label_agreement(outliers: DataFrame) -> DataFrame:
    """Return outlier rates per client, bucketed by each window's share of labelled anomalies."""
    anomaly_count = col("anomaly_count")
    label_band = (
        when(anomaly_count.isNull(), "unlabelled")
        .when(anomaly_count <= 0, "none")
        .when(2 * anomaly_count < col("reading_count"), "minority")
        .otherwise("majority")
    )
    return outliers.groupBy("client_id", label_band.alias("label_band")).agg(
        *_outlier_rate_aggregates()
    )
