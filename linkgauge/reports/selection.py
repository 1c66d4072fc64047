"""Helpers for the dashboard's client and metric selectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from linkgauge.functions.numeric import all_not_null
from linkgauge.schema import METRICS, Metric


def filter_by_client(df: DataFrame, client: str | None) -> DataFrame:
    """Return one client's rows, or all rows for ``None``. The filter is pushed down to the scan."""
    return df if client is None else df.filter(col("client_id") == client)


def validate_column(name: str, allowed: Sequence[str]) -> str:
    if name not in allowed:
        raise ValueError(f"unknown metric {name!r}; choose one of {', '.join(allowed)}")
    return name


def get_metric(name: str) -> Metric:
    metrics_by_name = {metric.name: metric for metric in METRICS}
    return metrics_by_name[validate_column(name, list(metrics_by_name))]


def find_busiest_client(silver: DataFrame) -> str | None:
    """Return the client with the most rows (smallest id on ties), or ``None`` if no row has one."""
    row_counts = silver.filter(all_not_null("client_id")).groupBy("client_id").count()
    top_client = row_counts.orderBy(desc("count"), "client_id").first()
    return top_client["client_id"] if top_client else None
