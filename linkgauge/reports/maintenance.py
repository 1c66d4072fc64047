"""Reports for the predictive maintenance page, built from stored forecasts without refitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from linkgauge.functions.limits import (
    SERVICE_LIMITS,
    Limit,
    breaches_limits,
    forecast_breaches,
)
from linkgauge.functions.metrics import unpivot_metrics
from linkgauge.functions.numeric import finite_or_null
from linkgauge.operators.numbering import add_row_numbers_by_time
from linkgauge.operators.rules import find_rule_violations
from linkgauge.reports.selection import validate_column
from linkgauge.schema import FORECAST_COLUMNS, METRICS


def summarize_alerts(
    forecasts: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Return one row counting the forecast minutes that breach a limit, overall and per metric."""
    return forecasts.agg(
        count("*").alias("forecast_count"),
        count_if(forecast_breaches(limits)).alias("alert_count"),
        *(
            count_if(breaches_limits(metric, metric.forecast, limits)).alias(
                f"{metric.name}_alerts"
            )
            for metric in METRICS
        ),
    ).withColumn("has_alert", col("alert_count") > 0)


def summarize_device_alerts(
    forecasts: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Return each device's alert count and the time and forecast step of its first alert."""
    is_alerting = col("alerting")
    flagged_forecasts = forecasts.select(
        "device_id", "forecast_time", forecast_breaches(limits).alias("alerting")
    )
    return (
        add_row_numbers_by_time(
            flagged_forecasts, ["device_id"], "forecast_time", "step"
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("forecast_count"),
            count_if(is_alerting).alias("alert_count"),
            F.min(when(is_alerting, col("forecast_time"))).alias("first_alert_time"),
            F.min(when(is_alerting, col("step"))).alias("first_alert_step"),
        )
    )


def forecast_series(forecasts: DataFrame, metric: str) -> DataFrame:
    """Return one forecast column as a time series, numbering each device's points in time order."""
    value = finite_or_null(validate_column(metric, FORECAST_COLUMNS)).alias(
        "forecast_value"
    )
    return add_row_numbers_by_time(
        forecasts, ["device_id"], "forecast_time", "seq_no"
    ).select("client_id", "device_id", "forecast_time", "seq_no", value)


def alerts_by_rule(forecasts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the count, time range and worst value of forecast violations per rule and device."""
    values = forecasts.select(
        "device_id",
        "forecast_time",
        unpivot_metrics(lambda metric: {"value": col(metric.forecast)}),
    )
    worst_value = when(col("direction") == "above", col("greatest")).otherwise(
        col("least")
    )
    return (
        find_rule_violations(values, rules, "value")
        .groupBy("rule_id", "device_id", "direction")
        .agg(
            count("*").alias("alert_count"),
            F.min("forecast_time").alias("first_alert_time"),
            F.max("forecast_time").alias("last_alert_time"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumn("worst_value", worst_value)
        .drop("direction", "least", "greatest")
    )
