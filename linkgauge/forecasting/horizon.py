"""Build the forecast table: a value and an alert per metric for each device and future minute.

The horizon starts after each device's own last window, so a device that has stopped reporting gets
forecast times in the past. Values are neither rounded nor clamped, and a metric without a model is
null and raises no alert.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from linkgauge.forecasting import additive, linear
from linkgauge.functions.limits import SERVICE_LIMITS, Limit, any_of, breaches_limits
from linkgauge.functions.metrics import pivot_metric
from linkgauge.functions.time import to_epoch_minute, from_epoch_minute
from linkgauge.layers.gold import summarise_devices
from linkgauge.schema import DEVICE_KEY, METRICS

HORIZON_MINUTES = 30

Predictor = Callable[[Column, Column], Column]


def additive_forecasts(
    silver: DataFrame,
    limits: Sequence[Limit] = SERVICE_LIMITS,
    minutes: int = HORIZON_MINUTES,
    keys: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Fit the trend and seasonality models from scratch and generate forecasts."""
    terms = when(col("has_model"), additive.forecast_terms())
    fitted = (
        additive.fit_all_series(silver, keys)
        .groupBy(*keys, "owner", col("newest_minute"))
        .agg(*(pivot_metric(metric, terms).alias(metric.name) for metric in METRICS))
        .withColumns({"client_id": col("owner"), "last_minute": col("newest_minute")})
    )
    return _build_forecast_table(fitted, additive.predict, limits, minutes)


def forecasts_from_models(
    devices: DataFrame,
    models: DataFrame,
    limits: Sequence[Limit] = SERVICE_LIMITS,
    minutes: int = HORIZON_MINUTES,
    keys: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Generate forecasts from a table of fitted models.

    ``devices`` must contain the key columns, ``client_id`` and ``last_window_start``.
    """
    models_by_device = models.groupBy(*keys).agg(
        *(
            pivot_metric(metric, additive.forecast_terms()).alias(metric.name)
            for metric in METRICS
        )
    )
    fitted = devices.withColumn(
        "last_minute", to_epoch_minute("last_window_start")
    ).join(models_by_device, list(keys), "left")
    return _build_forecast_table(fitted, additive.predict, limits, minutes)


def linear_forecasts(
    silver: DataFrame,
    limits: Sequence[Limit] = SERVICE_LIMITS,
    minutes: int = HORIZON_MINUTES,
    keys: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Forecast with linear trends, which is cheaper and runs entirely in the JVM."""
    fitted = linear.fit_linear_trends(silver, keys).join(
        summarise_devices(silver, keys), list(keys)
    )
    return _build_forecast_table(fitted, linear.predict, limits, minutes)


def add_step_forecasts(
    fitted: DataFrame, predict: Predictor, step: Column | int, limits: Sequence[Limit]
) -> DataFrame:
    """Add the time, forecasts and alerts for ``step`` minutes after each row's ``last_minute``.

    ``fitted`` holds each metric's model in a column named after the metric.
    """
    minute = col("last_minute") + step
    forecasts = {
        metric.forecast: predict(col(metric.name), minute) for metric in METRICS
    }
    alerts = {
        metric.alert: breaches_limits(metric, metric.forecast, limits)
        for metric in METRICS
    }
    with_forecasts = fitted.withColumns(
        {"forecast_time": from_epoch_minute(minute), **forecasts}
    )
    return with_forecasts.withColumns(alerts).withColumn(
        "any_alert", any_of(map(col, alerts))
    )


def _build_forecast_table(
    fitted: DataFrame, predict: Predictor, limits: Sequence[Limit], minutes: int
) -> DataFrame:
    steps = fitted.withColumn("step", explode(sequence(lit(1), lit(minutes))))
    return add_step_forecasts(steps, predict, col("step"), limits).select(
        "client_id",
        "device_id",
        "forecast_time",
        *(name for metric in METRICS for name in (metric.forecast, metric.alert)),
        "any_alert",
    )
