"""Forecast queries over a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.forecasting import evaluation
from linkgauge.forecasting.additive import fit_models
from linkgauge.forecasting.horizon import linear_forecasts
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.lake import Lake


def forecast_model_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store a model per device and metric, and return each model's trend and error."""
    models = fit_models(Dataset(spark, data_dir).silver)
    stored_models = Lake.at(spark, output).table("forecast_models").replace(models)
    return stored_models.select(
        "device_id",
        "metric",
        "point_count",
        "changepoint_count",
        "has_daily",
        "has_weekly",
        "has_yearly",
        "end_slope",
        "rmse",
    )


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear forecasts and alerts for each device's next 30 minutes."""
    return linear_forecasts(Dataset(spark, data_dir).silver)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error with a mean baseline on each device's last 30 minutes."""
    return evaluation.backtest(Dataset(spark, data_dir).silver)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored forecasts with Silver actuals, by metric and minutes ahead."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_errors_by_step(dataset.forecasts, dataset.silver)


def alert_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct forecast alerts, false alarms and missed breaches per client."""
    dataset = Dataset(spark, data_dir)
    return evaluation.count_alert_outcomes(dataset.forecasts, dataset.silver)
