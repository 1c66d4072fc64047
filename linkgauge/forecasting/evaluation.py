"""Forecast evaluation: backtests on held-out history and comparisons with actuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from linkgauge.forecasting import additive
from linkgauge.forecasting.horizon import HORIZON_MINUTES
from linkgauge.functions.limits import (
    SERVICE_LIMITS,
    Limit,
    forecast_breaches,
    window_breaches,
)
from linkgauge.functions.metrics import unpivot_metrics
from linkgauge.functions.numeric import finite_or_null, is_finite, all_not_null
from linkgauge.functions.time import to_epoch_minute
from linkgauge.layers.silver import WINDOW_START, window_minute
from linkgauge.operators.joins import join_group_stats
from linkgauge.operators.numbering import add_row_numbers_by_time
from linkgauge.schema import MEAN_COLUMNS, MIN_HISTORY_ROWS

_FORECAST_KEY = ["device_id", "forecast_time"]


def backtest(silver: DataFrame, holdout_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Compute the holdout MAE of the model and a mean baseline per device and metric.

    Each device's last minutes are held out, and both are fitted on the earlier rows only. A series
    needs ten training values at two or more distinct timestamps, and one holdout value.
    """
    history = silver.filter(all_not_null("device_id"))
    splits = history.groupBy("device_id").agg(
        (F.max(to_epoch_minute(WINDOW_START)) - holdout_minutes).alias("split")
    )
    history = join_group_stats(history, splits, ["device_id"])
    is_train = to_epoch_minute(WINDOW_START) <= col("split")

    models = (
        additive.fit_models(history.filter(is_train))
        .filter(col("point_count") >= MIN_HISTORY_ROWS)
        .withColumn("model", additive.forecast_terms())
        .select("device_id", "metric", "point_count", "mean_value", "model")
    )
    actual = col("actual")
    predicted = additive.predict(col("model"), col("minute"))
    holdout = (
        history.filter(~is_train)
        .select(
            "device_id",
            window_minute(),
            unpivot_metrics(lambda m: {"actual": col(m.mean)}),
        )
        .filter(is_finite(actual))
    )
    return (
        join_group_stats(holdout, models, ["device_id", "metric"])
        .groupBy("device_id", "metric", col("point_count").alias("train_count"))
        .agg(
            count("*").alias("test_count"),
            avg(F.abs(actual - col("mean_value"))).alias("baseline_mae"),
            avg(F.abs(actual - predicted)).alias("model_mae"),
        )
    )


def _aggregate_actuals(
    forecasts: DataFrame, silver: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate Silver rows by device and minute to match the forecast join key.

    Forecasts cover a small part of Silver's history, so their time range is pushed down to the scan.
    """
    forecast_micros = unix_micros("forecast_time")
    bounds = forecasts.agg(F.min(forecast_micros), F.max(forecast_micros)).first()
    min_time, max_time = (
        timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
    )
    return (
        silver.filter(col(WINDOW_START).between(min_time, max_time))
        .groupBy("device_id", col(WINDOW_START).alias("forecast_time"))
        .agg(*agg_exprs)
    )


def compute_errors_by_step(forecasts: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE by metric and forecast step (minutes ahead)."""
    steps = add_row_numbers_by_time(
        forecasts, ["device_id"], "forecast_time", "step_no"
    )
    actuals = (avg(finite_or_null(name)).alias(name) for name in MEAN_COLUMNS)
    error = col("error")
    return (
        steps.join(
            _aggregate_actuals(forecasts, silver, *actuals), _FORECAST_KEY, "left"
        )
        .select(
            "step_no",
            unpivot_metrics(
                lambda m: {"error": finite_or_null(m.forecast) - col(m.mean)}
            ),
        )
        .filter(all_not_null("error"))
        .groupBy("metric", "step_no")
        .agg(
            count("*").alias("pair_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def count_alert_outcomes(
    forecasts: DataFrame, silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each client's alerts."""
    outcomes = _aggregate_actuals(
        forecasts, silver, bool_or(window_breaches(limits)).alias("breached")
    )
    alerted = forecast_breaches(limits)
    breached = col("breached")
    hits = col("hits")
    return (
        forecasts.join(outcomes, _FORECAST_KEY, "left")
        .groupBy("client_id")
        .agg(
            count_if(alerted & breached).alias("hits"),
            count_if(alerted & ~breached).alias("false_alarms"),
            count_if(~alerted & breached).alias("misses"),
            count_if(~alerted & ~breached).alias("quiet"),
            count_if(breached.isNull()).alias("unobserved"),
        )
        .withColumns(
            {
                "precision_rate": try_divide(hits, hits + col("false_alarms")),
                "recall_rate": try_divide(hits, hits + col("misses")),
            }
        )
    )
