"""Test that the additive model recovers known signals and converges to a posterior mode."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkgauge.forecasting import additive, queries, solver
from linkgauge.forecasting.additive import fit_models
from linkgauge.forecasting.evaluation import backtest
from linkgauge.forecasting.horizon import (
    additive_forecasts,
    forecasts_from_models,
    linear_forecasts,
)
from linkgauge.functions.limits import Limit
from linkgauge.layers.gold import summarise_devices
from linkgauge.plans.queries import forecast_alert_job
from linkgauge.schema import LATENCY
from linkgauge.session import with_settings
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.lake import Lake
from tests.build import NAN, at, silver, window
from tests.compare import (
    assert_same_rows,
    expected_rows,
    get_query_plan,
    to_records,
    to_sorted_tuples,
)


def load_all_series(
    data_dir: str,
) -> dict[tuple[str, str], tuple[np.ndarray, np.ndarray, float]]:
    return {
        (device, metric): (np.array(minutes), np.array(values), latest_minute)
        for device, metric, minutes, values, latest_minute in (
            row.values()
            for row in to_records(expected_rows("modelled_series", data_dir))
        )
    }


def assert_is_posterior_mode(
    model: dict, minutes: np.ndarray, values: np.ndarray
) -> None:
    """Rebuild the design matrix from the raw series and check the fit's optimality conditions."""
    count, elapsed = len(values), minutes - minutes[0]
    t, days = elapsed / elapsed[-1], elapsed / 1440
    num_candidates = math.floor(0.8 * count)
    knots = t[
        np.linspace(0, num_candidates - 1, min(25, num_candidates - 1) + 1)
        .round()
        .astype(int)[1:]
    ]
    assert (model["point_count"], model["changepoint_count"]) == (count, len(knots))
    assert model["changepoints"] == pytest.approx(knots)
    seasonality_flags = [days[-1] >= min_days for min_days in (2, 14, 730)]
    assert [
        model["has_daily"],
        model["has_weekly"],
        model["has_yearly"],
    ] == seasonality_flags

    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * days / period)
        for enabled, period, order in zip(seasonality_flags, (1, 7, 365.25), (4, 3, 10))
        for harmonic in range(1, order * enabled + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    smooth_basis = np.column_stack([t**0, t, *fourier_terms])
    hinge_basis = np.maximum(t[:, None] - knots, 0)
    weights = np.array([model["offset"], model["slope"], *model["cycle_weights"]])
    deltas = np.array(model["slope_changes"])
    scale = np.abs(values).max()
    residual = values / scale - smooth_basis @ weights - hinge_basis @ deltas

    assert model["rmse"] == pytest.approx(
        np.sqrt(np.mean(residual**2)) * scale, abs=1e-4
    )
    linear_residual = values - np.polyval(np.polyfit(t, values, 1), t)
    assert model["rmse"] <= 1.01 * np.sqrt(np.mean(linear_residual**2)) + 0.001
    assert model["end_slope"] == pytest.approx(
        (weights[1] + deltas.sum()) * scale / elapsed[-1]
    )

    variance = (math.sqrt(count**2 + 16 * (residual @ residual)) - count) / 8
    if variance > 1e-8:
        prior_variances = np.array([25.0] * 2 + [100.0] * len(fourier_terms))
        assert smooth_basis.T @ residual / variance == pytest.approx(
            weights / prior_variances, abs=0.01
        )
        subgradient = hinge_basis.T @ residual / variance * 0.05
        assert (np.abs(subgradient) <= 1.001).all()
        assert subgradient[deltas != 0] == pytest.approx(
            np.sign(deltas[deltas != 0]), abs=0.001
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_stored_model_is_a_posterior_mode(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    report_df = queries.forecast_model_fit(spark, data_dir, str(tmp_path))
    series = load_all_series(data_dir)
    assert to_sorted_tuples(report_df, "device_id", "metric") == sorted(series)
    for model in to_records(Lake(str(tmp_path)).table("forecast_models").read(spark)):
        assert_is_posterior_mode(
            model, *series[model["device_id"], model["metric"]][:2]
        )


@pytest.mark.parametrize("level", [5e5, 5e6, 5e7])
def test_noiseless_linear_series_with_large_values_has_near_zero_rmse(spark, level):
    rows = [
        window(minute, level + 1234.5 * minute, level - 0.37 * minute)
        for minute in range(20)
    ]
    assert (
        max(model["rmse"] for model in to_records(fit_models(silver(spark, rows))))
        < 0.001
    )


def test_fit_raises_when_solver_does_not_converge(monkeypatch):
    time = np.linspace(0, 1, 50)
    sums = solver.compute_block_sums(
        np.column_stack([time**0, time, np.sin(9 * time)]), time**0, 0, 0, 50
    )
    monkeypatch.setattr(solver, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        solver.fit(sums[None], np.zeros((1, 2)), 0)


def test_forecast_scans_silver_once_without_joins(spark, awkward_dir):
    plan = get_query_plan(additive_forecasts(Dataset(spark, awkward_dir).silver))
    assert plan.count("Location:") == 1 and "Join" not in plan


def test_forecast_extrapolates_known_trends_and_seasonality(spark):
    def sine_wave(minute: float, period_days: float) -> float:
        return 10 * math.sin(2 * math.pi * minute / (1440 * period_days) + 1)

    signals = {
        "line": (range(60), lambda m: 10 + 2.0 * m),
        "short line": (range(10), lambda m: 5 - 3.0 * m),
        "bent up": (range(200), lambda m: 20 + max(m - 100, 0.0)),
        "bent down": (range(200), lambda m: 100.0 - abs(m - 100)),
        "zero": (range(10), lambda m: 0.0),
        "daily": (range(0, 3 * 1440, 15), lambda m: 50 + sine_wave(m, 1)),
        "weekly": (
            range(0, 21 * 1440, 60),
            lambda m: 50 + m / 9000 + sine_wave(m, 1) + sine_wave(m, 7),
        ),
        "yearly": (
            range(0, 800 * 1440, 433),
            lambda m: 50 + sine_wave(m, 1) + sine_wave(m, 365.25),
        ),
    }
    rows = [
        window(minute, signal(minute), device=name)
        for name, (times, signal) in signals.items()
        for minute in times
    ]
    forecasts_pdf = additive_forecasts(silver(spark, rows)).toArrow().to_pandas()
    for name, (times, signal) in signals.items():
        device_pdf = forecasts_pdf[forecasts_pdf["device_id"] == name].sort_values(
            "forecast_time"
        )
        horizon = [times[-1] + step for step in range(1, 31)]
        magnitude = max(abs(signal(minute)) for minute in times)
        assert list(device_pdf["forecast_time"]) == [at(minute) for minute in horizon]
        expected = pytest.approx(
            [signal(minute) for minute in horizon], abs=0.002 * magnitude
        )
        assert list(device_pdf["latency_forecast"]) == expected, name


@pytest.mark.parametrize("forecast", [additive_forecasts, linear_forecasts])
def test_alerts_require_non_null_forecast_strictly_beyond_threshold(spark, forecast):
    means = {
        "at": (100.0, 50.0, 95.0),
        "beyond": (100.01, 49.99, 94.99),
        "unmeasured": (None, NAN, None),
    }
    rows = [
        window(m, *values, device)
        for device, values in means.items()
        for m in range(10)
    ]
    rows += [window(m, 500.0, device="nine rows") for m in range(9)]
    result_df = forecast(silver(spark, rows).repartition(3)).drop(
        "client_id", "forecast_time"
    )
    assert to_sorted_tuples(result_df) == (
        [("at", 100.0, False, 50.0, False, 95.0, False, False)] * 30
        + [("beyond", 100.01, True, 49.99, True, 94.99, True, True)] * 30
        + [("unmeasured", None, False, None, False, None, False, False)] * 30
    )


@pytest.mark.parametrize("forecast", [additive_forecasts, linear_forecasts])
def test_composite_key_separates_clients_sharing_a_device_id(spark, forecast):
    levels = {"a": 10.0, "b": 30.0}
    rows = [
        window(m, level, client=client)
        for client, level in levels.items()
        for m in range(10)
    ]
    merged_df = forecast(silver(spark, rows), minutes=1)
    per_client_df = forecast(
        silver(spark, rows), minutes=1, keys=["client_id", "device_id"]
    )
    assert to_sorted_tuples(merged_df, "client_id", "latency_forecast") == [
        ("a", pytest.approx(20, rel=0.01))
    ]
    assert to_sorted_tuples(per_client_df, "client_id", "latency_forecast") == list(
        levels.items()
    )


def test_stored_models_forecast_without_history(spark, awkward_dir, tmp_path):
    queries.forecast_model_fit(spark, awkward_dir, str(tmp_path))
    models_df = Lake(str(tmp_path)).table("forecast_models").read(spark)
    silver_df = Dataset(spark, awkward_dir).silver
    devices_df = spark.createDataFrame(
        summarise_devices(silver_df).where("can_forecast").toArrow()
    )
    assert_same_rows(
        forecasts_from_models(devices_df, models_df), additive_forecasts(silver_df)
    )


def test_alert_thresholds_are_configurable(spark):
    silver_df = silver(spark, [window(minute, 20.0, 1.0) for minute in range(10)])
    result_df = additive_forecasts(silver_df, [Limit(LATENCY, "below", 25)])
    assert set(to_sorted_tuples(result_df, "latency_alert", "throughput_alert")) == {
        (True, False)
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_additive_and_linear_models_forecast_the_same_timestamps(
    spark, request, folder
):
    def get_keys_and_null_flags(query):
        forecasts_df = query(spark, request.getfixturevalue(folder))
        null_flags = (
            forecasts_df[name].isNull()
            for name in forecasts_df.columns
            if "_forecast" in name
        )
        return forecasts_df.select(
            "client_id", "device_id", "forecast_time", *null_flags
        )

    assert_same_rows(
        get_keys_and_null_flags(forecast_alert_job),
        get_keys_and_null_flags(queries.forecast_linear),
    )


def test_forecast_is_independent_of_block_size_and_other_devices(spark, awkward_dir):
    silver_df = Dataset(spark, awkward_dir).silver
    device_df = silver_df.where("device_id = 'mast-0'")
    actual_df = forecasts_from_models(
        summarise_devices(device_df), fit_models(device_df, block_minutes=7)
    )
    expected_df = additive_forecasts(silver_df).where("device_id = 'mast-0'")
    assert_same_rows(actual_df, expected_df, tolerance=1e-6)


def test_fit_plan_has_a_single_python_operator(spark):
    plan = get_query_plan(
        fit_models(silver(spark, [window(m, 10.0 + m, 50.0, None) for m in range(20)]))
    )
    tree = plan.split("\n\n")[0]
    assert tree.count("EvalPython") + tree.count("InArrow") == 1


def test_long_series_fit_in_small_arrow_batches_with_identical_models(
    spark, monkeypatch
):
    silver_df = silver(
        spark, [window(m, 10.0 + m % 97, 50.0 + m, None) for m in range(12_000)]
    )
    expected = to_sorted_tuples(fit_models(silver_df))
    original_fit = additive.fit_series

    def check_batch_size(batch):
        if batch.nbytes > 50_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        additive,
        "fit_series",
        lambda batches, kept: original_fit(map(check_batch_size, batches), kept),
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert to_sorted_tuples(fit_models(silver_df)) == expected


def test_backtest_does_not_leak_holdout_data(spark):
    rows = [window(m, 10.0 + m, 50.0 if m < 70 else 60.0, None) for m in range(100)]
    assert to_sorted_tuples(backtest(silver(spark, rows))) == [
        ("d", "latency", 70, 30, pytest.approx(50), pytest.approx(0, abs=1e-6)),
        ("d", "throughput", 70, 30, pytest.approx(10), pytest.approx(10)),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_backtest_counts_and_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for key, (minutes, values, latest_minute) in sorted(
        load_all_series(data_dir).items()
    ):
        train_mask = minutes <= latest_minute - 30
        if (
            train_mask.sum() >= 10
            and len(set(minutes[train_mask])) > 1
            and not train_mask.all()
        ):
            baseline_mae = np.abs(
                values[~train_mask] - values[train_mask].mean()
            ).mean()
            expected.append(
                (
                    *key,
                    train_mask.sum(),
                    (~train_mask).sum(),
                    pytest.approx(baseline_mae, rel=1e-9),
                )
            )
    actual = to_sorted_tuples(queries.forecast_backtest(spark, data_dir))
    assert [row[:-1] for row in actual] == expected
    assert all(0 <= row[-1] < math.inf for row in actual)
