"""Test the supervised models for holdout accuracy, data leakage and determinism."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, unix_seconds, when

from linkgauge.learning import queries
from linkgauge.learning.breach_risk import predict_holdout_risks
from linkgauge.learning.readings import classify_readings
from linkgauge.schema import READING_COLUMNS
from linkgauge.sources.dataset import Dataset
from tests.build import at, make_dataframe, reading
from tests.compare import assert_same_rows, expected_rows, to_sorted_tuples


def f1(predicted: pd.Series, actual: pd.Series) -> float:
    return 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum())


def predict_with_decision_stump(
    train_pdf: pd.DataFrame, holdout_pdf: pd.DataFrame
) -> pd.Series:
    candidates = []
    for feature in READING_COLUMNS:
        for sign in (1, -1):
            labels = train_pdf["is_anomaly"].groupby(sign * train_pdf[feature])
            true_positives = labels.sum().cumsum()
            predicted_positives = labels.size().cumsum()
            f1_scores = (
                2 * true_positives / (predicted_positives + true_positives.iloc[-1])
            )
            candidates.append((f1_scores.max(), feature, sign, f1_scores.idxmax()))
    _, feature, sign, threshold = max(candidates)
    return sign * holdout_pdf[feature] <= threshold


def roc_auc(scores: pd.Series, actual: pd.Series) -> float:
    positives = actual.sum()
    return (
        (scores.rank()[actual].sum() - positives * (positives + 1) / 2)
        / positives
        / (~actual).sum()
    )


def test_classifier_f1_meets_decision_stump_baseline(spark, sample_dir):
    predictions_df = queries.reading_anomaly_classifier(spark, sample_dir).dropna(
        subset="is_anomaly"
    )
    holdout_pdf = predictions_df.toArrow().to_pandas()
    train_pdf = (
        expected_rows("split_readings", sample_dir)
        .filter(pc.field("teaches"))
        .to_pandas()
    )
    labels = holdout_pdf["is_anomaly"]
    assert labels.sum() >= 100
    baseline_f1 = f1(predict_with_decision_stump(train_pdf, holdout_pdf), labels)
    assert f1(holdout_pdf["predicted"], labels) >= baseline_f1 - 0.01


def test_classifier_scores_holdout_and_unlabelled_readings(spark, awkward_dir):
    predictions_df = queries.reading_anomaly_classifier(spark, awkward_dir)
    expected = expected_rows("split_readings", awkward_dir).filter(~pc.field("teaches"))
    assert_same_rows(
        predictions_df.drop("probability", "predicted"), expected.drop("teaches")
    )
    for probability, predicted in to_sorted_tuples(
        predictions_df, "probability", "predicted"
    ):
        assert 0 <= probability <= 1 and predicted == (probability > 0.5)


def test_classifier_is_independent_of_partitioning_and_holdout_labels(
    spark, sample_dir
):
    readings_df = Dataset(spark, sample_dir).readings
    cutoff_micros = (
        readings_df.agg(F.max(unix_micros("arrived_at"))).first()[0] - 600_000_000
    )
    flipped_label = col("is_anomaly") != (unix_micros("arrived_at") > cutoff_micros)
    perturbed_df = readings_df.withColumn("is_anomaly", flipped_label).repartition(5)
    expected_df, actual_df = (
        classify_readings(df).drop("is_anomaly") for df in (readings_df, perturbed_df)
    )
    assert_same_rows(expected_df, actual_df, tolerance=0)


def test_classifier_trained_on_a_single_class_predicts_that_class(spark):
    rows = [reading(at(0), label=True), reading(at(20), label=False)]
    predictions_df = classify_readings(make_dataframe(spark, "bronze_readings", rows))
    assert to_sorted_tuples(predictions_df, "arrived_at", "probability") == [
        (at(20), 1.0)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_risk_scores_cover_holdout_windows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    risks_df = queries.breach_risk_model(spark, data_dir)
    expected = expected_rows("held_out_minutes", data_dir)
    assert_same_rows(risks_df.drop("risk"), expected.drop("latency"))
    assert all(0 <= risk <= 1 for (risk,) in to_sorted_tuples(risks_df, "risk"))


def test_risk_auc_exceeds_latency_baseline(spark, sample_dir):
    risks_pdf = queries.breach_risk_model(spark, sample_dir).toArrow().to_pandas()
    joined_pdf = risks_pdf.merge(
        expected_rows("held_out_minutes", sample_dir).to_pandas()
    )
    baseline_auc = roc_auc(
        joined_pdf["latency"].fillna(-np.inf), joined_pdf["breached_next"]
    )
    assert roc_auc(joined_pdf["risk"], joined_pdf["breached_next"]) > max(
        baseline_auc, 0.5
    )


def test_risk_scores_are_independent_of_future_windows(spark, sample_dir):
    silver_df = Dataset(spark, sample_dir).silver
    start = unix_seconds("time_window.start")
    is_future = start > silver_df.agg(F.max(start)).first()[0] - 1800
    perturbed_latency = when(is_future, 900.0).otherwise(col("avg_latency"))
    perturbed_df = silver_df.withColumn("avg_latency", perturbed_latency).repartition(5)
    expected_df, actual_df = (
        predict_holdout_risks(df).drop("breached_next")
        for df in (silver_df, perturbed_df)
    )
    assert_same_rows(expected_df, actual_df, tolerance=0)
