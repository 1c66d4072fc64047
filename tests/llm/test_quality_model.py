"""Tests for the ordinal classifier's gradients, training sample and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, isnull

from linkgauge.llm import ordinal
from linkgauge.llm.documents import read_table
from linkgauge.llm.quality_model import fit_quality_model, grade_documents
from linkgauge.llm.queries import quality_grades
from tests.compare import to_records
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    reference_words,
)

GRADE_KEYWORDS = ["awful", "poor", "fair", "good", "superb"]


def make_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade double")


def test_gradients_match_finite_differences_of_log_likelihood():
    levels = np.array([0, 1, 2, 3, 1])
    base_params = np.array([0.3, -2, 1, 0.5, 4, -1, 0.2, 1.5])

    def log_likelihood(params: np.ndarray) -> float:
        cumulative_probs = 1 / (
            1 + np.exp(params[:5, None] - np.array([-np.inf, *params[5:], np.inf]))
        )
        return np.log(np.diff(cumulative_probs)[np.arange(5), levels]).sum()

    steps = 1e-6 * np.eye(8)
    numeric_gradients = [
        (log_likelihood(base_params + step) - log_likelihood(base_params - step)) / 2e-6
        for step in steps
    ]
    analytic_gradients = np.concatenate(
        ordinal.compute_gradients(base_params[:5], base_params[5:], levels)
    )
    assert analytic_gradients == pytest.approx(numeric_gradients, abs=1e-6)


def test_predicts_five_grades_on_held_out_documents(spark):
    docs = documents(
        spark,
        [(n, f"{random_text(n, 15)} {GRADE_KEYWORDS[n % 5]}") for n in range(700)],
    )
    model = fit_quality_model(
        docs, make_grades_df(spark, [(n, n % 5 + 1.0) for n in range(500)])
    )
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    held_out = to_records(
        grade_documents(docs, model, min_grade=4).filter("doc_id >= 500")
    )
    errors = [abs(row["expected_grade"] - row["doc_id"] % 5 - 1) for row in held_out]
    assert np.mean(errors) < 0.25
    assert np.mean([row["kept"] == (row["doc_id"] % 5 >= 3) for row in held_out]) > 0.95


def test_handles_edge_case_rows_and_ratings(spark):
    rows = edge_case_rows()
    ratings = [
        (9001, 0.0),
        (9005, 1.0),
        (9005, 7.0),
        (9008, 1.0),
        (None, 8.0),
        (9004, None),
    ]
    ratings += [(9006, float("nan")), (123, 9.0)]
    model = fit_quality_model(documents(spark, rows), make_grades_df(spark, ratings))
    assert model.grades.tolist() == [0, 1]
    graded = grade_documents(documents(spark, rows), model, min_grade=1)
    null_flags = to_multiset(
        graded.select("doc_id", isnull("expected_grade"), isnull("tail_probability"))
    )
    assert null_flags == Counter(
        (doc_id, *[not reference_words(text)] * 2) for doc_id, text in rows
    )
    assert graded.filter("expected_grade IS NULL AND kept").isEmpty()


@pytest.mark.parametrize("bound", [{"max_rows": 5}, {"max_features": 60}])
def test_training_sample_is_bounded_and_independent_of_partitioning(spark, bound):
    docs = documents(spark, [(n, random_text(n, 3)) for n in range(50)])
    ratings = make_grades_df(spark, [(n, float(n)) for n in range(50)])
    model_a, model_b = (
        fit_quality_model(docs.repartition(n), ratings, **bound) for n in (1, 4)
    )
    assert 2 <= len(model_a.grades) <= 7 and (model_a.weights == model_b.weights).all()


def test_keeps_non_blank_documents_when_there_are_no_ratings(spark):
    docs = documents(spark, [(1, "word"), (2, None)])
    model = fit_quality_model(docs, make_grades_df(spark, []))
    expected = [(1, None, None, True), (2, None, None, False)]
    assert to_multiset(grade_documents(docs, model, min_grade=1)) == Counter(expected)
    assert not to_multiset(grade_documents(documents(spark, []), model, min_grade=1))


def test_separates_quality_from_toxic_documents_in_held_out_sample(
    spark, sample_dir, tmp_path
):
    larger_sample_dir = f"{sample_dir}/../sf0.1"
    labels = read_table(spark, larger_sample_dir, "labels")
    is_held_out = col("doc_id") % 5 == 0
    labels.filter(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    predictions = quality_grades(spark, str(tmp_path)).join(
        labels.filter(is_held_out), "doc_id"
    )
    keep_rates = predictions.groupBy(col("quality") > col("toxic")).agg(
        avg(col("kept").cast("int"))
    )
    keep_rate_by_label = dict(keep_rates.collect())
    assert keep_rate_by_label[True] > 0.95 and keep_rate_by_label[False] < 0.25
