"""Outlier queries over a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.layers.silver import with_window_start
from linkgauge.outliers.detection import (
    approximate_cutoffs,
    detect_outliers_per_client,
    flag_outliers,
)
from linkgauge.outliers.explanation import explain_outliers
from linkgauge.outliers.forest import fit_forest, score_rows
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.lake import Lake


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one forest on all Silver windows and save its nodes for scoring without refitting."""
    nodes = fit_forest(Dataset(spark, data_dir).silver)
    return Lake.at(spark, output).table("forest").replace(nodes)


def _score_with_saved_forest(dataset: Dataset) -> DataFrame:
    scored_df = score_rows(with_window_start(dataset.silver), dataset.forest_nodes)
    return scored_df.select("client_id", "device_id", "window_start", "score")


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all Silver history with the saved forest and flag the top 5% using an exact cutoff."""
    return flag_outliers(_score_with_saved_forest(Dataset(spark, data_dir)))


def outlier_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved forest's score cutoffs for 1, 2, 5 and 10% contamination."""
    return approximate_cutoffs(_score_with_saved_forest(Dataset(spark, data_dir)))


def per_client_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier windows using a separate forest and cutoff for each client."""
    return detect_outliers_per_client(Dataset(spark, data_dir).silver)


def outlier_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each flagged window's score to the three metrics and report the top contributor."""
    dataset = Dataset(spark, data_dir)
    return explain_outliers(dataset.silver, dataset.forest_nodes)
