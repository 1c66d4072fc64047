"""Query entry points for the supervised models. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.learning.breach_risk import predict_holdout_risks
from linkgauge.learning.readings import classify_readings
from linkgauge.sources.dataset import Dataset


def reading_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the last ten minutes of readings and unlabelled ones, training on earlier labels."""
    return classify_readings(Dataset(spark, data_dir).readings)


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a healthy device's risk of a limit breach within 30 minutes, on held-out minutes."""
    return predict_holdout_risks(Dataset(spark, data_dir).silver)
