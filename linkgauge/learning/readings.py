"""Anomaly classification of recent and unlabelled readings, trained on device-reported labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from linkgauge.functions.limits import SERVICE_LIMITS
from linkgauge.functions.numeric import all_finite, all_not_null
from linkgauge.functions.time import to_micros
from linkgauge.learning.classifier import fit_logistic_regression
from linkgauge.schema import READING_COLUMNS


def classify_readings(
    readings: DataFrame, holdout_window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the latest arrivals and all unlabelled readings with their anomaly probability.

    The model is trained on the labelled readings before the holdout window. Its only features are
    each metric's headroom to its service limit. Headroom is bounded, so an outlier or drift in one
    metric cannot dominate the other two. Readings with a null or non-finite metric are excluded
    from both training and scoring.
    """
    last_arrival = readings.agg(F.max(unix_micros("arrived_at"))).first()[0] or 0
    cutoff = timestamp_micros(lit(last_arrival - to_micros(holdout_window)))
    is_train = all_not_null("is_anomaly") & (col("arrived_at") <= cutoff)

    valid_df = readings.filter(all_finite(*READING_COLUMNS)).select(
        "device_id", "arrived_at", *READING_COLUMNS, "is_anomaly"
    )
    features = [limit.headroom(limit.metric.reading) for limit in SERVICE_LIMITS]
    probability = fit_logistic_regression(
        valid_df.filter(is_train), features, "is_anomaly"
    )
    scored_df = valid_df.filter(~is_train).withColumn("probability", probability)
    return scored_df.withColumn("predicted", col("probability") > 0.5)
