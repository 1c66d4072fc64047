"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, exp, lit

from linkgauge.functions.numeric import zero_if_null
from linkgauge.sources.scratch import materialize

# The weights' last digits depend on task completion order. Rounding makes reruns reproducible.
_WEIGHT_DECIMALS = 4
# Just enough regularisation to keep the weights finite when the classes are perfectly separable.
_L2_PENALTY = 1e-5


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit on all rows and return an expression for the probability that ``label_col`` is true.

    Features should have roughly unit scale; nulls are treated as 0. Each Newton step is one
    aggregation over the materialised features. The expression applies to any batch or streaming
    DataFrame with the feature columns. Single-class input always predicts that class, and empty
    input always predicts false.
    """
    feature_cols = [zero_if_null(feature.cast("double")) for feature in features]
    names = [f"feature_{i}" for i in range(len(feature_cols))]
    train_df = materialize(
        df.select(*feature_cols, col(label_col).cast("double")).toDF(*names, "label")
    )
    positive_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return lit(positive_rate)

    vectors_df = train_df.select(
        array_to_vector(array(*names)).alias("features"), "label"
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=_L2_PENALTY).fit(
        vectors_df
    )
    log_odds = lit(round(model.intercept, _WEIGHT_DECIMALS))
    for weight, feature_col in zip(model.coefficients.toArray().tolist(), feature_cols):
        log_odds += round(weight, _WEIGHT_DECIMALS) * feature_col
    return 1 / (1 + exp(-log_odds))
