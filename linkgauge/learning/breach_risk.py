"""Train a fleet-wide model to predict which healthy devices will soon breach a service limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from linkgauge.functions.limits import SERVICE_LIMITS, Limit, window_breaches
from linkgauge.functions.numeric import (
    clamp,
    finite_or_null,
    all_not_null,
    round_stable,
)
from linkgauge.functions.time import from_epoch_minute
from linkgauge.layers.silver import WINDOW_START, window_minute
from linkgauge.learning.classifier import fit_logistic_regression
from linkgauge.operators.frames import with_rolling_windows
from linkgauge.schema import MEAN_COLUMNS

LOOKAHEAD_MINUTES = 30
LOOKBACK_MINUTES = 30


def predict_holdout_risks(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome for the latest examples with known labels.

    The holdout set covers 30 to 59 minutes before the latest window. Training examples are at
    least 90 minutes old, so their label windows do not overlap the test period (no data leakage).
    """
    latest_minute = silver.select(window_minute()).agg(F.max("minute")).first()[0] or 0
    age = latest_minute - col("minute")
    train_examples = build_labelled_examples(silver, limits).filter(
        age >= 3 * LOOKAHEAD_MINUTES
    )
    risk = fit_logistic_regression(
        train_examples, _build_features(limits), "breached_next"
    )

    lookback_cutoff = from_epoch_minute(
        lit(latest_minute - 2 * LOOKAHEAD_MINUTES - LOOKBACK_MINUTES).cast("bigint")
    )
    recent_examples = build_labelled_examples(
        silver.filter(col(WINDOW_START) > lookback_cutoff), limits
    )
    return recent_examples.filter(
        age.between(LOOKAHEAD_MINUTES, 2 * LOOKAHEAD_MINUTES - 1)
    ).select(
        "device_id",
        from_epoch_minute("minute").alias("window_start"),
        "breached_next",
        round_stable(risk).alias("risk"),
    )


def build_labelled_examples(
    silver: DataFrame, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Build one example per non-breaching device minute that has data in the next 30 minutes.

    The label ``breached_next`` is true if the device breached a limit in those 30 minutes. All other
    columns use only the current minute and the preceding 30, never future data.
    """
    per_minute = (
        silver.filter(all_not_null("device_id"))
        .groupBy("device_id", window_minute())
        .agg(
            *(avg(finite_or_null(name)).alias(name) for name in MEAN_COLUMNS),
            bool_or(window_breaches(limits)).alias("breached"),
            F.sum("anomaly_count").alias("anomalies"),
            F.sum("reading_count").alias("readings"),
        )
    )
    with_rolling_stats = with_rolling_windows(
        per_minute,
        ["device_id"],
        _rolling_window_columns,
        back=LOOKBACK_MINUTES,
        ahead=LOOKAHEAD_MINUTES,
    )
    return with_rolling_stats.filter(~col("breached") & all_not_null("breached_next"))


def _rolling_window_columns(in_order: WindowSpec) -> dict[str, Column]:
    lookback_window = in_order.rangeBetween(-LOOKBACK_MINUTES, 0)
    return {
        "breached_next": bool_or("breached").over(
            in_order.rangeBetween(1, LOOKAHEAD_MINUTES)
        ),
        "last_breach": F.max(when(col("breached"), col("minute"))).over(
            lookback_window
        ),
        "recent_minutes": count("*").over(lookback_window),
        "recent_breaches": count_if("breached").over(lookback_window),
        "recent_anomalies": F.sum("anomalies").over(lookback_window),
        "recent_readings": F.sum("readings").over(lookback_window),
        **{f"recent_{name}": avg(name).over(lookback_window) for name in MEAN_COLUMNS},
    }


def _build_features(limits: Sequence[Limit]) -> list[Column]:
    """Build features for reporting frequency, recent breaches and anomalies, and limit headroom."""

    def sqrt_ratio(numerator: str, denominator: str) -> Column:
        return sqrt(clamp(try_divide(numerator, denominator), 0.0, 1.0))

    features = [
        log1p("readings"),
        log1p("recent_minutes"),
        sqrt_ratio("recent_breaches", "recent_minutes"),
        sqrt_ratio("recent_anomalies", "recent_readings"),
        try_divide(lit(1), col("minute") - col("last_breach")),
    ]
    for limit in limits:
        mean_column = limit.metric.mean
        features += [
            limit.headroom(mean_column),
            limit.headroom(f"recent_{mean_column}"),
            isnull(mean_column),
        ]
    return features
