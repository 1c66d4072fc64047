"""Explain outliers by attributing their isolation scores to metrics with Shapley values."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from linkgauge.functions.metrics import unpivot_metrics
from linkgauge.functions.numeric import all_finite, round_stable
from linkgauge.layers.silver import with_window_start
from linkgauge.operators.quantiles import exact_quantiles
from linkgauge.outliers.detection import CONTAMINATION, flag_outliers
from linkgauge.outliers.forest import build_scorer
from linkgauge.schema import MEAN_COLUMNS, METRICS, SILVER_KEY


def explain_outliers(
    silver: DataFrame, forest_nodes: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return each flagged window with per-metric score contributions and the top contributor.

    The baseline is the median of each mean column. A metric's contribution is the change in score
    when the observed mean replaces the baseline, averaged over all permutations of the metrics.
    """
    windows = with_window_start(silver.select(*SILVER_KEY, *MEAN_COLUMNS))
    windows = windows.filter(all_finite(*MEAN_COLUMNS))
    values_df = windows.select(
        unpivot_metrics(lambda metric: {"value": col(metric.mean)})
    )
    medians = exact_quantiles(values_df, ["metric"], "value", {"median": 0.5})
    baseline = dict(medians.select("metric", "median").collect())
    scorer = build_scorer(forest_nodes)
    full_mask = (1 << len(METRICS)) - 1

    def score_coalition(mask: int) -> Column:
        """Score with observed means for the metrics in ``mask`` and the baseline for the rest."""
        return scorer(
            *(
                (
                    col(metric.mean)
                    if mask >> bit & 1
                    else lit(baseline.get(metric.name, 0.0))
                )
                for bit, metric in enumerate(METRICS)
            )
        )

    def compute_shapley_value(bit: int) -> Column:
        orderings = list(permutations(range(len(METRICS))))
        preceding_masks = (
            sum(1 << other for other in order[: order.index(bit)])
            for order in orderings
        )
        marginals = (
            col(f"score{mask | 1 << bit}") - col(f"score{mask}")
            for mask in preceding_masks
        )
        return round_stable(sum(marginals) / len(orderings))

    flagged_df = flag_outliers(
        windows.withColumn("score", score_coalition(full_mask)), contamination
    )
    coalition_scores = {
        f"score{mask}": score_coalition(mask) for mask in range(full_mask)
    }
    contributions = {
        f"{metric.name}_part": compute_shapley_value(bit)
        for bit, metric in enumerate(METRICS)
    }
    top_contributors = (
        when(col(f"{m.name}_part") == greatest(*contributions), m.name) for m in METRICS
    )
    return (
        flagged_df.filter("is_outlier")
        .withColumns({**coalition_scores, f"score{full_mask}": col("score")})
        .withColumns(contributions)
        .select(
            "client_id",
            "device_id",
            "window_start",
            "score",
            col("score0").alias("typical_score"),
            *contributions,
            coalesce(*top_contributors).alias("main_cause"),
        )
    )
