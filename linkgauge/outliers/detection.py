"""Flag the fraction of windows with the highest isolation scores as outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from linkgauge.layers.silver import with_window_start
from linkgauge.operators.joins import join_group_stats
from linkgauge.operators.quantiles import exact_quantiles
from linkgauge.outliers.forest import (
    DEFAULT_SETTINGS,
    ForestSettings,
    fit_forest,
    score_rows,
    score_within_groups,
)
from linkgauge.schema import SILVER_KEY, SILVER_VALUES
from linkgauge.sources.scratch import materialize

CONTAMINATION = 0.05


def flag_outliers(
    scored_df: DataFrame, contamination: float = CONTAMINATION, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_outlier``, which is true when the score is strictly above its group's exact cutoff.

    Tied scores get the same flag, so the flagged fraction may be below ``contamination``. The
    scores are materialized because computing the cutoff reads them several times.
    """
    if not 0 <= contamination <= 1:
        raise ValueError(f"contamination must lie between 0 and 1, not {contamination}")
    scored_df = materialize(scored_df)
    cutoffs = exact_quantiles(scored_df, keys, "score", {"cutoff": 1 - contamination})
    is_outlier = coalesce(col("score") > col("cutoff"), lit(False))
    return join_group_stats(scored_df, cutoffs, keys).select(
        *scored_df.columns, is_outlier.alias("is_outlier")
    )


def detect_outliers(
    silver: DataFrame,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one forest on all Silver rows and return each row with its score and outlier flag."""
    windows = with_window_start(silver.select(*SILVER_KEY, *SILVER_VALUES))
    scored_df = score_rows(windows, fit_forest(windows, settings), settings.features)
    return flag_outliers(scored_df, contamination)


def detect_outliers_per_client(
    silver: DataFrame,
    contamination: float = CONTAMINATION,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and flag windows with finite features, using one forest and cutoff per client."""
    windows = with_window_start(silver.select(*SILVER_KEY, *settings.features))
    scored_df = score_within_groups(windows, ["client_id"], settings)
    return flag_outliers(scored_df, contamination, ["client_id"])


def approximate_cutoffs(
    scored_df: DataFrame,
    percentages: Sequence[int] = (1, 2, 5, 10),
    accuracy: int = 2_000,
) -> DataFrame:
    """Return an approximate cutoff and the exact count above it per contamination percentage.

    The relative rank error of each cutoff is at most ``1 / accuracy``.
    """
    scores = materialize(scored_df.select("score"))
    quantiles = [1 - percentage / 100 for percentage in percentages]
    cutoffs = scores.agg(percentile_approx("score", quantiles, accuracy)).scalar()
    summary_structs = (
        struct(
            lit(percentage).alias("contamination_pct"),
            count("score").alias("scored_count"),
            F.max(col("cutoffs")[index]).alias("cutoff"),
            count_if(col("score") > col("cutoffs")[index]).alias("flagged_count"),
        )
        for index, percentage in enumerate(percentages)
    )
    summary_df = scores.withColumn("cutoffs", cutoffs).agg(
        array(*summary_structs).alias("rows")
    )
    return summary_df.select(inline("rows"))
