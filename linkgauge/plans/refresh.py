"""Hourly refresh: rebuild and publish Gold, outliers and forecasts.

Each step stages its expensive computation in scratch space before overwriting its table. The
previous result therefore stays readable while a model is fitted and is preserved if the fit fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from linkgauge.forecasting.horizon import additive_forecasts
from linkgauge.functions.limits import SERVICE_LIMITS, Limit
from linkgauge.functions.time import timestamp_or_now
from linkgauge.layers.gold import client_summary
from linkgauge.outliers.detection import CONTAMINATION, detect_outliers
from linkgauge.plans.publish import PublishedTables, publish
from linkgauge.session import run_concurrently
from linkgauge.sources.lake import Lake
from linkgauge.sources.scratch import scratch_scope, stored_for_now
from linkgauge.sources.serving import ServingDatabase
from linkgauge.sources.tables import Table

GOLD_VIEW = "client_summary"


def rebuild_gold(
    silver: DataFrame, gold: Table, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite and return the client summary, timestamped with ``run_time`` (default: now).

    Also registers the stored summary as the temp view ``client_summary``.
    """
    summary = client_summary(silver).withColumn(
        "computed_at", timestamp_or_now(run_time)
    )
    with stored_for_now(summary) as staged:
        stored = gold.replace(staged)
    stored.createOrReplaceTempView(GOLD_VIEW)
    return stored


def rebuild_outliers(
    silver: DataFrame, outliers: Table, contamination: float = CONTAMINATION
) -> DataFrame:
    """Refit the isolation forest, then overwrite and return the scored windows."""
    with scratch_scope():
        return outliers.replace(detect_outliers(silver, contamination))


def rebuild_forecasts(
    silver: DataFrame, forecasts: Table, limits: Sequence[Limit] = SERVICE_LIMITS
) -> DataFrame:
    """Refit each device's models, then overwrite and return the forecasts and alerts."""
    with stored_for_now(additive_forecasts(silver, limits)) as staged:
        return forecasts.replace(staged)


def refresh(
    silver: DataFrame,
    lake: Lake,
    database: ServingDatabase,
    run_time: datetime | None = None,
    limits: Sequence[Limit] = SERVICE_LIMITS,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Rebuild Gold and both model outputs, publish them with Silver and return the load audit.

    ``silver`` must be a snapshot, as returned by ``read_silver``, so that all four tables are
    consistent while the stream keeps appending. The three rebuilds run concurrently, and the
    serving tables are written only after all of them succeed.
    """
    gold, outliers, forecasts = run_concurrently(
        silver.sparkSession,
        lambda: rebuild_gold(silver, lake.gold, run_time),
        lambda: rebuild_outliers(silver, lake.outliers, contamination),
        lambda: rebuild_forecasts(silver, lake.forecasts, limits),
    )
    return publish(database, PublishedTables(silver, gold, outliers, forecasts))
