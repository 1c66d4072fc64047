"""The standard layout of the platform's tables and stream checkpoints under one root."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkgauge.functions.time import timestamp_or_now, utc_date
from linkgauge.schema import BRONZE_SCHEMA, SILVER_KEY, SILVER_SCHEMA, SILVER_VALUES
from linkgauge.sources.scratch import create_scratch_folder
from linkgauge.sources.tables import Table

STANDARD_FOLDERS = {
    "checkpoints": "checkpoints",
    "deliveries": "deliveries",
    "bronze": "bronze/kpi-readings",
    "accepted": "bronze/accepted",
    "quarantine": "bronze/quarantine",
    "silver": "silver/kpi-windows",
    "backfilled": "silver/backfilled",
    "repaired": "silver/repaired",
    "compacted": "silver/compacted",
    "recent": "silver/recent",
    "archive": "archive/kpi-windows",
    "totals": "archive/totals",
    "staying": "archive/staying",
    "gold": "gold/client-summary",
    "rollups": "silver/rollups",
    "outliers": "models/outliers",
    "forest": "models/isolation-forest",
    "forecasts": "models/forecasts",
    "forecast_models": "models/forecast-models",
}


@dataclass(frozen=True)
class Lake:
    """A data lake layout. ``paths`` overrides individual locations, e.g. to use another bucket."""

    root: str
    format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at ``root``, defaulting to a new scratch folder."""
        return cls(root or create_scratch_folder(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path for ``name``. Non-standard names are treated as live monitors."""
        folder = STANDARD_FOLDERS.get(name, f"monitors/{name}")
        return self.paths.get(name, f"{self.root}/{folder}")

    def table(self, name: str) -> Table:
        return Table(self.path(name), self.format)

    @property
    def checkpoints(self) -> str:
        return self.path("checkpoints")

    @property
    def bronze(self) -> Table:
        return self.table("bronze")

    @property
    def silver(self) -> Table:
        return self.table("silver")

    @property
    def gold(self) -> Table:
        return self.table("gold")

    @property
    def outliers(self) -> Table:
        return self.table("outliers")

    @property
    def forecasts(self) -> Table:
        return self.table("forecasts")


def read_silver(
    spark: SparkSession, silver: Table, since: date | None = None
) -> DataFrame:
    """Read a snapshot of committed Silver windows, optionally starting at a UTC date."""
    snapshot_df = silver.snapshot(spark, SILVER_SCHEMA)
    if since is not None:
        # Filter on the partition column, if present, so that earlier partitions are pruned.
        is_partitioned = "window_date" in snapshot_df.columns
        window_date = (
            col("window_date") if is_partitioned else utc_date("time_window.start")
        )
        snapshot_df = snapshot_df.filter(window_date >= since)
    return snapshot_df.select(*SILVER_KEY, *SILVER_VALUES)


def read_bronze(
    spark: SparkSession, bronze: Table, since: date | None = None
) -> DataFrame:
    """Read a snapshot of committed Bronze readings, optionally starting at a UTC event date."""
    snapshot_df = bronze.snapshot(spark, BRONZE_SCHEMA)
    if since is None:
        return snapshot_df
    return snapshot_df.filter(
        col("event_time") >= timestamp_or_now(datetime.combine(since, time.min))
    )


def read_silver_stream(spark: SparkSession, silver: Table) -> DataFrame:
    """Stream existing and newly committed windows from a Silver table.

    The partition column is declared explicitly, since it cannot be inferred from an empty table.
    """
    return silver.stream(spark, f"{SILVER_SCHEMA}, window_date date").drop(
        "window_date"
    )


def read_bronze_stream(spark: SparkSession, bronze: Table) -> DataFrame:
    """Stream existing and newly committed readings from a Bronze table."""
    return bronze.stream(spark, f"{BRONZE_SCHEMA}, arrival_date date").drop(
        "arrival_date"
    )
