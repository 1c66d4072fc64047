"""Load the dashboard's four relational serving tables and audit their row counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkgauge.layers.silver import with_window_start, with_window_struct
from linkgauge.session import run_concurrently
from linkgauge.sources.serving import ServingDatabase


@dataclass(frozen=True)
class ServingTable:
    """A serving table's name, partition column for reads and flag column counted by the audit."""

    name: str
    split_by: str | None = None
    flag: str | None = None


# Tables queried by the dashboard. The order must match the fields of PublishedTables.
SERVING_TABLES = (
    ServingTable("silver_kpis", "window_start"),
    ServingTable("gold_resume_client"),
    ServingTable("ml_anomalies", "window_start", "is_outlier"),
    ServingTable("ml_predictions", "forecast_time", "any_alert"),
)
_AUDIT_SCHEMA = pa.schema(
    {"table_name": "string", "row_count": "int64", "flagged_count": "int64"}
)


class PublishedTables(NamedTuple):
    silver: DataFrame
    gold: DataFrame
    outliers: DataFrame
    forecasts: DataFrame


def load(database: ServingDatabase, tables: PublishedTables) -> None:
    """Overwrite the four serving tables.

    Each table is fully overwritten, but the four writes do not share a transaction. Pass
    materialized DataFrames so that no table is left empty while a model is being fitted.
    """
    spark = tables.silver.sparkSession
    loads = zip(
        SERVING_TABLES, tables._replace(silver=with_window_start(tables.silver))
    )
    run_concurrently(
        spark, *(partial(database.replace, table.name, df) for table, df in loads)
    )


def publish(database: ServingDatabase, tables: PublishedTables) -> DataFrame:
    """Write the tables with :func:`load` and return the result of :func:`audit_row_counts`."""
    load(database, tables)
    return audit_row_counts(tables.silver.sparkSession, database)


def read_published(spark: SparkSession, database: ServingDatabase) -> PublishedTables:
    """Read the four serving tables with the schemas that the reports expect."""
    silver, *others = (
        database.read(spark, table.name, table.split_by) for table in SERVING_TABLES
    )
    return PublishedTables(with_window_struct(silver), *others)


def audit_row_counts(spark: SparkSession, database: ServingDatabase) -> DataFrame:
    """Return the database's row and flagged-row counts per table, plus the total row count."""

    def count_rows(table: ServingTable) -> tuple[str, int, int | None]:
        has_flag = table.flag and table.flag in database.read(spark, table.name).columns
        flagged_count = (
            database.count(spark, table.name, table.flag) if has_flag else None
        )
        return table.name, database.count(spark, table.name), flagged_count

    rows = run_concurrently(
        spark, *(partial(count_rows, table) for table in SERVING_TABLES)
    )
    rows.append(("total", sum(count for _, count, _ in rows), None))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=_AUDIT_SCHEMA)
    )
