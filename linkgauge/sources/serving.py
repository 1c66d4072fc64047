"""Serving databases for the dashboard, backed by JDBC, the Spark catalog or a folder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkgauge.functions.numeric import finite_or_null
from linkgauge.sources.scratch import create_scratch_folder
from linkgauge.sources.tables import Table

_LOAD_ATTEMPTS = 3


class ServingDatabase(Protocol):
    def replace(self, table_name: str, df: DataFrame) -> None:
        """Drop the table if it exists and recreate it from ``df``."""

    def read(
        self, spark: SparkSession, table_name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table. ``split_by`` is a time or numeric column for partitioning the read."""

    def count(
        self, spark: SparkSession, table_name: str, flag_col: str | None = None
    ) -> int:
        """Count the table's rows or, if ``flag_col`` is given, only those where it is true."""
        return (
            self.read(spark, table_name)
            .filter(col(flag_col) if flag_col else lit(True))
            .count()
        )


@dataclass(frozen=True)
class JdbcDatabase(ServingDatabase):
    """A database such as PostgreSQL. ``options`` are Spark JDBC options, including credentials."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Overwrite the table, writing NaN and infinity as null since some databases reject them.

        If an executor is lost just after a task commits, the task is retried and inserts duplicate
        rows. The row count is therefore validated, and the table is reloaded on a mismatch.
        """
        sanitized_cols = {
            column: finite_or_null(column)
            for column, dtype in df.dtypes
            if dtype == "double"
        }
        options = self._with(
            dbtable=table_name, numPartitions=self.max_connections, batchsize=10_000
        )
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            df.withColumns(sanitized_cols).write.save(
                format="jdbc", mode="overwrite", **options
            )
            if self.count(df.sparkSession, table_name) == expected_count:
                return
        raise RuntimeError(
            f"{table_name} does not hold the {expected_count} rows that were loaded into it"
        )

    def count(
        self, spark: SparkSession, table_name: str, flag_col: str | None = None
    ) -> int:
        """Push the count down to the database to avoid transferring rows."""
        where_clause = f' WHERE "{flag_col}"' if flag_col else ""
        return self._ask(
            spark, f'SELECT COUNT(*) AS "n" FROM {table_name}{where_clause}'
        ).first()[0]

    def read(
        self, spark: SparkSession, table_name: str, split_by: str | None = None
    ) -> DataFrame:
        partition_options = (
            self._ranges(spark, table_name, split_by) if split_by else {}
        )
        return spark.read.load(
            format="jdbc", **self._with(dbtable=table_name, **partition_options)
        )

    def _ranges(
        self, spark: SparkSession, table_name: str, column: str
    ) -> dict[str, object]:
        query = f'SELECT MIN("{column}") AS "low", MAX("{column}") AS "high" FROM {table_name}'
        bounds_df = self._ask(spark, query)
        low, high = bounds_df.select(
            col("low").cast("string"), col("high").cast("string")
        ).first()
        if low is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.max_connections,
        }

    def _ask(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.load(format="jdbc", **self._with(query=query))

    def _with(self, **options: object) -> dict[str, object]:
        return {"url": self.url, "fetchsize": 10_000, **options, **self.options}


@dataclass(frozen=True)
class CatalogDatabase(ServingDatabase):
    """A database in the session catalog, for dashboards that query through Spark SQL."""

    name: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> CatalogDatabase:
        """Create a database located in the shared scratch folder."""
        name = f"serving_{uuid.uuid4().hex}"
        location = create_scratch_folder(spark, "serving").replace("'", r"\'")
        spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
        return cls(name)

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Overwrite the table at an explicit path, as a catalog may not persist across sessions."""
        location = df.sparkSession.catalog.getDatabase(self.name).locationUri
        df.write.saveAsTable(
            f"{self.name}.{table_name}",
            mode="overwrite",
            path=f"{location}/{table_name}",
        )

    def read(
        self, spark: SparkSession, table_name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a catalog table. ``split_by`` is ignored, since file splits set the parallelism."""
        return spark.table(f"{self.name}.{table_name}")


@dataclass(frozen=True)
class FolderDatabase(ServingDatabase):
    """One table per sub-folder, for dashboards that read the lake's files."""

    folder: str
    format: str = "parquet"

    def replace(self, table_name: str, df: DataFrame) -> None:
        Table(f"{self.folder}/{table_name}", self.format).replace(df)

    def read(
        self, spark: SparkSession, table_name: str, split_by: str | None = None
    ) -> DataFrame:
        return Table(f"{self.folder}/{table_name}", self.format).read(spark)
