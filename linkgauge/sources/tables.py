"""File-based tables: the input tables and the layers that the jobs write."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkgauge.sources import files

# The commit log folder in which a streaming file sink records its committed files.
STREAM_LOG = "_spark_metadata"
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[._]|\w+=")


@dataclass(frozen=True)
class Table:
    """A path-based table in Parquet or any other format the session supports, such as Delta."""

    path: str
    format: str = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(
            spark, self.path + ("/_delta_log" if self.format == "delta" else "")
        )

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read from the table root, so that a stream's commit log determines the visible files.

        Given a schema, a table with no data files reads as empty. Delta always uses its own schema.
        """
        schema = None if self.format == "delta" else schema
        return spark.read.load(self.path, format=self.format, schema=schema)

    def read_or_empty(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        if self.exists(spark):
            return self.read(spark, schema)
        return spark.createDataFrame([], schema).limit(0)

    def snapshot(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a point-in-time snapshot that excludes later appends, even when re-evaluated.

        Plain files are listed once, when the DataFrame is created. Delta needs its version pinned.
        """
        if self.format != "delta":
            return self.read(spark, schema)
        version = spark.sql(f"DESCRIBE HISTORY delta.`{self.path}` LIMIT 1").first()[
            "version"
        ]
        return spark.read.load(self.path, format=self.format, versionAsOf=version)

    def stream(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Stream the table's existing rows and any later appends."""
        if self.format == "delta":
            return spark.readStream.load(self.path, format=self.format)
        # The file source accepts only folders and globs, so pass a single file as a glob.
        path = (
            _to_literal_glob(self.path)
            if files.is_file(spark, self.path)
            else self.path
        )
        schema = schema or self.read(spark).schema
        return spark.readStream.load(path, format=self.format, schema=schema)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written rows."""
        self._overwrite(df, partition_by, "static")
        return self.read(df.sparkSession, df.schema).select(df.columns)

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        df.write.save(
            self.path, format=self.format, mode="append", partitionBy=partition_by
        )

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(df, partition_by, "dynamic")

    def _check_replaceable(self, spark: SparkSession) -> None:
        """Reject folders that are not batch output, since overwriting a mistyped path wipes it."""
        if self.format == "delta" or not self.exists(spark):
            return
        for name in files.list_child_names(spark, self.path):
            if name == STREAM_LOG or not _SPARK_OUTPUT_PATTERN.match(name):
                raise ValueError(
                    f"{self.path} holds {name}, so it is not a batch job's output"
                )

    def _overwrite(
        self, df: DataFrame, partition_by: str | None, overwrite_mode: str
    ) -> None:
        self._check_replaceable(df.sparkSession)
        df.write.save(
            self.path,
            format=self.format,
            mode="overwrite",
            partitionBy=partition_by,
            partitionOverwriteMode=overwrite_mode,
        )


def _to_literal_glob(file_path: str) -> str:
    folder, separator, name = file_path.rpartition("/")
    return folder + separator + "{" + re.sub(r"([\\*?\[\]{},])", r"\\\1", name) + "}"
