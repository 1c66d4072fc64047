"""Distributed file listing, for storage systems that do not publish an inventory."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlencode

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, timestamp_millis
from pyspark.sql.pandas.types import from_arrow_schema

from linkgauge.session import shuffle_partitions
from linkgauge.sources import files
from linkgauge.sources.scratch import materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "millis": pa.int64(),
        "size_bytes": pa.int64(),
    }
)


def list_files(
    spark: SparkSession, folder: str, layer: str, key_prefix: str = ""
) -> DataFrame:
    """List files recursively, keyed by ``key_prefix`` plus their path relative to the folder.

    Returns an empty DataFrame if the folder does not exist. Spark's file sources skip empty files
    and commit logs, which also indicate write activity. Tasks therefore list the storage through
    Arrow, one directory level at a time, and each level is materialized.
    For an object store, the executors need its credentials in their environment.
    """
    entries_df = spark.createDataFrame([], from_arrow_schema(_ENTRY_SCHEMA)).limit(0)
    if files.exists(spark, folder):
        fs_uri, root = _resolve_arrow_location(spark, folder)
        pending_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
        while pending_count := pending_df.count():
            num_partitions = min(pending_count, shuffle_partitions(spark))
            children_df = materialize(
                _list_children(pending_df.repartition(num_partitions), fs_uri, root)
            )
            entries_df = entries_df.union(children_df)
            pending_df = children_df.where("is_folder").select("path")
    return entries_df.where("NOT is_folder").select(
        concat(lit(key_prefix), "path").alias("object_key"),
        lit(layer).alias("layer"),
        timestamp_millis("millis").alias("modified_at"),
        "size_bytes",
    )


def _resolve_arrow_location(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the folder's Arrow file system URI and its path within that file system."""
    scheme, authority, path = files.resolve_path(spark, folder)
    path = path.rstrip("/") + "/"
    if scheme in ("s3", "s3a"):
        endpoint = spark.conf.get("spark.hadoop.fs.s3a.endpoint", None)
        query_string = urlencode({"endpoint_override": endpoint} if endpoint else {})
        return f"s3://{authority}?{query_string}", authority + path
    return f"{scheme}://{authority}/", authority + path if scheme == "gs" else path


def _list_children(folders_df: DataFrame, fs_uri: str, root: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(fs_uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                {
                    "path": entry.path.removeprefix(root),
                    "is_folder": entry.type == FileType.Directory,
                    "millis": (entry.mtime_ns or 0) // 1_000_000,
                    "size_bytes": entry.size,
                }
                for entry in file_system.get_file_info(
                    FileSelector(root + folder, True)
                )
                # Skip the hidden checksum file that Hadoop writes next to each local file.
                if not (entry.base_name.startswith(".") and entry.extension == "crc")
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    return folders_df.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
