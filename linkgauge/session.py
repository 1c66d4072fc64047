"""Helpers to build and configure a SparkSession and to share it across threads."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Session settings required by Delta Lake, in addition to its JARs.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def session_settings(
    table_format: str = "parquet", s3_endpoint: str | None = None
) -> dict[str, str]:
    """Return Spark settings for a table format and an optional S3-compatible ``s3a://`` endpoint.

    Credentials are resolved by the connector's own providers, such as environment variables.
    """
    settings = {
        "spark.sql.session.timeZone": "UTC",
        # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if table_format == "delta":
        settings.update(DELTA_SETTINGS)
    if s3_endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = s3_endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    return settings


def build_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a session, using the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings))
    # Capturing the Python call site of every column takes longer than planning the larger jobs.
    return builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. A streaming query started in the block keeps them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps in parallel threads, so that their Spark jobs share the cluster.

    Returns results in input order. If a step fails, its error is raised after all steps finish.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(step)) for step in steps
        ]
    return [future.result() for future in futures]
