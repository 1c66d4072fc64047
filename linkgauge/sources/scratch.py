"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from linkgauge.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkgauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder under the shared folder and return its path."""
    folder = ManagedFolder(spark, shared_folder(spark), label)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning on later reads.
    """
    return _write_and_read_back(
        frame, create_scratch_folder(frame.sparkSession, "step")
    )


@contextmanager
def stored_for_now(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. Intended for large intermediates."""
    spark = frame.sparkSession
    folder = ManagedFolder(spark, shared_folder(spark), "step")
    try:
        yield _write_and_read_back(frame, folder.path)
    finally:
        folder.remove()


@contextmanager
def cached_for_now(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame to executor disk and unpersist on exit. Lost partitions are recomputed.

    The cache copies arrays in bulk, whereas Parquet would encode and decode each element.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist(blocking=True)


def _write_and_read_back(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder, mode="append")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    DataFrames that read from them must not be used afterwards. Folders created outside a scope
    are not cleaned up.
    """
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        return _write_and_read_back(build_fn(), folder)


def only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply :func:`materialize_with_cleanup` to a job whose first argument is the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: job(spark, *args, **kwargs))

    return wrapper
