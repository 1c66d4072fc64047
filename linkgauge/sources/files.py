"""File and folder utilities for any Hadoop-compatible file system (HDFS, S3A, local)."""

from __future__ import annotations

import uuid
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with its scheme), as Spark reports it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_under_folder(file_uri: str, qualified_folder: str) -> bool:
    """Return whether a file URI from ``DataFrame.inputFiles`` is under the folder."""
    file = urlsplit(file_uri)
    folder = urlsplit(qualified_folder)
    same_file_system = (file.scheme, file.netloc) == (folder.scheme, folder.netloc)
    return same_file_system and PurePosixPath(unquote(file.path)).is_relative_to(
        folder.path
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def resolve_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve a path through any mount points and return its scheme, authority and path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    uri = file_system.resolvePath(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


class ManagedFolder:
    """A new, uniquely named folder. It is the only kind of path that this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._folder = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        self._file_system.delete(self._folder, True)
