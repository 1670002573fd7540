"""Directory and marker file utilities for Hadoop-compatible file systems."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """A reusable wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.system = self.location(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self.system.exists(self.location(path))

    def names_in(self, path: str) -> set[str]:
        """List the file and subdirectory names in a directory, non-recursively."""
        return {
            entry.getPath().getName()
            for entry in self.system.listStatus(self.location(path))
        }

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self.system.mkdirs(self.location(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if not self.system.rename(self.location(source), self.location(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories created by the current run."""
        self.system.delete(self.location(path), True)


def task_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a local, HDFS, S3, GCS or Azure URI to a PyArrow file system and path in a task."""
    return arrow_fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    fs = FileSystem(spark, path)
    return fs.system, fs.location(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return FileSystem(spark, path).exists(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an empty one, and return its fully qualified URI."""
    fs = FileSystem(spark, path)
    fs.make_folder(path)
    if fs.names_in(path):
        raise FileExistsError(f"{path} is not empty")
    return address(spark, path)


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging directory suffix for ``path``; delete that directory on error."""
    suffix = f".draft-{uuid.uuid4().hex}"
    try:
        yield suffix
    except Exception:
        FileSystem(spark, path).remove(path + suffix)
        raise


def fingerprint(spark: SparkSession, path: str) -> list[int | None] | None:
    """Return the file count, total size and latest mtime at ``path``, or ``None`` if missing."""
    if not exists(spark, path):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    last_modified = F.unix_millis(F.max("modificationTime"))
    return list(files_df.select(F.count("*"), F.sum("length"), last_modified).first())


def write_marker(spark: SparkSession, path: str, content: Any) -> None:
    """Create or overwrite a marker file with ``content`` as JSON."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON marker file; return ``None`` if missing or truncated by an interrupted write."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
