"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.files import FileSystem

T = TypeVar("T")

# Thread-local Spark property, inherited by the worker threads of ``run_concurrently``.
_SCRATCH_DIR_KEY = "rollcall.scratch"

# Member names repeat across votings, but too far apart for Snappy's compression window.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rollcall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent = (
        spark.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
        or f"{get_shared_dir(spark)}/rollcall"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables in a temporary directory that is deleted on exit.

    Final results must be written elsewhere before the context exits.
    """
    sc = spark.sparkContext
    scratch_dir = make_unique_path(spark, "scratch")
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    sc.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputing it for each downstream branch."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame, **options: str) -> DataFrame:
    """Write the result of one iteration to Parquet and read it back.

    A checkpoint would inherit the plan's size estimate, which every self-join squares. Reading from
    Parquet gives the next iteration accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, "step")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_records(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use compressed Parquet if there is a ``ballots`` column.

    A checkpoint would store every array in full and allow no column pruning when reading only IDs.
    """
    return (
        materialize_iteration(rows, **COMPACT_PARQUET_OPTIONS)
        if "ballots" in rows.columns
        else materialize(rows)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a performance-only Spark config option, unless it is already set."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
