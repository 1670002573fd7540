"""Parquet tables with atomic partition overwrites."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.session import MAX_FILE_WRITERS_SETTING, apply_default
from rollcall.sources import files
from rollcall.sources.retention import retention_of
from rollcall.sources.tables import empty_table
from rollcall.workspace import COMPACT_PARQUET_OPTIONS, setting

IDS_PER_BUCKET_SETTING = "spark.rollcall.idsPerBucket"
_DEFAULT_IDS_PER_BUCKET = 2_048

# Non-numeric keys cannot be bucketed by ID range, so they are hashed into this many buckets.
_N_HASH_BUCKETS = 64

# Must be disabled, or a join on bucket plus other keys reshuffles data already partitioned by bucket.
_CO_PARTITION_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

Partition = int | str

# An uncommitted update: its staging directory suffix and the partitions it writes and drops.
Draft = dict[str, str | list[str]]


class PartitionedTable:
    """A table with one directory per value of ``partition``, a non-null period or bucket column.

    New rows are written once, to a staging directory next to the table. The update is recorded in
    the ``_PENDING`` marker before any partitions are moved. While it is pending, :meth:`read` reads
    each partition from its current location, and the next update completes any remaining moves. A
    crash at any point therefore leaves either the old or the new table state. Replaced partitions
    are archived per update under ``<path>.history``; see :mod:`rollcall.sources.retention`.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._marker = f"{path}/_PENDING"

    @cached_property
    def _files(self) -> files.FileSystem:
        return files.FileSystem(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._files.exists(self._marker)

    def read(
        self,
        partitions: Sequence[Partition] | None = None,
        pending: Draft | None = None,
    ) -> DataFrame:
        """Read all or selected partitions, optionally with a ``pending`` update applied."""
        df = self._scan(self.path, partitions if self.exists() else [])
        if pending := pending or files.read_marker(self.spark, self._marker):
            is_stale = (
                F.col(self.partition).cast("string").isin(self._outdated(**pending))
            )
            df = df.filter(~is_stale).union(
                self._scan(self.path + pending["draft"], partitions)
            )
        return df

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``, at most one per period or bucket."""
        return sorted(
            row[0] for row in df.select(self.partition).dropna().distinct().collect()
        )

    def load(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``df``, unless ``validate`` raises on the staged data."""
        self._finish()
        self.publish(self.draft(self._present(self.path), df, validate))

    def update(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite only ``partitions`` with the result of applying ``transform`` to their rows."""
        self._finish()
        if partitions or not self.exists():
            self.publish(self.draft(partitions, transform(self.read(partitions))))

    def draft(
        self,
        partitions: Sequence[Partition],
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> Draft:
        """Stage ``df`` as the replacement for ``partitions`` and return the pending update."""
        writer = df.select(*self.schema.names).write.partitionBy(self.partition)
        apply_default(df.sparkSession, MAX_FILE_WRITERS_SETTING)
        with files.draft_beside(self.spark, self.path) as staging_suffix:
            with setting(df.sparkSession, _CO_PARTITION_KEYS_SETTING, "false"):
                writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
                    self.path + staging_suffix
                )
            if validate:
                validate(self._scan(self.path + staging_suffix))
        written_partitions = self._present(self.path + staging_suffix)
        dropped_partitions = sorted({*map(str, partitions)} - {*written_partitions})
        return {
            "draft": staging_suffix,
            "filled": written_partitions,
            "emptied": dropped_partitions,
        }

    def publish(self, pending: Draft) -> None:
        """Commit a staged update. This is a no-op if it has already been committed."""
        if not self._files.exists(staging_path := self.path + pending["draft"]):
            return
        if self._files.exists(self.path):
            files.write_marker(self.spark, self._marker, pending)
            self._finish()
        else:
            files.write_marker(self.spark, f"{staging_path}/_PENDING", {})
            self._files.move(staging_path, self.path)
        written, dropped = (
            map(self._folder, pending[key]) for key in ("filled", "emptied")
        )
        retention_of(self.path).note_update(
            self.spark, self._history(pending), written, dropped
        )

    def _history(self, pending: Draft) -> str:
        return f"{self.path}.history/{pending['draft'].lstrip('.')}"

    def _finish(self) -> None:
        if not (pending := files.read_marker(self.spark, self._marker)):
            return
        staging_path = self.path + pending["draft"]
        self._files.make_folder(f"{staging_path}/_replaced")
        for dir_name in map(self._folder, self._outdated(**pending)):
            if self._files.exists(f"{self.path}/{dir_name}"):
                self._files.move(
                    f"{self.path}/{dir_name}", f"{staging_path}/_replaced/{dir_name}"
                )
            if self._files.exists(f"{staging_path}/{dir_name}"):
                self._files.move(
                    f"{staging_path}/{dir_name}", f"{self.path}/{dir_name}"
                )
        files.write_marker(self.spark, self._marker, {})
        self._files.make_folder(f"{self.path}.history")
        self._files.move(staging_path, self._history(pending))

    def _outdated(self, draft: str, filled: list[str], emptied: list[str]) -> list[str]:
        """Return the partitions that a pending update drops or has yet to move out of staging."""
        staging_path = self.path + draft
        return emptied + [
            value
            for value in filled
            if self._files.exists(f"{staging_path}/{self._folder(value)}")
        ]

    def _folder(self, value: Partition) -> str:
        return f"{self.partition}={value}"

    def _present(self, path: str) -> list[str]:
        prefix = self._folder("")
        names = self._files.names_in(path) if self._files.exists(path) else ()
        if any(name.endswith(".parquet") for name in names):
            raise FileExistsError(
                f"{path} holds a table that has no {self.partition} folders"
            )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def _scan(
        self, path: str, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read only the requested partitions, so file listing cost does not grow with the table."""
        requested_paths = [
            f"{path}/{self._folder(value)}" for value in partitions or ()
        ]
        paths = list(
            filter(
                self._files.exists, [path] if partitions is None else requested_paths
            )
        )
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", path)
        return reader.parquet(*paths).select(*self.schema.names)


class BucketedTable(PartitionedTable):
    """A table with the columns of ``schema``, partitioned by a ``bucket`` derived from ``key``.

    Each bucket covers an ID range, so bucket size is bounded, the bucket count grows with the
    table, and a batch of recent IDs touches only the last few buckets. The range width is read from
    ``spark.rollcall.idsPerBucket`` at table creation and never changes. The width is divided by
    ``weight``, so tables with many rows per key can use proportionally narrower ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        weight: int = 1,
    ) -> None:
        super().__init__(
            spark, path, schemas.struct(schema, bucket=schemas.LONG), "bucket"
        )
        self.key = key
        self._weight = weight

    @cached_property
    def bucket(self) -> Column:
        """The column expression that assigns each row to a bucket. Non-numeric keys are hashed."""
        marker_path = f"{self.path}.ranges"
        if (width := files.read_marker(self.spark, marker_path)) is None:
            if self.exists():
                raise FileNotFoundError(
                    f"{marker_path} is missing, so rows cannot be told their bucket"
                )
            n_ids = int(
                self.spark.conf.get(
                    IDS_PER_BUCKET_SETTING, str(_DEFAULT_IDS_PER_BUCKET)
                )
            )
            files.write_marker(
                self.spark, marker_path, width := max(n_ids // self._weight, 1)
            )
        range_bucket = F.call_function(
            "div", F.col(self.key).try_cast("bigint"), F.lit(width)
        )
        return F.coalesce(
            range_bucket, -1 - F.pmod(F.xxhash64(self.key), F.lit(_N_HASH_BUCKETS))
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column to ``df``, which must contain the key column."""
        return df.withColumn("bucket", self.bucket)
