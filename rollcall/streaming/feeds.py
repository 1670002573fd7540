"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rollcall.operators.records import first_per_key, union_all
from rollcall.sources import files
from rollcall.sources.partitioned import Partition, PartitionedTable
from rollcall.workspace import materialize

_POLL_SECONDS = 1


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory (oldest files first) or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so turn the file name into a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under ``output``.

    By default, a job processes all available data and stops. If ``every`` is set (e.g.
    ``"1 minute"``), it keeps running with that trigger interval. Restarting with the same
    ``output`` resumes from the checkpoints.
    """

    spark: SparkSession
    output: str
    every: str | None = None

    @abstractmethod
    def writers(self, *inputs: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job in the background."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/progress/{name}"
            )
            for name, writer in self.writers(*inputs).items()
        ]

    def run(self, *inputs: DataFrame) -> DataFrame:
        """Run until termination and return the output table. Stop all queries if any fails."""
        queries = self.start(*inputs)
        try:
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in its first batch, with ``aggregates`` over its rows in that batch.

    Requires update output mode. Unlike ``dropDuplicates``, this combines duplicates before the
    shuffle and lets the caller choose which row of a batch to keep. ``current_timestamp`` is
    constant within a batch and its replay, so a key is new if and only if all its rows have the
    same timestamp.
    """
    timestamped = stream.withColumn("_batch_at", F.current_timestamp())
    is_new = (F.min("_batch_at") == F.max("_batch_at")).alias("_is_new")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def upsert_totals(
    table: PartitionedTable,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> list[Partition]:
    """Idempotently merge a batch into the stored totals and return the affected partitions.

    ``measures`` maps each column to its aggregate function. Each total stores the last ``batch_id``
    applied to it, so a replayed batch is not double-counted.
    """
    group_keys = [table.partition, *keys]
    aggregates = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    metadata = {"batch_id": F.lit(batch_id).cast("bigint"), "is_addition": F.lit(True)}
    batch_totals = materialize(
        batch_df.groupBy(*group_keys).agg(*aggregates).withColumns(metadata)
    )

    def merge_totals(existing: DataFrame) -> DataFrame:
        combined = union_all([existing, batch_totals])
        deduplicated = first_per_key(
            combined, [*group_keys, "batch_id"], F.asc_nulls_first("is_addition")
        )
        totals = deduplicated.groupBy(*group_keys).agg(
            F.max("batch_id").alias("batch_id"), *aggregates
        )
        return totals.hint("rebalance", table.partition)

    affected_partitions = table.partitions_of(batch_totals)
    table.update(affected_partitions, merge_totals)
    return affected_partitions
