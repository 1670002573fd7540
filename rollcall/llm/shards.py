"""Corpus-wide lookups for every window of every text, without a Spark row per window.

Texts are partitioned into *shards* of a few megabytes. Each shard sorts its distinct window hashes
and sends one packed request to each *bucket* of the hash range. A bucket receives the hashes in its
range from all shards and responds in request order, so responses need neither positions nor hashes.
This limits skew: a window shared by a third of the corpus costs only one entry per shard.

All passes over the shards belong to one query plan, so Spark shuffles the texts once and reuses the
shuffle output. All steps are deterministic, so lost output can be recomputed.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import pack_binary, find_run_offsets, unpack_binary

SHARD_BYTES = 4 * 2**20

_SHARDS_PER_TASK = 4


def count_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for the texts of ``docs`` at about ``shard_bytes`` each."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 32
    return max(
        1, math.ceil((docs.select(F.sum(row_bytes)).first()[0] or 0) / shard_bytes)
    )


class Shards:
    """``df`` range-partitioned into ``n_shards`` in ascending order of the 64-bit hash ``by``."""

    def __init__(self, df: DataFrame, by: Column, n_shards: int):
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = max(2 * n_cores, n_shards // _SHARDS_PER_TASK)
        shard_id = F.shiftright((F.shiftright(by, 33) + 2**30) * n_shards, 31).cast(
            "int"
        )
        self._rows = df.withColumn("shard", shard_id).repartition(
            self._n_tasks, "shard"
        )

    def visit(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each shard."""
        return self._rows.groupBy("shard").applyInArrow(lambda rows: func(rows), schema)

    def revisit(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard's rows with its responses and apply ``func`` to both."""
        df = self._rows.toDF(*self._rows.columns)
        cogrouped = df.groupBy("shard").cogroup(responses.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, shard_responses: func(rows, shard_responses), schema
        )

    def answer(
        self, requests: DataFrame, handler: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Run ``handler`` on each bucket's requests, sorted by shard, to get one value per entry."""

        def process_bucket(bucket_requests):
            bucket_requests = bucket_requests.sort_by("shard")
            if bucket_requests["bucket"][0].as_py() < 0:
                values = bucket_requests["key"]
            else:
                values = pack_binary(
                    handler(bucket_requests),
                    unpack_binary(bucket_requests["key"], np.uint32)[1],
                )
            return bucket_requests.select(["shard", "bucket"]).append_column(
                "answer", values
            )

        buckets = requests.repartition(self._n_tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            process_bucket, "shard int, bucket int, answer binary"
        )


def request_schema(*details: str) -> str:
    """Return the output schema of :func:`build_requests` for the given detail columns."""
    return ", ".join(
        ["shard int, bucket int, key binary", *(f"{name} binary" for name in details)]
    )


def build_requests(
    rows: pa.Table,
    hashes: np.ndarray,
    n_buckets: int,
    passthrough: bytes = b"",
    **details: np.ndarray,
) -> pa.Table:
    """Build the requests for the sorted, distinct ``hashes`` of the shard containing ``rows``.

    The upper 32 bits of a hash select the bucket and the lower 32 are sent as ``key``, along with
    one value from each of ``details``. ``passthrough`` is returned to the shard unchanged.
    """
    shard_id = rows["shard"][0].as_py()
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.int32)
    offsets = find_run_offsets(buckets)
    fields = {"key": hashes.astype(np.uint32), **details}
    requests = pa.table(
        {
            "shard": np.full(len(offsets) - 1, shard_id, np.int32),
            "bucket": buckets[offsets[:-1]],
            **{name: pack_binary(values, offsets) for name, values in fields.items()},
        }
    )
    passthrough_rows = (
        [{"shard": shard_id, "bucket": -1 - shard_id, "key": passthrough}]
        if passthrough
        else []
    )
    return pa.concat_tables(
        [requests, pa.Table.from_pylist(passthrough_rows, requests.schema)]
    )


def unpack_responses(responses: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's response values, in the order requested, and its passthrough bytes."""
    responses = responses.sort_by("bucket")
    n_passthrough = pc.sum(pc.less(responses["bucket"], 0), min_count=0).as_py()
    values = responses["answer"][n_passthrough:]
    passthrough = responses["answer"][:n_passthrough]
    return unpack_binary(values, dtype)[0], unpack_binary(passthrough, np.uint8)[0]
