"""Incremental exact deduplication of a corpus ingested in batches.

Each batch writes an immutable *snapshot*: its previously unseen texts and binary fuse filters of
their digests. Later batches are prefiltered against those filters, and only the candidate matches
are compared byte for byte with the stored texts. Duplicates within a batch are grouped separately.
Each filter covers one shard of the digests and is joined to it, so no filter is broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.fuse_filter import FuseFilter, build_filter
from rollcall.llm.steps import (
    is_first_in_group,
    materialize,
    select_documents,
    text_or_empty,
)
from rollcall.operators.lookups import look_up
from rollcall.operators.records import union_all
from rollcall.operators.sizing import broadcast_if_small
from rollcall.schemas import LONG, TEXT, struct
from rollcall.sources.files import read_marker, write_marker
from rollcall.sources.tables import empty_table
from rollcall.workspace import make_unique_path

KEYS_PER_FILTER = 500_000

# Matches every run of ASCII whitespace except a single space, which needs no replacing.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_TEXTS_SCHEMA = "digest long, text string, keep_id long"
_FILTERS_SCHEMA = "shard long, seed long, segment_length long, cells binary"

DigestFunction = Callable[[Column], Column]


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    return F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ")


def _build_shard_filter(digests):
    fuse_filter = build_filter(digests["digest"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": digests["shard"][0].as_py(), **fuse_filter._asdict()}]
    )


def _prefilter_shard(digests, filters):
    digests = digests.select(["digest"])
    if not len(filters):
        return digests.slice(0, 0)
    fuse_filter = FuseFilter(**filters.select(FuseFilter._fields).to_pylist()[0])
    return digests.filter(fuse_filter.may_contain(digests["digest"].to_numpy()))


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts that one batch added, and a filter for each shard of their digests."""

    texts: DataFrame
    filters: DataFrame
    n_shards: int

    @classmethod
    def write(cls, texts: DataFrame, path: str, keys_per_filter: int) -> "Snapshot":
        """Write a snapshot to a new directory. The marker is written last to signal completion."""
        texts = materialize(texts, f"{path}/texts")
        n_shards = max(1, math.ceil(texts.count() / keys_per_filter))
        shards = texts.select(
            "digest", F.pmod("digest", F.lit(n_shards)).alias("shard")
        )
        materialize(
            shards.groupBy("shard").applyInArrow(_build_shard_filter, _FILTERS_SCHEMA),
            f"{path}/filters",
        )
        write_marker(
            texts.sparkSession, f"{path}/snapshot.json", {"n_shards": n_shards}
        )
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Load an existing snapshot from ``path``."""
        marker = read_marker(spark, f"{path}/snapshot.json")
        if marker is None:
            raise FileNotFoundError(f"{path} holds no complete snapshot")
        texts = spark.read.schema(_TEXTS_SCHEMA).parquet(f"{path}/texts")
        return cls(
            texts,
            spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters"),
            **marker,
        )

    def screen(self, digests: DataFrame, n_digests: int) -> DataFrame:
        """Return all ``digests`` stored here, plus false positives at a rate of about 1/256.

        When the input outgrows the snapshot, each filter is replicated across several tasks.
        """
        n_salts = max(1, math.ceil(n_digests / self.n_shards / KEYS_PER_FILTER))
        salted_digests = digests.select(
            "digest",
            F.pmod("digest", F.lit(self.n_shards)).alias("shard"),
            F.pmod(F.hash("digest"), F.lit(n_salts)).alias("lane"),
        )
        salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        filters = self.filters.withColumn("lane", salts).groupBy("shard", "lane")
        cogrouped = salted_digests.groupBy("shard", "lane").cogroup(filters)
        return cogrouped.applyInArrow(_prefilter_shard, "digest long")


def _find_snapshot_matches(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the batch's ``groups`` whose text is in the snapshot, with the stored ``keep_id``."""
    candidates = broadcast_if_small(
        materialize(snapshot.screen(groups.select("digest"), groups.count()))
    )
    incoming, stored = (
        df.join(candidates, "digest", "semi") for df in (groups, snapshot.texts)
    )
    return incoming.join(stored, ["digest", "text"]).select("text_sha256", "keep_id")


def ingest_batch(
    batch: DataFrame,
    snapshots: Sequence[Snapshot],
    path: str,
    keys_per_filter: int = KEYS_PER_FILTER,
    digest: DigestFunction = F.xxhash64,
) -> tuple[DataFrame, Snapshot]:
    """Deduplicate a batch against earlier ``snapshots`` and write its snapshot to a new ``path``.

    Returns one row per distinct text of the batch, with its ``text_sha256``, its ``n_rows`` in the
    batch and the ``keep_id`` of the retained document, along with the new snapshot. Stored documents
    take precedence over those in the batch. ``digest`` must be the function used to build the
    snapshots; a weak hash affects performance but not correctness.
    """
    texts = batch.select(F.col("doc_id").cast("long"), normalized_text().alias("text"))
    first_id = F.min("doc_id").alias("first_id")
    grouped = texts.groupBy("text").agg(first_id, F.count("*").alias("n_rows"))
    hashes = {
        "digest": digest(F.col("text")).cast("long"),
        "text_sha256": F.sha2("text", 256),
    }
    groups = materialize(grouped.withColumns(hashes))

    existing = empty_table(batch.sparkSession, struct(text_sha256=TEXT, keep_id=LONG))
    if snapshots:
        matches = union_all(
            _find_snapshot_matches(groups, snapshot) for snapshot in snapshots
        )
        existing = broadcast_if_small(materialize(matches))
    groups = groups.join(
        existing.withColumn("is_known", F.lit(True)), "text_sha256", "left"
    )
    is_new = F.isnull("is_known")
    keep_id = F.when(is_new, F.col("first_id")).otherwise(F.col("keep_id"))
    groups = groups.withColumn("keep_id", keep_id)
    new_texts = groups.filter(is_new).select("digest", "text", "keep_id")
    snapshot = Snapshot.write(new_texts, path, keys_per_filter)
    return groups.select("text_sha256", "keep_id", "n_rows"), snapshot


def _split_into_batches(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into consecutive id ranges of roughly equal size, with null ids in the last."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        docs.select(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    batches, doc_id = [], F.col("doc_id")
    for boundary in sorted(set(boundaries or ())):
        batches.append(docs.filter(doc_id <= boundary))
        docs = docs.filter((doc_id > boundary) | doc_id.isNull())
    return [*batches, docs]


def find_exact_duplicates(docs: DataFrame, n_batches: int = 2, **options) -> DataFrame:
    """Group documents whose texts are equal after whitespace normalisation.

    The table is ingested in ``n_batches`` by ascending id, so each group retains its smallest id.
    ``options`` are passed to :func:`ingest_batch`. Each output row has ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and the normalised text's ``text_sha256``.

    Null text is treated as empty, and texts are compared in full at any length. A null id is
    retained only if its group has no other id. Duplicate rows all count, and exactly one row per
    group is ``kept``. Other columns are ignored, and an empty table returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    snapshot_dir = make_unique_path(docs.sparkSession, "snapshots")
    results, snapshots = [], []
    for batch_id, batch in enumerate(_split_into_batches(docs, n_batches)):
        result, snapshot = ingest_batch(
            batch, snapshots, f"{snapshot_dir}/{batch_id}", **options
        )
        results.append(result)
        snapshots.append(snapshot)
    groups = union_all(results).groupBy("text_sha256", "keep_id")
    group_sizes = materialize(groups.agg(F.sum("n_rows").alias("group_size")))
    doc_hashes = docs.select(
        "doc_id", F.sha2(normalized_text(), 256).alias("text_sha256")
    )
    doc_hashes = doc_hashes.withColumn(
        "is_first", is_first_in_group("doc_id", "text_sha256")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("is_first")
    return look_up(doc_hashes, group_sizes, "text_sha256").select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    decisions = find_exact_duplicates(docs, **options).select(
        "doc_id",
        F.col("text_sha256").alias("key"),
        F.col("kept").cast("int").alias("copies"),
    )
    return select_documents(docs, decisions, F.sha2(normalized_text(), 256))
