"""Near-duplicate text detection: weighted MinHash LSH over TF-IDF shingles, verified exactly.

Texts that share an LSH band are candidates, and candidates that meet the similarity threshold are
linked. Duplicate clusters are the connected components of those links, found in two passes without
enumerating the pairs of a large bucket. The first pass compares each text only with the
representative of each of its buckets, which connects most duplicates. The second pass handles
buckets that still span several components: their texts are grouped into tiles of bounded size, and
tiles that share such a bucket are compared in a task. It skips only pairs that are already in one
component or whose weights rule out the threshold, so no link between components is lost.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import lengths_to_offsets, concat_ranges, unpack_binary
from rollcall.llm.shards import SHARD_BYTES
from rollcall.llm.shingles import sketch_texts
from rollcall.llm.steps import (
    is_first_in_group,
    materialize,
    select_documents,
    text_key,
    text_or_empty,
)
from rollcall.llm.weighted_minhash import WeightedSampler, weighted_intersections
from rollcall.operators.graphs import connected_components
from rollcall.operators.lookups import look_up

# Approximate tile size limits: number of texts, and total weight for tiles of long texts.
_TEXTS_PER_TILE = 200
_WEIGHT_PER_TILE = 300_000


class _SketchTile:
    """A batch of sketches, each labelled with its current component id in ``name``."""

    def __init__(self, sketches: pa.StructArray):
        self.names = sketches.field("name").to_numpy(zero_copy_only=False)
        self.totals = sketches.field("total").to_numpy()
        self.bands = (
            sketches.field("bands").flatten().to_numpy().reshape(len(sketches), -1)
        )
        self._shingles, self._bounds = unpack_binary(
            sketches.field("shingles"), np.uint64
        )
        self._weights = unpack_binary(sketches.field("weights"), np.float32)[0]
        self.shared = np.add.reduceat(
            self._weights, self._bounds[:-1], dtype=np.float64
        )

    def sets(
        self, texts: np.ndarray | list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingles, weights and offsets of the texts at the given indices."""
        lengths = np.diff(self._bounds)[texts]
        indices = concat_ranges(self._bounds[texts], lengths)
        return (
            self._shingles[indices],
            self._weights[indices],
            lengths_to_offsets(lengths),
        )


def _compare_tiles(
    left: _SketchTile, right: _SketchTile, threshold: float
) -> Iterator[tuple[str, str]]:
    """Verify the candidate pairs of two tiles, yielding only links that merge two components."""
    min_intersection = (
        (left.totals[:, None] + right.totals) * threshold / (1 + threshold)
    )
    is_candidate = np.minimum(left.shared[:, None], right.shared) >= min_intersection
    is_candidate &= (left.bands[:, None] == right.bands).any(axis=2)
    labels = np.unique(np.append(left.names, right.names), return_inverse=True)[1]
    left_labels, right_labels = np.split(labels, [len(left.names)])
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[i] & (right_labels != left_labels[i]))
        intersections = weighted_intersections(
            *left.sets([i])[:2], *right.sets(candidates)
        )
        for j in candidates[intersections >= min_intersection[i, candidates]]:
            if right_labels[j] != left_labels[i]:
                labels[labels == right_labels[j]] = left_labels[i]
                yield left.names[i], right.names[j]


def _verify_candidates(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = (
            (_SketchTile(row.values) for row in batch[side])
            for side in ("guests", "hosts")
        )
        if links := [
            link for pair in zip(*tiles) for link in _compare_tiles(*pair, threshold)
        ]:
            yield pa.record_batch(list(zip(*links)), ["a", "b"])


def _links(tile_pairs: DataFrame, tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare each (``guest``, ``host``) pair of tiles and return the verified links."""
    for side in ("guest", "host"):
        tile_pairs = look_up(tile_pairs, tiles.toDF(side, f"{side}s"), side, "inner")
    verify = partial(_verify_candidates, threshold)
    return tile_pairs.select("guests", "hosts").mapInArrow(verify, "a string, b string")


def _link_to_representatives(sketches: DataFrame, threshold: float) -> DataFrame:
    members = sketches.select(
        F.col("node").alias("guest"), F.explode("bands").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("guest").alias("host"), F.count("*").alias("n")
    )
    pairs = look_up(members, buckets.filter("n > 1"), "bucket", "inner").filter(
        "guest != host"
    )
    singleton_tiles = sketches.select(
        "node", F.array(F.struct("*", F.col("node").alias("name")))
    )
    return _links(pairs.select("guest", "host").distinct(), singleton_tiles, threshold)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each node a ``tile``, grouping nodes by the largest component in their buckets."""
    nodes = members.groupBy("node", "rank", "total").agg(F.max("top").alias("home"))
    nodes = nodes.withColumn(
        "area", F.concat_ws("/", "home.name", F.col("rank") == F.col("home"))
    )
    n_tiles = F.ceil(
        F.count("*") / _TEXTS_PER_TILE + F.sum(F.ceil("total")) / _WEIGHT_PER_TILE
    )
    with_tile_counts = look_up(
        nodes, nodes.groupBy("area").agg(n_tiles.alias("n_tiles")), "area"
    )
    tile = F.concat_ws("/", "area", F.pmod(F.xxhash64("node"), "n_tiles"))
    return with_tile_counts.select("node", "rank.name", tile.alias("tile"))


def _link_components(
    sketches: DataFrame, classes: DataFrame, threshold: float
) -> DataFrame:
    size = F.coalesce("size", F.lit(1))
    component_id = F.coalesce("component", "node")
    rank = F.struct(size.alias("size"), component_id.alias("name"))
    nodes = sketches.select("node", "total", "bands").join(classes, "node", "left")
    nodes = nodes.withColumn("rank", rank)
    members = nodes.select("node", "total", "rank", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.max("rank").alias("top"), F.min("rank").alias("low")
    )
    members = materialize(
        look_up(members, buckets.filter("low < top").drop("low"), "bucket", "inner")
    )

    node_tiles = materialize(_assign_tiles(members))
    tiled_members = members.join(node_tiles, "node")
    # In any cross-component pair, at least one side is outside the bucket's largest component.
    probe_tiles = (
        tiled_members.filter("rank < top")
        .select("bucket", F.col("tile").alias("other"))
        .distinct()
    )
    tile_pairs = probe_tiles.join(
        tiled_members.select("bucket", "tile").distinct(), "bucket"
    ).select(
        F.least("tile", "other").alias("guest"),
        F.greatest("tile", "other").alias("host"),
    )
    tiles = sketches.join(node_tiles, "node").groupBy("tile")
    tiles = materialize(
        tiles.agg(F.collect_list(F.struct("name", *sketches.columns)).alias("texts"))
    )
    return _links(tile_pairs.distinct(), tiles, threshold)


def _find_duplicate_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one link."""
    links = materialize(_link_to_representatives(sketches, threshold))
    cross_links = _link_components(sketches, connected_components(links), threshold)
    return connected_components(links.union(materialize(cross_links))).select(
        "node", "component"
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 24,
    band_size: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster documents linked by a weighted Jaccard similarity of at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` lower-cased words; a shorter text is one shingle. With
    the default bands, the false negative rate at exactly 0.8 is 1 in 14,000, and no pair below the
    threshold is linked. Each output row has ``doc_id``, ``class_id`` (the smallest id in its
    cluster), ``class_size``, ``kept`` (true for one row per cluster) and ``text_key`` (the hash of
    its exact text).

    Null, empty and blank texts form one cluster. Texts are never truncated. Exact duplicates and
    repeated rows count once in the frequencies and share a cluster. ``class_id`` is null only if
    all ids in the cluster are null. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed_docs = docs.select(
        "doc_id", text_key().alias("node"), text_or_empty().alias("text")
    )
    rows = materialize(
        hashed_docs.select(
            "doc_id", "node", (F.octet_length("text") + 32).alias("n_bytes")
        )
    )
    text_sizes = rows.select("node", "n_bytes").distinct()
    n_texts, n_bytes = text_sizes.select(F.count("*"), F.sum("n_bytes")).first()
    n_shards = max(1, math.ceil((n_bytes or 0) / shard_bytes))

    sampler = WeightedSampler(n_bands, band_size)
    texts = hashed_docs.drop("doc_id")
    sketches = materialize(
        sketch_texts(texts, n_texts, n_shards, shingle_words, threshold, sampler)
    )
    rows = look_up(rows, _find_duplicate_components(sketches, threshold), "node")
    rows = materialize(
        rows.select(
            "doc_id", "node", F.coalesce("component", "node").alias("component")
        )
    )

    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "node")).alias(
        "first"
    )
    clusters = rows.groupBy("component").agg(
        representative, F.count("*").alias("class_size")
    )
    is_representative = F.expr("doc_id <=> first.doc_id AND node = first.node")
    return look_up(rows, clusters, "component").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (is_representative & is_first_in_group("doc_id", "node")).alias("kept"),
        F.col("node").alias("text_key"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster found by :func:`find_near_duplicates`, with all its columns."""
    decisions = find_near_duplicates(docs, **options).select(
        "doc_id",
        F.col("text_key").alias("key"),
        F.col("kept").cast("int").alias("copies"),
    )
    return select_documents(docs, decisions, text_key())
