"""Exact link counts for dense clusters (``crowd``) of vectors with too many links to enumerate.

By the triangle inequality, any two vectors within half the threshold angle of a cluster's centroid
are linked. Links within this *core* are therefore counted in linear time, without pairwise
comparison. The remaining *boundary* members are compared with the whole cluster by tiled matrix
multiplication. Each task emits only link counts and a spanning forest.

A vector outside a cluster can link to a member only if its angle to the centroid is at most the
cluster's radius plus the threshold angle. These *external candidates* are also compared with the
whole cluster.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import to_list_array, lengths_to_offsets
from rollcall.llm.neighbour_lists import to_unit_vectors
from rollcall.llm.steps import materialize
from rollcall.operators.lookups import look_up

TILE_SIZE = 2048

# Tolerance so that rounding errors cannot put a vector in the core or exclude a valid candidate.
_MARGIN = 1e-9

_LINKS_SCHEMA = "a long, b long, n_links long"


def _normalize_embeddings(embeddings: pa.Array) -> pa.Array:
    lengths = embeddings.value_lengths().to_numpy()
    vectors = to_unit_vectors(embeddings)
    return to_list_array(
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _centred(members: DataFrame) -> DataFrame:
    """Add each member's ``unit`` vector and ``centre``, the sum of its cluster's unit vectors."""
    normalized = members.withColumn(
        "unit", F.arrow_udf(_normalize_embeddings, "array<double>")("embedding")
    )
    by_dimension = normalized.select("crowd", F.posexplode("unit")).groupBy(
        "crowd", "pos"
    )
    sums = by_dimension.agg(F.sum("col").alias("total")).groupBy("crowd")
    centroid = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
        "centre"
    )
    return look_up(normalized, sums.agg(centroid), "crowd")


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    core_threshold = (math.sqrt((1 + threshold) / 2) + _MARGIN) * F.sqrt(
        _dot("centre", "centre")
    )
    with_centroid = _centred(members)
    return with_centroid.select(
        *members.columns, (_dot("unit", "centre") > core_threshold).alias("in_core")
    )


def _find_spanning_forest_partners(adjacency: np.ndarray) -> np.ndarray:
    """Return one neighbour per linked node, such that these edges preserve connected components.

    Each node maps to its parent in a breadth-first forest, and each root to its first neighbour.
    """
    partners = adjacency.argmax(axis=1)
    is_unvisited = adjacency.any(axis=1)
    while is_unvisited.any():
        frontier = is_unvisited.argmax(keepdims=True)
        while len(frontier):
            is_unvisited[frontier] = False
            reached = adjacency[frontier] & is_unvisited
            children = np.flatnonzero(reached.any(axis=0))
            partners[children] = frontier[reached[:, children].argmax(axis=0)]
            frontier = children
    return partners


def _compare_tiles(threshold: float, table: pa.Table) -> pa.Table:
    """Count each node's links to the other tile in a pair. A tile may be paired with itself."""
    table = table.sort_by("tile")
    nodes, n_rows, tile, other_tile = (
        table[name].to_numpy() for name in ("node", "n_rows", "tile", "other")
    )
    left = slice(np.sum(tile <= other_tile))
    right = slice(np.sum(tile < other_tile), None)
    vectors = to_unit_vectors(table["embedding"])
    adjacency = np.zeros((len(table), len(table)), bool)
    adjacency[left, right] = vectors[left] @ vectors[right].T >= threshold
    adjacency[right, left] |= adjacency[left, right].T
    np.fill_diagonal(adjacency, False)
    n_links = np.einsum("ij,j->i", adjacency, n_rows)
    link_counts = pa.table(
        {
            "a": nodes,
            "b": nodes[_find_spanning_forest_partners(adjacency)],
            "n_links": n_links,
        }
    )
    return link_counts.filter(n_links > 0)


def _compare_tile_pairs(tile_pairs: DataFrame, threshold: float) -> DataFrame:
    groups = tile_pairs.groupBy("crowd", "meeting")
    return groups.applyInArrow(
        lambda table: _compare_tiles(threshold, table), _LINKS_SCHEMA
    )


def count_intra_cluster_links(
    members: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the links within each cluster (``crowd``).

    Each ``node`` represents ``n_rows`` rows with the same ``embedding``. Summing ``n_links`` for a
    node ``a`` gives the total row count of the other members it links to. Each output row has one
    such member as ``b``, and these edges have the same connected components as the full graph. The
    first node of a core has a self-loop.
    """
    members = materialize(_with_core_flag(members, threshold))
    in_core = F.col("in_core")
    cluster_stats = members.groupBy("crowd").agg(
        F.ceil(F.count_if(~in_core) / tile_size).alias("rim_tiles"),
        F.ceil(F.count_if(in_core) / tile_size).alias("core_tiles"),
        F.sum(F.when(in_core, F.col("n_rows"))).alias("core_rows"),
        F.min(F.when(in_core, F.col("node"))).alias("first"),
    )
    with_stats = look_up(members, cluster_stats, "crowd")
    core_links = with_stats.filter(in_core).select(
        "node", "first", F.col("core_rows") - F.col("n_rows")
    )

    # Boundary tiles are numbered first and pair with all tiles; core tiles pair only with them.
    node_hash = F.xxhash64("node")
    n_boundary = F.col("rim_tiles")
    n_core = F.col("core_tiles")
    tile = F.when(in_core, n_boundary + F.pmod(node_hash, n_core)).otherwise(
        F.pmod(node_hash, n_boundary)
    )
    other_tiles = F.sequence(
        F.lit(0), F.when(in_core, n_boundary).otherwise(n_boundary + n_core) - 1
    )
    replicated = with_stats.filter(n_boundary > 0).select(
        "crowd",
        "node",
        "n_rows",
        "embedding",
        tile.alias("tile"),
        F.explode(other_tiles).alias("other"),
    )
    tile_pairs = replicated.withColumn(
        "meeting", F.sort_array(F.array("tile", "other"))
    )
    return _compare_tile_pairs(tile_pairs, threshold).union(core_links)


def _pair_tiles(
    left: DataFrame, right: DataFrame, join_key: str, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides so rows matching on ``join_key`` share exactly one tile pair (``meeting``)."""
    n_tiles = F.ceil(F.count("*") / tile_size)
    tile_counts = left.groupBy(join_key).agg(n_tiles.alias("n_left"))
    tile_counts = materialize(
        tile_counts.join(
            right.groupBy(join_key).agg(n_tiles.alias("n_right")), join_key
        )
    )

    def replicate_rows(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile = F.pmod(F.xxhash64("node"), F.col(f"n_{side}")).alias(side)
        other_tiles = F.explode(
            F.sequence(F.lit(0), F.col(f"n_{other_side}") - 1)
        ).alias(other_side)
        replicated = look_up(df, tile_counts, join_key, "inner").select(
            "*", tile, other_tiles
        )
        return replicated.select(*df.columns, F.array("left", "right")).toDF(
            *df.columns, "meeting"
        )

    return replicate_rows(left, "left", "right"), replicate_rows(right, "right", "left")


def _compute_cluster_bounds(members: DataFrame, threshold: float) -> DataFrame:
    """Compute the minimum dot product (``bar``) a candidate must have with each cluster's ``centre``.

    The cluster id is returned as ``node``.
    """
    clusters = _centred(members).groupBy("space", "crowd", "centre")
    clusters = clusters.agg(F.min(_dot("unit", "centre")).alias("farthest"))
    centroid_norm = F.sqrt(_dot("centre", "centre"))
    radius = F.acos(
        F.greatest(F.try_divide("farthest", centroid_norm) - _MARGIN, F.lit(-1.0))
    )
    search_radius = F.least(radius + math.acos(threshold), F.lit(math.pi))
    min_dot_product = ((F.cos(search_radius) - _MARGIN) * centroid_norm).alias("bar")
    return clusters.select(
        "space", F.col("crowd").alias("node"), "centre", min_dot_product
    )


def _find_external_candidates(nodes: pa.Table, bounds: pa.Table) -> pa.Table:
    """Return the external candidates for each cluster.

    Of any two clusters, only the one with the lower id takes candidates from the other, so they
    are compared once.
    """
    cluster_ids = bounds["node"].to_numpy()
    if not (len(nodes) and len(bounds)):
        return pa.table(dict.fromkeys(("crowd", "node"), cluster_ids[:0]))
    centroids = np.stack(bounds["centre"].to_numpy())
    is_candidate = (
        to_unit_vectors(nodes["embedding"]) @ centroids.T >= bounds["bar"].to_numpy()
    )
    is_candidate &= (
        nodes["crowd"].fill_null(np.iinfo(np.int64).max).to_numpy()[:, None]
        > cluster_ids
    )
    node_indices, cluster_indices = np.nonzero(is_candidate)
    return pa.table(
        {
            "crowd": cluster_ids[cluster_indices],
            "node": nodes["node"].to_numpy()[node_indices],
        }
    )


def count_external_links(
    nodes: DataFrame, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count links in both directions between each cluster and all other nodes in its ``space``.

    ``crowd`` is null for unclustered nodes. Rows are as in :func:`count_intra_cluster_links`.
    """
    members = nodes.filter("crowd IS NOT NULL")
    tiled_nodes, tiled_bounds = _pair_tiles(
        nodes,
        materialize(_compute_cluster_bounds(members, threshold)),
        "space",
        tile_size,
    )
    cogrouped = tiled_nodes.groupBy("space", "meeting").cogroup(
        tiled_bounds.groupBy("space", "meeting")
    )
    candidate_ids = cogrouped.applyInArrow(
        _find_external_candidates, "crowd long, node long"
    )

    columns = "crowd", "node", "n_rows", "embedding"
    candidates = materialize(
        candidate_ids.join(nodes.drop("crowd"), "node").select(*columns)
    )
    tiled_members, candidates = _pair_tiles(
        members.select(*columns), candidates, "crowd", tile_size
    )
    tiled_members = tiled_members.withColumns({"tile": F.lit(0), "other": F.lit(1)})
    candidates = candidates.withColumns({"tile": F.lit(1), "other": F.lit(0)})
    return _compare_tile_pairs(tiled_members.union(candidates), threshold)
