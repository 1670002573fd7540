"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Every vector has a list of its nearest known neighbours, initialised from the leaves of two
random-projection trees. Each pass runs a local join among every node's forward and reverse
neighbours, skipping pairs already compared there, and keeps each node's best results. Links are the
edges at or above the threshold, and a list that holds only links doubles in capacity. When the link
count converges, recall is measured by brute force on a sample; if it is too low, additional trees
supply new candidates and the descent continues.

Identical vectors are deduplicated into one node. Regions where links fill even the longest lists
are treated as dense clusters. :mod:`rollcall.llm.crowds` counts all their internal and external
links exactly, without enumerating the pairs, so a node with a saturated list can stop searching.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm import neighbour_lists as lists
from rollcall.llm.arrays import to_list_array
from rollcall.llm.crowds import count_intra_cluster_links, count_external_links
from rollcall.llm.steps import is_first_in_group, materialize
from rollcall.operators.graphs import connected_components
from rollcall.operators.lookups import look_up
from rollcall.operators.ordering import with_running_total

log = logging.getLogger(__name__)

# With a single tree the leaves would be disconnected, so local joins could never cross them.
_INITIAL_TREES = range(2)

# The descent has converged when link counts grow by at most this fraction over this many passes.
_CONVERGENCE_PASSES = 2
_CONVERGENCE_TOLERANCE = 1e-3


def _hash_embeddings(trees: range) -> Column:
    @F.arrow_udf("array<long>")
    def compute_hashes(embeddings: pa.Array) -> pa.Array:
        vectors = lists.to_unit_vectors(embeddings)
        hashes = np.column_stack(
            [lists.compute_hyperplane_hashes(vectors, tree) for tree in trees]
        )
        return to_list_array(hashes.ravel(), np.arange(len(vectors) + 1) * len(trees))

    return compute_hashes("embedding")


def _nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors and assign ids from 0 that tend to keep similar ones in a space close."""
    grouped = rows.filter("key IS NOT NULL").groupBy("key", "space", "embedding")
    deduplicated = grouped.agg(
        F.count("*").alias("n_rows"), F.min("vec_id").alias("first_id")
    )
    hashed = deduplicated.withColumns(
        {"all": F.lit(0), "code": _hash_embeddings(range(1))[0]}
    )
    numbered = with_running_total(
        hashed, "place", F.lit(1), ["all"], ["space", "code", "key"]
    )
    return numbered.select(*deduplicated.columns, (F.col("place") - 1).alias("node"))


class _Descent:
    """NN-descent steps over one node table. Graphs use the ``neighbour_lists.LISTS`` schema."""

    def __init__(
        self, nodes: DataFrame, n_neighbours: int, longest_list: int, threshold: float
    ):
        self._nodes = nodes.select("node", "space", "embedding", "n_rows")
        self._n_neighbours = n_neighbours
        self._longest = longest_list
        self._threshold = threshold
        self._is_crowded = F.col("n_links") >= longest_list

    def from_trees(self, trees: range) -> DataFrame:
        """Generate neighbour updates from vectors that are close in each tree's sort order."""
        hashed = self._nodes.select(
            "*", F.posexplode(_hash_embeddings(trees)).alias("tree", "code")
        )
        sort_keys = [
            "tree",
            "space",
            "code",
            F.xxhash64("node", "tree", F.lit(trees.start)),
        ]
        compare_leaves = partial(lists.leaf_offers, self._n_neighbours, self._threshold)
        leaves = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        return leaves.mapInArrow(compare_leaves, lists.OFFERS)

    def from_neighbours(self, graph: DataFrame, seed: int) -> DataFrame:
        """Generate neighbour updates from a local join within each node's candidate set.

        Oversized candidate sets are resampled in each pass, with priority for new candidates.
        A vector is shuffled once to each block of hubs where it is in a set with a new candidate.
        """
        active_nodes = graph.filter(~self._is_crowded).select(
            "node", "neighbours", "is_new"
        )
        candidates = active_nodes.mapInArrow(
            partial(lists.claim_seats, seed), lists.SEATS
        )
        assignments = candidates.groupBy("block").applyInArrow(
            lambda table: lists.plan_local_joins(seed, table), lists.VISITS
        )
        cutoff = F.when(self._is_crowded, math.inf).otherwise(F.col("bar")).alias("bar")
        members = graph.join(self._nodes, "node").select("node", "embedding", cutoff)
        local_join = partial(lists.circle_offers, self._n_neighbours, self._threshold)
        blocks = look_up(assignments, members, "node", "inner").groupBy("block")
        return blocks.applyInArrow(lambda table: local_join(table), lists.OFFERS)

    def merge(self, updates: DataFrame, graph: DataFrame | None = None) -> DataFrame:
        """Merge updates into the graph, keeping the best neighbours of each node."""
        if graph is not None:
            updates = updates.union(
                graph.mapInArrow(lists.standing_offers, lists.OFFERS)
            )
        merge_block = partial(lists.merge_offers, self._n_neighbours, self._threshold)
        blocks = updates.groupBy("block")
        longest = self._longest
        return materialize(
            blocks.applyInArrow(lambda table: merge_block(table, longest), lists.LISTS)
        )

    def links(self, graph: DataFrame) -> DataFrame:
        """Return links from ``a`` to ``b``.

        Summing ``n_links`` by ``a`` gives the number of rows of other nodes that ``a`` links to.
        """
        edges = graph.select("node", F.inline(F.arrays_zip("neighbours", "cosines")))
        edges = edges.toDF("a", "b", "cosine")
        weights = self._nodes.select("node", "n_rows").toDF("b", "n_links")
        graph_links = look_up(
            edges.filter(F.col("cosine") >= self._threshold), weights, "b"
        )
        saturated_nodes = graph.filter(self._is_crowded).select(
            F.col("node").alias("b")
        )
        if saturated_nodes.isEmpty():
            return materialize(graph_links.select("a", "b", "n_links"))

        # A node within twice the threshold angle of a saturated node may link to a neighbour
        # that was dropped from the saturated list.
        is_near = F.col("cosine") >= 2 * self._threshold**2 - 1
        cluster_edges = look_up(
            edges.filter(is_near), saturated_nodes, "b", "semi"
        ).select("a", "b")
        clusters = materialize(
            connected_components(cluster_edges).select(
                "node", F.col("component").alias("crowd")
            )
        )
        for endpoint in "ab":
            graph_links = look_up(
                graph_links, clusters.toDF(endpoint, f"crowd_{endpoint}"), endpoint
            )
        n_unclustered_links = F.when(
            F.isnull("crowd_a") & F.isnull("crowd_b"), F.col("n_links")
        ).otherwise(0)
        labelled_nodes = materialize(self._nodes.join(clusters, "node", "left"))
        cluster_links = count_intra_cluster_links(
            labelled_nodes.filter("crowd IS NOT NULL"), self._threshold
        )
        cluster_links = cluster_links.union(
            count_external_links(labelled_nodes, self._threshold)
        )
        return materialize(
            cluster_links.union(graph_links.select("a", "b", n_unclustered_links))
        )

    def audit(self, links: DataFrame, n_probes: int) -> float:
        """Estimate recall against brute-force link counts for a sample of nodes.

        Nodes are stratified by whether they have enough links to fill a list, so that a large
        group cannot hide misses in small ones. Returns the lowest of the macro-averaged (per node)
        and micro-averaged (per link) recalls across the strata.
        """
        probes = materialize(self._nodes.orderBy(F.xxhash64("node")).limit(n_probes))
        count_true_links = partial(lists.count_links, probes.toArrow(), self._threshold)
        expected = self._nodes.mapInArrow(count_true_links, "a long, n_true long")
        found = links.join(F.broadcast(probes.select("node").toDF("a")), "a")
        combined = expected.unionByName(
            found.select("a", "n_links"), allowMissingColumns=True
        ).fillna(0)
        counts = (
            combined.groupBy("a")
            .sum("n_true", "n_links")
            .toDF("a", "n_true", "n_found")
        )
        n_true = F.col("n_true")
        n_found = F.least("n_found", "n_true")
        strata = counts.filter(n_true > 0).groupBy(n_true >= self._longest)
        recalls = strata.agg(
            F.least(F.avg(n_found / n_true), F.sum(n_found) / F.sum(n_true))
        )
        return min((recall for _, recall in recalls.collect()), default=1.0)


def _count_links(graph: DataFrame, n_passes: int) -> np.ndarray:
    """Count and log links and linked nodes. Progress on small groups shows only in the latter."""
    counts = graph.select(
        F.zeroifnull(F.sum("n_links")), F.count_if(F.col("n_links") > 0)
    ).first()
    log.info("after %d passes, %d links are listed for %d vectors", n_passes, *counts)
    return np.array(counts)


def _settle(
    descent: _Descent, min_recall: float, n_probes: int, max_passes: int
) -> tuple[DataFrame, float]:
    """Iterate until the graph converges and meets ``min_recall``; return the links and recall."""
    graph = descent.merge(descent.from_trees(trees := _INITIAL_TREES))
    counts = [_count_links(graph, 0)]
    for seed in range(max_passes):
        graph = descent.merge(descent.from_neighbours(graph, seed), graph)
        counts = [*counts[-_CONVERGENCE_PASSES:], _count_links(graph, seed + 1)]
        if (
            len(counts) <= _CONVERGENCE_PASSES
            or (counts[-1] > counts[0] * (1 + _CONVERGENCE_TOLERANCE)).any()
        ):
            continue
        links = descent.links(graph)
        if (recall := descent.audit(links, n_probes)) >= min_recall:
            return links, recall
        trees = range(trees.stop, 2 * trees.stop)
        counts = counts[-1:]
        graph = descent.merge(descent.from_trees(trees), graph)
    raise RuntimeError(f"the neighbour graph has not settled after {max_passes} passes")


def find_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    n_neighbours: int = 16,
    min_recall: float = 0.99,
    n_probes: int = 2048,
    max_passes: int = 50,
    longest_list: int = lists.LONGEST_LIST,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets ``threshold``.

    Cosines are exact in double precision, so there are no false positives. The search ends when
    recall on ``n_probes`` sampled vectors reaches ``min_recall`` for both large and small groups,
    and raises after ``max_passes``. Each output row has ``vec_id``, ``n_links`` (links to other
    rows), ``component_id`` (the smallest id in its connected component), ``kept`` (true for the row
    with that id) and ``audited_recall``.
    ``longest_list`` bounds memory, not the result: links beyond it are counted instead of stored.

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths do not link. Duplicate rows link to each
    other, and only one of them is kept. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not 0 < n_neighbours <= longest_list:
        raise ValueError("n_neighbours must be above 0 and at most longest_list")
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal keys.
    embedding = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    key_hashes = (F.xxhash64(F.lit(seed), "label", embedding) for seed in range(2))
    rows = vectors.select("vec_id", "label", "embedding").withColumns(
        {
            "key": F.when(is_valid, F.concat_ws("/", *key_hashes)),
            "space": F.xxhash64("label", F.size("embedding")),
        }
    )
    nodes = materialize(_nodes(rows))
    descent = _Descent(nodes, n_neighbours, longest_list, threshold)
    links, recall = _settle(descent, min_recall, n_probes, max_passes)

    link_counts = links.groupBy("a").agg(F.sum("n_links")).toDF("node", "n_outside")
    edges = (
        links.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b").distinct()
    )
    nodes = nodes.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = F.coalesce("n_outside", F.lit(0)) + F.col("n_rows") - 1
    component = F.coalesce("component", "node").alias("component")
    nodes = materialize(
        nodes.select("key", "first_id", component, n_links.alias("n_links"))
    )
    component_ids = nodes.groupBy("component").agg(F.min("first_id").alias("name"))

    joined = look_up(
        rows.select("vec_id", "key"), look_up(nodes, component_ids, "component"), "key"
    )
    component_id = F.coalesce("name", "vec_id")
    is_first_occurrence = F.isnull("key") | is_first_in_group("vec_id", "component")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id.eqNullSafe(F.col("vec_id")) & is_first_occurrence).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )
