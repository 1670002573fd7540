"""Connected components and PageRank on undirected edge lists with columns ``a`` and ``b``."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.lookups import look_up
from rollcall.workspace import materialize, materialize_iteration

# Approximate limit on the number of edges a task holds in memory.
MAX_EDGES_PER_TASK = 1_000_000

_ITERATIONS_PER_CHECKPOINT = 5


def _label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the lowest zero-based node index in its component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(left := labels[a], right := labels[b]):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through this partition's edges."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = [
            pa.table({"node": edges[side], "rank": edges[f"rank_{side}"]})
            for side in "ab"
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["node", "rank"])
            .aggregate([])
            .sort_by("rank")
        )
        a, b = (pc.index_in(edges[side], nodes["node"]).to_numpy() for side in "ab")
        representatives = nodes.take(_label_components(len(nodes), a, b))
        columns = {
            "node": nodes["node"],
            "leader": representatives["node"],
            "rank": representatives["rank"],
        }
        yield from pa.table(columns).to_batches()


def _find_representatives(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    ranks = {f"rank_{side}": F.xxhash64(side, F.lit(seed)) for side in "ab"}
    partitioned = (
        edges.repartitionByRange(n_tasks, "a", "b")
        if n_tasks > 1
        else edges.coalesce(1)
    )
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, rank long"
    candidates = partitioned.withColumns(ranks).mapInArrow(
        _find_local_representatives, schema
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _replace_with_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = look_up(df, representatives.toDF(column, "_leader"), column)
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    Isolated nodes must be given as self-loops. Each iteration ranks the nodes randomly, contracts
    each node into the lowest-ranked node reachable within any one partition, and keeps only the
    edges between different contracted nodes. This shrinks any graph by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), and collapses
    dense graphs immediately. The last iteration is the one in which all edges fit in one task.
    """
    edges, labels = edges.select("a", "b"), None
    for seed in count():
        edges = materialize_iteration(edges)
        n_tasks = math.ceil(edges.count() / max_edges_per_task)
        representatives = materialize_iteration(
            _find_representatives(edges, n_tasks, seed)
        )
        labels = (
            representatives
            if labels is None
            else _replace_with_representatives(labels, "leader", representatives)
        )
        if n_tasks <= 1:
            break
        contracted = _replace_with_representatives(
            _replace_with_representatives(edges, "a", representatives),
            "b",
            representatives,
        )
        edges = contracted.where(F.col("a") != F.col("b")).distinct()
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return look_up(labels, components, "leader").select("node", "component", "size")


def symmetrize_pairs(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return each row, plus a copy with ``a`` and ``b`` swapped if they differ."""
    reversed_pair = F.struct(F.col(b).alias(a), F.col(a).alias(b))
    both_directions = F.inline(F.array_distinct(F.array(F.struct(a, b), reversed_pair)))
    return pairs.select(both_directions, *pairs.drop(a, b).columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node``, not counting self-loops."""
    degree = F.count_if(F.col("a") != F.col("b")).alias("degree")
    return symmetrize_pairs(edges).groupBy(F.col("a").alias("node")).agg(degree)


def _rank_in_tasks(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    def rank_component(component_edges: pd.DataFrame) -> pd.DataFrame:
        sources, nodes = pd.factorize(
            pd.concat([component_edges["a"], component_edges["b"]])
        )
        targets = np.roll(sources, len(component_edges))
        degree = np.bincount(sources)
        score = np.ones(len(nodes))
        for _ in range(iterations):
            score = (
                1 - damping + damping * np.bincount(targets, (score / degree)[sources])
            )
        return pd.DataFrame({"node": nodes, "score": score})

    return edges.groupBy("component").applyInPandas(
        rank_component, "node string, score double"
    )


def _rank_by_joins(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    nodes = degrees(edges)
    directed_edges = materialize_iteration(
        look_up(symmetrize_pairs(edges).withColumnRenamed("a", "node"), nodes, "node")
    )
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    score = 1 - damping + damping * F.sum(F.col("score") / F.col("degree"))
    for iteration in range(1, iterations + 1):
        contributions = look_up(directed_edges, scores, "node").groupBy(
            F.col("b").alias("node")
        )
        scores = contributions.agg(score.alias("score"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize_iteration(scores)
    return scores


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and PageRank ``score`` after ``iterations`` updates.

    Scores start at 1 and only propagate within a component, so each small component runs all its
    iterations in a single task and only large ones need a shuffle per iteration. ``edges`` is read
    several times.
    """
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    components = connected_components(non_loop_edges).withColumnRenamed("node", "a")
    labeled_edges = materialize(look_up(non_loop_edges, components, "a").drop("size"))
    large_components = (
        labeled_edges.groupBy("component")
        .count()
        .where(F.col("count") > max_edges_per_task)
    )
    if large_components.isEmpty():
        scores = _rank_in_tasks(labeled_edges, iterations, damping)
    else:
        small_component_edges = look_up(
            labeled_edges, large_components, "component", "left_anti"
        )
        large_component_edges = look_up(
            labeled_edges, large_components, "component", "left_semi"
        ).select("a", "b")
        scores = _rank_in_tasks(small_component_edges, iterations, damping).union(
            _rank_by_joins(large_component_edges, iterations, damping)
        )
    return (
        degrees(edges)
        .join(scores, "node", "left")
        .fillna({"score": round(1 - damping, 12)})
    )
