"""Near-duplicate vectors, against the cosines of all pairs."""

import logging
import math

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import near_vectors, neighbour_lists
from rollcall.llm.crowds import count_intra_cluster_links, count_external_links
from rollcall.llm.near_vectors import find_near_vectors
from tests.llm.corpus import (
    components,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(points, labels):
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    is_link = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    names = components(len(points), zip(*np.nonzero(np.triu(is_link, 1))))
    return [
        (at, int(is_link[at].sum()) - 1, name, at == name)
        for at, name in enumerate(names)
    ]


def search(spark, points, labels, **options):
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    return find_near_vectors(table(spark, rows, VECTORS_SCHEMA), **options)


def test_agrees_with_brute_force(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(1200, 24))
    # Single vectors, pairs near the threshold, a loose group, a group larger than a leaf, copies.
    groups = [(centres, 0), (centres[:200], 0.2), (centres[[200] * 80], 0.13)]
    groups += [(centres[[201] * 400], 0.03), (centres[[202] * 50], 0)]
    points = np.vstack(
        [it + noise * random.normal(size=it.shape) for it, noise in groups]
    )
    labels = (random.random(len(points)) < 0.2).astype(int)
    found = search(spark, points, labels)
    assert to_sorted_tuples(found) == to_sorted_tuples(
        (*row, 1.0) for row in brute_force(points, labels)
    )


def test_the_descent_finds_the_links_that_the_first_graph_lacks(
    spark, monkeypatch, caplog
):
    planted = []
    plant = near_vectors._Descent.from_trees

    def recorded(descent, trees):
        planted.extend(trees)
        return plant(descent, trees)

    monkeypatch.setattr(near_vectors._Descent, "from_trees", recorded)
    # With small leaves, a few thousand vectors need trees as deep as a large table does.
    monkeypatch.setattr(neighbour_lists, "LEAF", 32)
    random = np.random.default_rng(9)
    # Pairs just above the threshold, among vectors too wide to link by chance.
    axes = np.linalg.qr(random.normal(size=(3000, 32, 2)))[0]
    points = np.vstack([axes @ [1, 0], axes @ [0.9801, math.sqrt(1 - 0.9801**2)]])
    with caplog.at_level(logging.INFO, near_vectors.__name__):
        found = search(spark, points, np.zeros(len(points), int))
    n_found = found.filter("n_links = 1 AND component_id = vec_id % 3000").count()
    _, n_at_first, _ = caplog.records[0].args
    assert (
        n_at_first < 0.9 * len(points)
        and n_found >= 0.99 * len(points)
        and planted == [0, 1]
    )


def test_the_audit_adds_trees_until_the_recall_is_reached(spark):
    random = np.random.default_rng(1)
    points = np.tile(random.normal(size=(600, 48)), (2, 1)) + 0.11 * random.normal(
        size=(1200, 48)
    )
    labels = np.zeros(len(points), int)
    with pytest.raises(RuntimeError, match="not settled"):
        search(spark, points, labels, n_neighbours=1, min_recall=1.0, max_passes=1)
    found = search(spark, points, labels, n_neighbours=1, min_recall=0.97).collect()
    recall = sum(row.n_links for row in found) / sum(
        row[1] for row in brute_force(points, labels)
    )
    assert 0.97 <= recall == pytest.approx(found[0].audited_recall)


@pytest.mark.parametrize("n_links, room", [(0, 4), (3, 4), (4, 8), (15, 16), (16, 32)])
def test_a_saturated_list_is_enlarged(n_links, room):
    cosines = np.where(np.arange(50) < n_links, 0.99, 0.5)
    offers = neighbour_lists.pack_neighbour_updates(
        np.full(50, 99), np.arange(50), cosines
    )
    (merged,) = neighbour_lists.merge_offers(4, 0.98, pa.table(offers)).to_pylist()
    assert (merged["n_links"], merged["neighbours"]) == (n_links, list(range(room)))


def test_an_overfull_list_draws_from_near_and_far_links():
    cosines = np.repeat([0.999, 0.985, 0.5], 100)
    offers = neighbour_lists.pack_neighbour_updates(
        np.full(300, 999), np.arange(300), cosines
    )
    (merged,) = neighbour_lists.merge_offers(
        4, 0.98, pa.table(offers), longest=32
    ).to_pylist()
    assert merged["n_links"] == len(set(merged["neighbours"])) == 32
    assert merged["cosines"] == cosines[merged["neighbours"]].tolist()
    assert set(merged["cosines"]) == {0.999, 0.985}


def get_hub_assignments(arcs, batch_size, seed=0):
    """The (hub, node, is_new) of all seats, given each node's {neighbour: is_new}."""
    rows = [
        {"node": node, "neighbours": [*listed], "is_new": [*listed.values()]}
        for node, listed in arcs.items()
    ]
    batches = pa.Table.from_pylist(rows).to_batches(batch_size)
    claims = pa.Table.from_batches(neighbour_lists.claim_seats(seed, batches))
    blocks = claims["block"].to_numpy()
    planned = (
        neighbour_lists.plan_local_joins(seed, claims.filter(blocks == it))
        for it in {*blocks}
    )
    return sorted(
        (
            visit["block"] * neighbour_lists.BLOCK + seat // 2,
            visit["node"],
            bool(seat % 2),
        )
        for visit in pa.concat_tables(planned).to_pylist()
        for seat in np.frombuffer(visit["seats"], np.int16).tolist()
    )


def test_a_circle_seats_listed_and_listing_nodes_once_if_any_is_new():
    random = np.random.default_rng(10)
    nodes = range(2**40, 2**40 + 6000, 100)
    arcs = {
        a: {
            b: random.random() < 0.1 for b in random.choice(nodes, 6).tolist() if b != a
        }
        for a in nodes
    }
    seats = [
        (a, b, arcs[a].get(b, False) or arcs[b].get(a, False))
        for a in nodes
        for b in nodes
        if b in arcs[a] or a in arcs[b]
    ]
    held = {hub for hub, _, is_new in seats if is_new}
    assert 0 < len(held) < len(nodes)
    assert get_hub_assignments(arcs, batch_size=7) == [
        seat for seat in seats if seat[0] in held
    ]
    assert get_hub_assignments({1: {2: False}, 2: {1: False}}, batch_size=7) == []


def test_a_hub_that_all_list_draws_newcomers_first_however_the_lists_are_batched():
    arcs = {node: {0: node % 300 == 0} for node in range(1, 3001)}
    seats = get_hub_assignments(arcs, batch_size=3000)
    circle = [is_new for hub, _, is_new in seats if hub == 0]
    assert (len(circle), sum(circle)) == (neighbour_lists.CIRCLE, 10)
    assert (
        get_hub_assignments(arcs, batch_size=70)
        == seats
        != get_hub_assignments(arcs, batch_size=3000, seed=1)
    )


def test_short_lists_lose_no_link_of_a_crowd(spark):
    random = np.random.default_rng(2)
    axes = np.eye(24)
    # Two tight groups that link to each other, a loose one with a fringe, and single vectors.
    groups = [(axes[0], 300, 0.002), (axes[0] + 0.15 * axes[1], 300, 0.002)]
    groups += [(axes[2], 700, 0.032), (axes[3], 300, 1)]
    points = np.vstack(
        [it + noise * random.normal(size=(n, 24)) for it, n, noise in groups]
    )
    points = np.vstack([points, points[::7]])
    labels = np.zeros(len(points), int)
    found = search(spark, points, labels, longest_list=16)
    assert to_sorted_tuples(found) == to_sorted_tuples(
        (*row, 1.0) for row in brute_force(points, labels)
    )


def make_points_on_arc(groups, seed):
    """Per (angle, size), that many near copies of the point at that angle on one great circle."""
    angles = np.repeat(*zip(*groups))
    points = 0.001 * np.random.default_rng(seed).normal(size=(len(angles), 16))
    points[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    return points


def test_a_single_link_joins_two_crowds(spark):
    points = make_points_on_arc([(0, 1200), (0.16, 1), (0.35, 1), (0.51, 1200)], seed=5)
    labels = np.zeros(len(points), int)
    found = search(spark, points, labels)
    expected = brute_force(points, labels)
    totals = found.selectExpr("sum(n_links)", "count_if(kept)").first()
    assert tuple(totals) == (2 * 1201 * 1200 + 2, 1)
    assert to_sorted_tuples(found) == to_sorted_tuples((*row, 1.0) for row in expected)


@pytest.mark.parametrize("longest_list, recall", [(128, 0.5), (512, 0.975)])
def test_a_large_group_does_not_hide_missing_pairs_from_the_audit(
    spark, longest_list, recall
):
    # All links of a group of 380 are found, but those of only five pairs out of ten.
    points = make_points_on_arc(
        [(0, 380), *((0.5 * at, 2) for at in range(1, 11))], seed=8
    )
    rows = [(node, 0, point, 1) for node, point in enumerate(points.tolist())]
    nodes = table(
        spark, rows, "node long, space long, embedding array<double>, n_rows long"
    )
    found = [(a, a ^ 1, 379 if a < 380 else 1) for a in range(390)]
    links = table(spark, found, "a long, b long, n_links long")
    descent = near_vectors._Descent(nodes, 8, longest_list, 0.98)
    assert descent.audit(links, n_probes=400) == pytest.approx(recall)


def get_dense_group_links(spark, points, n_rows, tile_size):
    rows = (
        (0, *row) for row in zip(range(len(points)), points.tolist(), n_rows.tolist())
    )
    members = table(
        spark, rows, "crowd long, node long, embedding array<double>, n_rows long"
    )
    links = count_intra_cluster_links(members, 0.98, tile_size).toArrow()
    return (column.to_numpy() for column in links.columns)


def test_the_tiles_of_a_crowd_count_each_link_once(spark):
    random = np.random.default_rng(3)
    points = 1 + 0.11 * random.normal(size=(400, 8))
    n_rows = random.integers(1, 4, 400)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    is_link = units @ units.T >= 0.98
    a, b, n_links = get_dense_group_links(spark, points, n_rows, tile_size=50)
    assert is_link[a, b].all()
    assert np.bincount(a, n_links, 400).tolist() == (is_link @ n_rows - n_rows).tolist()


@pytest.mark.parametrize("tile_size", [50, 500])
def test_the_named_partners_connect_what_the_links_connect(spark, tile_size):
    # Two dense parts, a third apart from them, and last the two ends of a bridge between the two.
    points = make_points_on_arc(
        [(0, 100), (0.51, 100), (1.6, 100), (0.16, 1), (0.35, 1)], seed=7
    )
    a, b, _ = get_dense_group_links(spark, points, np.ones(len(points), int), tile_size)
    names = components(len(points), zip(a, b))
    assert len(set(names)) == 2
    assert names == [row[2] for row in brute_force(points, np.zeros(len(points), int))]


def test_guests_count_each_link_out_of_a_crowd_once(spark):
    random = np.random.default_rng(6)
    angles = random.uniform(0, 1.5, 90)
    spaces = random.integers(0, 2, 90)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    n_rows = random.integers(1, 4, 90)
    crowds = np.where(
        random.random(90) < 0.3, -1, (angles // 0.3).astype(int) + 10 * spaces
    )
    names = [None if it < 0 else it for it in crowds.tolist()]
    rows = zip(spaces.tolist(), names, range(90), points.tolist(), n_rows.tolist())
    schema = "space long, crowd long, node long, embedding array<double>, n_rows long"
    # Tiles this small are often empty.
    links = count_external_links(
        table(spark, rows, schema), 0.98, tile_size=2
    ).toArrow()
    a, b, n_links = (column.to_numpy() for column in links.columns)
    is_link = (points @ points.T >= 0.98) & (spaces[:, None] == spaces)
    is_link &= crowds[:, None] != crowds
    assert is_link[a, b].all()
    assert np.bincount(a, n_links, 90).tolist() == (is_link @ n_rows).tolist()


def test_a_tight_crowd_costs_one_row_per_member(spark):
    points = 1 + 0.01 * np.random.default_rng(4).normal(size=(20_000, 8))
    a, _, n_links = get_dense_group_links(
        spark, points, np.ones(20_000, int), tile_size=50
    )
    assert sorted(a) == list(range(20_000)) and set(n_links) == {19_999}


def test_odd_rows(spark):
    unusable = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [(at, vector, 1) for at, vector in enumerate(unusable * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [1.0] * 3000, 1)]
    alone = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    found = find_near_vectors(
        with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    )
    assert to_sorted_tuples(found.drop("audited_recall")) == to_sorted_tuples(
        alone + linked
    )


def test_empty_table(spark):
    assert find_near_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
