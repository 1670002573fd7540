"""Executor-side NN-descent operations on vector blocks and neighbour lists.

Nodes are numbered so that similar vectors tend to be close, and ``BLOCK`` consecutive nodes form a
block. An *update* (``OFFERS`` schema) proposes a neighbour, with its exact cosine, to a node of one
block. Each node is the *hub* of a *candidate set* with ``CIRCLE`` *slots* for its forward and
reverse neighbours (``SEATS`` schema). An *assignment* (``VISITS`` schema) holds all slots of one
node in the candidate sets of one block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    find_run_offsets,
    unpack_binary,
    whole,
)
from rollcall.llm.words import mix64

BLOCK = 1024
LEAF = 256
LONGEST_LIST = 128
CIRCLE = 32

OFFERS = "block long, nodes binary, neighbours binary, cosines binary, is_new boolean"
SEATS = "block long, hubs binary, nodes binary, is_new binary"
VISITS = "block long, node long, seats binary"
LISTS = (
    "node long, neighbours array<long>, cosines array<double>, is_new array<boolean>,"
    " n_links long, bar double"
)

_CODE_BITS = 48


def to_unit_vectors(column: pa.Array | pa.ChunkedArray, min_dim: int = 0) -> np.ndarray:
    """Convert non-zero vectors to L2-normalised float64 rows, zero-padding shorter ones."""
    column = whole(column)
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), max(min_dim, lengths.max(initial=1))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_hyperplane_hashes(vectors: np.ndarray, tree: int) -> np.ndarray:
    """Hash each vector to an integer with one sign bit per random hyperplane of the tree."""
    planes = np.random.default_rng(tree).standard_normal((vectors.shape[1], _CODE_BITS))
    return (vectors @ planes > 0) @ (1 << np.arange(_CODE_BITS))


def _pack_by_block(target_nodes: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack the values of ``fields`` into one row per block of ``target_nodes``."""
    order = np.argsort(target_nodes // BLOCK, kind="stable")
    offsets = find_run_offsets(blocks := target_nodes[order] // BLOCK)
    columns = {
        name: pack_binary(values[order], offsets) for name, values in fields.items()
    }
    return pa.record_batch({"block": blocks[offsets[:-1]], **columns})


def _positions_within_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run of rows equal in all ``columns``."""
    offsets = find_run_offsets(*columns)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def pack_neighbour_updates(
    nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray, is_new: bool = True
) -> pa.RecordBatch:
    """Pack neighbour updates into one row per block."""
    updates = _pack_by_block(nodes, nodes=nodes, neighbours=neighbours, cosines=cosines)
    return updates.append_column("is_new", pa.array(np.full(len(updates), is_new)))


def leaf_offers(
    n_neighbours: int, threshold: float, batches
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's nearest neighbours and all links within a leaf of up to ``LEAF`` rows."""
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        spaces = batch["space"].to_numpy()
        vectors = to_unit_vectors(batch["embedding"])
        updates = []
        run_offsets = find_run_offsets(batch["tree"].to_numpy(), spaces)
        for start, stop in zip(run_offsets, run_offsets[1:]):
            for leaf in np.array_split(
                np.arange(start, stop), -((start - stop) // LEAF)
            ):
                cosines = vectors[leaf] @ vectors[leaf].T
                np.fill_diagonal(cosines, -2)
                k = min(n_neighbours, len(leaf))
                cutoff = np.partition(cosines, -k, axis=1)[:, [-k]].clip(
                    -1.5, threshold
                )
                a, b = np.nonzero(cosines >= cutoff)
                updates.append((nodes[leaf[a]], nodes[leaf[b]], cosines[a, b]))
        yield pack_neighbour_updates(*map(np.concatenate, zip(*updates)))


def _flatten_edges(
    batch: pa.RecordBatch, field: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten neighbour lists into parallel arrays of source node, neighbour and ``field``."""
    nodes = np.repeat(
        batch["node"].to_numpy(), batch["neighbours"].value_lengths().to_numpy()
    )
    columns = (
        batch[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("neighbours", field)
    )
    return nodes, *columns


def _sample_candidates(
    seed: int, hubs: np.ndarray, nodes: np.ndarray, is_new: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample up to ``CIRCLE`` candidates per hub, ordered by hub, new ones first, then by hash.

    Candidates are deduplicated per hub and count as new if any duplicate is new. Resampling the
    union of per-partition samples gives the same result as sampling all candidates at once.
    """
    hashes = mix64(
        mix64(hubs.view(np.uint64) + (seed + 1 << 48)) + nodes.view(np.uint64)
    )
    order = np.argsort(hashes << 1 | ~is_new)
    order = order[np.argsort(hubs[order], kind="stable")]
    order = order[find_run_offsets(hubs[order], nodes[order])[:-1]]
    order = order[np.argsort(2 * hubs[order] + ~is_new[order], kind="stable")]
    sampled = order[_positions_within_runs(hubs[order]) < CIRCLE]
    return hubs[sampled], nodes[sampled], is_new[sampled]


def claim_seats(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Propose each endpoint of every edge as a candidate for the other endpoint.

    Each batch is sampled before the shuffle, which bounds the data sent to high-degree hubs.
    """
    for batch in filter(len, batches):
        a, b, is_new = _flatten_edges(batch, "is_new")
        hubs, nodes, is_new = _sample_candidates(
            seed, np.append(a, b), np.append(b, a), np.tile(is_new, 2)
        )
        yield _pack_by_block(hubs, hubs=hubs, nodes=nodes, is_new=is_new)


def plan_local_joins(seed: int, candidates: pa.Table) -> pa.Table:
    """Sample one block's candidates and assign slots, skipping sets with nothing new to compare.

    A slot is encoded as twice its hub's index in the block, plus 1 if the candidate is new.
    """
    hubs, nodes = (
        unpack_binary(candidates[name], np.int64)[0] for name in ("hubs", "nodes")
    )
    hubs, nodes, is_new = _sample_candidates(
        seed, hubs, nodes, unpack_binary(candidates["is_new"], bool)[0]
    )
    has_new_candidate = np.bincount(hubs[is_new] % BLOCK, minlength=BLOCK) > 0
    order = np.flatnonzero(has_new_candidate[hubs % BLOCK])
    order = order[np.argsort(nodes[order] * BLOCK + hubs[order] % BLOCK)]
    offsets = find_run_offsets(nodes[order])
    slots = pack_binary((hubs % BLOCK * 2 + is_new)[order].astype(np.int16), offsets)
    first_indices = order[offsets[:-1]]
    return pa.table(
        {
            "block": hubs[first_indices] // BLOCK,
            "node": nodes[first_indices],
            "seats": slots,
        }
    )


def _build_candidate_sets(assignments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each hub's candidate row indices, padded with -1, and a mask of new candidates."""
    slots, offsets = unpack_binary(assignments["seats"], np.int16)
    order = np.argsort(slots, kind="stable")
    hubs, is_new = np.divmod(slots[order], 2)
    is_occupied = np.arange(CIRCLE) < np.diff(find_run_offsets(hubs))[:, None]
    candidate_sets = np.full(is_occupied.shape, -1)
    new_mask = np.zeros_like(is_occupied)
    candidate_sets[is_occupied], new_mask[is_occupied] = (
        parent_indices(offsets)[order],
        is_new,
    )
    return candidate_sets, new_mask


def circle_offers(n_neighbours: int, threshold: float, members: pa.Table) -> pa.Table:
    """Run the local join: compare ``members`` of a candidate set pairwise if either one is new.

    Of the candidates above a member's cosine cutoff (``bar``), the top ``n_neighbours`` and all
    links are returned as updates.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    cutoffs = members["bar"].to_numpy()
    vectors = to_unit_vectors(members["embedding"])
    candidate_sets, is_new = _build_candidate_sets(members)
    matches = []
    chunk_size = 1 + 2**15 // max(vectors.shape[1], CIRCLE)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(candidate_sets), chunk_size)
    ):
        left = candidate_sets[chunk, :, None]
        right = candidate_sets[chunk, None, :]
        cosines = (chunk_vectors := vectors[candidate_sets[chunk]]) @ chunk_vectors.mT
        is_new_pair = (is_new[chunk, :, None] | is_new[chunk, None, :]) & (
            left != right
        )
        hub, a, b = np.nonzero(
            is_new_pair & (left >= 0) & (right >= 0) & (cosines > cutoffs[left])
        )
        matches.append(
            (left[hub, a, 0] * len(nodes) + right[hub, 0, b], cosines[hub, a, b])
        )
    pairs, cosines = map(np.concatenate, zip(*matches))
    pairs, first_indices = np.unique(pairs, return_index=True)
    (a, b), cosines = np.divmod(pairs, len(nodes)), cosines[first_indices]
    order = np.lexsort((-cosines, a))
    best = order[
        (_positions_within_runs(a) < n_neighbours) | (cosines[order] >= threshold)
    ]
    return pa.table(
        pack_neighbour_updates(nodes[a[best]], nodes[b[best]], cosines[best])
    )


def standing_offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert existing neighbour lists to updates with ``is_new`` set to false."""
    for batch in batches:
        yield pack_neighbour_updates(*_flatten_edges(batch, "cosines"), is_new=False)


def merge_offers(
    n_neighbours: int, threshold: float, updates: pa.Table, longest: int = LONGEST_LIST
) -> pa.Table:
    """Keep each node's best neighbours, doubling its list capacity until links no longer fill it.

    ``bar`` is the cosine cutoff that a new candidate must exceed. A node with more than ``longest``
    links keeps a hash-based sample of that size, because keeping only the nearest would confine it
    to a tight part of its cluster.
    """
    updates = updates.sort_by("is_new")
    nodes, neighbours = (
        unpack_binary(updates[name], np.int64)[0] for name in ("nodes", "neighbours")
    )
    cosines, row_offsets = unpack_binary(updates["cosines"], np.float64)
    unique_indices = np.unique(neighbours * BLOCK + nodes % BLOCK, return_index=True)[1]
    order = unique_indices[
        np.lexsort((-cosines[unique_indices], nodes[unique_indices]))
    ]
    nodes = nodes[order]
    neighbours = neighbours[order]
    cosines = cosines[order]
    is_new = updates["is_new"].to_numpy()[parent_indices(row_offsets)[order]]

    offsets = find_run_offsets(nodes)
    n_links = np.diff(lengths_to_offsets(cosines >= threshold)[offsets])
    capacity = n_neighbours << np.frexp(n_links // n_neighbours)[1].astype(np.int64)
    needs_sampling = (n_links > longest)[parent_indices(offsets)] & (
        cosines >= threshold
    )
    a = nodes[needs_sampling].view(np.uint64)
    b = neighbours[needs_sampling].view(np.uint64)
    hash_order = np.flatnonzero(needs_sampling)[
        np.lexsort((mix64(mix64(a + 1) + b), a))
    ]
    for values in (neighbours, cosines, is_new):
        values[needs_sampling] = values[hash_order]
    n_links = np.minimum(n_links, longest)
    capacity = np.minimum(capacity, longest)

    keep_mask = (
        np.arange(len(nodes)) < (offsets[:-1] + capacity)[parent_indices(offsets)]
    )
    list_offsets = lengths_to_offsets(keep_mask)[offsets]
    cutoffs = cosines[keep_mask][list_offsets[1:] - 1]
    return pa.table(
        {
            "node": nodes[offsets[:-1]],
            "neighbours": to_list_array(neighbours[keep_mask], list_offsets),
            "cosines": to_list_array(cosines[keep_mask], list_offsets),
            "is_new": to_list_array(is_new[keep_mask], list_offsets),
            "n_links": n_links,
            "bar": np.where(np.diff(list_offsets) == capacity, cutoffs, -2.0),
        }
    )


def count_links(
    probes: pa.Table, threshold: float, batches
) -> Iterator[pa.RecordBatch]:
    """Count each probe's links to the rows of other nodes by brute force."""
    probe_vectors = to_unit_vectors(probes["embedding"])
    n_true = np.zeros(len(probes), np.int64)
    for block in (
        batch[start : start + BLOCK]
        for batch in batches
        for start in range(0, len(batch), BLOCK)
    ):
        block_vectors = to_unit_vectors(block["embedding"], probe_vectors.shape[1])[
            :, : probe_vectors.shape[1]
        ]
        is_link = probe_vectors @ block_vectors.T >= threshold
        is_link &= probes["space"].to_numpy()[:, None] == block["space"].to_numpy()
        is_link &= probes["node"].to_numpy()[:, None] != block["node"].to_numpy()
        n_true += np.einsum("ij,j->i", is_link, block["n_rows"].to_numpy())
    yield pa.record_batch({"a": probes["node"].to_numpy(), "n_true": n_true}).filter(
        n_true > 0
    )
