"""A static membership filter for 64-bit keys: about nine bits per key, 1/256 false positive rate.

See Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", 2022.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from rollcall.llm.words import mix64


class FuseFilter(NamedTuple):
    """A filter matching keys whose cells in three consecutive segments XOR to their fingerprint."""

    seed: int
    segment_length: int
    cells: bytes

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the three cell indices and the fingerprint of each key."""
        key_hash = mix64(keys.view(np.uint64) + np.uint64(self.seed))
        offset_hash = mix64(key_hash + np.uint64(1))
        segment = (key_hash >> 32) * (len(self.cells) // self.segment_length - 2) >> 32
        steps = np.arange(3, dtype=np.uint64)
        offsets = (offset_hash[:, None] >> 21 * steps) & (self.segment_length - 1)
        cell_indices = (segment[:, None] + steps) * self.segment_length + offsets
        return cell_indices.astype(np.int64), key_hash.astype(np.uint8)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        cell_indices, fingerprints = self.locate(keys)
        cells = np.frombuffer(self.cells, np.uint8)
        return np.bitwise_xor.reduce(cells[cell_indices], axis=1) == fingerprints


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel keys in rounds, pairing each with a cell that no other remaining key maps to."""
    degrees = np.bincount(cell_indices.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(
        key_index_sums, cell_indices.ravel(), np.repeat(np.arange(len(cell_indices)), 3)
    )
    rounds = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_indices, first_indices = np.unique(
            key_index_sums[singletons], return_index=True
        )
        rounds.append((key_indices, singletons[first_indices]))
        affected_cells = cell_indices[key_indices].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.repeat(key_indices, 3))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return rounds


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from ``keys``, ignoring duplicates. Retry with a new seed if peeling fails."""
    keys = np.unique(keys)
    n_keys = max(len(keys), 2)
    # Sizing formulas from the paper for a 3-wise filter.
    segment_length = 2 ** min(18, int(math.log(n_keys) / math.log(3.33) + 2.25))
    size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n_keys))
    for seed in count():
        n_segments = (
            max(3, math.ceil(n_keys * size_factor / segment_length)) + seed // 4
        )
        empty_filter = FuseFilter(
            seed, segment_length, bytes(n_segments * segment_length)
        )
        cell_indices, fingerprints = empty_filter.locate(keys)
        rounds = _peel(cell_indices, len(empty_filter.cells))
        if sum(len(key_indices) for key_indices, _ in rounds) == len(keys):
            break
    cells = np.zeros(len(empty_filter.cells), np.uint8)
    for key_indices, singletons in reversed(rounds):
        cells[singletons] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
            cells[cell_indices[key_indices]], axis=1
        )
    return empty_filter._replace(cells=cells.tobytes())
