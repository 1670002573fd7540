"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for many short strings.

All strings are processed together from right to left. Each pass inserts one more suffix of every
string into the sorted order as a packed entry: the preceding symbol and the length of the longest
common prefix (LCP) with the previous suffix. Entries are stored on disk. A pass reads the previous
pass's file and writes its own sequentially, block by block, while computing the insertion positions
for the next pass (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets", 2012).
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import lengths_to_offsets
from rollcall.sources.files import task_file_system

BLOCK_SIZE = 2**19

_N_SYMBOLS = 256


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and LCP value of each suffix, in sorted order.

    Every string also has an empty suffix, and these sort first. ``whole`` holds the rank of each
    full string, which has no preceding symbol.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    whole: np.ndarray


class _LcpUpdates(NamedTuple):
    """LCP values (``prefixes``) that a pass writes at ascending positions (``places``).

    ``is_new`` marks the positions of newly inserted suffixes.
    """

    places: np.ndarray
    prefixes: np.ndarray
    is_new: np.ndarray


def _range_min_lcp(
    entries: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each inclusive range ``[start, end]`` of entries."""
    minima = entries.take(ends)
    wide_ranges = np.flatnonzero(starts < ends)
    # Sort ranges in descending order so that ``reduceat`` skips the gaps between them.
    wide_ranges = wide_ranges[np.argsort(starts[wide_ranges])[::-1]]
    bounds = np.column_stack([starts[wide_ranges], ends[wide_ranges]]).ravel()
    minima[wide_ranges] = np.minimum(
        minima[wide_ranges], np.minimum.reduceat(entries, bounds)[::2]
    )
    return minima.astype(np.int64) >> 8


class _InsertionScanner:
    """Scans a partial BWT block by block to find the insertion positions for the next pass.

    By LF mapping, prepending the ``i``-th occurrence of a symbol to its suffix gives the ``i``-th
    suffix starting with that symbol. Its LCP is one plus the minimum LCP since the symbol's
    previous occurrence.
    """

    def __init__(self):
        self._counts = np.zeros(_N_SYMBOLS, np.int64)
        self._common_since_last = np.full(_N_SYMBOLS, -1)
        self._found = [
            (np.empty(0, np.uint8), *np.empty((2, 0), np.int64), np.empty(0, bool))
        ]

    def follow(self, entries: np.ndarray, new_positions: np.ndarray) -> None:
        """Scan the next block, counting consecutive existing entries with one symbol as a run."""
        symbols = entries.astype(np.uint8)
        is_boundary = np.ones(len(entries) + 1, bool)
        np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
        is_boundary[new_positions] = is_boundary[new_positions + 1] = True
        run_offsets = np.flatnonzero(is_boundary)
        is_new = np.zeros(len(entries), bool)
        starts, stops, is_new[new_positions] = run_offsets[:-1], run_offsets[1:], True
        run_symbols = symbols.take(starts)
        run_order = np.argsort(run_symbols, kind="stable")
        alphabet = np.arange(_N_SYMBOLS, dtype=np.uint8)
        symbol_offsets = np.append(
            np.searchsorted(run_symbols, alphabet, sorter=run_order), len(run_order)
        )
        present_symbols = np.flatnonzero(np.diff(symbol_offsets))

        # The LCP changes at a new suffix and at its successor, which may be in a later block.
        is_changed = is_new.take(starts).take(run_order)
        is_changed[1:] |= is_changed[:-1]
        is_changed[symbol_offsets[present_symbols]] = True
        changed = np.flatnonzero(is_changed)
        first_indices = np.searchsorted(changed, symbol_offsets[present_symbols])
        positions = starts[run_order[changed]]
        range_starts = stops[run_order[changed - 1]]
        range_starts[first_indices] = positions[first_indices]
        lcps = _range_min_lcp(entries, range_starts, positions)
        last_stops = stops[run_order[symbol_offsets[present_symbols + 1] - 1]]
        lcps[first_indices] = self._bridge(
            entries, present_symbols, positions[first_indices], last_stops
        )

        cum_counts = lengths_to_offsets((stops - starts).take(run_order))
        ranks = (
            cum_counts[changed]
            + (self._counts - cum_counts[symbol_offsets[:-1]])[symbols[positions]]
        )
        self._found.append((symbols[positions], ranks, lcps + 1, is_new[positions]))
        self._counts += np.diff(cum_counts[symbol_offsets])

    def _bridge(
        self,
        entries: np.ndarray,
        present_symbols: np.ndarray,
        first_positions: np.ndarray,
        last_stops: np.ndarray,
    ) -> np.ndarray:
        """Return the running minimum LCP at each symbol's first occurrence in the block.

        Also carries the minimum after each symbol's last occurrence over to the next block.
        """
        offsets = np.unique(np.concatenate([[0], first_positions + 1, last_stops]))
        segment_minima = (
            np.minimum.reduceat(entries, offsets[:-1]).astype(np.int64) >> 8
        )
        min_from_start = np.minimum.accumulate(segment_minima)[
            np.searchsorted(offsets, first_positions + 1) - 1
        ]
        min_to_end = np.append(
            np.minimum.accumulate(segment_minima[::-1])[::-1], np.iinfo(np.int64).max
        )
        lcps = np.minimum(self._common_since_last[present_symbols], min_from_start)
        self._common_since_last = np.minimum(self._common_since_last, min_to_end[0])
        self._common_since_last[present_symbols] = min_to_end[
            np.searchsorted(offsets, last_stops)
        ]
        return lcps

    def changes(self, n_started: int, n_strings: int) -> _LcpUpdates:
        """Return updates that extend ``n_started`` strings and insert empty suffixes for the rest."""
        symbols, ranks, lcps, is_new = map(np.concatenate, zip(*self._found))
        positions = n_strings + lengths_to_offsets(self._counts)[symbols] + ranks
        order = np.argsort(symbols, kind="stable")
        empty_suffixes = np.arange(n_started, n_strings)
        return _LcpUpdates(
            np.append(empty_suffixes, positions[order]),
            np.append(np.zeros_like(empty_suffixes), lcps[order]),
            np.append(np.ones(len(empty_suffixes), bool), is_new[order]),
        )


def _merge_blocks(
    reader: pa.NativeFile,
    size: int,
    updates: _LcpUpdates,
    symbols: np.ndarray,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge new ``symbols`` into the entries from ``reader``, producing ``size`` entries in total.

    Yields each block with the positions of its new entries.
    """
    new_positions = updates.places[updates.is_new]
    for start in range(0, size, block_size):
        stop = min(start + block_size, size)
        new_slice = slice(*np.searchsorted(new_positions, [start, stop]))
        new_in_block = new_positions[new_slice] - start
        existing_bytes = reader.read(
            (stop - start - len(new_in_block)) * symbols.itemsize
        )
        insert_indices = new_in_block - np.arange(len(new_in_block))
        entries = np.insert(
            np.frombuffer(existing_bytes, symbols.dtype),
            insert_indices,
            symbols[new_slice],
        )
        update_slice = slice(*np.searchsorted(updates.places, [start, stop]))
        positions = updates.places[update_slice] - start
        entries[positions] = (
            updates.prefixes[update_slice] << 8 | entries[positions] & 0xFF
        )
        yield entries, new_in_block


def build_bwt(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    scratch_dir: str,
    block_size: int = BLOCK_SIZE,
) -> BurrowsWheelerTransform:
    """Build the BWT of the strings defined by ``starts`` and ``lengths`` in the byte array ``data``.

    Intermediate files go in a temporary directory under ``scratch_dir``, which is deleted on exit.
    Every pass rewrites all entries, so the time per symbol grows with the longest string.
    """
    max_length = int(lengths.max(initial=0))
    by_length = np.argsort(-lengths, kind="stable")
    dtype = np.min_scalar_type(max(max_length, 1) << 8 | 0xFF)
    fs, temp_dir = task_file_system(f"{scratch_dir}/{uuid.uuid4().hex}")
    fs.create_dir(temp_dir)
    try:
        reader, scanner, string_ids, size = (
            pa.BufferReader(b""),
            _InsertionScanner(),
            by_length[:0],
            0,
        )
        for column in range(max_length, -1, -1):
            n_started, n_strings = len(string_ids), np.count_nonzero(lengths >= column)
            updates, scanner, size = (
                scanner.changes(n_started, n_strings),
                _InsertionScanner(),
                size + n_strings,
            )
            extended_ids = string_ids[
                np.argsort(data[starts[string_ids] + column], kind="stable")
            ]
            string_ids = np.append(by_length[n_started:n_strings], extended_ids)
            symbols = (
                data[starts[string_ids] + column - 1] if column else 0 * string_ids
            ).astype(dtype)
            with reader, fs.open_output_stream(f"{temp_dir}/{column}") as writer:
                for entries, new_positions in _merge_blocks(
                    reader, size, updates, symbols, block_size
                ):
                    writer.write(entries)
                    scanner.follow(entries, new_positions)
            if column < max_length:
                fs.delete_file(f"{temp_dir}/{column + 1}")
            reader = fs.open_input_stream(f"{temp_dir}/{column}")
        with reader:
            entries = np.frombuffer(reader.read(size * dtype.itemsize), dtype)
    finally:
        fs.delete_dir(temp_dir)
    string_ranks = updates.places[updates.is_new][np.argsort(string_ids)]
    return BurrowsWheelerTransform(entries.astype(np.uint8), entries >> 8, string_ranks)


def build_suffix_array(
    bwt: BurrowsWheelerTransform,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_length: int = 0,
) -> np.ndarray:
    """Return each sorted suffix's offset in the data, or -1 if it is under ``min_length`` bytes."""
    symbols = bwt.symbols.astype(np.int16)
    symbols[bwt.whole] = -1
    inverse_lf = np.argsort(symbols, kind="stable")
    suffix_array = np.full(len(symbols), -1)
    by_length = np.argsort(-lengths)
    ranks = bwt.whole[by_length]
    starts = starts[by_length]
    for column in range(lengths.max(initial=0) - min_length + 1):
        ranks = ranks[: np.count_nonzero(lengths >= column + min_length)]
        suffix_array[ranks] = starts[: len(ranks)] + column
        ranks = inverse_lf[ranks]
    return suffix_array
