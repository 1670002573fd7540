"""Anchors: short substrings of byte windows, selected so that equal windows have equal anchors.

A window's anchor is its *minimiser*, the k-gram that sorts first in a fixed random order
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share a minimiser, so
a text has far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import concat_ranges, find_run_offsets
from rollcall.llm.words import mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of windows per chunk, sized to keep the working set in the CPU cache.
_STEP = 2**15


class AnchorSpans(NamedTuple):
    """Ranges ``[start, stop)`` of windows that share an anchor, with the hash of each anchor."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def find_anchor_spans(
    data: np.ndarray, text_offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchorSpans:
    """Group each text's sliding windows into spans that share an anchor. Sizes are in bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(data), "<u8", padded, strides=(1,))
    if anchor_size < 8:
        prefixes = prefixes & (256**anchor_size - 1)

    # Pack the position into the low 32 bits so that ties on the hash go to the leftmost k-gram.
    minimisers = np.full(len(data), -1, np.int32)
    n_kgrams = window_size - anchor_size + 1
    for start in range(0, len(data), _STEP):
        keys = (
            prefixes[start : start + _STEP + n_kgrams - 1] * _HASH_MULTIPLIER
            >> 32
            << 32
        )
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        min_keys = _sliding_minima(keys, n_kgrams)
        minimisers[start : start + len(min_keys)] = min_keys.astype(np.int32)
    n_partial_windows = np.minimum(np.diff(text_offsets), window_size - 1)
    minimisers[
        concat_ranges(text_offsets[1:] - n_partial_windows, n_partial_windows)
    ] = -1

    run_offsets = find_run_offsets(minimisers)
    has_anchor = minimisers[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][has_anchor]
    stops = run_offsets[1:][has_anchor]
    positions = minimisers[starts]
    hashes = np.full(len(starts), _HASH_MULTIPLIER)
    for offset in [*range(0, anchor_size - 8, 8), max(anchor_size - 8, 0)]:
        hashes = mix64(hashes ^ prefixes[positions + offset])
    return AnchorSpans(starts, stops, hashes)
