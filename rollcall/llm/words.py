"""Batch text tokenization, and hashing of words and word n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollcall.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    whole,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Word-level processing needs tens of times as much memory as the input text.
_MAX_CHUNK_BYTES = 2 * 2**20

# Odd multipliers for two independent polynomial hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on the word are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    tokens = pc.ascii_split_whitespace(whole(texts).fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return TokenizedTexts(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def iter_text_chunks(
    texts: pa.Array, row_bytes: int = 64, limit: int = _MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts up to ``limit`` bytes, with ``row_bytes`` overhead per text."""
    n_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    return iter_chunk_slices(lengths_to_offsets(n_bytes), limit)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of every window of ``length`` words that lies within a single text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def hash_windows(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    length: int | np.ndarray,
    family: int = 0,
) -> np.ndarray:
    """Compute a 64-bit rolling hash of the ``length`` words at each start index.

    Hash families 0 and 1 are independent.
    """
    base = _HASH_BASES[family]
    n_powers = len(word_hashes) + 1
    powers = np.cumprod(np.full(n_powers, base, np.uint64))
    inverse_powers = np.cumprod(np.full(n_powers, pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(n_powers, np.uint64)
    np.cumsum(word_hashes * powers[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )
