"""Word-level substring deduplication by iteratively doubling the window length.

A window can repeat only if both of its halves do. The first level therefore counts all short
windows, and each later level checks only windows of twice the length whose halves both repeat.
Doubling stops at the target length, since any longer repeat consists of repeats of that length. A
shard with no remaining candidates sends no further requests.

The lower levels only prune candidates, so short hashes are sufficient. The final level decides
what to remove, and identifies windows by 96 hash bits plus their bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_run_offsets,
    unpack_binary,
)
from rollcall.llm.shards import (
    SHARD_BYTES,
    Shards,
    count_shards,
    build_requests,
    request_schema,
    unpack_responses,
)
from rollcall.llm.words import hash_strings, hash_windows, split_words, window_starts

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string,"
    " removed array<struct<start: long, length: long>>"
)


class _Shard:
    """A shard's documents, sorted in corpus order and split into words."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
        self.words = split_words(self.rows["text"])
        self.hashes = hash_strings(self.words.vocabulary)[self.words.codes]
        self.document = parent_indices(self.words.bounds)

    def _asked(
        self, responses: pa.Table, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last request's window starts and hashes, and a response per distinct hash."""
        flags, start_bitmap = unpack_responses(responses, np.bool_)
        starts = np.flatnonzero(np.unpackbits(start_bitmap))
        return starts, hash_windows(self.hashes, starts, length), flags

    def candidates(
        self, responses: pa.Table | None, prev_length: int, length: int
    ) -> np.ndarray:
        """Return the starts of ``length``-word windows whose ``prev_length``-word halves repeat."""
        starts = window_starts(self.words.bounds, length)
        if responses is None:
            return starts
        prev_starts, hashes, is_in_other_shard = self._asked(responses, prev_length)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_repeated = np.zeros(len(self.hashes), bool)
        is_repeated[prev_starts] = (is_in_other_shard | (counts > 1))[inverse]
        return starts[is_repeated[starts] & is_repeated[starts + length - prev_length]]

    def note(self, starts: np.ndarray) -> bytes:
        """Encode the window starts as a bitmap with one bit per word."""
        is_start = np.zeros(len(self.hashes), bool)
        is_start[starts] = True
        return np.packbits(is_start).tobytes() if len(starts) else b""

    def covered(self, responses: pa.Table, length: int) -> np.ndarray:
        """Return a mask of the words covered by a window that has an earlier occurrence."""
        starts, hashes, is_earlier_in_other_shard = self._asked(responses, length)
        first_indices = np.unique(hashes, return_index=True)[1]
        duplicate_starts = np.delete(starts, first_indices[~is_earlier_in_other_shard])
        coverage_deltas = np.zeros(len(self.hashes) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + length] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0


def _request_duplicate_check(
    prev_length, length, n_buckets, rows, responses=None
) -> pa.Table:
    shard = _Shard(rows)
    starts = shard.candidates(responses, prev_length, length)
    hashes = np.sort(hash_windows(shard.hashes, starts, length))
    return build_requests(
        rows, hashes[find_run_offsets(hashes)[:-1]], n_buckets, shard.note(starts)
    )


def _is_in_multiple_shards(requests: pa.Table) -> np.ndarray:
    keys = unpack_binary(requests["key"], np.uint32)[0]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts > 1)[inverse]


def _request_first_occurrence_check(
    prev_length, length, n_buckets, rows, responses=None
) -> pa.Table:
    shard = _Shard(rows)
    starts = shard.candidates(responses, prev_length, length)
    hashes, first_indices = np.unique(
        hash_windows(shard.hashes, starts, length), return_index=True
    )
    doc_ids = shard.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    extra_columns = {
        "proof": hash_windows(shard.hashes, starts[first_indices], length, family=1),
        "doc_id": doc_ids[shard.document[starts[first_indices]]],
    }
    return build_requests(rows, hashes, n_buckets, shard.note(starts), **extra_columns)


def _has_earlier_occurrence(requests: pa.Table) -> np.ndarray:
    keys = unpack_binary(requests["key"], np.uint32)[0]
    secondary_hashes = unpack_binary(requests["proof"], np.uint64)[0]
    order = np.lexsort(
        (unpack_binary(requests["doc_id"], np.int64)[0], keys, secondary_hashes)
    )
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[order[find_run_offsets(keys[order], secondary_hashes[order])[:-1]]] = (
        False
    )
    return is_duplicate


def _remove_repeated_spans(length, rows, responses) -> pa.Table:
    shard = _Shard(rows)
    vocabulary, codes, offsets = shard.words
    is_removed = shard.covered(responses, length)
    kept_offsets = lengths_to_offsets(~is_removed)[offsets]
    kept_words = to_list_array(
        vocabulary.take(codes[~is_removed]).cast(pa.string()), kept_offsets
    )

    run_offsets = find_run_offsets(is_removed, shard.document)
    is_removed_run = is_removed[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed_run]
    lengths = np.diff(run_offsets)[is_removed_run]
    spans = [starts - offsets[shard.document[starts]], lengths]
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets) - np.diff(kept_offsets),
            "text": pc.binary_join(kept_words, " "),
            "removed": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "length"]),
                np.searchsorted(starts, offsets),
            ),
        }
    )


def level_lengths(window: int, shortest: int) -> list[int]:
    """Return each level's window length, doubling from at least ``shortest`` up to ``window``."""
    half_window = (window + 1) // 2
    return (
        [*level_lengths(half_window, shortest), window]
        if shortest <= half_window < window
        else [window]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, shortest: int = 5, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Duplicates are detected on the original input, before any removal. ``shortest`` and
    ``shard_bytes`` affect performance only.

    Each output row has ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by spaces
    as ``text``, and the ``removed`` spans in zero-based word positions. Null and empty texts have
    no words, and long texts are never truncated. Null ids sort last. Rows that share an id are
    ordered by a hash of their text, so one of two identical rows counts as a duplicate. Other
    columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_shards = count_shards(texts, shard_bytes)
    shards = Shards(
        texts.withColumn("tie", F.xxhash64("doc_id", "text")), F.col("tie"), n_shards
    )

    responses, prev_length = None, 0
    for length in level_lengths(window, shortest):
        request_fn, response_fn, schema = (
            (
                _request_first_occurrence_check,
                _has_earlier_occurrence,
                request_schema("proof", "doc_id"),
            )
            if length == window
            else (_request_duplicate_check, _is_in_multiple_shards, request_schema())
        )
        shard_fn = partial(request_fn, prev_length, length, n_shards)
        requests = (
            shards.revisit(responses, shard_fn, schema)
            if prev_length
            else shards.visit(shard_fn, schema)
        )
        responses = shards.answer(requests, response_fn)
        prev_length = length
    return shards.revisit(
        responses, partial(_remove_repeated_spans, window), _RESULT_SCHEMA
    )
