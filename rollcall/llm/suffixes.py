"""Exact byte-level substring deduplication using suffix arrays.

A *window* is a byte string of the minimum length to remove. Suffixes that start with the same half
window are adjacent in sorted order and are identified by their longest common prefixes. Windows
whose halves have the same ranks are equal, and all but the earliest are duplicates.
:mod:`rollcall.llm.column_bwt` sorts the raw bytes; ranking half windows takes half as many rounds.

The corpus is too large for a single Burrows-Wheeler transform, so Spark partitions it into
*collections* of a few megabytes that co-locate equal windows. Each passage has a hash priority
(``lot``). Windows that share an anchor are routed by the minimum priority among the passages
containing that anchor, so a copied passage is shuffled in one piece. A window whose anchor occurs
only once cannot repeat and is not shuffled. Hashes thus affect partitioning, never the result.

To limit skew, a very frequent anchor is split across many collections. The windows that remain in
each are compared in another pass, which uses whole windows as anchors. From then on only
duplicates share an anchor, and each pass leaves a small fraction of them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.anchors import find_anchor_spans
from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from rollcall.llm.column_bwt import build_bwt, build_suffix_array
from rollcall.llm.shards import (
    SHARD_BYTES,
    Shards,
    count_shards,
    build_requests,
    request_schema,
    unpack_responses,
)
from rollcall.llm.steps import materialize, text_or_empty
from rollcall.llm.words import mix64, iter_text_chunks, window_starts
from rollcall.operators.records import union_all
from rollcall.sources.files import create_empty_folder
from rollcall.workspace import make_unique_path

# Windows per passage. Splitting texts keeps one priority from routing an entire long text.
_PASSAGE_WINDOWS = 2**13

# Passages are sorted as overlapping chunks of this length, which takes one round per byte.
_STRING_BYTES = 112

_NOWHERE = -1

# Document sort key. ``row_no`` is unique on its own.
_ORDER = ["doc_id", "tie", "row_no"]
_PASSAGES = "doc_id long, tie long, row_no long, start long, text binary"
_RESULT = (
    "doc_id long, n_bytes long, n_removed long, kept binary,"
    " removed array<struct<start: long, length: long>>"
)


class _Passages:
    """Passages sorted in corpus order, with their bytes concatenated in ``data``."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([(name, "ascending") for name in (*_ORDER, "start")])
        self.data, self.bounds = unpack_binary(self.rows["text"], np.uint8)
        self._window = window

    def holders(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the passage containing each position in ``data``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def locate(self, positions: np.ndarray) -> pa.Table:
        """Map each position in ``data`` to its document and its ``start`` offset within it."""
        passage_indices = self.holders(positions)
        starts = (
            self.rows["start"].to_numpy()[passage_indices]
            + positions
            - self.bounds[passage_indices]
        )
        return (
            self.rows.select(_ORDER)
            .take(passage_indices)
            .append_column("start", pa.array(starts))
        )

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
        """Extract sub-passages covering the windows that begin in each ``[start, stop)`` range."""
        lengths = stops - starts + self._window - 1
        texts = pack_binary(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        return self.locate(starts).append_column("text", texts)

    def marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of true runs in ``mask``, split at passage boundaries."""
        run_offsets = np.union1d(find_run_offsets(mask), self.bounds)
        return (
            run_offsets[:-1][mask[run_offsets[:-1]]],
            run_offsets[1:][mask[run_offsets[:-1]]],
        )


def _emit_anchor_stats(window, anchor_length, n_buckets, rows) -> pa.Table:
    """Emit the occurrence count and minimum passage priority of each anchor in a shard."""
    passages = _Passages(rows, window)
    starts, _, hashes = find_anchor_spans(
        passages.data, passages.bounds, window, anchor_length
    )
    priorities = (
        passages.rows["lot"].to_numpy().astype(np.uint32)[passages.holders(starts)]
    )
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    counts = np.diff(offsets).astype(np.uint32)
    priorities = np.minimum.reduceat(priorities[order], offsets[:-1])
    return build_requests(
        rows, hashes[order[offsets[:-1]]], n_buckets, count=counts, lot=priorities
    )


def _assign_collections(max_copies, n_collections, requests) -> np.ndarray:
    """Return ``2 * collection + is_split`` per reported anchor, or ``_NOWHERE`` if it is unique."""
    keys, offsets = unpack_binary(requests["key"], np.uint32)
    counts, priorities = (
        unpack_binary(requests[name], np.uint32)[0] for name in ("count", "lot")
    )
    _, anchor_ids, n_shards = np.unique(keys, return_inverse=True, return_counts=True)
    totals = np.bincount(anchor_ids, counts)[anchor_ids]
    # Round up to a power of two so a passage's anchors split alike even if their totals differ.
    n_salts = 2 ** np.ceil(np.log2(np.maximum(totals / max_copies, 1))).astype(np.int64)
    salts = requests["shard"].to_numpy()[parent_indices(offsets)] % n_salts
    group_ids = np.unique(anchor_ids << 32 | salts, return_inverse=True)[1]
    min_priorities = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(min_priorities, group_ids, priorities)
    collections = (
        mix64(min_priorities[group_ids].astype(np.uint64)) % n_collections
    ).astype(np.int32)
    is_split = (n_salts > 1) & (n_shards[anchor_ids] > 1)
    return np.where(totals > 1, 2 * collections + is_split, np.int32(_NOWHERE))


def _route_passages(window, anchor_length, rows, responses) -> pa.Table:
    """Return a shard's sub-passages that may contain duplicates, each with its ``collection``."""
    passages = _Passages(rows, window)
    starts, stops, hashes = find_anchor_spans(
        passages.data, passages.bounds, window, anchor_length
    )
    assignments = unpack_responses(responses, np.int32)[0][
        np.unique(hashes, return_inverse=True)[1]
    ]
    run_offsets = find_run_offsets(assignments, passages.holders(starts))
    is_routed = assignments[run_offsets[:-1]] != _NOWHERE
    first_indices = run_offsets[:-1][is_routed]
    last_indices = run_offsets[1:][is_routed] - 1
    routed = passages.excerpts(starts[first_indices], stops[last_indices])
    routed = routed.append_column(
        "collection", pa.array(assignments[first_indices] // 2)
    )
    return routed.append_column(
        "is_split", pa.array(assignments[first_indices] % 2 == 1)
    )


def _chunk_ranges(offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of overlapping chunks, with each window in exactly one."""
    max_length = max(_STRING_BYTES, 2 * window)
    stride = max_length - window + 1
    n_chunks = (np.diff(offsets) - window) // stride + 1
    passage_indices = parent_indices(lengths_to_offsets(n_chunks))
    starts = offsets[passage_indices] + stride * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return starts, np.minimum(offsets[passage_indices + 1] - starts, max_length)


def _rank_windows(strings: pa.Array, window: int, scratch_dir: str) -> pa.Array:
    """Return the sort ranks of each string's windows. Equal windows have equal ranks."""
    data, offsets = unpack_binary(strings, np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    bwt = build_bwt(data, starts, lengths, scratch_dir)
    positions = build_suffix_array(bwt, starts, lengths, window)
    ranks = np.empty(len(data), np.int32)
    ranks[positions[positions >= 0]] = np.cumsum(bwt.prefixes < window)[positions >= 0]
    return to_list_array(
        ranks[concat_ranges(starts, lengths - window + 1)],
        lengths_to_offsets(lengths - window + 1),
    )


def _find_repeated_windows(
    passages: _Passages, window: int, scratch_dir: str
) -> np.ndarray:
    """Return a mask of the byte positions that start a window with an earlier occurrence."""
    half_window = (window + 1) // 2
    data = passages.data
    starts, lengths = _chunk_ranges(passages.bounds, half_window)
    chunks = pack_binary(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    ranks_by_chunk = _rank_windows(chunks.dictionary, half_window, scratch_dir).take(
        chunks.indices
    )
    ranks = np.empty(len(data), np.int64)
    ranks[concat_ranges(starts, lengths - half_window + 1)] = (
        ranks_by_chunk.flatten().to_numpy()
    )

    positions = window_starts(passages.bounds, window)
    is_duplicate = np.zeros(len(data), bool)
    window_keys = ranks[positions] << 32 | ranks[positions + window - half_window]
    order = np.argsort(window_keys)
    first_indices = np.minimum.reduceat(
        order, find_run_offsets(window_keys[order])[:-1]
    )
    is_duplicate[np.delete(positions, first_indices)] = True
    return is_duplicate


def _find_collection_repeats(window, scratch_dir, rows) -> pa.Table:
    """Return duplicate spans with their ``length``, plus passages that need another pass."""
    passages = _Passages(rows, window)
    is_duplicate = _find_repeated_windows(passages, window, scratch_dir)
    starts, stops = passages.marked_runs(is_duplicate)
    repeats = passages.locate(starts).append_column(
        "length", pa.array(stops - starts + window - 1)
    )

    is_split = passages.rows["is_split"].to_numpy()
    has_split_anchor = np.zeros_like(is_duplicate)
    n_windows = np.diff(passages.bounds) - window + 1
    has_split_anchor[
        concat_ranges(passages.bounds[:-1][is_split], n_windows[is_split])
    ] = True
    unresolved = passages.excerpts(
        *passages.marked_runs(has_split_anchor & ~is_duplicate)
    )
    return pa.concat_tables([unresolved, repeats], promote_options="default")


def _deal(
    passages: DataFrame,
    window: int,
    anchor_length: int,
    max_copies: int,
    shard_bytes: int,
):
    """Return the sub-passages that may contain duplicates, grouped by collection."""
    n_shards = count_shards(passages, shard_bytes)
    n_collections = max(n_shards, passages.sparkSession.sparkContext.defaultParallelism)
    prioritized = passages.withColumn("lot", F.xxhash64("row_no", "start"))
    shards = Shards(prioritized, F.col("lot"), n_shards)
    emit_stats = partial(_emit_anchor_stats, window, anchor_length, n_shards)
    anchor_stats = shards.visit(emit_stats, request_schema("count", "lot"))
    assignments = shards.answer(
        anchor_stats, partial(_assign_collections, max_copies, n_collections)
    )
    schema = f"{_PASSAGES}, collection int, is_split boolean"
    routed = shards.revisit(
        assignments, partial(_route_passages, window, anchor_length), schema
    )
    return routed.repartition(n_collections, "collection").groupBy("collection")


def _split_into_passages(texts: DataFrame, window: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(_PASSAGE_WINDOWS))
    exploded = texts.filter(F.length("text") >= window).withColumn(
        "start", F.explode(starts)
    )
    passage = F.substring("text", F.col("start") + 1, _PASSAGE_WINDOWS + window - 1)
    return exploded.select(*_ORDER, F.col("start").cast("long"), passage.alias("text"))


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans in each text's sorted ``repeats`` and remove them."""
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        data, offsets = unpack_binary(docs["text"], np.uint8)
        doc_indices = parent_indices(
            lengths_to_offsets(docs["repeats"].value_lengths().fill_null(0).to_numpy())
        )
        starts, lengths = (
            field.to_numpy() for field in docs["repeats"].flatten().flatten()
        )
        stops = starts + lengths
        is_new_span = np.ones(len(doc_indices), bool)
        is_new_span[1:] = (doc_indices[1:] != doc_indices[:-1]) | (
            starts[1:] > stops[:-1]
        )
        doc_indices, starts, lengths = (
            doc_indices[is_new_span],
            starts[is_new_span],
            stops[np.roll(is_new_span, -1)] - starts[is_new_span],
        )

        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        n_removed_before = lengths_to_offsets(lengths)[span_offsets]
        kept_bytes = np.delete(
            data, concat_ranges(offsets[doc_indices] + starts, lengths)
        )
        spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(n_removed_before),
                "kept": pack_binary(kept_bytes, offsets - n_removed_before),
                "removed": to_list_array(spans, span_offsets),
            }
        )


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    max_copies: int = 256,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Occurrences may overlap but never span documents. Duplicates are detected on the
    original input, before any removal. Anchors with more than ``max_copies`` occurrences are split
    across collections. ``max_copies`` and ``shard_bytes`` affect performance only.

    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans in
    zero-based byte offsets, and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a
    character. Null texts are treated as empty. Long texts are processed by multiple tasks and never
    truncated. Null ids sort last. Rows that share an id are ordered by a hash of their text, so one
    of two identical rows counts as a duplicate. Other columns are ignored, and empty input returns
    no rows.
    """
    if window < 1 or max_copies < 8:
        raise ValueError("window must be at least 1 and max_copies at least 8")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    tiebreakers = {"tie": F.xxhash64("text"), "row_no": F.monotonically_increasing_id()}
    texts = materialize(texts.withColumns(tiebreakers))

    find_repeats = partial(
        _find_collection_repeats,
        window,
        create_empty_folder(spark, make_unique_path(spark, "rounds")),
    )
    passages = _split_into_passages(texts, window)
    anchor_length = (window + 1) // 2
    pass_results = []
    while not (pass_results and passages.isEmpty()):
        collections = _deal(passages, window, anchor_length, max_copies, shard_bytes)
        pass_result = collections.applyInArrow(
            lambda rows: find_repeats(rows), f"{_PASSAGES}, length long"
        )
        pass_results.append(materialize(pass_result))
        passages = pass_results[-1].filter("length IS NULL").drop("length")
        anchor_length = window

    spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias("repeats")
    repeats = (
        union_all(pass_results)
        .filter("length IS NOT NULL")
        .groupBy("row_no")
        .agg(spans)
    )
    texts_with_repeats = texts.join(repeats, "row_no", "left").select(
        "doc_id", "text", "repeats"
    )
    return texts_with_repeats.mapInArrow(_remove_repeated_spans, _RESULT)
