"""Pack tokenised documents into training sequences with little padding.

A document is split only where it exceeds the sequence capacity. The histogram of piece lengths
defines a cutting-stock problem, whose patterns provide numbered slots per length. Pieces are ranked
within their length and assigned round-robin to the sequences of a pattern. Duplicate pieces have
consecutive ranks, and so go to different sequences. Token ids are joined to their slots at the end.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from rollcall.llm.cutting_stock import Pattern, plan_patterns
from rollcall.llm.steps import broadcast_model, materialize
from rollcall.llm.tokens import Encoder
from rollcall.llm.words import iter_text_chunks
from rollcall.operators.ordering import with_running_total

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def _split_documents(
    encoder, end_id, capacity, max_remainder, batches
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split documents into full sequences, then pieces of up to ``max_remainder``."""
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        ids, offsets = encoder.value.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_full, remainder = np.divmod(n_tokens, capacity)
        n_pieces = n_full - (-remainder // max_remainder)
        doc_idx = parent_indices(lengths_to_offsets(n_pieces))
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        n_full_before = np.minimum(piece_idx, n_full[doc_idx])
        start = n_full_before * capacity + (piece_idx - n_full_before) * max_remainder
        piece_offsets = np.append(
            lengths_to_offsets(n_tokens)[doc_idx] + start, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": start,
                "length": np.diff(piece_offsets),
                "doc_tokens": n_tokens[doc_idx],
                "ids": pack_binary(ids.astype("<u4", copy=False), piece_offsets),
            }
        )


def _plan_packing(
    histogram: np.ndarray, max_padding: float
) -> tuple[int, np.ndarray, list[Pattern]]:
    """Return a remainder size limit that meets ``max_padding``, with its lengths and patterns."""
    capacity = max_remainder = len(histogram) - 1
    min_sequences = float(np.arange(capacity + 1) @ histogram) / capacity
    while True:
        n_pieces, remainders = np.divmod(np.arange(capacity), max_remainder)
        demand = np.zeros_like(histogram)
        np.add.at(demand, remainders, histogram[:-1])
        demand[max_remainder] += n_pieces @ histogram[:-1]
        demand[capacity] += histogram[-1]
        lengths = 1 + np.flatnonzero(demand[1:])
        patterns = plan_patterns(lengths, demand[lengths], capacity)
        if (sum(pattern.n_sequences for pattern in patterns) - 1) * (
            1 - max_padding
        ) <= min_sequences:
            return max_remainder, lengths, patterns
        max_remainder = max(max_remainder // 2, 1)


def _iter_pattern_slots(
    lengths: np.ndarray, patterns: list[Pattern]
) -> Iterator[tuple[int, ...]]:
    """Yield the length, inclusive rank range and first sequence id of each pattern slot.

    Slots of the same length within a pattern get ranks as far apart as possible.
    """
    slots_by_length, first_sequence = defaultdict(list), 0
    for counts, n_sequences in patterns:
        for length, count in zip(
            lengths[counts > 0].tolist(), counts[counts > 0].tolist()
        ):
            quantiles = ((i + 0.5) / count for i in range(count))
            slots_by_length[length] += [
                (quantile, first_sequence, n_sequences) for quantile in quantiles
            ]
        first_sequence += n_sequences
    for length, slots in slots_by_length.items():
        n_ranks = 0
        for _, first_sequence, n_sequences in sorted(slots):
            yield length, n_ranks + 1, n_ranks + n_sequences, first_sequence
            n_ranks += n_sequences


def _assign_to_sequences(
    pieces: DataFrame, lengths: np.ndarray, patterns: list[Pattern]
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``piece_id``."""
    # There are only a few patterns per length, so the capacity bounds the size of this table.
    slots = pieces.sparkSession.createDataFrame(
        list(_iter_pattern_slots(lengths, patterns)),
        "length long, low long, high long, first_sequence long",
    )
    piece_lengths = pieces.select("piece_id", "length", "lot")
    ranked = with_running_total(
        piece_lengths, "rank", F.lit(1), ["length"], ["lot", "piece_id"]
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank BETWEEN low AND high"
    )
    sequence_id = F.expr("first_sequence + rank - low")
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "rank"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return assigned.withColumn("sequence_id", sequence_id).select(
        "piece_id", "sequence_id", offset.alias("offset")
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    keep: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Pack all tokens of all documents, each followed by ``end_id``, in sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``,
    ``doc_tokens``, its zero-based ``sequence_id``, its ``offset`` in that sequence, and its ``ids``
    as little-endian 32-bit integers, optionally transformed by ``keep``. If the padding fraction
    would exceed ``max_padding``, document remainders are split into smaller pieces.

    A null or empty text is one piece with just the end id, and texts are never truncated.
    Duplicate rows are all packed, in different sequences where their pattern has enough.
    Pieces of equal length are ranked by a content hash, so null or duplicate ids are safe and the
    result is deterministic. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def split_into_pieces(max_remainder: int) -> DataFrame:
        split_batches = partial(
            _split_documents, broadcast_encoder, end_id, capacity, max_remainder
        )
        derived_columns = {
            "ids": keep(F.col("ids")),
            "lot": F.xxhash64("doc_id", "start", "doc_tokens", "ids"),
            "piece_id": F.monotonically_increasing_id(),
        }
        return materialize(
            texts.mapInArrow(split_batches, _PIECES_SCHEMA).withColumns(derived_columns)
        )

    pieces = split_into_pieces(capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    max_remainder, lengths, patterns = _plan_packing(histogram, max_padding)
    if max_remainder < capacity:
        pieces = split_into_pieces(max_remainder)
    return pieces.join(
        _assign_to_sequences(pieces, lengths, patterns), "piece_id"
    ).drop("piece_id", "lot")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into ``input_ids`` and piece ``offsets`` per ``sequence_id``.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """

    @F.arrow_udf("array<long>")
    def decode_ids(ids: pa.Array) -> pa.Array:
        values, offsets = unpack_binary(ids, np.dtype("<u4"))
        return to_list_array(values.astype(np.int64), offsets)

    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = decode_ids(
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    )
    n_padding = F.when(
        F.bit_count("n_tokens") > 1, capacity - F.col("n_tokens")
    ).otherwise(0)
    padding = F.array_repeat(F.lit(pad_id).cast("long"), n_padding.cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("input_ids"),
        F.col("parts.offset").alias("offsets"),
    )
