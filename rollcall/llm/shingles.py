"""TF-IDF weights of word shingles, with document frequencies counted over all distinct texts.

A shingle found in ``df`` of ``N`` texts has weight ``1 + ln((N + 1) / df) / ln(N + 1)`` per
occurrence. This is between 1 and 2 for any corpus size, so thresholds are comparable across sizes,
and a large near-duplicate cluster does not drive the weight of its shared shingles to zero.
"""

from collections.abc import Iterator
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
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from rollcall.llm.shards import Shards, build_requests, request_schema, unpack_responses
from rollcall.llm.weighted_minhash import WeightedSampler
from rollcall.llm.words import (
    hash_strings,
    hash_windows,
    mix64,
    split_words,
    iter_text_chunks,
)

# Size limit of the per-task cache used to deduplicate texts before the shuffle.
_MAX_CACHED_TEXTS = 500_000

_SKETCH_SCHEMA = (
    "node string, total double, shingles binary, weights binary, bands array<long>"
)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_TEXTS:
            seen.clear()
        nodes = batch["node"].to_pylist()
        new_rows_by_node = {
            node: row for row, node in enumerate(nodes) if node not in seen
        }
        seen.update(new_rows_by_node)
        is_new = np.isin(np.arange(len(batch)), list(new_rows_by_node.values()))
        for chunk in iter_text_chunks(batch["text"]):
            texts = batch[chunk].filter(is_new[chunk])
            vocabulary, codes, offsets = split_words(texts["text"])
            hashes = hash_strings(pc.utf8_lower(vocabulary)).astype(np.uint32)
            yield pa.record_batch(
                {"node": texts["node"], "words": pack_binary(hashes[codes], offsets)}
            )


class _ShingledShard:
    """A shard's distinct texts as (shingle, text) postings, sorted by shingle."""

    def __init__(self, rows: pa.Table, shingle_words: int):
        nodes = rows["node"].to_numpy()
        self.rows = rows.take(np.unique(nodes, return_index=True)[1])
        words, offsets = unpack_binary(self.rows["words"], np.uint32)
        lengths = np.minimum(np.diff(offsets), shingle_words)
        counts = np.diff(offsets) - lengths + 1
        text_indices = parent_indices(lengths_to_offsets(counts))
        starts = concat_ranges(offsets[:-1], counts)
        hashes = hash_windows(
            mix64(words.astype(np.uint64) + 1), starts, lengths[text_indices]
        )
        self.distinct, shingle_indices = np.unique(hashes, return_inverse=True)
        occurrences = np.sort(shingle_indices * len(counts) + text_indices)
        run_offsets = find_run_offsets(occurrences)
        self.shingle, self.text = np.divmod(occurrences[run_offsets[:-1]], len(counts))
        self.term_frequency = np.diff(run_offsets)


def _request_frequencies(shingle_words, n_buckets, rows) -> pa.Table:
    shingled = _ShingledShard(rows, shingle_words)
    details = {
        "proof": (shingled.distinct >> 32).astype(np.uint8),
        "n_texts": np.bincount(shingled.shingle).astype(np.uint32),
    }
    return build_requests(rows, shingled.distinct, n_buckets, **details)


def _count_in_other_shards(requests: pa.Table) -> np.ndarray:
    keys = unpack_binary(requests["key"], np.uint32)[0].astype(np.int64) << 8
    shingle_indices = np.unique(
        keys | unpack_binary(requests["proof"], np.uint8)[0], return_inverse=True
    )[1]
    n_texts = unpack_binary(requests["n_texts"], np.uint32)[0]
    return (np.bincount(shingle_indices, n_texts)[shingle_indices] - n_texts).astype(
        np.float32
    )


def _sketch_shard(
    shingle_words, n_texts, threshold, sampler, rows, responses
) -> pa.Table:
    shingled = _ShingledShard(rows, shingle_words)
    doc_freq = (
        unpack_responses(responses, np.float32)[0] + np.bincount(shingled.shingle)
    )[shingled.shingle]
    idf = 2 - np.log(doc_freq) / np.log(n_texts + 1)
    weights = (shingled.term_frequency * idf).astype(np.float32)
    totals = np.bincount(shingled.text, weights)

    is_shared = doc_freq > 1
    is_candidate = np.bincount(shingled.text, weights * is_shared) >= threshold * totals
    entries = np.flatnonzero(is_shared & is_candidate[shingled.text])
    entries = entries[np.argsort(shingled.text[entries], kind="stable")]
    shingles, weights = shingled.distinct[shingled.shingle[entries]], weights[entries]
    offsets = find_run_offsets(shingled.text[entries])
    bands = [
        sampler.bands(shingles[start:stop], weights[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "node": shingled.rows["node"].filter(is_candidate),
            "total": totals[is_candidate],
            "shingles": pack_binary(shingles, offsets),
            "weights": pack_binary(weights, offsets),
            "bands": to_list_array(
                np.array(bands, np.int64).ravel(),
                lengths_to_offsets([*map(len, bands)]),
            ),
        }
    )


def sketch_texts(
    texts: DataFrame,
    n_texts: int,
    n_shards: int,
    shingle_words: int,
    threshold: float,
    sampler: WeightedSampler,
) -> DataFrame:
    """Return one sketch per distinct ``node`` whose similarity to another could reach ``threshold``.

    A sketch has the text's ``total`` weight, the ``shingles`` shared with other texts and their
    ``weights``, and the LSH ``bands`` sampled from them. Dropping shingles unique to a text costs no
    recall: they contribute to no intersection, and removing them only makes more samples match. A
    text whose shared weight is below ``threshold`` times its total cannot match and is skipped.
    """
    words = texts.mapInArrow(_hash_words, "node string, words binary")
    shards = Shards(words, F.xxhash64("node"), n_shards)
    request_fn = partial(_request_frequencies, shingle_words, n_shards)
    requests = shards.visit(request_fn, request_schema("proof", "n_texts"))
    sketch_fn = partial(_sketch_shard, shingle_words, n_texts, threshold, sampler)
    return shards.revisit(
        shards.answer(requests, _count_in_other_shards), sketch_fn, _SKETCH_SCHEMA
    )
