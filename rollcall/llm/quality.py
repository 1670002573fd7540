"""A k-nearest-neighbour quality classifier based on latent semantic analysis.

Each text is a TF-IDF vector with three groups of hashed features: words, word shapes and repetition
patterns. A truncated singular value decomposition of the labelled vectors defines the latent space.
The search is exact: every document is compared with every labelled vector, one chunk at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    parent_indices,
    pack_binary,
    find_run_offsets,
    unpack_binary,
)
from rollcall.llm.steps import broadcast_model, materialize, text_or_empty
from rollcall.llm.words import (
    hash_strings,
    hash_windows,
    split_words,
    iter_text_chunks,
    window_starts,
)
from rollcall.operators.lookups import look_up

# Minimum passing score. It is below 0.5 because dropping good text costs more than keeping bad text.
THRESHOLD = 0.3

# Neighbours are weighted by cosine to this power, so a few close ones outweigh many distant ones.
_SIMILARITY_EXPONENT = 8

# A word is a repeat if it starts an n-gram of one of these lengths seen earlier in the same text.
_REPEAT_LENGTHS = (2, 4)

# Slot count and weight of each feature group: words, word shapes and repetition patterns.
_GROUP_SLOTS = (512, 504, 2 ** (1 + len(_REPEAT_LENGTHS)))
_GROUP_WEIGHTS = (0.5, 1.0, 1.0)
_N_SLOTS = sum(_GROUP_SLOTS)

# A word shape keeps punctuation and collapses each lowercase, uppercase or digit run to one symbol.
_WORD_SHAPE_REPLACEMENTS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}


class QualityModel(NamedTuple):
    """IDF weights, the latent-space projection, and the projected training examples with labels."""

    idf: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def _compute_repetition_flags(
    hashes: np.ndarray, offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return flags per word: one bit if it equals the next, and one per repeated n-gram length."""
    flags = np.zeros(len(hashes), np.int64)
    starts = window_starts(offsets, 2)
    flags[starts] = hashes[starts] == hashes[starts + 1]
    for bit, length in enumerate(_REPEAT_LENGTHS, 1):
        starts = window_starts(offsets, length)
        ngram_keys = text_indices[starts] << 44 | (
            hash_windows(hashes, starts, length) >> 20
        ).view(np.int64)
        order = np.argsort(ngram_keys)
        first_occurrences = np.minimum.reduceat(
            order, find_run_offsets(ngram_keys[order])[:-1]
        )
        flags[np.delete(starts, first_occurrences)] += 1 << bit
    return flags


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text and one column per feature slot."""
    vocabulary, codes, offsets = split_words(texts)
    shapes = vocabulary
    for pattern, replacement in _WORD_SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    length_bucket = np.log2(pc.utf8_length(vocabulary).to_numpy() + 1).astype(np.uint64)
    hashes = hash_strings(pc.utf8_lower(vocabulary))
    text_indices = parent_indices(offsets)
    terms = (
        (hashes % _GROUP_SLOTS[0]).view(np.int64)[codes],
        ((hash_strings(shapes) + length_bucket) % _GROUP_SLOTS[1]).view(np.int64)[
            codes
        ],
        _compute_repetition_flags(hashes[codes], offsets, text_indices),
    )
    groups = [
        np.bincount(
            text_indices * n_slots + slots, minlength=len(texts) * n_slots
        ).reshape(-1, n_slots)
        for slots, n_slots in zip(terms, _GROUP_SLOTS)
    ]
    return np.hstack(groups, dtype=np.float32)


def _iter_term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        count_terms(texts[chunk]) for chunk in iter_text_chunks(texts, row_bytes=2048)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_texts = np.zeros(_N_SLOTS, np.int64)
    for batch in batches:
        for counts in _iter_term_counts(batch["text"]):
            n_texts += np.count_nonzero(counts, axis=0)
    yield pa.record_batch({"slot": np.arange(_N_SLOTS), "n_texts": n_texts})


def _compute_idf(docs: DataFrame) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        _count_document_frequencies, "slot long, n_texts long"
    )
    doc_freq = np.zeros(_N_SLOTS)
    for slot, n_texts in partial_counts.groupBy("slot").sum("n_texts").collect():
        doc_freq[slot] = n_texts
    return (1 + np.log((1 + docs.count()) / (1 + doc_freq))).astype(np.float32)


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        counts = np.vstack(list(_iter_term_counts(batch["text"])))
        terms = pack_binary(counts.ravel(), np.arange(len(batch) + 1) * _N_SLOTS)
        yield batch.select(["key", "label"]).append_column("terms", terms)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> pa.Table:
    """Return ``terms`` and mean ``label`` for the distinct labelled texts with the lowest hashes."""
    keyed_docs = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("key"), "text")
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    labelled_docs = look_up(
        keyed_docs.drop("text"),
        mean_labels.filter("label BETWEEN 0 AND 1"),
        "doc_id",
        "inner",
    )
    distinct_texts = labelled_docs.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")
    )
    sample = F.broadcast(materialize(distinct_texts.orderBy("key").limit(max_examples)))
    examples = keyed_docs.join(sample, ["key", "doc_id"]).mapInArrow(
        _with_terms, "key long, label double, terms binary"
    )
    return examples.distinct().toArrow().sort_by("key")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    groups = np.hsplit(np.sqrt(counts * idf), np.cumsum(_GROUP_SLOTS[:-1]))
    return np.hstack(
        [weight * _l2_normalize(group) for group, weight in zip(groups, _GROUP_WEIGHTS)]
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, n_dimensions: int = 64
) -> QualityModel:
    """Fit the model on documents whose ``doc_id`` has a ``quality`` from 0 to 1 in ``labels``.

    IDF weights are computed over all of ``docs``. The training set is a sample of at most
    ``max_examples`` distinct labelled texts, which bounds the data collected and broadcast. Null
    ids and labels are ignored, and the labels of duplicate ids or texts are averaged.
    """
    idf = _compute_idf(docs)
    examples = _sample_training_examples(docs, labels, max_examples)
    vectors = _tf_idf(
        unpack_binary(examples["terms"], np.float32)[0].reshape(-1, _N_SLOTS), idf
    )
    projection = np.linalg.eigh(vectors.T @ vectors)[1][:, -n_dimensions:].copy()
    return QualityModel(
        idf,
        projection,
        _l2_normalize(vectors @ projection),
        examples["label"].to_numpy(),
    )


def project_to_latent_space(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    """Project term counts to latent unit vectors. A text without words maps to the zero vector."""
    return _l2_normalize(
        _tf_idf(counts, model.idf).astype(np.float64) @ model.projection
    )


def _predict_knn(
    model: QualityModel, counts: np.ndarray, n_neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    similarities = (project_to_latent_space(model, counts) @ model.examples.T).round(9)
    k = min(n_neighbours, len(model.labels))
    cutoff = np.partition(similarities, -k, axis=1)[:, [-k]]
    text_indices, neighbour_indices = np.nonzero(
        (similarities >= cutoff) & (similarities > 0)
    )
    weights = similarities[text_indices, neighbour_indices] ** _SIMILARITY_EXPONENT
    weighted_sums = np.bincount(
        text_indices, weights * model.labels[neighbour_indices], len(counts)
    )
    total_weights = np.bincount(text_indices, weights, len(counts))
    default_scores = np.full(len(counts), model.labels.mean())
    return np.divide(
        weighted_sums, total_weights, out=default_scores, where=total_weights > 0
    ).clip(0, 1)


def _score_column(docs: DataFrame, model: QualityModel, n_neighbours: int) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            _predict_knn(model_broadcast.value, counts, n_neighbours)
            for counts in _iter_term_counts(texts)
        ]
        return pa.array(np.concatenate(chunk_scores))

    return predict_scores("text")


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` from 0 to 1: the similarity-weighted mean label of the nearest examples.

    Only ``text`` is read, and it is never truncated. Examples tied with the k-th neighbour are
    included. A null or empty text has no neighbours and gets the mean label; a model without
    examples scores every row 0.5. Rows, including duplicates, are scored independently without a
    shuffle. Other columns pass through, except that an existing ``score`` is replaced.
    """
    return docs.withColumn("score", _score_column(docs, model, n_neighbours))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    n_neighbours: int = 15,
) -> DataFrame:
    """Keep rows that :func:`score_quality` scores at least ``threshold``, without adding columns."""
    return docs.filter(_score_column(docs, model, n_neighbours) >= threshold)
