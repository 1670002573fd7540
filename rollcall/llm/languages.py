"""Language identification for texts that may mix several languages.

Each language is a distribution of hashed character n-grams, and a word's likelihood follows from
those of its n-grams. A text is modelled as a mixture that draws every word from one language.
Expectation-maximisation (EM) estimates the mixture weights, and another language is added only if
it raises the likelihood by more than a penalty (after Lui, Lau and Baldwin, "Automatic detection
and language identification of multilingual documents", 2014).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from rollcall.llm.steps import broadcast_model
from rollcall.llm.words import split_words, iter_text_chunks

UNDETERMINED = "und"

# A model stores one float32 per hash bucket and language, so it never exceeds 128 MiB.
MAX_LANGUAGES = 256
_SLOT_BITS = 17

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 1e-3
# Cap on one word's log-likelihood penalty, since names and loanwords occur in every language.
_MAX_EVIDENCE = 6.0
# EM stops when an iteration improves the per-word log-likelihood by less than this.
_TOLERANCE = 1e-4

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """An n-gram model. ``log_likelihoods`` has a row per hash bucket and a column per language."""

    languages: list[str]
    log_likelihoods: np.ndarray


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and hash buckets for each n-gram length, treating non-letters as spaces."""
    joined = " ".join(
        ["", *pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False), ""]
    )
    codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word_ids = np.cumsum(codepoints == ord(" "), dtype=np.int32) - 1
    categories = np.zeros(codepoints.max() + 1, "U1")
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    categories[unique_codepoints] = [
        unicodedata.category(chr(cp))[0] for cp in unique_codepoints
    ]
    codepoints = np.where(
        np.isin(categories, ["L", "M"])[codepoints], codepoints, ord(" ")
    )
    is_letter = (categories == "L")[codepoints]

    hashes = np.zeros(len(codepoints) + 1, np.uint32)
    has_letter = np.zeros(len(codepoints) + 1, bool)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(codepoints))):
        hashes = ((hashes[:-1] >> 15) ^ hashes[:-1] ^ codepoints[offset:]) * np.uint32(
            0x9E3779B1
        )
        has_letter = has_letter[:-1] | is_letter[offset:]
        in_one_word = (
            word_ids[: len(hashes)] == word_ids[max(offset - 1, 0) :][: len(hashes)]
        )
        starts = np.flatnonzero(has_letter & in_one_word)
        yield word_ids[starts], hashes[starts] >> (32 - _SLOT_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**_SLOT_BITS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                vocabulary, codes, _ = split_words(texts[chunk])
                word_counts = np.bincount(codes, minlength=len(vocabulary))
                for word_ids, buckets in _hash_ngrams(vocabulary):
                    counts[language] += np.bincount(
                        buckets, word_counts[word_ids], 2**_SLOT_BITS
                    )
    for language, totals in counts.items():
        buckets = np.flatnonzero(totals)
        languages = pa.repeat(pa.scalar(language), len(buckets))
        yield pa.record_batch(
            {"lang": languages, "slot": buckets, "n": totals[buckets]}
        )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a ``lang``, including duplicate rows.

    Languages whose texts contain no letters are omitted. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, slot long, n double"
    )
    totals = partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = totals["lang"].unique().sort()
    counts = np.zeros((2**_SLOT_BITS, len(languages)))
    language_ids = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["slot"].to_numpy(), language_ids] = totals["n"].to_numpy()
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(
        counts
    )
    return LanguageModel(
        languages.to_pylist(), np.log(probabilities).astype(np.float32)
    )


class _Evidence(NamedTuple):
    """Counts and per-language likelihoods of the distinct words in each text."""

    likelihoods: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def of(self, text_ids: np.ndarray) -> "_Evidence":
        lengths = np.diff(self.bounds)[text_ids]
        indices = concat_ranges(self.bounds[text_ids], lengths)
        return _Evidence(
            self.likelihoods[:, indices],
            self.counts[indices],
            lengths_to_offsets(lengths),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values * self.counts, self.bounds[:-1], axis=-1, dtype=np.float64
        )


def _gather_evidence(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, _Evidence]:
    """Return the indices of texts containing a letter, with their word counts and likelihoods."""
    vocabulary, codes, offsets = split_words(texts)
    log_likelihoods = np.zeros((len(vocabulary), len(model.languages)), np.float32)
    has_letter = np.zeros(len(vocabulary), bool)
    for ngram_word_ids, buckets in _hash_ngrams(vocabulary):
        starts = find_run_offsets(ngram_word_ids)[:-1]
        log_likelihoods[ngram_word_ids[starts]] += np.add.reduceat(
            model.log_likelihoods.take(buckets, axis=0), starts
        )
        has_letter[ngram_word_ids[starts]] = True
    # Rescale because each letter was counted once per n-gram length.
    log_ratios = (
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ) / _MAX_NGRAM_LENGTH
    likelihoods = np.exp(np.maximum(log_ratios, -_MAX_EVIDENCE)).T.copy()

    text_word_keys = np.sort(
        (parent_indices(offsets) * len(vocabulary) + codes)[has_letter[codes]]
    )
    run_offsets = find_run_offsets(text_word_keys)
    text_ids, word_ids = np.divmod(
        text_word_keys[run_offsets[:-1]], max(len(vocabulary), 1)
    )
    text_offsets = find_run_offsets(text_ids)
    counts = np.diff(run_offsets).astype(np.float32)
    return text_ids[text_offsets[:-1]], _Evidence(
        likelihoods.take(word_ids, axis=1), counts, text_offsets
    )


def _fit_mixtures(
    evidence: _Evidence, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's mixture weights and log-likelihood. Zero weights stay zero."""
    weights = initial_weights / initial_weights.sum(axis=0)
    loglik = np.full(initial_weights.shape[1], -np.inf)
    n_words = evidence.per_text(1)
    active = np.arange(len(loglik))
    while len(active):
        priors = np.repeat(
            weights[:, active].astype(np.float32), np.diff(evidence.bounds), axis=1
        )
        joint = evidence.likelihoods * priors
        marginal = joint.sum(axis=0)
        weights[:, active] = evidence.per_text(joint / marginal) / n_words[active]
        new_loglik = evidence.per_text(np.log(marginal))
        unconverged = np.flatnonzero(
            new_loglik - loglik[active] > _TOLERANCE * n_words[active]
        )
        loglik[active] = new_loglik
        if len(unconverged) < len(active):
            evidence = evidence.of(unconverged)
            active = active[unconverged]
    return weights, loglik


def _select_languages(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights over a greedily selected subset and over all languages."""
    monolingual_loglik = evidence.per_text(np.log(evidence.likelihoods))
    n_languages, n_texts = monolingual_loglik.shape
    full_weights, full_loglik = _fit_mixtures(
        evidence, np.ones_like(monolingual_loglik)
    )
    min_gain = penalty * np.log1p(evidence.per_text(1))

    weights = np.zeros_like(monolingual_loglik)
    loglik = monolingual_loglik.max(axis=0)
    weights[monolingual_loglik.argmax(axis=0), np.arange(n_texts)] = 1
    active = np.arange(n_texts)
    for _ in range(n_languages - 1):
        active = active[full_loglik[active] - loglik[active] > min_gain[active]]
        if not len(active):
            break
        is_selected = weights[:, active] > 0
        is_selected[
            np.where(is_selected, -1, full_weights[:, active]).argmax(axis=0),
            np.arange(len(active)),
        ] = 1
        new_weights, new_loglik = _fit_mixtures(
            evidence.of(active), is_selected.astype(float)
        )
        is_accepted = new_loglik - loglik[active] > min_gain[active]
        active = active[is_accepted]
        weights[:, active], loglik[active] = (
            new_weights[:, is_accepted],
            new_loglik[is_accepted],
        )
    return weights, full_weights


def _predict_languages(
    model: LanguageModel, texts: pa.Array, penalty: float
) -> pa.StructArray:
    labels = pa.array([UNDETERMINED, *model.languages])
    weights, scores = np.zeros((2, len(texts), len(labels)))
    if model.languages:
        valid_ids, evidence = _gather_evidence(model, texts)
        selected_weights, full_weights = _select_languages(evidence, penalty)
        weights[valid_ids, 1:], scores[valid_ids, 1:] = (
            selected_weights.T,
            full_weights.T,
        )
    main_language = weights.argmax(axis=1)
    text_ids, language_ids = np.nonzero(weights)
    order = np.lexsort((-weights[text_ids, language_ids], text_ids))
    fields = [labels.take(language_ids[order]), weights[text_ids, language_ids][order]]
    mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
    columns = [
        labels.take(main_language),
        scores[np.arange(len(texts)), main_language].clip(0, 1),
        to_list_array(mixture, lengths_to_offsets(np.count_nonzero(weights, axis=1))),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add the main language ``lang_pred``, its ``score``, and all ``languages`` with their shares.

    Only ``text`` is read, and it is never truncated. The score is the main language's share of the
    words in a mixture of all the model's languages. Each additional language must improve the
    log-likelihood by ``penalty`` times the log word count. Ties go to the language that sorts first.

    Texts that are null or have no letters are labelled ``und`` with a score of 0, as are all texts
    if the model is empty. Rows, including duplicates, are processed independently without a shuffle.
    Other columns pass through, unless they have one of the three output names.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        # Limit the chunk size, since memory use scales with words times languages.
        limit = 2**23 // max(len(model_broadcast.value.languages), 4)
        chunks = iter_text_chunks(texts, limit=limit)
        return pa.concat_arrays(
            [
                _predict_languages(model_broadcast.value, texts[chunk], penalty)
                for chunk in chunks
            ]
        )

    prediction = identify("text")
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "languages")}
    )
