"""Tests for the quality classifier on synthetic high- and low-quality text."""

import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest as hashed

from rollcall.llm import quality
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"


def sample(seed):
    """Return a (text, label) pair. Three in eight seeds yield junk, each of a different type."""
    words = generate_text(seed, 60 + seed % 200).split()
    junk_texts = [
        " | ".join(words),
        "### ".join(words).upper(),
        " ".join(words[:12] * 12),
    ]
    return (junk_texts[seed % 8], 0) if seed % 8 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, sample(seed)[0]) for seed in range(400)] + make_edge_case_documents()
    labels = [(seed, sample(seed)[1]) for seed in range(400)]
    labels += [
        (None, 1),
        (3, None),
        (4, 1),
        (900, 1),
        (906, 1),
        (907, 0),
        (907, 1),
        (5000, 0),
    ]
    return quality.fit_quality(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA), 300
    )


def test_held_out_scores_match_weighted_knn_vote(spark, model):
    texts, labels = zip(*map(sample, range(1000, 1100)))
    scored_df = quality.score_quality(documents(spark, enumerate(texts)), model)
    scores = np.array([row.score for row in scored_df.orderBy("doc_id").collect()])
    assert len(model.labels) == 300
    assert list(scores >= quality.THRESHOLD) == list(labels)

    vectors = quality.project_to_latent_space(
        model, quality.count_terms(pa.array(texts))
    )
    for vector, score in zip(vectors, scores):
        nearest = sorted(zip(model.examples @ vector, model.labels))[-15:]
        weights = [cosine**8 for cosine, _ in nearest]
        assert score == pytest.approx(
            np.average([label for _, label in nearest], weights=weights)
        )


def plain_terms(text):
    """Count hashed words, hashed word shapes and repetition types. Supports ASCII text only."""
    counts = [np.zeros(n) for n in (512, 504, 8)]
    words = text.lower().split()
    seen = set()
    for i, word in enumerate(text.split()):
        shape = re.sub(
            "[0-9]+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word))
        )
        ngrams = {length: (length, *words[i : i + length]) for length in (2, 4)}
        repeat_type = (ngrams[2][1:] == (words[i],) * 2) + sum(
            n for n in ngrams if ngrams[n] in seen
        )
        seen.update(ngrams.values())
        counts[0][hashed(words[i].encode()) % 512] += 1
        counts[1][
            (hashed(shape.encode()) + (len(word) + 1).bit_length() - 1) % 504
        ] += 1
        counts[2][repeat_type] += 1
    return counts


def test_matches_reference_implementation_end_to_end(spark):
    def l2_normalize(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    # Flip every fifth label so that the nearest neighbours disagree.
    texts = [sample(i)[0] for i in range(100)]
    labels = [sample(i)[1] ^ (i % 5 == 0) for i in range(60)]
    term_counts = [np.array(group) for group in zip(*map(plain_terms, texts))]
    tfidf = [
        l2_normalize(np.sqrt(tf * (1 + np.log(101 / (1 + (tf > 0).sum(axis=0))))))
        for tf in term_counts
    ]
    vectors = np.hstack([tfidf[0] / 2, *tfidf[1:]])
    latent = l2_normalize(vectors @ np.linalg.svd(vectors[:60])[2][:10].T)
    nearest = [sorted(zip(latent[:60] @ vector, labels))[-15:] for vector in latent]
    expected = [
        sum(c**8 * label for c, label in top_k) / sum(c**8 for c, _ in top_k)
        for top_k in nearest
    ]

    docs_df = documents(spark, enumerate(texts))
    fitted_model = quality.fit_quality(
        docs_df, table(spark, enumerate(labels), LABELS_SCHEMA), n_dimensions=10
    )
    scores = [
        row.score
        for row in quality.score_quality(docs_df, fitted_model)
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        scores == pytest.approx(expected, abs=1e-4)
        and len(set(np.round(scores, 2))) > 3
    )


def test_vote_includes_examples_tied_with_kth_neighbour(spark):
    docs_df = documents(
        spark, [(i, f"a{' ' * i}b") for i in range(1, 5)] + [(5, "C|D")]
    )
    fitted_model = quality.fit_quality(
        docs_df, table(spark, zip(range(1, 6), [1, 0, 0, 0, 1]), LABELS_SCHEMA)
    )
    scored_df = quality.score_quality(docs_df, fitted_model, n_neighbours=1)
    assert to_sorted_tuples(scored_df, "doc_id", "score") == [
        *((i, 0.25) for i in range(1, 5)),
        (5, 1.0),
    ]


def test_scores_full_text_without_truncation(spark, model):
    text_with_junk = (
        f"{generate_text(1, 2000)} {' | '.join(generate_text(2, 20_000).split())}"
    )
    docs_df = documents(
        spark, [(1, text_with_junk), (2, generate_text(1, 2000))]
    ).selectExpr("*", "'old' AS score")
    assert to_sorted_tuples(
        quality.drop_low_quality(docs_df, model)
    ) == to_sorted_tuples(docs_df.filter("doc_id = 2"))


def test_scores_edge_case_documents(spark, model):
    scored_rows = quality.score_quality(
        documents(spark, make_edge_case_documents()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {
        model.labels.mean()
    }
    assert len({row.score for row in scored_rows if row.doc_id == 907}) == 1


def test_empty_tables(spark):
    empty_model = quality.fit_quality(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(documents(spark, []), empty_model).collect() == []
    assert (
        quality.score_quality(documents(spark, [(1, "word")]), empty_model)
        .first()
        .score
        == 0.5
    )
