"""Test near-duplicate detection against all-pairs weighted Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rollcall.llm import near_copies
from rollcall.llm.near_copies import find_near_duplicates
from rollcall.llm.weighted_minhash import WeightedSampler
from rollcall.llm.words import mix64
from tests.llm.corpus import (
    components,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    min_non_null,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "n_elements, spread", [(3, 1.0), (40, 0.3), (700, 0.1), (700, 1.0)]
)
def test_minhash_collision_rate_matches_weighted_jaccard(n_elements, spread):
    elements = mix64(np.arange(1, n_elements + 1, dtype=np.uint64))
    a, b = (
        np.random.default_rng(0)
        .lognormal(1, spread, (2, n_elements))
        .astype(np.float32)
    )
    sampler = WeightedSampler(1000, 4)
    collision_rate = (
        sampler.samples(elements, a) == sampler.samples(elements[1:], b[1:])
    ).mean()
    b[0] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def brute_force(rows, threshold=0.8):
    texts = sorted({text or "" for _, text, *_ in rows})
    bags = []
    for text in texts:
        words = text.lower().encode().split()
        bags.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_frequency = Counter(shingle for bag in bags for shingle in bag)
    for bag in bags:
        for shingle in bag:
            bag[shingle] *= 2 - math.log(doc_frequency[shingle]) / math.log(
                len(texts) + 1
            )
    totals = [bag.total() for bag in bags]

    def is_near_duplicate(a, b):
        intersection = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        return intersection >= threshold * (totals[a] + totals[b] - intersection)

    edges = [
        pair for pair in combinations(range(len(texts)), 2) if is_near_duplicate(*pair)
    ]
    component_by_text = dict(zip(texts, components(len(texts), edges)))
    for component_id in set(component_by_text.values()):
        ids = [
            doc_id
            for doc_id, text, *_ in rows
            if component_by_text[text or ""] == component_id
        ]
        canonical_index = ids.index(min_non_null(ids))
        yield from (
            (doc_id, ids[canonical_index], len(ids), i == canonical_index)
            for i, doc_id in enumerate(ids)
        )


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_TEXTS_PER_TILE", 12)
    texts = []
    edited_text = generate_text("chain", 300)
    for seed in range(25):
        texts.append(edited_text := replace_words(edited_text, 4, f"chain{seed}"))
    # A large cluster with many pairs just above or below the threshold.
    texts += [
        replace_words(generate_text("crowd", 300), seed % 8, seed)
        for seed in range(160)
    ]
    # Texts built from shared passages, so they collide in LSH bands without being near-duplicates.
    texts += [
        f"{generate_text('form', 200)} {generate_text(a, 50)} {generate_text(b, 50)}"
        for a in "abcd"
        for b in "wxyz"
    ]
    texts += [generate_text(seed, 80) for seed in range(20)] + [
        "Two Words",
        "two  words",
        "two",
    ]
    texts += [
        replace_words(generate_text("long", 60_000), 100, "long"),
        "la " * 100,
        "la " * 110,
        "la " * 200,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = find_near_duplicates(documents(spark, rows), shard_bytes=100_000).drop(
        "text_key"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(brute_force(rows))


def test_finds_pair_when_neither_text_is_first_in_bucket(spark):
    # With a single MinHash sample and one dominant word, most of these texts share a bucket.
    sizes = [1000, 1001, 1030, 1031, 1060, 1061, 1090, 1091]
    rows = [(i, "la " * size) for i, size in enumerate(sizes)]
    result_df = find_near_duplicates(
        documents(spark, rows), threshold=0.995, n_bands=1, band_size=1
    )
    assert to_sorted_tuples(result_df, "doc_id", "class_id") == [
        (i, i - i % 2) for i in range(8)
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
