"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import pytest

from rollcall.llm.substrings import level_lengths, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)


def brute_force(rows, window):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = [
            word.decode() for word in (text or "").encode().split()
        ], set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(20, 5) == [5, 10, 20]
    assert level_lengths(50, 5) == [7, 13, 25, 50]
    assert level_lengths(1, 1) == [1]


@pytest.mark.parametrize(
    "window, shortest, shard_bytes", [(20, 5, 30_000), (7, 2, 10**7)]
)
def test_matches_brute_force(spark, window, shortest, shard_bytes):
    rng = random.Random(0)
    passage = generate_text("passage", 60).split()
    rows = make_edge_case_documents() + [
        (950, generate_text("no id", 25)),
        (951, "la " * 500),
    ]
    for doc_id in range(60):
        start = rng.randrange(40)
        excerpt = " \n".join(passage[start : start + rng.choice([10, 19, 20, 21, 45])])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(9))} {excerpt} {generate_text(-doc_id, 3)}",
            )
        )
        rows.append((100 + doc_id, " ".join(rng.choices("ab", k=200))))
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), window, shortest, shard_bytes
    )
    assert to_sorted_tuples(cleaned_df.drop("removed")) == to_sorted_tuples(
        brute_force(rows, window)
    )


def test_spans_respect_document_boundaries_and_input_is_scanned_once(spark):
    rows = [(1, "a b c"), (2, "x a b c"), (3, "a b c y a b c"), (4, "x a"), (5, "b c")]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=3, shortest=2)
    spans = {
        row.doc_id: [tuple(span) for span in row.removed]
        for row in cleaned_df.collect()
    }
    assert spans == {1: [], 2: [(1, 3)], 3: [(0, 3), (4, 3)], 4: [], 5: []}
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
