"""Test mixing against hand-computed targets, and budget filling against exhaustive subset sums."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.budgets import fill_budget
from rollcall.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
)


@settings(deadline=None, max_examples=500)
@given(st.sampled_from([9, 300, 100_000, 10**7]), st.data())
def test_fill_budget_finds_closest_subset_sum(max_length, data):
    histograms = st.dictionaries(
        st.integers(1, max_length), st.integers(1, 6), min_size=1, max_size=6
    )
    histogram = data.draw(histograms)
    lengths, counts = np.array(sorted(histogram.items())).T
    budget, totals = data.draw(st.integers(0, int(lengths @ counts))), {0}
    for length in np.repeat(lengths, counts):
        totals |= {total + length for total in totals}
    selected = fill_budget(lengths, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(total - budget) for total in totals
    )


@pytest.mark.parametrize("factor", [1, 2, 3, 4])
def test_common_factor_lengths_give_closest_total_with_ties_rounded_down(factor):
    counts = np.array([1, 2, 1])
    for lengths in factor * np.array([*combinations([1, 2, 3, 5, 8, 17], 3)]):
        totals = {
            int(lengths @ selected) for selected in product(*map(range, counts + 1))
        }
        for budget in range(max(totals) + 1):
            selected = fill_budget(
                lengths, counts, budget, np.random.default_rng(budget)
            )
            assert lengths @ selected == min(
                totals, key=lambda total: (abs(total - budget), total)
            )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 5000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected = fill_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget
    np.testing.assert_allclose(selected / counts, 1 / 3, atol=1e-4)


def test_unreachable_budget_gives_closest_total():
    lengths = np.array([3, 50_000, 70_000])
    counts = np.array([1, 10**9, 10**9])
    selected = fill_budget(lengths, counts, 10**13 + 4000, np.random.default_rng(0))
    assert lengths @ selected == 10**13 + 3


def test_query_finds_unique_subset_of_long_documents_meeting_target(spark, tmp_path):
    sizes = {"a": [10_000, 13_000, 31_000, 54_000, 58_000], "b": [65_000]}
    rows = [
        (size, "w " * size, None, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    plan_df = queries.source_mix(spark, str(tmp_path)).filter(
        "source = 'a' AND taken > 0"
    )
    assert to_sorted_tuples(plan_df, "target", "taken") == [
        (77_000, size) for size in (10_000, 13_000, 54_000)
    ]


def test_targets_are_capped_redistributed_and_met(spark):
    sizes = {"B": range(1, 41), "a": [4, 6], "é": [10, 20, 30, 40], None: [5] * 14}
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    docs_df = documents(
        spark,
        [(i, generate_text(i, n), None, source) for i, (source, n) in enumerate(pairs)],
    )
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect()
    # With 1,000 words at weights 1, 2, 3, 1, "a" is capped at 30, "é" at 300, then null at 210.
    targets = {"B": 460, "a": 30, "é": 300, None: 210}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in source_rows) == target
        assert {row.source_size for row in source_rows} == {sum(sizes[source])}
        assert {row.copies for row in source_rows} == ({0, 1} if source == "B" else {3})
    assert to_sorted_tuples(
        plan_mix(docs_df.repartition(5), assign_cyclic_weights(docs_df))
    ) == to_sorted_tuples(plan)
    assert to_sorted_tuples(
        plan_mix(docs_df, assign_cyclic_weights(docs_df), seed=1)
    ) != to_sorted_tuples(plan)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs_df = documents(spark, make_edge_case_documents())
    weights_df = table(
        spark, [("a", 1), ("b", 1), ("b", 1), ("é", None)], "source string, weight int"
    )
    mixed_df = mix_sources(docs_df, weights_df, share=100, max_repeats=2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(to_sorted_tuples(mixed_df)) == Counter(
        to_sorted_tuples(docs_df.filter("source IN ('a', 'b')")) * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    assert to_sorted_tuples(plan_df, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(rows)
