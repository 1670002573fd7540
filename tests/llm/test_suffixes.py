"""Tests for the Burrows-Wheeler transform (BWT) and repeated byte removal against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import suffixes
from rollcall.llm.anchors import find_anchor_spans
from rollcall.llm.arrays import lengths_to_offsets
from rollcall.llm.column_bwt import build_bwt, build_suffix_array
from rollcall.llm.suffixes import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes), max_size=8
)


def concat_with_bounds(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        [len(s) for s in strings]
    )


def brute_force(rows, window):
    seen, results = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                is_removed[start : start + window] = True
            seen.add(substring)
        span_bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        spans = [
            (start, stop - start)
            for start, stop in zip(span_bounds[::2], span_bounds[1::2])
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results.append(
            (doc_id, len(data), len(data) - len(kept_bytes), kept_bytes, spans)
        )
    return to_sorted_tuples(results)


def collect_cleaned_rows(spark, rows, **options):
    cleaned_rows = remove_repeated_bytes(documents(spark, rows), **options).collect()
    return to_sorted_tuples(
        [
            (*row[:3], bytes(row.kept), list(map(tuple, row.removed)))
            for row in cleaned_rows
        ]
    )


@settings(deadline=None)
@given(strings=STRINGS, block=st.integers(1, 40))
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, block):
    (data, bounds), scratch_dir = concat_with_bounds(strings), tmp_path_factory.mktemp(
        "rounds"
    )
    starts, lengths = bounds[:-1], np.diff(bounds)
    bwt = build_bwt(data, starts, lengths, str(scratch_dir), block)
    # Break ties between equal suffixes by string length (longest first), then by string index.
    sorted_entries = sorted(
        (string[offset:], -len(string), idx, offset)
        for idx, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    sorted_suffixes = [suffix for suffix, *_ in sorted_entries]
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert list(bwt.prefixes) == lcp_lengths
    assert list(bwt.symbols) == [
        offset and strings[idx][offset - 1] for *_, idx, offset in sorted_entries
    ]
    positions = [starts[idx] + offset for *_, idx, offset in sorted_entries]
    assert list(build_suffix_array(bwt, starts, lengths)) == positions
    assert not list(scratch_dir.iterdir())


def test_common_prefix_lengths_can_exceed_uint8_range(tmp_path):
    data, bounds = concat_with_bounds([b"a" * 300])
    bwt = build_bwt(data, bounds[:1], np.diff(bounds), str(tmp_path), 64)
    assert list(bwt.prefixes) == [0, *range(300)]


@given(STRINGS, st.integers(1, 12), st.data())
def test_each_window_has_one_anchor_shared_by_identical_windows(strings, window, draws):
    data, bounds = concat_with_bounds(strings)
    spans = find_anchor_spans(data, bounds, window, draws.draw(st.integers(1, window)))
    position_anchors = [
        (pos, anchor)
        for start, stop, anchor in zip(*spans)
        for pos in range(start, stop)
    ]
    starts = [
        pos
        for low, high in zip(bounds, bounds[1:])
        for pos in range(low, high - window + 1)
    ]
    assert [pos for pos, _ in position_anchors] == starts
    window_anchors = {
        (data[pos : pos + window].tobytes(), anchor) for pos, anchor in position_anchors
    }
    assert len(window_anchors) == len(dict(window_anchors))


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    texts, passage = [generate_text(i, 150) for i in range(40)], generate_text(
        "passage", 40
    )
    texts += [replace_words(text, 3, i) for i, text in enumerate(texts[:10])] + texts[
        5:15
    ]
    texts += [
        f"{generate_text(i, 30)} {passage} {generate_text(-i, 30)}"
        for i in range(100, 110)
    ]
    texts += [
        passage[:99],
        passage[1:101],
        passage[50:120],
        passage[120:190],
        "ž" * 51,
        "a" * 100,
    ]
    texts += ["b" * 101, "abc" * 9000, f"{passage}|{passage}"]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert collect_cleaned_rows(spark, rows, shard_bytes=50_000) == brute_force(
        rows, 100
    )


@pytest.mark.parametrize("window", [1, 12, 200])
def test_matches_brute_force_with_custom_window_sizes(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(300))))
        for doc_id in range(30)
    ]
    rows += [(doc_id - 15, text + text) for doc_id, text in rows[:15]]
    assert collect_cleaned_rows(
        spark, rows, window=window, shard_bytes=4000
    ) == brute_force(rows, window)


def test_passage_in_every_document_is_split_across_collections(spark, monkeypatch):
    passage = generate_text("passage", 50)
    sizes = []
    original_deal = suffixes._deal

    def record_collection_sizes(*args):
        collections = original_deal(*args)
        sizes.append([size for _, size in collections.count().collect()])
        return collections

    monkeypatch.setattr(suffixes, "_deal", record_collection_sizes)
    rows = [
        (i, f"{generate_text(i % 7, 5)} {passage} {generate_text(i % 11, 5)}")
        for i in range(200)
    ]
    assert collect_cleaned_rows(
        spark, rows, max_copies=16, shard_bytes=2500
    ) == brute_force(rows, 100)
    assert len(sizes) > 1 and max(sizes[0]) < sum(sizes[0]) / 4


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, generate_text(1, 99))]]
)
def test_tables_without_repeats(spark, rows):
    assert collect_cleaned_rows(spark, rows) == brute_force(rows, 100)
