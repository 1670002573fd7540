"""Test that sequence packing preserves every token and uses a near-minimal number of sequences."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm import queries
from rollcall.llm.cutting_stock import plan_patterns, solve_relaxation
from rollcall.llm.packing import assemble_sequences, pack_documents
from rollcall.llm.tokens import Encoder, WordEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)

WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders():
    return WordEncoder(WORD_TOKENIZER_PATH), Tokenizer.from_file(WORD_TOKENIZER_PATH)


FRAGMENTS = [*"aΣİ1~.' \n\x0b\x1c ́😀", "'s", " ~ ", "<|endoftext|>", "Wörd", "ßÞÿ×"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            list(ids[start:stop])
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9), max_size=20))
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    lengths, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    patterns = plan_patterns(lengths, demand, 64)
    assert all(0 < lengths @ pattern.counts <= 64 for pattern in patterns)
    assert np.all(
        sum(pattern.counts * pattern.n_sequences for pattern in patterns) == demand
    )


def test_column_generation_beats_greedy_longest_first():
    # The optimal patterns are 51 + 26 + 23 and 27 + 27 + 23 + 23. Greedy needs 11,000 sequences.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert solve_relaxation(lengths, demand, 100)[1].sum() == pytest.approx(9000)
    assert (
        sum(pattern.n_sequences for pattern in plan_patterns(lengths, demand, 100))
        == 9000
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=4))
def test_lp_relaxation_and_rounded_plan_bound_exact_optimum(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T

    @cache
    def min_sequences(remaining):
        patterns = (
            counts
            for counts in product(*(range(n + 1) for n in remaining))
            if 0 < lengths @ counts <= 30
        )
        return min(
            (
                1 + min_sequences(tuple(np.subtract(remaining, counts)))
                for counts in patterns
            ),
            default=0,
        )

    optimum = min_sequences(tuple(demand))
    n_planned = sum(
        pattern.n_sequences for pattern in plan_patterns(lengths, demand, 30)
    )
    assert solve_relaxation(lengths, demand, 30)[1].sum() <= optimum * 1.003
    assert optimum <= n_planned <= optimum + 1


def test_planning_does_not_round_lengths():
    # Only exact complements fill every sequence, so rounding any length up would add sequences.
    patterns = plan_patterns(np.arange(1, 2048), np.full(2047, 10), 2048)
    assert sum(pattern.n_sequences for pattern in patterns) == 2047 * 5


def test_duplicates_share_a_sequence_no_more_often_than_by_chance(spark):
    sizes = np.random.default_rng(0).lognormal(5.5, 0.8, 600).astype(int).tolist()
    rows = [(i, "a " * size) for i, size in enumerate(sizes) for _ in range(1 + i % 3)]
    chunks = queries.checksummed_pieces(documents(spark, rows)).collect()

    def count_pairs(*columns):
        group_sizes = Counter(
            tuple(chunk[name] for name in columns) for chunk in chunks
        )
        return sum(size * (size - 1) for size in group_sizes.values())

    random_baseline = (
        count_pairs("doc_id", "start") * count_pairs("sequence_id") / count_pairs()
    )
    assert count_pairs("doc_id", "start", "sequence_id") <= random_baseline
    assert to_sorted_tuples(
        queries.checksummed_pieces(documents(spark, rows[::-1]))
    ) == to_sorted_tuples(chunks)


def test_query_returns_checksum_for_each_chunk(spark, tmp_path):
    texts = {1: generate_text(1, 3000), 2: "Žluť!", 3: None}
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert len(chunks) > len(texts)
    for chunk in chunks:
        ids = [
            *tokenizer.encode(texts[chunk.doc_id] or "", add_special_tokens=False).ids,
            1,
        ]
        chunk_bytes = struct.pack(
            f"<{chunk.length}I", *ids[chunk.start :][: chunk.length]
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk_bytes)


@pytest.mark.parametrize(
    "path, encoder",
    [(WORD_TOKENIZER_PATH, WordEncoder), (BYTE_TOKENIZER_PATH, Encoder)],
)
def test_every_token_is_packed_exactly_once(spark, path, encoder):
    rows = [
        (i, generate_text(i, i * 7 % 150)) for i in range(200)
    ] + make_edge_case_documents()
    chunks_df = pack_documents(
        documents(spark, rows), encoder(path), end_id=1, capacity=128
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 0, 128).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual, next_offsets = Counter(), defaultdict(int)
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == next_offsets[chunk.sequence_id]
        next_offsets[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id].input_ids[chunk.offset :][: chunk.length]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
        assert chunk.length == min(128, chunk.doc_tokens - chunk.start)
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= expected.total() / 128 * 1.01
    for row in sequences.values():
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 128
        )


def test_splits_poorly_fitting_documents_deterministically(spark):
    docs_df = documents(spark, [(i, "a " * 39) for i in range(80)])
    chunks = pack_documents(
        docs_df, WordEncoder(WORD_TOKENIZER_PATH), end_id=1, capacity=64
    ).collect()
    assert len({chunk.sequence_id for chunk in chunks}) == 80 * 40 // 64
    rerun_df = pack_documents(
        docs_df.repartition(3), WordEncoder(WORD_TOKENIZER_PATH), end_id=1, capacity=64
    )
    assert to_sorted_tuples(rerun_df) == to_sorted_tuples(chunks)


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), Encoder(WORD_TOKENIZER_PATH), end_id=1
        ).collect()
        == []
    )
