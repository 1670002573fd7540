"""Test token alignment against naive whole-text encoding and set-based pair counts."""

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollcall.llm import pair_bitmaps, queries
from rollcall.llm.alignment import align_texts, align_tokenizers
from rollcall.llm.spelling import ByteLevelTokenizer, SentencePieceTokenizer
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    to_sorted_tuples,
)

BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)
PIECE_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], queries.PIECE_TOKENIZER
)

FRAGMENTS = [*"a1.' \n\t\x00\x1c\x85\xa0é×Σ́ 　▁中😀", "  ", "'s", " the", "Wörd"]
FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>"]


@cache
def plain_tokenizers():
    byte_tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=PIECE_TOKENIZER_PATH)


@pytest.fixture(scope="module")
def tokenizers():
    return ByteLevelTokenizer(BYTE_TOKENIZER_PATH), SentencePieceTokenizer(
        PIECE_TOKENIZER_PATH
    )


def align_naively(text):
    """Return both token counts, the serialized groups and the token ID pair of each link."""
    a, b = plain_tokenizers()
    encoding = a.encode(f" {text or ''}", add_special_tokens=False)
    b_ids = b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if b.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(b.id_to_piece, b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return 0, 0, [], []
    # Each character of a byte-level token represents one byte.
    byte_to_a = [i for i, token in enumerate(encoding.tokens) for _ in token]
    byte_to_b = [i for i, piece in enumerate(pieces) for _ in piece]
    links, a_ids, groups = (
        list(dict.fromkeys(zip(byte_to_a, byte_to_b, strict=True))),
        encoding.ids,
        [],
    )
    for previous, link in zip([(-1, -1), *links], links):
        if previous[0] != link[0] and previous[1] != link[1]:
            groups.append(({}, {}))
        groups[-1][0][link[0]], groups[-1][1][link[1]] = a_ids[link[0]], b_ids[link[1]]
    groups = [
        "|".join(",".join(map(str, side.values())) for side in group)
        for group in groups
    ]
    return len(a_ids), len(b_ids), groups, [(a_ids[i], b_ids[j]) for i, j in links]


def brute_force(rows):
    aligned = [(row[0], *align_naively(row[1])) for row in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    pairs = [
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]
    scores = [
        (doc_id, n_a, n_b, len(groups), len(links), ";".join(groups))
        + (
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
        )
        for doc_id, n_a, n_b, groups, links in aligned
    ]
    return to_sorted_tuples(pairs), to_sorted_tuples(scores)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_alignment_matches_whole_text_alignment(tokenizers, texts):
    assert all(tokenizer.is_wordwise for tokenizer in tokenizers)
    actual = align_texts(*tokenizers, pa.array(texts, pa.string())).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        n_a, n_b, groups, links = align_naively(text)
        pairs = [a_id << pair_bitmaps.ID_BITS | b_id for a_id, b_id in links]
        assert list(row.values()) == [
            n_a,
            n_b,
            len(groups),
            len(links),
            ";".join(groups),
            pairs,
        ]


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 8191)), st.integers(1, 999)
    )
)
def test_bit_planes_preserve_link_counts(link_counts):
    links = np.array(list(Counter(link_counts).elements()), np.int64).reshape(-1, 2)
    partial_cells = [
        pair_bitmaps.encode_link_cells(*links[links[:, 1] % 2 == parity].T)
        for parity in range(2)
    ]
    postings = pair_bitmaps.build_postings(
        pair_bitmaps.or_merge_cells(np.concatenate(partial_cells))
    )
    n_documents = [
        int.from_bytes(bitmap["bits"].as_py()).bit_count()
        for bitmap in postings["documents"]
    ]
    assert dict(zip(postings["b_id"], n_documents)) == Counter(
        pair for pair, _ in link_counts
    )
    weights = [*accumulate([1, 2**16, 2**16, 2**16], int.__mul__)]
    expected = [0] * 8192
    for (pair, slot), count in link_counts.items():
        expected[slot] += count * weights[pair]
    sums = pair_bitmaps.sum_link_weights(
        postings["planes"], np.array(weights)[postings["b_id"]]
    )
    assert sums.tolist() == expected


def test_pairs_and_scores_match_brute_force_on_edge_cases(spark):
    rows = [
        (i, generate_text(i % 50, i % 40)) for i in range(150)
    ] + make_edge_case_documents()
    rows += [
        (200, "one ▁ two"),
        (201, "<|endoftext|> <s>  x \n"),
        (202, " "),
        (203, "a "),
    ]
    tokenizers = ByteLevelTokenizer(BYTE_TOKENIZER_PATH), SentencePieceTokenizer(
        PIECE_TOKENIZER_PATH
    )
    index = align_tokenizers(documents(spark, rows), *tokenizers, portion_bytes=2000)
    assert (
        to_sorted_tuples(index.pairs()),
        to_sorted_tuples(index.scores()),
    ) == brute_force(rows)


def test_index_finds_documents_containing_token_pair(spark):
    rows = [(i, f"{'the ' * (i % 7)}{i % 90}") for i in range(9000)]
    rows += [
        (None, "the"),
        (-1, "the " * 1000),
        (-1, "the " * 1000),
        (-2, None),
        (-3, ""),
    ]
    tokenizers = ByteLevelTokenizer(BYTE_TOKENIZER_PATH), SentencePieceTokenizer(
        PIECE_TOKENIZER_PATH
    )
    index = align_tokenizers(documents(spark, rows).coalesce(1), *tokenizers)
    [pair] = align_naively("the")[-1]
    counts = [(doc_id, align_naively(text)[-1].count(pair)) for doc_id, text in rows]
    assert to_sorted_tuples(index.linking(*pair)) == to_sorted_tuples(
        [row for row in counts if row[1]]
    )
    assert index.linking(pair[0], 0).isEmpty()


def test_pair_in_all_documents_has_one_posting_per_block(spark):
    rows = [(i, f"the {i % 90}") for i in range(20_000)]
    tokenizers = ByteLevelTokenizer(BYTE_TOKENIZER_PATH), SentencePieceTokenizer(
        PIECE_TOKENIZER_PATH
    )
    index = align_tokenizers(documents(spark, rows).coalesce(1), *tokenizers)
    assert to_sorted_tuples(index.scores()) == brute_force(rows)[1]
    n_postings = (
        index.postings.groupBy("a_id", "b_id")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert 3 <= n_postings <= 4


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, None), (2, "Hello, wörld")]]
)
def test_query_returns_alignment_digests(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            *counts,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *counts, groups, n_best, count_sum in brute_force(rows)[1]
    ]
    assert to_sorted_tuples(queries.token_alignments(spark, str(tmp_path))) == expected
