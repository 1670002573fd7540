"""Token alignment between two tokenizers, A and B, per document and across the corpus.

Both tokenizers encode the same bytes. A *group* is the span between two shared token boundaries. A
*link* is an A token and a B token with overlapping byte ranges, and their ids form a *pair*. Words
are deduplicated within each batch before alignment.

Each task assigns its documents to blocks and incrementally builds an inverted index of the links. A
*posting* holds a pair and its bitmaps for one block (see :mod:`rollcall.llm.pair_bitmaps`). The set
bits in a pair's postings give its document frequency, and the same postings map that frequency back
to the documents as a score. This avoids shuffling text, and a pair that occurs in every document
costs only one row per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm import pair_bitmaps as bitmaps
from rollcall.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from rollcall.llm.spelling import ByteMappedTokenizer, split_space_prefixed_words
from rollcall.llm.steps import broadcast_model, materialize
from rollcall.llm.words import iter_text_chunks
from rollcall.operators.lookups import look_up

_CHUNK_BYTES = 4 * 2**20

# Flush a block early once it reaches this many cells, to bound the memory needed to read it.
_BLOCK_CELLS = 2**21

_DOCUMENTS_SCHEMA = "slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTINGS_SCHEMA = f"a_id int, b_id int, documents {bitmaps.BITMAP_SCHEMA}, planes {bitmaps.BITMAP_SCHEMA}"


def _format_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(pa.array(ids).cast(pa.string()), offsets), ",")


def _align_words(
    a: ByteMappedTokenizer, b: ByteMappedTokenizer, words: pa.Array
) -> pa.RecordBatch:
    """Return each word's counts, ``groups`` and ``pairs``; empty unless both tokenizers can encode it."""
    if max(len(a.sizes), len(b.sizes)) > 2**bitmaps.ID_BITS:
        raise ValueError(f"a tokenizer may have {2**bitmaps.ID_BITS} ids at most")
    a_tokens = a.spell(words)
    b_tokens = b.spell(words)
    n_a = a_tokens.value_lengths().to_numpy()
    n_b = b_tokens.value_lengths().to_numpy()
    is_encodable = (n_a > 0) & (n_b > 0)
    a_ids, b_ids = (
        tokens.filter(is_encodable).flatten().to_numpy()
        for tokens in (a_tokens, b_tokens)
    )
    a_bounds = lengths_to_offsets(a.sizes[a_ids])
    b_bounds = lengths_to_offsets(b.sizes[b_ids])
    word_bounds = a_bounds[lengths_to_offsets(n_a * is_encodable)]
    boundary_counts = np.bincount(np.append(a_bounds, b_bounds))
    link_bounds = np.flatnonzero(boundary_counts)
    group_bounds = np.flatnonzero(boundary_counts == 2)

    encodings = (a_ids, a_bounds), (b_ids, b_bounds)
    link_ids = [
        ids[np.searchsorted(bounds, link_bounds[1:]) - 1].astype(np.int64)
        for ids, bounds in encodings
    ]
    group_strings = [
        _format_id_lists(ids, np.searchsorted(bounds, group_bounds))
        for ids, bounds in encodings
    ]
    link_offsets, group_offsets = (
        np.searchsorted(bounds, word_bounds) for bounds in (link_bounds, group_bounds)
    )
    groups = to_list_array(
        pc.binary_join_element_wise(*group_strings, "|"), group_offsets
    )
    return pa.record_batch(
        {
            "n_a": n_a * is_encodable,
            "n_b": n_b * is_encodable,
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(link_offsets),
            "groups": pc.binary_join(groups, ";"),
            "pairs": to_list_array(
                link_ids[0] << bitmaps.ID_BITS | link_ids[1], link_offsets
            ),
        }
    )


def align_texts(
    a: ByteMappedTokenizer, b: ByteMappedTokenizer, texts: pa.Array
) -> pa.RecordBatch:
    """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and linked ``pairs`` per text."""
    words, offsets = split_space_prefixed_words(texts, a.is_wordwise and b.is_wordwise)
    words = words.dictionary_encode()
    aligned, codes = _align_words(a, b, words.dictionary), words.indices.to_numpy()
    is_encodable = (
        np.diff(lengths_to_offsets(aligned["n_a"].to_numpy()[codes] == 0)[offsets]) == 0
    )
    aligned = aligned.take(codes[np.repeat(is_encodable, np.diff(offsets))])
    offsets = lengths_to_offsets(np.diff(offsets) * is_encodable)
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    prefix_sums = {
        name: lengths_to_offsets(aligned[name].to_numpy())[offsets]
        for name in count_columns
    }
    return pa.record_batch(
        {
            **{name: np.diff(prefix_sums[name]) for name in count_columns},
            "groups": pc.binary_join(to_list_array(aligned["groups"], offsets), ";"),
            "pairs": to_list_array(aligned["pairs"].flatten(), prefix_sums["n_links"]),
        }
    )


class _IndexBlockBuilder:
    """Builds one index block by assigning slots to documents and merging their link bitmaps."""

    def __init__(self, number: int, schema: pa.Schema):
        self.number, self._schema = number, schema
        self._n_documents = 0
        self._cells = np.empty(0, np.int64)

    def has_room(self, n_documents: int) -> bool:
        below_cell_limit = len(self._cells) < _BLOCK_CELLS
        return (
            below_cell_limit
            and self._n_documents + n_documents <= bitmaps.DOCUMENTS_PER_BLOCK
        )

    def admit(self, doc_ids: pa.Array, aligned: pa.RecordBatch) -> pa.RecordBatch:
        """Add aligned documents to the block and return their output rows."""
        slots = self._n_documents + np.arange(len(aligned), dtype=np.int32)
        pairs = aligned["pairs"]
        cells = bitmaps.encode_link_cells(
            pairs.values.to_numpy(), slots[parent_indices(pairs.offsets.to_numpy())]
        )
        self._cells = bitmaps.or_merge_cells(np.append(self._cells, cells))
        self._n_documents += len(slots)
        columns = dict(zip(aligned.schema.names, aligned.columns))
        return self._rows({"slot": slots, "doc_id": doc_ids, **columns})

    def postings(self) -> pa.RecordBatch:
        return self._rows(bitmaps.build_postings(self._cells))

    def _rows(self, columns: dict) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in self._schema
        }
        block_column = {"block": np.full(n_rows, self.number)}
        return pa.record_batch(null_columns | columns | block_column, self._schema)


def _index_partition(
    tokenizers, schema, portion_bytes, batches
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document rows, with each block followed by its postings."""
    builder = _IndexBlockBuilder(TaskContext.get().partitionId() << 32, schema)
    row_bytes = -(-portion_bytes // bitmaps.DOCUMENTS_PER_BLOCK)
    for batch in batches:
        for docs in (
            batch[chunk]
            for chunk in iter_text_chunks(batch["text"], row_bytes, portion_bytes)
        ):
            if not builder.has_room(len(docs)):
                yield builder.postings()
                builder = _IndexBlockBuilder(builder.number + 1, schema)
            yield builder.admit(
                docs["doc_id"], align_texts(*tokenizers.value, docs["text"])
            )
    yield builder.postings()


def _score_block(documents: pa.Table, postings: pa.Table) -> pa.Table:
    for score_column, weight_column in {
        "n_best": "is_best",
        "count_sum": "n_documents",
    }.items():
        sums = bitmaps.sum_link_weights(
            postings["planes"], postings[weight_column].cast("int64").to_numpy()
        )
        documents = documents.append_column(
            score_column, pa.array(sums[documents["slot"].to_numpy()])
        )
    return documents.drop_columns(["block", "slot"])


def _explode_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each posting into one row per document slot that contains its pair."""
    for posting in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        n_links = bitmaps.sum_link_weights(
            pa.chunked_array([posting["planes"]]), np.array([1])
        )
        slots = np.flatnonzero(n_links).astype(np.int32)
        block_ids = np.repeat(posting["block"].to_numpy(), len(slots))
        yield pa.record_batch(
            {"block": block_ids, "slot": slots, "n_links": n_links[slots]}
        )


@dataclass(frozen=True)
class PairIndex:
    """Inverted index of aligned ``documents``, keyed by block and slot, with per-block ``postings``."""

    documents: DataFrame
    postings: DataFrame

    def pairs(self) -> DataFrame:
        """Return the document frequency, ``n_documents``, of each (``a_id``, ``b_id``) pair.

        ``is_best`` flags the most frequent pair for each A id, including ties. These pairs map one
        vocabulary to the other.
        """
        n_documents = F.sum(F.bitmap_count("documents.bits")).alias("n_documents")
        counts = self.postings.groupBy("a_id", "b_id").agg(n_documents)
        max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
        return counts.withColumn("is_best", F.col("n_documents") == max_count)

    def linking(self, a_id: int, b_id: int) -> DataFrame:
        """Return each ``doc_id`` containing the pair, with its occurrence count as ``n_links``.

        Only the pair's postings are decoded, at most one per block; no text is re-tokenized.
        """
        postings = self.postings.where(
            (F.col("a_id") == a_id) & (F.col("b_id") == b_id)
        )
        links = postings.select("block", "planes").mapInArrow(
            _explode_postings, "block long, slot int, n_links long"
        )
        doc_ids = self.documents.select("block", "slot", "doc_id")
        return links.join(doc_ids, ["block", "slot"]).select("doc_id", "n_links")

    def scores(self) -> DataFrame:
        """Return the documents with ``n_best`` and ``count_sum`` scores.

        ``n_best`` counts the links whose pair is flagged ``is_best``, and ``count_sum`` sums the
        document frequencies of all links.
        """
        weighted_postings = look_up(
            self.postings.drop("documents"), self.pairs(), ["a_id", "b_id"]
        )
        document_ddl = self.documents.drop("block", "slot").schema.toDDL()
        cogrouped = self.documents.groupBy("block").cogroup(
            weighted_postings.groupBy("block")
        )
        return cogrouped.applyInArrow(
            _score_block, f"{document_ddl}, n_best long, count_sum long"
        )


def align_tokenizers(
    docs: DataFrame,
    a: ByteMappedTokenizer,
    b: ByteMappedTokenizer,
    keep: Callable[[Column], Column] = lambda groups: groups,
    portion_bytes: int = _CHUNK_BYTES,
) -> PairIndex:
    """Align the tokens of every text and index the documents by token pair.

    Each input row produces a document with ``doc_id``, token counts ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links`` and ``groups``. ``groups`` holds token ids formatted like
    ``1,2|7;3|8,9``, optionally transformed by ``keep``. The chunk size, ``portion_bytes``, affects
    performance but never the result.

    A text has no tokens if it is null or empty, or if either tokenizer's tokens do not decode to a
    space followed by the text. Texts are never truncated. Each row is a separate document, so
    duplicate rows are all counted, and null or duplicate ids are allowed. Other columns are
    ignored, and empty input produces an empty index.
    """
    schema = StructType.fromDDL(f"block long, {_DOCUMENTS_SCHEMA}, {_POSTINGS_SCHEMA}")
    tokenizers = broadcast_model(docs.sparkSession, (a, b))
    index_fn = partial(
        _index_partition, tokenizers, to_arrow_schema(schema), portion_bytes
    )
    index_rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index_fn, schema
    )
    index_rows = materialize(index_rows.withColumn("groups", keep(F.col("groups"))))

    def select_record_type(ddl: str) -> DataFrame:
        columns = StructType.fromDDL(ddl).names
        return index_rows.where(F.isnotnull(columns[0])).select(
            F.col("block").alias("block"), *columns
        )

    return PairIndex(
        select_record_type(_DOCUMENTS_SCHEMA), select_record_type(_POSTINGS_SCHEMA)
    )
