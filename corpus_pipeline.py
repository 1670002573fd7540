"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Intermediate results are materialized to shared storage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.exact_copies import drop_exact_duplicates
from rollcall.llm.mixing import assign_cyclic_weights, mix_sources
from rollcall.llm.near_copies import drop_near_duplicates
from rollcall.llm.packing import assemble_sequences, pack_documents
from rollcall.llm.quality import drop_low_quality
from rollcall.llm.queries import (
    END_OF_DOCUMENT,
    checksummed_pieces,
    train_quality_model,
    read,
    word_encoder,
)
from rollcall.llm.steps import materialize
from rollcall.session import get_session
from rollcall.workspace import scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Null or empty texts are scored with the mean label. If there are no labels, nothing is dropped.
    The threshold is inclusive, and all training examples tied with the k-th nearest neighbour vote.
    Texts are not truncated, duplicate rows get the same result, and all columns are preserved.
    """
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id.

    Null texts are treated as empty, null ids sort last, and identical rows collapse to one. Texts
    are compared in full, and all columns are preserved.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts without words form one cluster, null ids sort last, and identical rows collapse to one.
    Texts are compared in full, and all columns are preserved.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match cyclic source weights 1, 2, 3, 1, ...

    Copies keep their id, and a null source sorts last. Texts are never truncated, and a text
    without words is included only when its entire source is. If two totals are equally close to a
    target, the lower is used. A deterministic hash breaks ties between texts of equal size.
    Duplicate rows count separately, and all columns are preserved.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    Every copy of a document is packed in full. Chunks of equal length are ordered by content hash
    and assigned round-robin, which separates duplicates. A null or empty text produces only the
    end-of-document token. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return checksummed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def _apply_stages(spark: SparkSession, sf_dir: str, stages: Sequence) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input yields empty output at every stage."""
    return _apply_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline like :func:`run`, but write padded sequences instead of checksums."""
    parser = argparse.ArgumentParser(
        description="Prepare a corpus and pack it for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token that fills up a sequence"
    )
    args = parser.parse_args(argv)
    with scratch_space(spark := get_session("corpus pipeline")):
        docs = _apply_stages(spark, args.data, STAGES[:-1])
        chunks = pack_documents(docs, word_encoder(), END_OF_DOCUMENT)
        assemble_sequences(chunks, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
