"""Queries that run the corpus operators on a data directory, with DuckDB SQL where expressible.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import languages, mixing, quality, warc, whitening
from rollcall.llm.alignment import align_tokenizers
from rollcall.llm.exact_copies import find_exact_duplicates
from rollcall.llm.main_text import extract_main_text
from rollcall.llm.near_copies import find_near_duplicates
from rollcall.llm.near_vectors import find_near_vectors
from rollcall.llm.packing import pack_documents
from rollcall.llm.spelling import ByteLevelTokenizer, SentencePieceTokenizer
from rollcall.llm.steps import materialize
from rollcall.llm.substrings import remove_repeated_passages
from rollcall.llm.suffixes import remove_repeated_bytes
from rollcall.llm.tokens import WordEncoder
from rollcall.operators.lookups import look_up
from rollcall.workspace import make_unique_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``n_folds``. A null id is in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back, and describe each page's record."""
    archive_dir = make_unique_path(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    return warc.describe_captures(warc.read_archives(spark, archive_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the rest."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS passage,
        count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, word,
        is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
            AS is_repeat
    FROM windows),
marked AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents)
WINDOW equal AS (PARTITION BY normal)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(read(spark, data_dir, "documents")).drop("text_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on two thirds and holding out the rest."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = languages.fit_languages(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to include in a mix with source weights 1, 2, 3, 1, etc."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).drop("key")


def word_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """Return the word tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the word tokenizer, replacing each piece's token ids with their CRC-32."""
    pieces = pack_documents(docs, word_encoder(), END_OF_DOCUMENT, keep=F.crc32)
    return pieces.withColumnRenamed("ids", "ids_crc32").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within packed 2,048-token sequences."""
    return checksummed_pieces(read(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label near duplicates, and its connected component."""
    return find_near_vectors(read(spark, data_dir, "embeddings"))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier for ``docs`` on four fifths of the labels in ``data_dir``."""
    return quality.fit_quality(
        docs, read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return quality.score_quality(
        docs, train_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, scoring by corpus frequency."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    index = align_tokenizers(
        read(spark, data_dir, "documents"),
        ByteLevelTokenizer(os.path.join(base_dir, BYTE_TOKENIZER)),
        SentencePieceTokenizer(os.path.join(base_dir, PIECE_TOKENIZER)),
        keep=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return index.scores().select(
        "doc_id", *count_columns, F.col("groups").alias("groups_sha256")
    )


def _scaled_squared_deviation(points: DataFrame, n_points: int) -> Column:
    """Return squared distance from the mean times ``n_points`` squared; null on 64-bit overflow."""
    axis_sums = (
        points.select(F.posexplode("point")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = F.array(
        *(F.lit(total).cast("long") for _, total in sorted(axis_sums.collect()))
    )
    deviations = F.zip_with(
        "point",
        sums.cast("array<long>"),
        lambda x, total: F.try_subtract(
            F.try_multiply(F.zeroifnull(x), F.lit(n_points)), total
        ),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each finite vector, with whitening diagnostics.

    Vectors are quantized by flooring to a grid of 256 steps per unit, then deduplicated before
    fitting so that duplicates do not bias the model. Components with zero variance produce no
    rows.
    """
    vectors = read(spark, data_dir, "embeddings").filter(
        whitening.is_finite("embedding")
    )
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias(
        "point"
    )
    quantized = vectors.select("vec_id", point)
    points = materialize(quantized.select("point").distinct())
    model = whitening.fit_whitening(points, "point", n_components=4)
    deviation = _scaled_squared_deviation(points, model.n_vectors)
    points = materialize(
        whitening.whiten(points, model, "point").withColumn("deviation", deviation)
    )

    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    components = look_up(quantized, points, "point").select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return components.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, "pos").alias("explained"),
        F.lit(whitening.identity_error(points)).alias("identity_error"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the rest."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes
    FROM documents),
bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, byte, string_agg(byte, '') OVER ahead AS passage
    FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, byte,
        length(passage) = 200
            AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows),
marked AS (
    SELECT doc_id, place, byte,
        bool_or(is_repeat) OVER (in_order ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS goes_on
    FROM repeats
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (is_removed) AS n_removed,
    count(byte) FILTER (is_removed AND goes_on IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
