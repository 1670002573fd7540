"""Tests for the corpus queries on sample data, using reference SQL and held-out accuracy."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.llm import queries
from tests.comparing import assert_same_table

# Expected leading columns of each query result.
EXPECTED_SCHEMAS = {
    queries.archive_round_trip: "page_id long, payload_bytes long, payload_digest string,"
    " record_type string, refers_to long",
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.exact_duplicates: "doc_id long, keep_id long, group_size long, kept boolean,"
    " text_sha256 string",
    queries.near_duplicates: "doc_id long, class_id long",
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.source_mix: "doc_id long, size long, source_size long, target double, taken long",
    queries.packed_sequences: "doc_id long, start long, length long, ids_crc32 long,"
    " doc_tokens long, sequence_id long, offset long",
    queries.embedding_duplicates: "vec_id long, n_links long, component_id long, kept boolean",
    queries.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.token_alignments: "doc_id long, n_a long, n_b long, n_groups long, n_links long,"
    " n_best long, count_sum long, groups_sha256 string",
    queries.whitened_embeddings: "vec_id long, component int, n long, deviation long,"
    " whitened double, explained double, identity_error double",
    queries.repeated_bytes: "doc_id long, n_bytes long, n_removed long, n_spans long,"
    " kept_sha256 string",
}


@pytest.fixture(scope="module")
def running(spark, small_data_dir):
    """Yield (dtypes, row count) futures. Queries run concurrently: one leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, small_data_dir)
        return result_df.dtypes, len(result_df.toArrow())

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}


@pytest.mark.parametrize("function", EXPECTED_SCHEMAS)
def test_returns_rows_with_expected_schema(running, function):
    schema = StructType.fromDDL(EXPECTED_SCHEMAS[function])
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    dtypes, n_rows = running[function].result()
    assert dtypes[: len(expected)] == expected and n_rows > 0


@pytest.mark.parametrize(
    "function, statement",
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_bytes, queries.REPEATED_BYTES_SQL),
    ],
    ids=["repeated_passages", "exact_duplicates", "repeated_bytes"],
)
def test_matches_reference_sql_before_and_after_shuffle_output_loss(
    spark, small_data_dir, function, statement
):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_data_dir}/documents.parquet'"
    )
    expected = connection.sql(statement).to_arrow_table()
    result_df = function(spark, small_data_dir)
    assert_same_table(result_df.toArrow(), expected)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_table(result_df.toArrow(), expected)


def test_language_detection_held_out_accuracy(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    n_rows, accuracy = joined_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_rows > 250 and accuracy > 0.98


def test_quality_classifier_held_out_accuracy(spark, data_dir):
    predictions_df = queries.quality_scores(spark, data_dir).filter("held_out")
    by_label = predictions_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).groupBy("quality")
    acceptance_rates = dict(by_label.agg(F.avg("predicted")).collect())
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.2
