"""Test the corpus pipeline stages end to end."""

from collections import Counter

import corpus_pipeline
from rollcall.llm.steps import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
)


def write_folder(spark, input_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    clean = [(i, generate_text(i, 200), "xx", "abc"[i % 3]) for i in range(60)]
    # Synthetic low-quality documents, exact duplicates and near-duplicates.
    low_quality = [
        (100 + i, " ### ".join(generate_text(-i, 99).split()), "xx", "a")
        for i in range(1, 25)
    ]
    exact_duplicates = [
        (200 + i, text.replace(" ", "\n"), "xx", "a") for i, text, *_ in clean[:5]
    ]
    near_duplicates = [
        (300 + i, replace_words(text, 2, i), "xx", "a") for i, text, *_ in clean[5:10]
    ]
    labels = [(row[0], 1) for row in clean[:50]] + [
        (row[0], 0) for row in low_quality[:20]
    ]
    input_dir = write_folder(
        spark,
        tmp_path,
        clean
        + low_quality
        + exact_duplicates
        + near_duplicates
        + make_edge_case_documents(),
        labels,
    )

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(to_sorted_tuples(df)) for df in stage_dfs[:-1]
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    def count_ids(row_counts):
        return Counter(row[0] for row in row_counts.elements())

    assert near_deduped <= exact_deduped <= filtered <= raw
    assert count_ids(raw - filtered) == Counter(row[0] for row in low_quality)
    assert count_ids(filtered - exact_deduped) == Counter(
        [*range(200, 205), 901, None, 907]
    )
    assert count_ids(exact_deduped - near_deduped) == Counter([*range(305, 310), 902])
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 3
    assert Counter(
        row.doc_id for row in stage_dfs[-1].filter("start = 0").collect()
    ) == count_ids(mixed)


def test_cli_writes_padded_sequences(spark, tmp_path):
    input_dir = write_folder(spark, tmp_path, [(1, "a a"), (2, "a  a")], [(1, 1)])
    corpus_pipeline.main(
        ["--data", input_dir, "--output", f"{input_dir}/out", "--pad-id", "7"]
    )
    [sequence] = spark.read.parquet(f"{input_dir}/out").collect()
    assert sequence.input_ids[2:] == [1] + [7] * 2045


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).collect()
        == []
    )
