"""Small synthetic corpora and shared test helpers."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.workspace import materialize_iteration

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key node shard tie rank size count copies row identity weight label place ids".split()


def generate_text(
    seed,
    n_words,
    syllables=("ba", "ke", "lo", "mi", "nu", "ra", "so", "te", "vi", "zu"),
):
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_documents():
    """Return rows covering nulls, empty, blank and very long texts, and duplicate IDs and rows."""
    duplicate_row = (907, generate_text("twice", 60), "xx", "b")
    return [
        (900, None, None, None),
        (901, "", "xx", "a"),
        (902, " \t\r\n", "xx", None),
        (None, generate_text("no id", 40), "xx", "a"),
        (None, None, None, None),
        (-(2**63), "one", "xx", "a"),
        (2**63 - 1, " ž 😀\x00 \x0b\x1c two ", "xx", "é"),
        (905, generate_text("long", 60_000), "xx", "b"),
        (906, generate_text("tie 1", 30), "xx", "a"),
        (906, generate_text("tie 2", 30), "xx", "a"),
        duplicate_row,
        duplicate_row,
    ]


def with_conflicting_columns(df):
    """Add extra columns that operators must not confuse with their internal columns."""
    extra_columns = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "1 AS `odd.name`")


def documents(spark, rows):
    """Create a documents DataFrame from tuples in which language and source are optional."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(table(spark, padded_rows, DOCUMENTS_SCHEMA))


def table(spark, rows, schema):
    """Create a materialized DataFrame coalesced to two partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return materialize_iteration(
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(2)
    )


def to_sorted_tuples(data, *columns):
    """Return the rows of a DataFrame or iterable as tuples in a deterministic order."""
    rows = data.select(*columns or ["*"]).collect() if hasattr(data, "select") else data
    return sorted(map(tuple, rows), key=repr)


def components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def min_non_null(ids):
    """Return the smallest non-null ID, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
