"""Shared corpus operator helpers: materializing stages, broadcasting models and selecting rows."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.workspace import make_unique_path, setting

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups limit writer buffer size and let many tasks read wide rows in parallel.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in the shared folder, and read it back.

    This truncates the lineage, so Spark is told to delete the upstream shuffle files immediately
    instead of waiting for the next garbage collection.
    """
    spark = df.sparkSession
    path = path or make_unique_path(spark, "corpus")
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class _PickledByValue:
    """Wrapper that unpickles as ``value``, serializing its classes as a task closure would."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size without requiring this package on the executors.

    A plain broadcast would pickle the model's classes by reference only.
    """
    return spark.sparkContext.broadcast(_PickledByValue(model))


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit hash of the document's exact text."""
    return F.substring(F.sha2(text_or_empty(), 256), 1, 32)


def is_first_in_group(*columns: Column | str) -> Column:
    """Flag exactly one arbitrary row in each group defined by ``columns``."""
    return F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0))) == 1


def select_documents(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """Return the rows of ``docs``, with all columns, repeated as specified by ``decisions``.

    ``decisions`` has ``doc_id``, a content ``key`` and a ``copies`` count. Rows with the same id
    and key are treated as duplicates: their counts are summed and one of them is replicated.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "key").alias(
        "identity"
    )
    copy_counts = (
        decisions.filter("copies > 0")
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = docs.select("doc_id", key.alias("key"), F.struct("*").alias("row"))
    selected_docs = keyed_docs.select(join_key, "row").join(
        copy_counts.hint("merge"), "identity"
    )
    return (
        selected_docs.withColumn("is_first", is_first_in_group("identity"))
        .filter("is_first")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
