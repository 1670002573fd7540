"""Helpers for deduplicating records, selecting their latest versions and reshaping them."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null
from rollcall.operators.sizing import estimated_bytes, fits_broadcast
from rollcall.schemas import TEXT
from rollcall.workspace import materialize

# Inputs up to this size are read by so few tasks that the added parallelism justifies a shuffle.
MAX_SHUFFLED_BYTES = 8 * 2**20

_ROWS_PER_CHUNK = 1_024


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark applies the window group limit before and after the shuffle, so even a skewed key
    shuffles only one row per input task. Unused columns are still pruned at the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def exceeds_shuffle_limit(rows: DataFrame) -> bool:
    """Return whether ``rows`` is file-backed and large enough that shuffles should be avoided."""
    return estimated_bytes(rows) > MAX_SHUFFLED_BYTES and bool(rows.inputFiles())


def _with_file_position(rows: DataFrame) -> DataFrame | None:
    """Add each row's ``_file``, chunk index (``_stretch``) and ``_offset`` within the chunk.

    Returns ``None`` if Parquet row metadata is unavailable.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        row_index = metadata["row_index"]
        chunk_size = F.lit(_ROWS_PER_CHUNK)
        position = (
            metadata["file_path"],
            F.call_function("div", row_index, chunk_size),
            row_index % chunk_size,
        )
        return rows.withColumns(dict(zip(("_file", "_stretch", "_offset"), position)))
    except AnalysisException:
        return None


def first_in_place(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, but avoid shuffling wide rows.

    Duplicates are identified from the key and order columns alone, then filtered out of the scan
    by file position. Falls back to a shuffle if the input is small, the rows have no unique Parquet
    file positions, or the duplicate positions are too large to broadcast.
    """
    if (
        not exceeds_shuffle_limit(rows)
        or (indexed := _with_file_position(rows)) is None
    ):
        return first_per_key(rows, keys, *order)
    chunk_key = ["_file", "_stretch"]
    key_window = Window.partitionBy(*keys).orderBy(*order, *chunk_key, "_offset")
    ranked = indexed.withColumns(
        {"_place": F.row_number().over(key_window), "_rank": F.rank().over(key_window)}
    )
    duplicates = materialize(
        ranked.filter(F.col("_place") > 1)
        .groupBy(*chunk_key)
        .agg(F.collect_list("_offset").alias("_skipped"), F.min("_rank").alias("_rank"))
    )
    # A duplicate has rank 1 only if it shares the retained row's position (e.g. a file read twice).
    if not (
        duplicates.filter(F.col("_rank") == 1).isEmpty() and fits_broadcast(duplicates)
    ):
        return first_per_key(rows, keys, *order)
    joined = indexed.join(F.broadcast(duplicates), chunk_key, "left")
    is_duplicate = F.coalesce(
        F.array_contains("_skipped", F.col("_offset")), F.lit(False)
    )
    return joined.filter(~is_duplicate).select(*rows.columns)


def current_votings(scrapes: DataFrame) -> DataFrame:
    """Return the latest record for each voting, avoiding a shuffle of ballots in large tables."""
    deduplicate = first_in_place if "ballots" in scrapes.columns else first_per_key
    return deduplicate(scrapes, ["voting_id"], F.desc("scraped_at"))


def current_members(scrapes: DataFrame) -> DataFrame:
    """Return the latest record for each member."""
    return first_per_key(scrapes, ["member_id"], F.desc("scraped_at"))


def rebalance_by_key(rows: DataFrame, key: Column) -> DataFrame:
    """Repartition by ``key``, allowing Spark to split skewed partitions."""
    return rows.withColumn("_key", key).hint("rebalance", "_key").drop("_key")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(expr))


def explode_with_position(
    rows: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array of structs into rows with the struct fields and a zero-based position."""
    # Plain posexplode adds a filter for empty arrays, which evaluates the array two more times.
    other_cols = [name for name in rows.columns if name != array_col]
    exploded = rows.select(
        *other_cols, F.posexplode_outer(array_col).alias(position_col, "_entry")
    )
    return exploded.filter(F.isnotnull(position_col)).select(
        *other_cols, position_col, "_entry.*"
    )


def blanks_to_null(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert empty strings to null in ``columns`` (default: all), except member IDs and arrays."""
    string_cols = {field.name for field in rows.schema if field.dataType == TEXT} - {
        "member_id"
    }
    target_cols = [name for name in columns or rows.columns if name in string_cols]
    return rows.withColumns({name: blank_to_null(F.col(name)) for name in target_cols})


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
