"""Many-to-one lookup joins and join cardinality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(Exception):
    """Raised when data fails a validation check required for writing."""


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table of any size to rows whose join keys may be skewed.

    Adaptive query execution splits a skewed partition only if both sides of the join come
    directly from a shuffle. A lookup just grouped by the join key would reuse its partitioning
    instead, so it is rebalanced first. Spark broadcasts it only if it is under the size threshold.
    """
    return rows.join(lookup.hint("rebalance"), keys, how)


def look_up_unsorted(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Like :func:`look_up`, but use a shuffle hash join, as a sort would buffer or spill wide rows."""
    return rows.join(lookup.hint("rebalance").hint("shuffle_hash"), keys, "left")


def collapse_by_key(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct rows per key as ``n_rows``; value columns are null unless the count is 1."""
    values = F.struct(*(name for name in lookup.columns if name not in keys))
    grouped = lookup.distinct().groupBy(*keys)
    values_if_unique = F.when(F.count("*") == 1, F.any_value(values))
    aggregated = grouped.agg(
        F.count("*").alias("n_rows"), values_if_unique.alias("single")
    )
    return aggregated.select(*keys, "n_rows", "single.*")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row counts in ``n_rows``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValidationError`` if any key has more than one row."""
    if duplicate := find_duplicate_keys(rows, keys).first():
        raise ValidationError(
            f"expected one row per key, but found {duplicate.asDict()}"
        )
