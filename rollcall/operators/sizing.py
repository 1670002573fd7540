"""Size estimation and size-based broadcast and repartitioning helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20

# Input below this size per core is likely to be packed into fewer tasks than there are cores.
_SMALL_BYTES_PER_CORE = 4 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the materialized ``df``, measured as JSON, is small enough to broadcast."""
    n_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``df`` if it is small enough, to avoid a shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a table) without reading data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row processing.

    Spark sizes input partitions by compressed bytes, and pages and JSON files compress extremely
    well. A large table already has enough partitions and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < n_cores * _SMALL_BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df
