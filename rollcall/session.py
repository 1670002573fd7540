"""Spark session setup for CLI jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULTS = {
    # Adaptive query execution (AQE) sizes shuffle partitions and handles skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a whole page or file, so the default of 4,096 could exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Without concurrent writers, Spark would sort the wide ballot rows by partition column.
    # A task that rewrites stored rows reads at most this many files, which bounds its partitions.
    MAX_FILE_WRITERS_SETTING: "32",
}


def apply_default(spark: SparkSession, key: str) -> None:
    """Set ``key`` to its ``DEFAULTS`` value for the rest of the session, unless already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, DEFAULTS[key])


def get_session(
    name: str = "rollcall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override the defaults."""
    # Without cleanup, a long-running stream would fill the shared directory with checkpoints.
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    spark = builder.appName(name).config(map=dict(settings or {})).getOrCreate()
    for key in DEFAULTS:
        apply_default(spark, key)
    return spark
