"""Compact the crawl archive, retaining every page needed for a rebuild."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.analytics.crawl import PAGE_PARSERS
from rollcall.extract.pages import is_usable
from rollcall.functions.dates import timestamp_ntz_literal
from rollcall.operators.lookups import ValidationError
from rollcall.operators.records import first_per_key, union_all
from rollcall.sources import files
from rollcall.sources.archive import Archive
from rollcall.sources.publishing import publishing
from rollcall.sources.tables import write_table
from rollcall.workspace import run_concurrently

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = schemas.struct(
    kind=schemas.TEXT, n_keys=schemas.LONG, n_kept=schemas.LONG, n_dropped=schemas.LONG
)


def _required_fetch_times(pages: DataFrame, key: str) -> DataFrame:
    """Return the timestamps of each key's ``current`` fetch and any later ``last_attempt``."""
    latest_times = pages.groupBy(key).agg(
        F.max(F.when(is_usable(), F.col("fetched_at"))).alias("current_at"),
        F.max("fetched_at").alias("last_at"),
    )
    required_times = F.explode(
        F.array_compact(F.array_distinct(F.array("current_at", "last_at")))
    )
    reason = F.when(F.col("fetched_at") == F.col("current_at"), "current").otherwise(
        "last_attempt"
    )
    return latest_times.withColumn("fetched_at", required_times).select(
        key, "fetched_at", reason.alias("reason")
    )


def _with_retention_reason(
    fetches: DataFrame, pages: DataFrame, key: str, cutoff: datetime
) -> DataFrame:
    joined = fetches.join(
        _required_fetch_times(pages, key), [key, "fetched_at"], "left"
    )
    recent_reason = F.when(
        F.col("fetched_at") >= timestamp_ntz_literal(cutoff), "recent"
    )
    return joined.select(
        *fetches.columns, F.coalesce("reason", recent_reason).alias("reason")
    )


def select_retained_fetches(pages: DataFrame, key: str, cutoff: datetime) -> DataFrame:
    """Return the deduplicated fetches to retain, each with the first ``reason`` that applies.

    A fetch is ``current`` if it is its key's latest usable one, ``last_attempt`` if it is the key's
    latest overall, and ``recent`` if fetched at or after ``cutoff``. Pages are shuffled once, by key
    and timestamp, so frequently fetched keys do not cause skew.
    """
    deduped = first_per_key(pages, [key, "fetched_at"], "status")
    return _with_retention_reason(deduped, pages, key, cutoff).filter(
        F.isnotnull("reason")
    )


def _compact_table(
    crawl: Archive, draft: Archive, cutoff: datetime, kind: str
) -> tuple:
    name, (key, _) = f"{kind}_pages", PAGE_PARSERS[kind]
    written = write_table(
        select_retained_fetches(crawl[name], key, cutoff).drop("reason"),
        draft.path(name),
    )
    (n_keys, n_rows), (n_keys_kept, n_kept) = (
        df.select(F.count_distinct(key), F.count("*")).first()
        for df in (crawl[name], written)
    )
    if n_keys_kept != n_keys:
        raise ValidationError(
            f"{name} has {n_keys} keys, but {n_keys_kept} were written"
        )
    log.info("%s: kept %d rows and dropped %d", name, n_kept, n_rows - n_kept)
    return kind, n_keys, n_kept, n_rows - n_kept


def compact_crawl(crawl: Archive, cutoff: datetime, output_dir: str) -> Archive:
    """Apply :func:`select_retained_fetches` to the four page tables and write ``<output_dir>/crawl``.

    Jobs produce the same results on the compacted archive as on the original, which is unchanged.
    The directory is published only once all tables are written and every key still has a fetch. Its
    ``summary`` table counts the rows kept and dropped for each page kind, including duplicates.
    """
    spark = crawl.spark
    target_dir = f"{output_dir}/crawl"
    if f"{files.address(spark, crawl.folder)}/".startswith(
        f"{files.address(spark, target_dir)}/"
    ):
        raise ValueError(f"{target_dir} holds the crawl that is to be compacted")
    with publishing(spark, target_dir) as staging_dir:
        staging = Archive(spark, staging_dir)
        jobs = (
            partial(_compact_table, crawl, staging, cutoff, kind)
            for kind in PAGE_PARSERS
        )
        counts = spark.createDataFrame(run_concurrently(spark, *jobs), SUMMARY_SCHEMA)
        write_table(counts.coalesce(1), staging.path("summary"))
    return Archive(spark, target_dir)


def describe_fetches(crawl: Mapping[str, DataFrame], cutoff: datetime) -> DataFrame:
    """List every fetch with its page ``kind``, HTML hash and retention ``reason``, if any."""

    def describe_table(kind: str, pages: DataFrame) -> DataFrame:
        key, _ = PAGE_PARSERS[kind]
        digests = pages.withColumn("html_sha256", F.sha2("html", 256)).drop("html")
        return _with_retention_reason(digests, pages, key, cutoff).select(
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("page_key"),
            *["fetched_at", "url", "status", "reason", "html_sha256"],
        )

    return union_all(describe_table(kind, pages) for kind, pages in crawl.items())
