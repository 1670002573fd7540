"""Crawl health metrics: failed fetches, retries and rejected pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.extract.member_pages import parse_members
from rollcall.extract.pages import classify_fetch, select_rejected
from rollcall.extract.print_pages import parse_prints, parse_searches
from rollcall.extract.voting_pages import parse_votings
from rollcall.functions.dates import day_of
from rollcall.operators.records import union_all

# Maps each page kind to its request key column and parser.
PAGE_PARSERS = {
    "voting": ("voting_id", parse_votings),
    "member": ("member_id", parse_members),
    "search": ("url", parse_searches),
    "print": ("print_no", parse_prints),
}


def _union_fetch_logs(pages_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union the fetch metadata of all page kinds, excluding the HTML."""
    return union_all(
        pages.select(
            F.lit(kind).alias("kind"),
            F.col(PAGE_PARSERS[kind][0]).cast("string").alias("page_key"),
            "fetched_at",
            classify_fetch().alias("verdict"),
            F.coalesce(F.octet_length("html"), F.lit(0)).alias("n_bytes"),
        )
        for kind, pages in pages_by_kind.items()
    )


def summarize_crawl_health(pages_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate fetch, retry and byte counts by page kind, day and verdict."""
    group_cols = ["kind", "day", "verdict"]
    page_stats = (
        _union_fetch_logs(pages_by_kind)
        .distinct()
        .withColumn("day", day_of("fetched_at"))
        .groupBy(*group_cols, "page_key")
        .agg(
            F.count("*").alias("n_fetches"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("fetched_at").alias("first_at"),
        )
    )
    # Pre-aggregation limits each window partition to one row per day and verdict, regardless of
    # how often the page was fetched.
    first_fetched_at = F.min("first_at").over(Window.partitionBy("kind", "page_key"))
    n_retries = F.col("n_fetches") - (F.col("first_at") == first_fetched_at).cast("int")
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_fetches", "n_retries", "n_bytes")
    )
    return (
        page_stats.withColumn("n_retries", n_retries)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
    )


def find_rejected_pages(pages_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Return pages that produced no record, with the first rejection reason and ``n_fetches``."""
    join_keys = ["kind", "page_key"]
    rejected_pages = union_all(
        select_rejected(PAGE_PARSERS[kind][1](pages), kind)
        for kind, pages in pages_by_kind.items()
    )
    fetch_counts = (
        _union_fetch_logs(pages_by_kind)
        .groupBy(*join_keys)
        .agg(F.count_distinct("fetched_at").alias("n_fetches"))
    )
    return rejected_pages.join(fetch_counts, join_keys, "left")
