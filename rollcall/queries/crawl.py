"""Queries on crawl results and the crawl frontier."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import crawl
from rollcall.operators import frontier
from rollcall.operators.prints import voting_keys
from rollcall.plans import compact
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.pages import link_votings_to_prints
from rollcall.queries.shared_sql import (
    COUNTED_BALLOTS,
    CURRENT_VOTINGS,
    IS_USABLE,
    SITE,
)
from rollcall.sources.tables import write_table
from rollcall.workspace import make_unique_path

RECENT_FROM = datetime(2025, 1, 1)


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quarantine table of requested pages that yield no record, with rejection reasons."""
    quarantine = crawl.find_rejected_pages(QueryInputs(spark, data_dir).crawl())
    return write_table(quarantine, make_unique_path(spark, "rejected_pages"))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable and failed fetches by page type and day."""
    return crawl.summarize_crawl_health(QueryInputs(spark, data_dir).crawl())


_FETCHES = """
    fetches(kind, page_key, fetched_at, url, status, html) AS (
        SELECT 'voting', voting_id::VARCHAR, fetched_at, url, status, html FROM voting_pages
        UNION SELECT 'member', member_id, fetched_at, url, status, html FROM member_pages
        UNION SELECT 'search', url, fetched_at, url, status, html FROM search_pages
        UNION SELECT 'print', print_no, fetched_at, url, status, html FROM print_pages)
"""

CRAWL_HEALTH_SQL = f"""
    WITH {_FETCHES}
    SELECT kind, fetched_at::DATE AS day,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN coalesce(html, '') = '' THEN 'empty'
                WHEN contains(html, 'unexpected error') THEN 'error_page'
                ELSE 'usable' END AS verdict,
           count(*) AS n_fetches, count(*) FILTER (fetched_at > first_at) AS n_retries,
           coalesce(sum(strlen(html)), 0)::BIGINT AS n_bytes
    FROM (SELECT *, min(fetched_at) OVER (PARTITION BY kind, page_key) AS first_at FROM fetches)
    GROUP BY ALL
"""


def compact_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl without duplicates or superseded pre-2025 fetches; list retained fetches."""
    compacted = compact.compact_crawl(
        QueryInputs(spark, data_dir), RECENT_FROM, make_unique_path(spark, "compacted")
    )
    return compact.describe_fetches(
        QueryInputs(spark, compacted.folder).crawl(), RECENT_FROM
    )


COMPACT_CRAWL_SQL = f"""
    WITH {_FETCHES}
    SELECT kind, page_key, fetched_at, url, status,
           CASE WHEN fetched_at = max(fetched_at) FILTER ({IS_USABLE}) OVER page THEN 'current'
                WHEN fetched_at = max(fetched_at) OVER page THEN 'last_attempt'
                WHEN fetched_at >= '{RECENT_FROM}' THEN 'recent' END AS reason,
           sha256(html) AS html_sha256
    FROM fetches WINDOW page AS (PARTITION BY kind, page_key) QUALIFY reason IS NOT NULL
"""


def missing_voting_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of voting IDs that still need to be fetched."""
    inputs = QueryInputs(spark, data_dir)
    return frontier.missing_voting_ranges(inputs["votings"], inputs["voting_pages"])


MISSING_VOTING_RANGES_SQL = f"""
    WITH known AS (SELECT voting_id FROM votings UNION SELECT voting_id FROM voting_pages),
    posts AS (
        SELECT voting_id FROM votings
        UNION SELECT voting_id FROM voting_pages WHERE {IS_USABLE}
        UNION SELECT min(voting_id) - 1 FROM known
        UNION SELECT max(voting_id) + 1 FROM known),
    gaps AS (
        SELECT voting_id + 1 AS start_id, lead(voting_id) OVER (ORDER BY voting_id) - 1 AS end_id
        FROM posts)
    SELECT start_id, end_id, end_id - start_id + 1 AS n_ids,
           (SELECT count(*) FROM known WHERE voting_id BETWEEN start_id AND end_id) AS n_tried,
           '{SITE}schodze/hlasovanie/hlasklub&ID=' || start_id AS start_url
    FROM gaps WHERE start_id <= end_id
"""


def member_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the member pages required by stored ballots, flagging those already fetched."""
    inputs = QueryInputs(spark, data_dir)
    required_pages = frontier.member_frontier(inputs.votings())
    return frontier.with_has_page(required_pages, inputs["member_pages"], "member_id")


MEMBER_FRONTIER_SQL = f"""
    SELECT member_id, '{SITE}poslanci/poslanec&PoslanecID=' || member_id AS url,
           count(*) AS n_votings,
           member_id IN (SELECT member_id FROM member_pages WHERE {IS_USABLE}) AS has_page
    FROM {COUNTED_BALLOTS} GROUP BY member_id
"""


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search page required by each stored voting, flagging those already fetched."""
    inputs = QueryInputs(spark, data_dir)
    return frontier.with_has_page(
        voting_keys(inputs.votings()), inputs["search_pages"], "url"
    )


SEARCH_FRONTIER_SQL = f"""
    WITH keys AS (
        SELECT DISTINCT voted_at,
               try_cast(regexp_extract(session_label, '[0-9]+') AS BIGINT) AS session_no, vote_no
        FROM {CURRENT_VOTINGS}),
    searches AS (
        SELECT *, '{SITE}schodze/hlasovanie/vyhladavanie_vysledok&Text=&CPT=&CisSchodze='
                  || session_no
                  || strftime(voted_at - INTERVAL 1 MINUTE, '&DatumOd=%Y-%m-%d%%20%H:%M:%S')
                  || strftime(voted_at + INTERVAL 1 MINUTE, '&DatumDo=%Y-%m-%d%%20%H:%M:%S') AS url
        FROM keys WHERE COLUMNS(*) IS NOT NULL)
    SELECT *, url IN (SELECT url FROM search_pages WHERE {IS_USABLE}) AS has_page FROM searches
"""


def print_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the print pages required by stored votings, flagging those already fetched."""
    required_pages = frontier.print_frontier(link_votings_to_prints(spark, data_dir))
    return frontier.with_has_page(
        required_pages, QueryInputs(spark, data_dir)["print_pages"], "print_no"
    )
