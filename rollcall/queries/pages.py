"""Queries that extract records from crawled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.extract import voting_pages
from rollcall.extract.member_pages import parse_members
from rollcall.extract.pages import filter_accepted
from rollcall.extract.print_pages import (
    explode_listing_rows,
    parse_prints,
    parse_searches,
)
from rollcall.operators import prints
from rollcall.operators.records import explode_with_position
from rollcall.operators.rosters import nested_ballots
from rollcall.plans import collect, combine
from rollcall.queries.inputs import QueryInputs
from rollcall.workspace import make_unique_path


def extract_voting_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the session, time, number, title and result from each voting page."""
    return voting_pages.extract_summaries(QueryInputs(spark, data_dir)["voting_pages"])


def extract_voting_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eight published counts from each voting page."""
    return voting_pages.extract_tallies(QueryInputs(spark, data_dir)["voting_pages"])


def extract_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every ballot from the voting pages, with the club it is listed under."""
    return voting_pages.extract_ballots(QueryInputs(spark, data_dir)["voting_pages"])


def extract_member_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the biography from each member page, including members with no ballots."""
    members = filter_accepted(
        parse_members(QueryInputs(spark, data_dir)["member_pages"])
    )
    return members.drop("scraped_at", "memberships")


def extract_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per club or committee on each member page, numbered in page order."""
    members = filter_accepted(
        parse_members(QueryInputs(spark, data_dir)["member_pages"])
    )
    return members.select(
        "member_id", F.posexplode("memberships").alias("position", "membership")
    )


def extract_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the search result rows, which map session and vote numbers to print numbers."""
    return explode_listing_rows(
        parse_searches(QueryInputs(spark, data_dir)["search_pages"])
    )


def extract_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number, type, delivery date, title and attachments from each print page."""
    return filter_accepted(parse_prints(QueryInputs(spark, data_dir)["print_pages"]))


def extract_print_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per document linked from a print page, numbered in page order."""
    attachments = extract_prints(spark, data_dir).select(
        "requested_no", "print_no", "attachments"
    )
    return explode_with_position(attachments, "attachments", "position")


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct session, vote and print number combinations across all search pages."""
    return prints.dedupe_listing(extract_listing(spark, data_dir))


def link_votings_to_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored votings to the print numbers listed for them in their search results."""
    inputs = QueryInputs(spark, data_dir)
    keys = prints.voting_keys(inputs.votings())
    listing = explode_listing_rows(parse_searches(inputs["search_pages"], keys))
    return prints.link_votings_to_prints(keys, listing)


def dedupe_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate prints by the print number shown on the page."""
    return prints.dedupe_prints(extract_prints(spark, data_dir))


def build_votings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored voting pages and write them as typed, nested voting records."""
    pages = QueryInputs(spark, data_dir)["voting_pages"]
    votings = collect.build_votings(pages, make_unique_path(spark, "votings"))
    return votings.withColumnRenamed("scraped_at", "fetched_at")


def build_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the biography and memberships of every member with a stored ballot."""
    inputs = QueryInputs(spark, data_dir)
    output = make_unique_path(spark, "members")
    members = collect.build_members(inputs.votings(), inputs["member_pages"], output)
    return members.withColumnRenamed("scraped_at", "fetched_at")


def build_voting_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from stored votings to prints, with each print's details."""
    inputs = QueryInputs(spark, data_dir)
    output = make_unique_path(spark, "voting_prints")
    return collect.build_voting_prints(
        inputs.votings(), inputs["search_pages"], inputs["print_pages"], output
    )


def build_enriched_votings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested votings with prints and biographies from pages; return one row per ballot."""
    enriched = collect.build_enriched_votings(
        QueryInputs(spark, data_dir), make_unique_path(spark, "enriched")
    )
    return nested_ballots(enriched, "last_name", "party", "birth_date").select(
        "voting_id",
        "ballot_pos",
        "vote_code",
        "member_id",
        "last_name",
        "party",
        "birth_date",
        F.array_size("memberships").alias("n_memberships"),
        "print.print_no",
        "print.print_title",
        F.array_size("print.attachments").alias("n_attachments"),
    )


def nest_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored voting with the first print listed for it on its own search page."""
    inputs = QueryInputs(spark, data_dir)
    output = make_unique_path(spark, "nested")
    nested = combine.build_nested_prints(
        inputs.votings(), inputs["search_pages"], inputs["print_pages"], output
    )
    return nested.select("voting_id", "print.*")
