"""Link votings to prints through search results, since voting pages do not reference prints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.numbers import first_number
from rollcall.functions.urls import DEFAULT_SITE, print_url, search_url
from rollcall.operators.lookups import look_up, look_up_unsorted, collapse_by_key
from rollcall.operators.records import first_per_key

VOTE_KEY = ["session_no", "vote_no"]


def voting_keys(votings: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return the distinct (time, session, vote number) keys, each with its search ``url``.

    ``session_no`` is parsed as the first number in the session label, ignoring the stored value.
    """
    session_no = first_number(F.col("session_label")).alias("session_no")
    keys = votings.select("voted_at", session_no, "vote_no").dropna().distinct()
    return with_search_url(keys, site)


def with_search_url(votings: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Add the ``url`` of each voting's search page."""
    return votings.withColumn(
        "url", search_url(F.col("session_no"), F.col("voted_at"), site)
    )


def filter_results_with_print(listing: DataFrame) -> DataFrame:
    """Keep the search results that have a session number, vote number and print number."""
    return listing.dropna(subset=VOTE_KEY).filter(F.col("print_no") != "")


def dedupe_listing(listing: DataFrame) -> DataFrame:
    """Return the distinct (session, vote, print) numbers across overlapping searches."""
    return filter_results_with_print(listing).select(*VOTE_KEY, "print_no").distinct()


def link_votings_to_prints(keys: DataFrame, listing: DataFrame) -> DataFrame:
    """Join voting keys to the prints listed on any search page, by session and vote number."""
    links = look_up(keys, dedupe_listing(listing), VOTE_KEY, "inner")
    return links.select("voted_at", *VOTE_KEY, "print_no")


def dedupe_prints(prints: DataFrame) -> DataFrame:
    """Deduplicate by the ``print_no`` shown on the page, keeping the lowest ``requested_no``."""
    return first_per_key(prints, ["print_no"], "requested_no").drop("requested_no")


def join_print_details(
    links: DataFrame, prints: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Add the print URL and details to each link, dropping links with no matching print."""
    joined = look_up(links, prints, "print_no", "inner")
    with_url = joined.withColumn("print_url", print_url(F.col("print_no"), site))
    return with_url.select("voted_at", *VOTE_KEY, *schemas.PRINT.names)


def print_lookup(voting_prints: DataFrame) -> DataFrame:
    """Count distinct prints per ``VOTE_KEY`` as ``n_rows``, with the print if there is only one."""
    return collapse_by_key(
        voting_prints.select(*VOTE_KEY, *schemas.PRINT.names), VOTE_KEY
    )


def nest_prints(
    votings: DataFrame, listing: DataFrame, prints: DataFrame, site: str = DEFAULT_SITE
) -> DataFrame:
    """Add a ``print`` struct from the first match on the voting's own search page, or null.

    Details are joined on the requested print number, even if the fetched page shows another one.
    """
    join_keys = ["url", *VOTE_KEY]
    first_results = filter_results_with_print(
        first_per_key(listing, join_keys, "row_pos")
    )
    details = prints.select(
        F.col("requested_no").alias("print_no"), *schemas.PRINT_DETAILS.names
    )
    resolved = (
        look_up(first_results, details, "print_no", "inner")
        .withColumn("print_url", print_url(F.col("print_no"), site))
        .select(*join_keys, F.struct(*schemas.PRINT.names).alias("print"))
    )
    nested = look_up_unsorted(with_search_url(votings, site), resolved, join_keys)
    return nested.select(*votings.columns, "print")
