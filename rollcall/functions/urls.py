"""URL expressions for the parliament website. A null ID or timestamp produces a null URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SITE = "https://snem.example/web/Default.aspx?sid="

# Paths appended to the base URL for each page type.
_VOTING_PATH = "schodze/hlasovanie/hlasklub&ID="
_MEMBER_PATH = "poslanci/poslanec&PoslanecID="
_PRINT_PATH = "zakony/cpt&ID="
_SEARCH_PATH = "schodze/hlasovanie/vyhladavanie_vysledok&Text=&CPT=&CisSchodze="


def voting_url(voting_id: Column, base_url: str = DEFAULT_SITE) -> Column:
    """Build the URL of the page with a voting's summary, tallies and ballots."""
    return F.concat(F.lit(base_url + _VOTING_PATH), voting_id.cast("string"))


def member_url(member_id: Column, base_url: str = DEFAULT_SITE) -> Column:
    """Build the URL of a member's biography page."""
    return F.concat(F.lit(base_url + _MEMBER_PATH), member_id)


def print_url(print_no: Column, base_url: str = DEFAULT_SITE) -> Column:
    """Build the URL of a print's details page."""
    return F.concat(F.lit(base_url + _PRINT_PATH), print_no)


def search_url(
    session_no: Column, voted_at: Column, base_url: str = DEFAULT_SITE
) -> Column:
    """Build the search URL for a session's votings within one minute of ``voted_at``."""

    def format_bound(offset_minutes: int) -> Column:
        shifted = (voted_at + F.expr(f"INTERVAL {offset_minutes} MINUTE")).cast(
            "string"
        )
        return F.replace(F.substring_index(shifted, ".", 1), F.lit(" "), F.lit("%20"))

    return F.concat(
        F.lit(base_url + _SEARCH_PATH),
        session_no.cast("string"),
        F.lit("&DatumOd="),
        format_bound(-1),
        F.lit("&DatumDo="),
        format_bound(1),
    )


def member_id_from_link(href: Column) -> Column:
    """Extract the member ID from a member page URL, returning null if it has none."""
    return F.get(F.regexp_extract_all(href, F.lit("PoslanecID=([^&]*)"), 1), 0)
