"""Expressions for members' titles, parties, regions and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import blank_to_null, last_token

# Academic titles recognized by title_count.
ACADEMIC_TITLES = """
    Bc. Mgr. Ing. MUDr. MVDr. JUDr. PhDr. Ph.D RNDr. RSDr. ThDr. PharmDr. PaedDr.
    Dr. PhD. D.Phil. ThLic. DrSc. doc. prof. MBA MSc M.A. MIM Dis.art. ArtD.
""".split()

# Maps spelling variants to canonical titles. Replacements are applied in this order.
TITLE_SPELLINGS = {
    "M. A.": "M.A.",
    "MSc.": "MSc",
    "Ph.D.": "Ph.D",
    "Dis. art": "Dis.art",
}


def title_count(titles: Column) -> Column:
    """Count the academic titles in a string like ``doc. Ing., PhD.``, including duplicates."""
    for variant, canonical in TITLE_SPELLINGS.items():
        titles = F.replace(titles, F.lit(variant), F.lit(canonical))
    matches = F.filter(
        F.split(titles, r"(?U)[,\s]+"), lambda token: token.isin(ACADEMIC_TITLES)
    )
    return F.coalesce(F.array_size(matches), F.lit(0))


def normalize_party(party: Column) -> Column:
    """Replace spaced en dashes with hyphens so biography party names match election sheets."""
    return F.replace(party, F.lit(" – "), F.lit(" - "))


def region_name(region: Column) -> Column:
    """Remove "kraj" (Slovak for "region") from a region name, returning null for empty input."""
    return F.replace(blank_to_null(region), F.lit(" kraj"), F.lit(""))


def name_join_key(party: Column, first_name: Column, last_name: Column) -> Column:
    """Build the member-to-candidate join key as a struct, so field comparisons are null-safe.

    Only the last word of the surname is used, since the two sources shorten double surnames
    differently.
    """
    return F.struct(
        party.alias("party"),
        first_name.alias("first_name"),
        last_token(last_name).alias("surname"),
    )
