"""Extract parliamentary prints and the search results that link them to votings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollcall import schemas
from rollcall.extract.markup import Element, with_class
from rollcall.extract.pages import (
    PageExtractor,
    any_null,
    deduplicate_fetches,
    extract_page_parts,
    reject_reason,
)
from rollcall.functions.numbers import whole_number
from rollcall.operators.records import explode_with_position
from rollcall.schemas import TEXT

# CSS classes and minimum cell count of a search result row.
_RESULT_ROW_CLASSES = frozenset({"tab_zoznam_alt", "tab_zoznam_nonalt"})
_RESULT_ROW_CELLS = 6

# Maps each field to its label on a print page.
_PRINT_LABELS = {
    "print_no": "Číslo",
    "print_type": "Typ",
    "print_date": "Dátum doručenia",
    "print_title": "Názov",
    "attachments": "Dokumenty",
}


def _find_results(page: Element) -> list[list[str]] | None:
    table = page.first("table", with_class("tab_zoznam"))
    rows = [
        row
        for row in table.all("tr")
        if _RESULT_ROW_CLASSES.intersection(row.classes())
    ]
    return (
        [[cell.compact_text() for cell in row.all("td")] for row in rows]
        if table
        else None
    )


def _find_details(page: Element) -> tuple:
    panel = page.first("div", with_class("parliamentary_press_details"))
    *fields, documents = panel.labelled(*_PRINT_LABELS.values())
    links = [
        (link.attribute("href"), link.compact_text()) for link in documents.all("a")
    ]
    return *(field.text() for field in fields), links if documents else None


def with_listing(fetches: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``listing`` array of search results, null if the table is missing."""
    extracted = extract_page_parts(
        fetches, listing=PageExtractor(_find_results, ArrayType(ArrayType(TEXT)))
    )
    listing = F.transform(
        F.filter("listing", lambda cells: F.size(cells) >= _RESULT_ROW_CELLS),
        lambda cells: F.struct(
            whole_number(cells[0]).alias("session_no"),
            whole_number(cells[2]).alias("vote_no"),
            cells[3].alias("print_no"),
        ),
    )
    return extracted.withColumn("listing", listing)


def parse_searches(pages: DataFrame, filter_keys: DataFrame | None = None) -> DataFrame:
    """Return ``url``, ``listing`` and ``reject_reason`` per search, optionally filtered by URL."""
    extracted = with_listing(deduplicate_fetches(pages, "url", filter_keys))
    return extracted.select("url", "listing", reject_reason(table=F.isnull("listing")))


def explode_listing_rows(searches: DataFrame) -> DataFrame:
    """Explode searches into rows of ``session_no``, ``vote_no`` and ``print_no`` (may be empty)."""
    return explode_with_position(
        searches.select("url", "listing"), "listing", "row_pos"
    )


def parse_prints(pages: DataFrame, filter_keys: DataFrame | None = None) -> DataFrame:
    """Return details and ``reject_reason`` per print, optionally limited to ``filter_keys``.

    ``requested_no`` is the requested print number and ``print_no`` is the one shown on the page.
    """
    fetches = deduplicate_fetches(pages.drop("url"), "print_no", filter_keys)
    extracted = extract_page_parts(
        fetches.withColumnRenamed("print_no", "requested_no"),
        details=PageExtractor(
            _find_details,
            schemas.struct(schemas.struct(print_no=TEXT), schemas.PRINT_DETAILS),
        ),
    )
    validated = extracted.select(
        "requested_no",
        "details.*",
        reject_reason(details=any_null(*(f"details.{name}" for name in _PRINT_LABELS))),
    )
    return validated.withColumn(
        "attachments",
        F.filter("attachments", lambda attachment: attachment["link"].isNotNull()),
    )
