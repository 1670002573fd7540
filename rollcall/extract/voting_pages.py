"""Extract summaries, tallies and ballots from voting pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollcall import schemas
from rollcall.extract.markup import (
    Element,
    with_class,
    with_classes,
    with_id,
    with_id_ending,
)
from rollcall.extract.pages import (
    PageExtractor,
    any_null,
    deduplicate_fetches,
    extract_page_parts,
    reject_reason,
)
from rollcall.functions.dates import parse_time
from rollcall.functions.numbers import whole_number
from rollcall.functions.text import last_token
from rollcall.functions.urls import member_id_from_link
from rollcall.operators.records import prevent_inlining, explode_with_position
from rollcall.schemas import TEXT

# Element IDs, CSS classes and field labels used on voting pages.
_TALLY_PANEL_ID = "_sectionLayoutContainer_ctl01_ctl00__resultsTablePanel"
_BALLOT_TABLE_ID = "_sectionLayoutContainer_ctl01__resultsTable"
_HEADING_CLASS = "hpo_result_block_title"
_TALLY_LABELS = {
    "n_present": "Prítomní",
    "n_voting": "Hlasujúcich",
    "n_for": "[Z] Za hlasovalo",
    "n_against": "[P] Proti hlasovalo",
    "n_abstain": "[?] Zdržalo sa hlasovania",
    "n_not_voting": "[N] Nehlasovalo",
    "n_absent": "[0] Neprítomní",
    "n_invalid": "[X] Neplatných hlasov",
}


def _find_summary(page: Element) -> tuple[str | None, ...]:
    panel = page.first("div", with_class("voting_stats_summary_panel"))
    containers = (
        panel.first("div", with_class("grid_4")).next_sibling("div"),
        panel.first("div", with_classes("grid_4 omega")),
        panel.first("div", with_classes("grid_12 alpha omega")),
        panel.first("div", with_id_ending("__votingResultCell")),
    )
    session_link = panel.first("a", with_id_ending("__schodzaLink"))
    return session_link.text(), *(
        container.first("span").text() for container in containers
    )


def _find_tallies(page: Element) -> tuple[str | None, ...]:
    panel = page.first("div", with_id(_TALLY_PANEL_ID))
    return tuple(span.text() for span in panel.labelled(*_TALLY_LABELS.values()))


def _find_cells(page: Element) -> list[list[tuple]]:
    def parse_cell(cell: Element) -> tuple:
        link = cell.first("a")
        return cell.classes(), cell.text(), link.text(), link.attribute("href")

    table = page.first("table", with_id(_BALLOT_TABLE_ID))
    return [list(map(parse_cell, row.all("td"))) for row in table.all("tr")]


_CELL = schemas.struct(classes=ArrayType(TEXT), text=TEXT, link_text=TEXT, href=TEXT)
_CELLS = PageExtractor(_find_cells, ArrayType(ArrayType(_CELL)))
_TALLIES = PageExtractor(
    _find_tallies, schemas.struct(**dict.fromkeys(_TALLY_LABELS, TEXT))
)
_SUMMARY = PageExtractor(
    _find_summary,
    schemas.struct(session=TEXT, time=TEXT, number=TEXT, title=TEXT, result=TEXT),
)


def _summary_columns() -> dict[str, Column]:
    return {
        "voted_at": parse_time(F.col("summary.time")),
        "session_label": F.col("summary.session"),
        "session_no": whole_number(last_token(F.col("summary.session"))),
        "vote_no": whole_number(F.col("summary.number")),
        "title": F.col("summary.title"),
        "result_text": F.col("summary.result"),
    }


def _tally_columns() -> dict[str, Column]:
    raw_columns = {name: F.col(f"tallies.{name}") for name in _TALLY_LABELS}
    raw_columns["n_invalid"] = F.coalesce(raw_columns["n_invalid"], F.lit("0"))
    return {name: whole_number(text, "int") for name, text in raw_columns.items()}


def _vote_code(cell: Column) -> Column:
    return F.substring_index(cell["text"], " ", 1)


def _row_heading(row: Column) -> Column:
    headings = F.filter(
        row, lambda cell: F.array_contains(cell["classes"], _HEADING_CLASS)
    )
    return F.get(headings["text"], 0)


def _row_ballots(row: Column, club: Column) -> Column:
    """Parse a table row's ballots, stopping at the first cell without a leading vote code."""
    is_ballot = F.transform(
        row,
        lambda cell: _vote_code(cell).contains("[") & _vote_code(cell).contains("]"),
    )
    n_ballots = F.array_position(F.array_append(is_ballot, False), False) - 1
    return F.transform(
        F.slice(row, 1, n_ballots),
        lambda cell: F.struct(
            _vote_code(cell).alias("vote_code"),
            member_id_from_link(cell["href"]).alias("member_id"),
            cell["link_text"].alias("member_name"),
            club.alias("club"),
        ),
    )


def _ballots_between_headings(heading_pos: Column, next_heading_pos: Column) -> Column:
    """Return the ballots between two headings, given as 1-based row positions."""
    rows = F.slice("cells", heading_pos + 1, next_heading_pos - heading_pos - 1)
    club = F.get("headings", heading_pos - 1)
    return F.flatten(F.transform(rows, lambda row: _row_ballots(row, club)))


def _with_ballots(pages: DataFrame) -> DataFrame:
    """Add a ``ballots`` array, which is null if any ballot has no member link.

    Club headings are forward-filled within each page's array to avoid shuffling ballots.
    """
    heading_positions = F.array_compact(
        F.transform(
            "headings", lambda heading, index: F.when(heading.isNotNull(), index + 1)
        )
    )
    ballots_by_club = F.zip_with(
        F.array_prepend(heading_positions, 0),
        F.array_append(heading_positions, F.array_size("cells") + 1),
        _ballots_between_headings,
    )
    all_have_member_id = F.forall(
        "listed", lambda ballot: ballot["member_id"].isNotNull()
    )
    return (
        pages.withColumn("headings", F.transform("cells", _row_heading))
        .withColumn("listed", prevent_inlining(F.flatten(ballots_by_club)))
        .withColumn("ballots", F.when(all_have_member_id, F.col("listed")))
    )


def extract_summaries(pages: DataFrame) -> DataFrame:
    """Extract session, time, number, title and result from voting pages that have all five."""
    extracted = extract_page_parts(
        deduplicate_fetches(pages, "voting_id"), summary=_SUMMARY
    )
    complete = extracted.filter(
        ~any_null(*(f"summary.{name}" for name in _SUMMARY.kind.names))
    )
    return complete.withColumns(_summary_columns()).select(
        "voting_id", *schemas.SUMMARY.names
    )


def extract_tallies(pages: DataFrame) -> DataFrame:
    """Extract the eight published tallies. Only ``n_invalid`` is optional; it defaults to 0."""
    extracted = extract_page_parts(
        deduplicate_fetches(pages, "voting_id"), tallies=_TALLIES
    )
    required = (f"tallies.{name}" for name in schemas.REQUIRED_TALLIES.names)
    complete = extracted.filter(~any_null(*required))
    return complete.withColumns(_tally_columns()).select(
        "voting_id", *schemas.TALLIES.names
    )


def extract_ballots(pages: DataFrame) -> DataFrame:
    """Return one row per ballot, with its position on the page and the preceding club heading."""
    parsed = _with_ballots(
        extract_page_parts(deduplicate_fetches(pages, "voting_id"), cells=_CELLS)
    )
    return explode_with_position(
        parsed.select("voting_id", "ballots"), "ballots", "ballot_pos"
    )


def parse_votings(pages: DataFrame) -> DataFrame:
    """Return one row per requested voting, with the votings schema plus ``reject_reason``.

    Only the latest usable fetch is parsed, with no fallback to an older one if it is rejected.
    """
    extracted = extract_page_parts(
        deduplicate_fetches(pages, "voting_id"),
        summary=_SUMMARY,
        tallies=_TALLIES,
        cells=_CELLS,
    )
    parsed = _with_ballots(extracted).withColumns(_summary_columns() | _tally_columns())
    return parsed.withColumnsRenamed(
        {"fetched_at": "scraped_at", "url": "voting_url"}
    ).select(
        *schemas.VOTINGS.names,
        reject_reason(
            summary=any_null(*schemas.SUMMARY.names),
            tallies=any_null(*schemas.TALLIES.names),
            ballots=F.get("ballots", 0).isNull(),
        ),
    )
