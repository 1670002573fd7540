"""Extract candidates from election result sheets, regardless of column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.numbers import decimal_number, whole_number
from rollcall.functions.text import blank_to_null

# Two title rows come before the header.
HEADER_ROW = 3

# Maps each output column to its header in the sheet.
HEADERS = {
    "party": "Názov politického subjektu",
    "first_name": "Meno",
    "last_name": "Priezvisko",
    "pref_votes": "Počet platných prednostných hlasov",
    "pref_share": "Podiel platných prednostných hlasov v %",
    "elected_rank": "Poradie po zohľadnení prednostného hlasovania",
    "list_position": "Poradie na hlasovacom lístku",
}


def _missing_headers(header_cells: Column) -> Column:
    return F.array_except(F.lit(list(HEADERS.values())), header_cells)


def _parse_cell_value(name: str) -> Column:
    text = blank_to_null(F.try_element_at("cells", F.col(f"places.{name}")))
    data_type = schemas.CANDIDATE[name].dataType
    if data_type == schemas.TEXT:
        return text
    return (
        decimal_number(text)
        if data_type == schemas.DOUBLE
        else whole_number(text, data_type)
    )


def extract_candidates(sheets: DataFrame, elected_only: bool = True) -> DataFrame:
    """Extract typed candidate rows from every sheet that has all required headers.

    Elected candidates are those with a rank after preference voting. When ``elected_only`` is
    false, rows with no rank, list position or votes, such as footnotes, are still dropped.
    """
    column_positions = [
        F.array_position("cells", header).cast("int").alias(name)
        for name, header in HEADERS.items()
    ]
    layouts = (
        sheets.filter(F.col("row_no") == HEADER_ROW)
        .filter(F.size(_missing_headers(F.col("cells"))) == 0)
        .select("file_name", F.struct(*column_positions).alias("places"))
    )
    candidates = (
        sheets.filter(F.col("row_no") > HEADER_ROW)
        .join(layouts, "file_name")
        .select(
            "file_name",
            "row_no",
            *(_parse_cell_value(name).alias(name) for name in HEADERS),
        )
    )
    required = (
        ["elected_rank"]
        if elected_only
        else ["elected_rank", "list_position", "pref_votes"]
    )
    return candidates.dropna(how="all", subset=required)


def find_rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the files that fail header validation, along with their missing headers."""
    header = F.max(F.when(F.col("row_no") == HEADER_ROW, F.col("cells")))
    missing = _missing_headers(F.coalesce(header, F.array()))
    files = sheets.groupBy("file_name").agg(missing.alias("missing_headers"))
    return files.filter(F.size("missing_headers") > 0)
