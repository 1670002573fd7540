"""Read CSV exports and Excel workbooks as rows of cells. Each file is parsed by a single task."""

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall import schemas
from rollcall.sources.tables import read_table

SheetRows = Iterable[tuple[int, list[str | None]]]

_PARSE_ERRORS = (
    ValueError,
    LookupError,
    csv.Error,
    zipfile.BadZipFile,
    ElementTree.ParseError,
)


def _read_csv_rows(content: bytes) -> SheetRows:
    return enumerate(
        csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")), start=1
    )


def _first_worksheet(workbook: zipfile.ZipFile) -> ElementTree.Element:
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        ".//{*}sheet"
    )[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.get("Target") for rel in relationships}[rel_id]
    return ElementTree.fromstring(
        workbook.read(posixpath.join("xl", target).lstrip("/"))
    )


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column index of a cell reference, e.g. 1 for ``A7``, 27 for ``AA7``."""
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (int(letter, 36) - 9) * 26**power for power, letter in enumerate(letters[::-1])
    )


def _read_workbook_rows(content: bytes) -> SheetRows:
    def get_text(element: ElementTree.Element) -> str:
        return "".join(node.text or "" for node in element.iterfind(".//{*}t"))

    workbook = zipfile.ZipFile(io.BytesIO(content))
    strings = []
    if "xl/sharedStrings.xml" in workbook.namelist():
        strings = list(
            map(get_text, ElementTree.fromstring(workbook.read("xl/sharedStrings.xml")))
        )
    for position, row in enumerate(
        _first_worksheet(workbook).iterfind(".//{*}row"), start=1
    ):
        cells = []
        for cell in row.iterfind("{*}c"):
            cells += [None] * (_column_number(cell.get("r", "")) - 1 - len(cells))
            value = cell.findtext("{*}v") or get_text(cell)
            cells.append(strings[int(value)] if cell.get("t") == "s" else value)
        yield int(row.get("r", position)), cells


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read spreadsheet rows from a ``.parquet`` table or from ``.csv`` and ``.xlsx`` files.

    Only the first worksheet of each workbook is read. An unparseable file yields a single row with
    no cells, so it is reported as missing its header instead of failing the job.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, schemas.ELECTION_SHEETS)
    row_type = pa.struct(to_arrow_schema(schemas.ELECTION_SHEETS))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            parse = (
                _read_workbook_rows
                if file["path"].endswith(".xlsx")
                else _read_csv_rows
            )
            try:
                rows = [
                    (file["path"], row_no, cells)
                    for row_no, cells in parse(file["content"])
                ]
            except _PARSE_ERRORS:
                rows = [(file["path"], 1, [])]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    reader = spark.read.format("binaryFile")
    files_df = reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.{csv,xlsx}"
    ).load(path)
    return files_df.select("path", "content").mapInArrow(
        parse_files, schemas.ELECTION_SHEETS
    )
