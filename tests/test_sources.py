"""Tests for file readers, writers and partition overwrites."""

import csv
import json
import os
import zipfile
from datetime import datetime

import pytest

from rollcall import schemas
from rollcall.sources import files
from rollcall.sources.partitioned import (
    IDS_PER_BUCKET_SETTING,
    BucketedTable,
    PartitionedTable,
)
from rollcall.sources.retention import KEPT_UPDATES_SETTING, retention_of
from rollcall.sources.sheets import read_sheets
from rollcall.sources.tables import write_csv, write_json_lines
from tests.comparing import assert_rows
from tests.samples import make_dataframe, make_member, voting, make_voting_print
from tests.stops import stopped_after

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "#😀",
    "null",
]


@pytest.mark.parametrize("write", [write_csv, write_json_lines])
def test_text_formats_round_trip(spark, tmp_path, write):
    schema = schemas.struct(
        text=schemas.TEXT,
        time=schemas.TIME,
        texts=schemas.MEMBERS["memberships"].dataType,
    )
    rows = [(text, datetime(2024, 3, 31, 2, 30, 0, 123_456), [text]) for text in TEXTS]
    rows += [(None, None, None), ("", datetime(1500, 1, 1), [])]
    df = make_dataframe(spark, (dict(zip(schema.names, row)) for row in rows), schema)
    write(df.limit(1), f"{tmp_path}/out")
    assert_rows(write(df, f"{tmp_path}/out"), rows)


def test_json_lines_include_null_fields(spark, tmp_path):
    write_json_lines(
        make_dataframe(spark, [{}], schemas.struct(title=schemas.TEXT)),
        f"{tmp_path}/out",
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("out/*.json"))
        == '{"title":null}\n'
    )


def test_read_sheets_supports_csv_and_xlsx(spark, tmp_path):
    with open(tmp_path / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["Hárok"], [], ['a,"b"', "two\nlines", ""]])
    with zipfile.ZipFile(tmp_path / "b.xlsx", "w") as workbook:
        parts = {
            "xl/workbook.xml": '<w xmlns="m" xmlns:r="r"><s><sheet sheetId="1" r:id="x"/></s></w>',
            "xl/_rels/workbook.xml.rels": '<r><l Id="x" Target="worksheets/s2.xml"/></r>',
            "xl/sharedStrings.xml": '<s xmlns="m"><si><r><t>Me</t></r><r><t>no</t></r></si></s>',
            "xl/worksheets/s2.xml": """<w xmlns="m"><sheetData><row r="3">
                <c r="B3" t="s"><v>0</v></c><c r="C3"><v>1.25</v></c>
                <c r="E3" t="inlineStr"><is><t>Eva</t></is></c></row></sheetData></w>""",
        }
        for name, content in parts.items():
            workbook.writestr(name, content)
    (tmp_path / "c.xlsx").write_text("made up for the test: not a workbook")
    sheets_df = read_sheets(spark, str(tmp_path))
    assert_rows(
        sheets_df.selectExpr(
            "substring_index(file_name, '/', -1) AS name", "row_no", "cells"
        ),
        [
            ("a.csv", 1, ["Hárok"]),
            ("a.csv", 2, []),
            ("a.csv", 3, ['a,"b"', "two\nlines", ""]),
            ("b.xlsx", 3, [None, "Meno", "1.25", None, "Eva"]),
            ("c.xlsx", 1, []),
        ],
    )


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "marker").write_text('["2024-')
    assert files.read_marker(spark, f"{tmp_path}/marker") is None


def test_bucket_width_persists_across_config_changes(spark, tmp_path, configure):
    def get_buckets():
        table = BucketedTable(
            spark, f"{tmp_path}/t", schemas.struct(id=schemas.LONG), "id"
        )
        return table.partitions_of(
            table.with_bucket(spark.range(0, 3 * 10**15, 10**12 + 7))
        )

    configure({IDS_PER_BUCKET_SETTING: str(10**15)})
    assert get_buckets() == [0, 1, 2]
    configure({IDS_PER_BUCKET_SETTING: "50"})
    assert get_buckets() == [0, 1, 2]


class TestPartitionedTable:
    OLD = [("a", 1), ("b", 2), ("c", 3)]
    NEW = [("a", 1), ("B", 2)]

    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = schemas.struct(value=schemas.TEXT, bucket=schemas.INT)
        table = PartitionedTable(spark, f"{tmp_path}/t", schema, "bucket")
        table.load(
            make_dataframe(
                spark, ({"value": v, "bucket": b} for v, b in self.OLD), table.schema
            )
        )
        return table

    @staticmethod
    def change(table):
        table.update(
            [2, 3], lambda stored_df: stored_df.filter("bucket = 2").replace("b", "B")
        )

    def test_update_overwrites_or_clears_only_target_partitions(
        self, spark, table, tmp_path
    ):
        untouched_files = list(tmp_path.glob("t/bucket=1/*"))
        self.change(table)
        assert_rows(spark.read.parquet(table.path), self.NEW)
        assert list(tmp_path.glob("t/bucket=1/*")) == untouched_files

    @pytest.mark.parametrize(
        "n_kept, values", [(None, "b c 0 1 2"), ("1", "b c 2"), ("0", "b c")]
    )
    def test_retention_expires_only_current_run_history(
        self, spark, table, configure, n_kept, values
    ):
        retention_of.cache_clear()
        configure({KEPT_UPDATES_SETTING: n_kept} if n_kept else {})
        for value in "0123":
            df = make_dataframe(spark, [{"value": value, "bucket": 2}], table.schema)
            table.publish(table.draft([2, 3], df))
        history_df = spark.read.schema("value string").parquet(
            f"{table.path}.history/*/_replaced/*"
        )
        assert_rows(history_df, [(expected,) for expected in values.split()])
        assert len(os.listdir(f"{table.path}.history")) == len(values.split()) - 1
        assert_rows(table.read(), [("a", 1), ("3", 2)])

    @pytest.mark.parametrize("n_moves", range(4))
    def test_publish_is_atomic_when_interrupted(self, spark, table, n_moves):
        with stopped_after(n_moves):
            self.change(table)
        assert_rows(table.read(), self.NEW)
        assert_rows(table.read([2, 3]), self.NEW[1:])
        self.change(table)
        assert_rows(spark.read.parquet(table.path), self.NEW)

    def test_interruption_before_commit_marker_preserves_old_data(
        self, spark, table, monkeypatch
    ):
        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_marker", interrupt)
            self.change(table)
        assert_rows(table.read(), self.OLD)
        self.change(table)
        assert_rows(spark.read.parquet(table.path), self.NEW)
