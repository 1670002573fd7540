"""Tests for export directories: task output, interrupted writes and read cost."""

import json
import re

import pytest
from pyspark.sql import functions as F
from rollcall.sources import tables
from tests.comparing import assert_rows
from tests.samples import (
    make_ballot,
    make_export_file,
    make_dataframe,
    make_member,
    voting,
)
from tests.stops import stopped_after


def votings(spark, ids):
    return make_dataframe(spark, map(voting, ids))


def read_ids_on_disk(export_dir):
    """Return the IDs in all JSON files, as seen by a reader unaware of staging and manifests."""
    return sorted(
        int(key)
        for path in export_dir.rglob("*.json")
        for key in json.loads(path.read_text())
    )


@pytest.mark.parametrize("n_moves, shown", [(0, "old"), (1, "new")])
@pytest.mark.parametrize("kind", ["json_lines", "csv"])
def test_json_lines_and_csv_are_published_atomically(
    spark, tmp_path, kind, n_moves, shown
):
    write, read = (
        getattr(tables, f"{operation}_{kind}") for operation in ("write", "read")
    )
    old_df, new_df = (
        spark.range(9).select(F.lit(value).alias("value")) for value in ("old", "new")
    )
    write(old_df, f"{tmp_path}/out")
    with stopped_after(n_moves):
        write(new_df, f"{tmp_path}/out")
    assert_rows(read(spark, f"{tmp_path}/out", old_df.schema), [(shown,)] * 9)
