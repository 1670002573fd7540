"""Compare every exact-result query with its reference SQL or a brute-force implementation."""

import re
from pathlib import Path

import pytest

from rollcall.queries.catalog import QUERIES, get_reference_sql
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize("query", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(query, result, any_data_dir):
    assert_same_table(result, run_sql(get_reference_sql(query), any_data_dir))


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )
