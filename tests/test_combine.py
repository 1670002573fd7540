"""Tests for the wide table, the report and its upstream stages."""

import re
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.operators.ballots import n_ballots
from rollcall.plans import stages
from rollcall.plans.report import build_report
from rollcall.queries.inputs import QueryInputs
from tests.samples import (
    make_ballot,
    make_fetch,
    make_dataframe,
    make_member,
    voting,
    make_voting_page,
    make_voting_print,
)


@pytest.fixture
def votings(spark):
    return make_dataframe(spark, [voting(1), voting(2)])


@pytest.fixture
def clashing_prints(spark):
    rows = [
        make_voting_print(1, "77"),
        make_voting_print(2, "77"),
        make_voting_print(2, "78"),
    ]
    return make_dataframe(spark, rows, schemas.VOTING_PRINTS)


def test_ballot_count_prunes_nested_schema_to_vote_code(spark, small_data_dir, capsys):
    QueryInputs(spark, small_data_dir).votings().select(n_ballots()).explain(
        "formatted"
    )
    [read_schema] = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert re.findall(r"[<,](\w+):", read_schema) == [
        "voting_id",
        "scraped_at",
        "ballots",
        "vote_code",
    ]
