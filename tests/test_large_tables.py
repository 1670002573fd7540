"""Tests for large-table code paths, using small synthetic inputs that are treated as large."""

import gzip
import json
import re
from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from rollcall.operators import records
from rollcall.plans import maintain
from rollcall.queries.catalog import QUERIES, get_reference_sql
from rollcall.queries.inputs import QueryInputs
from rollcall.session import MAX_FILE_WRITERS_SETTING
from rollcall.sources.partitioned import IDS_PER_BUCKET_SETTING
from rollcall.sources.tables import write_table
from rollcall.streaming import alerts
from rollcall.streaming.ingest import BallotFacts
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.samples import (
    make_ballot,
    make_dataframe,
    offset_time,
    make_member,
    voting,
    write_folder,
)


@pytest.fixture
def written_plans(monkeypatch):
    """Record the query plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans[path] = _get_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the column names of all checkpointed DataFrames."""
    columns, df_class = set(), type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: columns.update(df.columns) or original_checkpoint(df),
    )
    return columns


def _get_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _count_nodes_with_ballot_arrays(node_pattern, plan):
    """Count matching plan nodes whose input includes ballot arrays or an extracted ballot field."""
    node_inputs = re.findall(
        rf"^\(\d+\) {node_pattern}\b.*\nInput.*", plan, re.MULTILINE
    )
    return sum(
        bool(re.search(r"\bballots#|_extract_", node_input))
        for node_input in node_inputs
    )


def _assert_result_and_plan(spark, data_dir, query_name, n_shuffles, n_sorts=0):
    """Check a query against its reference SQL and expected ballot array shuffle and sort counts."""
    result_df = QUERIES[query_name](spark, data_dir)
    plan = _get_plan(result_df)
    assert (
        _count_nodes_with_ballot_arrays("Exchange", plan),
        _count_nodes_with_ballot_arrays("Sort", plan),
    ) == (n_shuffles, n_sorts)
    assert_same_table(
        result_df.toArrow(), run_sql(get_reference_sql(query_name), data_dir)
    )


def _make_votings_with_distinct_ballots():
    return [
        voting(i, ballots=[make_ballot(f"{i}{seat}") for seat in range(3)])
        for i in range(12)
    ]


@pytest.mark.parametrize("n_readings", [1, 2])
def test_latest_records_are_selected_without_shuffling_ballots(
    spark, tmp_path, n_readings
):
    old, new = (
        {"scraped_at": offset_time(days=day), "title": str(day)} for day in (1, 2)
    )
    rows = [
        voting(1, **old),
        voting(1, **new),
        *[voting(2, **new)] * 2,
        voting(3, **old),
    ]
    write_table(
        make_dataframe(spark, rows).repartition(2), path := f"{tmp_path}/votings"
    )
    current_df = records.current_votings(spark.read.parquet(*[path] * n_readings))
    assert (
        n_readings == 2
        or _count_nodes_with_ballot_arrays("(Sort|Exchange)", _get_plan(current_df))
        == 0
    )
    assert_rows(current_df["voting_id", "title"], [(1, "2"), (2, "2"), (3, "1")])


def test_tables_are_written_with_zstd(spark, tmp_path):
    write_table(make_dataframe(spark, [voting(1)]).coalesce(1), f"{tmp_path}/votings")
    [file] = tmp_path.glob("votings/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_refresh_upserts_only_matching_ids_without_sorting_ballots(spark, tmp_path):
    fresh_session = spark.newSession()
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    initial = [
        voting(voting_id, scraped_at=offset_time(days=1), ballots=[make_ballot("old")])
        for voting_id in ids
    ]
    updates = [
        voting(voting_id, scraped_at=offset_time(days=2), ballots=[make_ballot("new")])
        for voting_id in ids[1::2]
    ]
    for rows in initial, updates:
        maintain.apply_to_ballots(make_dataframe(fresh_session, rows), str(tmp_path))
    stored_df = maintain.monthly_ballots(fresh_session, str(tmp_path)).read()[
        "voting_id", "member_id"
    ]
    assert_rows(stored_df, list(zip(ids, ["old", "new"] * 4)))
    assert int(fresh_session.conf.get(MAX_FILE_WRITERS_SETTING)) > 1


def test_switch_detection_processes_only_members_with_multiple_clubs(
    spark, tmp_path, monkeypatch
):
    processed_ids = set()
    original_switches = alerts._switches

    def switches_spy(observations_df, day_ends):
        processed_ids.update(row.member_id for row in observations_df.collect())
        return original_switches(observations_df, day_ends)

    def make_daily_voting(day, club):
        ballots = [make_ballot("stays"), make_ballot("moves", club=club)]
        return voting(
            day,
            voted_at=offset_time(days=day),
            scraped_at=offset_time(days=day),
            ballots=ballots,
        )

    monkeypatch.setattr(alerts, "_switches", switches_spy)
    data_dir = write_folder(
        tmp_path, votings=list(map(make_daily_voting, range(4), "AABA"))
    )
    alerts_df = alerts.ClubSwitchAlerts(spark, f"{tmp_path}/out").run(
        QueryInputs(spark, data_dir).stream("votings")
    )
    assert_rows(
        alerts_df["voting_id", "old_club", "new_club"], [(2, "A", "B"), (3, "B", "A")]
    )
    assert processed_ids == {"moves"}


def test_stream_writes_each_bucket_from_one_task(
    spark, tmp_path, configure, many_small_tasks, checkpointed
):
    configure({IDS_PER_BUCKET_SETTING: "4"})
    inputs = QueryInputs(
        spark, write_folder(tmp_path, votings=_make_votings_with_distinct_ballots())
    )
    job = BallotFacts(spark, f"{tmp_path}/out")
    assert job.run(inputs.stream("votings"), inputs.members()).count() == 36
    assert len(list(tmp_path.glob("out/ballots/bucket=*/*.parquet"))) == 3
    assert "ballots" not in checkpointed


def test_streaming_ingest_does_not_checkpoint_ballot_arrays(
    spark, crawl_dir, checkpointed
):
    assert QUERIES["stream_voting_ingest"](spark, crawl_dir).count() == 1
    assert "ballots" not in checkpointed


def test_build_votings_does_not_checkpoint_ballot_arrays(
    spark, crawl_dir, checkpointed
):
    assert QUERIES["build_votings"](spark, crawl_dir).count() == 1
    assert "ballots" not in checkpointed


def test_club_agreement_excludes_clubs_without_party_line(spark, tmp_path):
    unanimous = [make_ballot("1", club="A"), make_ballot("2", club="B")]
    tied = [make_ballot("3", club="C"), make_ballot("4", "[P]", "C")]
    excluded = [
        make_ballot("1", "[P]", "D"),
        make_ballot(None, club="E"),
        make_ballot("5", club=None),
        None,
    ]
    rows = [
        *[voting(1, ballots=unanimous + tied + excluded)] * 2,
        voting(
            2,
            ballots=[
                make_ballot("1", "[P]", "A"),
                make_ballot("2", "[?]", "B"),
                make_ballot("3", None),
            ],
        ),
        voting(3, ballots=unanimous, voted_at=None),
        voting(4, ballots=tied),
        voting(5, ballots=[]),
        voting(6, ballots=None),
    ]
    result_df = QUERIES["club_agreement"](spark, write_folder(tmp_path, votings=rows))
    assert_rows(result_df, [(date(2024, 1, 1), "A", "B", 2, 1, 0.5)])
