"""Tests for physical plan properties that let jobs scale to very large or skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollcall import schemas, workspace
from rollcall.analytics.similarity import find_resubmitted_prints
from rollcall.operators import ordering, sizing
from rollcall.operators.lookups import look_up
from rollcall.operators.records import first_per_key, rebalance_by_key
from rollcall.queries.catalog import QUERIES, get_reference_sql
from rollcall.sources.tables import read_table
from tests.comparing import assert_same_table, run_sql
from tests.samples import make_ballot, make_dataframe, voting, make_voting_print


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def _count_plan_nodes(node_pattern, plan):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles", "ballot_fields"),
    [
        ("club_lines", 1, "vote_code member_id club"),
        ("decisive_absences", 1, "vote_code member_id club"),
        ("tally_reconciliation", 1, "vote_code"),
        ("approx_support_quantiles", 2, ""),
        ("member_agreement", 3, "vote_code member_id"),
    ],
)
def test_queries_prune_columns_and_avoid_extra_shuffles(
    spark, data_dir, plan_of, name, n_shuffles, ballot_fields
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    [read_schema] = re.findall("ReadSchema: .*", plan)
    assert [
        field for field in schemas.BALLOT.names if field in read_schema
    ] == ballot_fields.split()
    assert _count_plan_nodes("Exchange", plan) == n_shuffles
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["top_abstainer", "member_profiles", "membership_attendance", "print_journeys"],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "ballot_fields"),
    [
        ("monthly_outcomes", "vote_code"),
        ("top_abstainer", "vote_code member_id member_name"),
        ("birthday_stats", "member_id"),
        ("members_by_age", "member_id"),
        ("members_by_region", "member_id"),
        ("members_by_title_count", "member_id"),
    ],
)
def test_statistics_push_down_period_filter_and_prune_ballot_fields(
    spark, data_dir, plan_of, name, ballot_fields, monkeypatch
):
    # A checkpoint would hide the scans from the plan.
    monkeypatch.setattr(ordering, "materialize", lambda df: df)
    plan = plan_of(QUERIES[name](spark, data_dir))
    scans = re.findall("PushedFilters: (.*)\nReadSchema: (.*)", plan)
    [(pushed_filters, read_schema)] = {scan for scan in scans if "ballots" in scan[1]}
    assert "LessThanOrEqual(voted_at,2024-12-31" in pushed_filters
    assert [
        field for field in schemas.BALLOT.names if field in read_schema
    ] == ballot_fields.split()


def test_identical_titles_produce_all_pairs_without_task_skew(spark, many_small_tasks):
    prints_df = make_dataframe(
        spark,
        [make_voting_print(i, str(i)) for i in range(2000)],
        schemas.VOTING_PRINTS,
    )
    pairs_df = find_resubmitted_prints(prints_df).selectExpr(
        "int(print_a) * 2000 + int(print_b) AS pair",
        "print_a < print_b AS is_ordered",
        "spark_partition_id() AS task",
    )
    pairs_df = workspace.materialize_iteration(pairs_df)
    assert (
        pairs_df.count()
        == pairs_df.filter("is_ordered").select("pair").distinct().count()
        == 1_999_000
    )
    assert (
        max(row["count"] for row in pairs_df.groupBy("task").count().collect())
        < 1_999_000 / 3
    )


class TestHotKey:
    @pytest.fixture
    def rows(self, spark, configure):
        """Lower the skew thresholds and return a DataFrame with a third of its rows on one key."""
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "40",
            }
        )
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        return spark.range(0, 90_000, numPartitions=8).select(
            key.alias("key"), F.xxhash64("id")
        )

    def test_lookup_join_splits_skewed_partition(self, spark, rows, plan_of):
        lookup_df = first_per_key(spark.range(100).toDF("key"), ["key"], "key")
        joined_df = look_up(rows, lookup_df, "key")
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df)

    def test_rebalance_splits_skewed_partition(self, rows):
        rebalanced = (
            rebalance_by_key(rows, F.col("key"))
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
        assert (
            max(rebalanced["task"].value_counts().field("counts").to_pylist())
            < 90_000 / 10
        )


class TestMembersTooManyToBroadcast:
    @pytest.fixture(autouse=True)
    def nothing_fits(self, configure, monkeypatch):
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    @pytest.mark.parametrize("name", ["stream_ballot_facts"])
    def test_results_match_reference_sql(self, spark, odd_data_dir, name):
        result = QUERIES[name](spark, odd_data_dir).toArrow()
        assert_same_table(result, run_sql(get_reference_sql(name), odd_data_dir))


@pytest.mark.parametrize("name", ["club_rebels", "voting_blocs", "absence_streaks"])
def test_results_survive_loss_of_shuffle_output_and_cache(spark, odd_data_dir, name):
    result_df = QUERIES[name](spark, odd_data_dir)
    result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_table(
        result_df.toArrow(), run_sql(get_reference_sql(name), odd_data_dir)
    )


def test_intermediate_results_are_written_to_shared_dir(spark):
    def list_step_dirs():
        return set(
            Path(workspace.get_shared_dir(spark).removeprefix("file:")).glob(
                "rollcall/step-*"
            )
        )

    before = list_step_dirs()
    assert workspace.materialize_iteration(spark.range(3)).count() == 3
    assert list_step_dirs() - before


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
