"""Test streaming jobs across micro-batches, with a restart after each and a failure in one."""

import os
import time
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from rollcall import schemas
from rollcall.sources.archive import TABLES
from rollcall.streaming.counts import HourlyActivity, MonthlyOutcomes, VotingBlocks
from rollcall.streaming.feeds import read_parquet_stream
from rollcall.streaming.ingest import VotingIngest
from rollcall.streaming.links import PrintLinks
from tests import samples
from tests.comparing import assert_rows
from tests.samples import BASE_TIME, make_fetch, offset_time, voting

ANY_ORDER = ()
SCRAPE_ORDER = ("scraped_at", "voting_id")

FEEDS = {
    "stream_voting_ingest": {"voting_pages": ANY_ORDER},
    "stream_ballot_facts": {"votings": ANY_ORDER},
    "stream_monthly_outcomes": {"votings": ANY_ORDER},
    "stream_voting_blocks": {"votings": ANY_ORDER},
    "stream_hourly_activity": {"votings": SCRAPE_ORDER},
    "stream_club_switch_alerts": {"votings": SCRAPE_ORDER},
    "stream_print_links": {"votings": SCRAPE_ORDER, "search_pages": ("fetched_at",)},
}


class LandingZone:
    """A source directory that receives Parquet files with increasing modification times."""

    def __init__(self, spark, data_dir):
        self.spark, self.folder = spark, data_dir
        self._clock = count(int(time.time()) - 1000)

    def deliver(self, table_name, rows):
        mtime = next(self._clock)
        path = self.folder / f"{table_name}.parquet" / f"{mtime}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(samples.make_arrow_table(rows, TABLES[table_name]), path)
        os.utime(path, (mtime, mtime))

    def stream(self, table_name):
        table_dir = f"{self.folder}/{table_name}.parquet"
        return read_parquet_stream(
            self.spark, table_dir, TABLES[table_name], files_per_batch=1
        )


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def _fail_before_commit(monkeypatch):
    """Fail a micro-batch after its writes finish but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return original_foreach_batch(writer, process_batch_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def test_stale_fetch_does_not_restore_rejected_voting(spark, inbox, output):
    inbox.deliver("voting_pages", [make_fetch("<p>", offset_time(days=1), voting_id=1)])
    inbox.deliver(
        "voting_pages",
        [make_fetch(samples.make_voting_page(), voting_id=i) for i in (1, 2)],
    )
    votings_df = VotingIngest(spark, output).run(inbox.stream("voting_pages"))
    assert votings_df.schema == schemas.VOTINGS
    assert_rows(votings_df.select("voting_id"), [(2,)])
    assert_rows(
        spark.read.parquet(f"{output}/rejected_pages"), [("voting", "1", "summary", 0)]
    )


def test_correction_retracts_only_voting_in_month(spark, inbox, output):
    inbox.deliver("votings", [voting(1)])
    inbox.deliver("votings", [voting(1, scraped_at=offset_time(days=400), ballots=[])])
    assert MonthlyOutcomes(spark, output).run(inbox.stream("votings")).isEmpty()


def test_running_job_processes_new_files(spark, inbox, output):
    inbox.deliver("votings", [voting(1)])
    job = MonthlyOutcomes(spark, output, every="1 second")
    [query] = job.start(inbox.stream("votings"))
    try:
        query.processAllAvailable()
        inbox.deliver("votings", [voting(2, result_text=None)])
        query.processAllAvailable()
        assert_rows(job.result().drop("month"), [(1, 0, 1)])
    finally:
        query.stop()


def test_late_voting_merges_two_blocks(spark, inbox, output):
    inbox.deliver(
        "votings", [voting(i, voted_at=offset_time(minutes=i)) for i in (0, 60, 91)]
    )
    inbox.deliver("votings", [voting(30, voted_at=offset_time(minutes=30))])
    assert_rows(
        VotingBlocks(spark, output).run(inbox.stream("votings")),
        [
            (26, BASE_TIME, offset_time(minutes=60), 3),
            (26, offset_time(minutes=91), offset_time(minutes=91), 1),
        ],
    )


def test_sessions_are_bucketed_and_batch_rewrites_only_affected_buckets(
    spark, inbox, output
):
    inbox.deliver("votings", [voting(i, session_no=i) for i in range(160)])
    inbox.deliver("votings", [voting(999, session_no=20)])
    assert VotingBlocks(spark, output).run(inbox.stream("votings")).count() == 160
    assert len(list(inbox.folder.glob("output/blocks/bucket=*"))) == 10
    replaced_dirs = inbox.folder.glob("output/blocks.history/*/*/bucket=*")
    assert [bucket_dir.name for bucket_dir in replaced_dirs] == ["bucket=1"]


def _count_state_rows(queries):
    for query in queries:
        query.awaitTermination()
    return sum(
        op.numRowsTotal for query in queries for op in query.lastProgress.stateOperators
    )


def test_hourly_state_is_bounded_and_lateness_threshold_is_inclusive(
    spark, inbox, output
):
    deadline = offset_time(hours=72)
    inbox.deliver(
        "votings", [voting(1), voting(2, voted_at=deadline, scraped_at=deadline)]
    )
    late_voting = voting(4, scraped_at=deadline + timedelta(seconds=1))
    next_month_voting = voting(
        5, voted_at=offset_time(days=30), scraped_at=offset_time(days=30)
    )
    votings_at_deadline = [voting(i, scraped_at=deadline, ballots=None) for i in (1, 3)]
    inbox.deliver("votings", [*votings_at_deadline, late_voting, next_month_voting])
    job = HourlyActivity(spark, output)
    assert _count_state_rows(job.start(inbox.stream("votings"))) == 1
    assert_rows(job.result().select("n_votings", "n_ballots"), [(2, 2), (1, 2), (1, 2)])
    assert_rows(spark.read.parquet(f"{output}/set_aside").select("voting_id"), [(4,)])


def test_link_state_is_bounded_and_join_window_spans_seven_wall_clock_days(
    spark, inbox, output
):
    def make_search_fetch(fetched_at, print_no):
        return make_fetch(samples.make_search_page((26, 1, print_no)), fetched_at)

    before_dst_change = offset_time(days=22)
    week_later = offset_time(days=29)
    inbox.deliver("votings", [voting(1, scraped_at=before_dst_change)])
    inbox.deliver(
        "search_pages",
        [
            make_search_fetch(offset_time(days=15), "early"),
            make_search_fetch(week_later, "edge"),
        ],
    )
    inbox.deliver("votings", [voting(2, scraped_at=offset_time(days=90))])
    after_window = week_later + timedelta(seconds=1)
    inbox.deliver(
        "search_pages",
        [
            make_search_fetch(after_window, "late"),
            make_search_fetch(offset_time(days=90), "other"),
        ],
    )
    job = PrintLinks(spark, output)
    assert (
        _count_state_rows(
            job.start(inbox.stream("votings"), inbox.stream("search_pages"))
        )
        == 2
    )
    assert_rows(
        job.result(), [(1, "early", before_dst_change), (1, "edge", week_later)]
    )
