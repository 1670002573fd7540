"""Streaming jobs that incrementally maintain voting counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.functions import votes
from rollcall.functions.dates import (
    ntz_to_instant,
    hour_of,
    month_of,
    format_month,
    time_cell,
)
from rollcall.operators.ballots import n_ballots, with_outcome
from rollcall.operators.merge import changes_to, put
from rollcall.operators.records import current_votings
from rollcall.schemas import DATE, LONG, TEXT, TIME, struct
from rollcall.sources import files
from rollcall.sources.partitioned import BucketedTable, PartitionedTable
from rollcall.sources.tables import empty_table, read_table, write_table
from rollcall.streaming.feeds import StreamJob, upsert_totals, deduplicate_stream
from rollcall.workspace import materialize

MAX_REPORTING_DELAY = timedelta(hours=72)
MAX_GAP_IN_BLOCK = timedelta(minutes=30)

_CELLS_PER_SESSION = 128

_OUTCOME_COUNTS_SCHEMA = struct(month=DATE, ano=LONG, nie=LONG, unknown=LONG)
_BLOCK_SCHEMA = struct(session_no=LONG, started_at=TIME, ended_at=TIME, n_events=LONG)
_BLOCK_AGGREGATES = {"started_at": F.min, "ended_at": F.max, "n_events": F.sum}


class MonthlyOutcomes(StreamJob):
    """Maintains ``monthly_outcomes``: counts of passed, failed and unknown votings per month.

    A correction can reclassify or remove a voting at any time, so each voting's month and outcome
    are stored in a narrow state table. Each batch re-aggregates only the buckets it affects.
    """

    @property
    def _counted(self) -> BucketedTable:
        schema = struct(voting_id=LONG, scraped_at=TIME, month=DATE, outcome=TEXT)
        return BucketedTable(self.spark, f"{self.output}/counted", schema, "voting_id")

    @property
    def _subtotals(self) -> PartitionedTable:
        schema = struct(_OUTCOME_COUNTS_SCHEMA, bucket=LONG)
        return PartitionedTable(
            self.spark, f"{self.output}/subtotals", schema, "bucket"
        )

    @property
    def _totals(self) -> str:
        return f"{self.output}/monthly_outcomes"

    def writers(self, scrapes: DataFrame) -> dict[str, DataStreamWriter]:
        records = with_outcome(scrapes).select(
            "voting_id",
            "scraped_at",
            F.when(n_ballots() > 0, month_of("voted_at")).alias("month"),
            F.coalesce("outcome", F.lit("unknown")).alias("outcome"),
            self._counted.bucket.alias("bucket"),
        )
        return {"monthly_outcomes": records.writeStream.foreachBatch(self._recount)}

    def _recount(self, records: DataFrame, _: int) -> None:
        state_table = self._counted
        outcomes = _OUTCOME_COUNTS_SCHEMA.names[1:]
        incoming = materialize(current_votings(records))
        put(state_table, changes_to(state_table, incoming))
        affected_buckets = state_table.partitions_of(incoming)
        counts = (votes.count_outcome(name).alias(name) for name in outcomes)
        subtotals = (
            state_table.read(affected_buckets)
            .dropna()
            .groupBy("bucket", "month")
            .agg(*counts)
        )
        self._subtotals.update(affected_buckets, lambda _: subtotals)
        sums = (F.sum(name).alias(name) for name in outcomes)
        write_table(self._subtotals.read().groupBy("month").agg(*sums), self._totals)

    def result(self) -> DataFrame:
        if not files.exists(self.spark, self._totals):
            return empty_table(self.spark, _OUTCOME_COUNTS_SCHEMA)
        return read_table(self.spark, self._totals, _OUTCOME_COUNTS_SCHEMA)


class HourlyActivity(StreamJob):
    """Maintains ``hours``: hourly totals of on-time votings. Other rows go to ``set_aside``.

    Records must arrive in scrape order. Only the first on-time record per voting and vote time is
    counted. Duplicates can be on time for only 72 hours, so the watermark then evicts the state.
    """

    @property
    def _hours(self) -> PartitionedTable:
        schema = struct(
            hour_start=TIME,
            n_votings=LONG,
            n_passed=LONG,
            n_ballots=LONG,
            batch_id=LONG,
            month=TEXT,
        )
        return PartitionedTable(self.spark, f"{self.output}/hours", schema, "month")

    def writers(self, scrapes: DataFrame) -> dict[str, DataStreamWriter]:
        delay = F.col("scraped_at") - F.col("voted_at")
        is_on_time = F.coalesce(
            delay.between(timedelta(0), MAX_REPORTING_DELAY), F.lit(False)
        )
        # Spark drops rows that fall exactly on the watermark, so add a one-minute margin.
        watermark_delay = MAX_REPORTING_DELAY + timedelta(minutes=1)
        report = F.struct(
            "scraped_at",
            F.col("outcome").eqNullSafe(votes.PASSED).cast("int").alias("n_passed"),
            n_ballots().alias("n_ballots"),
        )
        on_time = with_outcome(scrapes.filter(is_on_time)).select(
            "voting_id",
            "voted_at",
            ntz_to_instant(F.col("voted_at")).alias("event_time"),
            report.alias("report"),
        )
        deduplicated = deduplicate_stream(
            on_time.withWatermark(
                "event_time", f"{watermark_delay.total_seconds():.0f} seconds"
            ),
            ["voting_id", "voted_at", "event_time"],
            F.min("report").alias("report"),
        )
        rejected_writer = scrapes.filter(~is_on_time).writeStream.format("parquet")
        return {
            "hours": deduplicated.writeStream.outputMode("update").foreachBatch(
                self._add
            ),
            "set_aside": rejected_writer.option("path", f"{self.output}/set_aside"),
        }

    def _add(self, votings: DataFrame, batch_id: int) -> None:
        increments = votings.select(
            format_month("voted_at").alias("month"),
            hour_of("voted_at").alias("hour_start"),
            F.lit(1).alias("n_votings"),
            "report.*",
        )
        measures = dict.fromkeys(["n_votings", "n_passed", "n_ballots"], F.sum)
        upsert_totals(self._hours, increments, batch_id, ["hour_start"], measures)

    def result(self) -> DataFrame:
        return self._hours.read().drop("batch_id", "month")


def _merge_cells_into_blocks(cells: DataFrame) -> DataFrame:
    window = Window.partitionBy("bucket", "session_no").orderBy("cell")
    gap = F.col("started_at") - F.lag("ended_at").over(window)
    return (
        cells.withColumn("opens", gap > MAX_GAP_IN_BLOCK)
        .withColumn("block", F.count_if("opens").over(window))
        .groupBy("bucket", "session_no", "block")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _BLOCK_AGGREGATES.items()
            )
        )
        .hint("rebalance", "bucket")
    )


class VotingBlocks(StreamJob):
    """Maintains ``blocks``: runs of votings within a session with gaps of at most 30 minutes.

    Late records are never dropped and may merge two blocks. Events are pre-aggregated into
    30-minute tumbling windows (cells), each of which belongs to a single block. Even a very large
    session therefore has few cells, and its blocks are cheap to recompute.
    """

    @property
    def _cells(self) -> BucketedTable:
        schema = struct(_BLOCK_SCHEMA, cell=LONG, batch_id=LONG)
        path = f"{self.output}/cells"
        return BucketedTable(self.spark, path, schema, "session_no", _CELLS_PER_SESSION)

    @property
    def _blocks(self) -> PartitionedTable:
        schema = struct(_BLOCK_SCHEMA, bucket=LONG)
        return PartitionedTable(self.spark, f"{self.output}/blocks", schema, "bucket")

    def writers(self, scrapes: DataFrame) -> dict[str, DataStreamWriter]:
        event_key = ["voting_id", "session_no", "voted_at"]
        events = deduplicate_stream(scrapes.select(*event_key).dropna(), event_key)
        return {
            "blocks": events.writeStream.outputMode("update").foreachBatch(self._add)
        }

    def _add(self, events: DataFrame, batch_id: int) -> None:
        increments = events.select(
            self._cells.bucket.alias("bucket"),
            "session_no",
            time_cell(F.col("voted_at"), MAX_GAP_IN_BLOCK).alias("cell"),
            F.col("voted_at").alias("started_at"),
            F.col("voted_at").alias("ended_at"),
            F.lit(1).alias("n_events"),
        )
        affected_buckets = upsert_totals(
            self._cells, increments, batch_id, ["session_no", "cell"], _BLOCK_AGGREGATES
        )
        self._blocks.update(
            affected_buckets,
            lambda _: _merge_cells_into_blocks(self._cells.read(affected_buckets)),
        )

    def result(self) -> DataFrame:
        return self._blocks.read().drop("bucket")
