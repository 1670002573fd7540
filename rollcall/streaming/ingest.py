"""Streaming jobs that upsert voting and ballot records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollcall import schemas
from rollcall.extract.pages import filter_accepted, select_rejected, filter_valid_pages
from rollcall.extract.voting_pages import parse_votings
from rollcall.operators.facts import require_all_ballots
from rollcall.operators.members import flatten_members
from rollcall.operators.merge import BallotTable, changes_to, put
from rollcall.operators.records import current_votings
from rollcall.operators.rosters import MemberJoin
from rollcall.sources.partitioned import BucketedTable
from rollcall.sources.tables import write_table
from rollcall.streaming.feeds import StreamJob
from rollcall.workspace import materialize_records, scratch_space

_MEMBER_COLUMNS = schemas.struct(
    party=schemas.TEXT, region=schemas.TEXT, title_count=schemas.INT
)


class VotingIngest(StreamJob):
    """Parses incoming voting pages into ``votings`` and logs failures to ``rejected_pages``.

    The latest usable fetch takes precedence regardless of arrival order. A rejected page is kept as
    a tombstone with its ``reject_reason``, so an older fetch cannot restore the voting.
    """

    @property
    def _votings(self) -> BucketedTable:
        schema = schemas.struct(schemas.VOTINGS, reject_reason=schemas.TEXT)
        return BucketedTable(self.spark, f"{self.output}/votings", schema, "voting_id")

    def writers(self, pages: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "votings": filter_valid_pages(pages).writeStream.foreachBatch(self._store)
        }

    def _store(self, pages: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            parsed = materialize_records(parse_votings(pages))
            rejected_path = f"{self.output}/rejected_pages/batch={batch_id}"
            write_table(select_rejected(parsed, "voting"), rejected_path)
            put(self._votings, changes_to(self._votings, parsed))

    def result(self) -> DataFrame:
        return filter_accepted(self._votings.read()).drop("bucket")


class BallotFacts(StreamJob):
    """Maintains ``ballots`` from voting records, enriched from a static member table.

    A newer record replaces all ballots for its voting; an older record is ignored.
    """

    @property
    def _ballots(self) -> BucketedTable:
        schema = schemas.struct(schemas.FLAT_BALLOTS, _MEMBER_COLUMNS)
        return BucketedTable(self.spark, f"{self.output}/ballots", schema, "voting_id")

    def writers(
        self, scrapes: DataFrame, members: DataFrame
    ) -> dict[str, DataStreamWriter]:
        member_details = flatten_members(members).select(
            "member_id", *_MEMBER_COLUMNS.names
        )
        write_batch = partial(self._store, MemberJoin(member_details))
        return {"ballots": scrapes.writeStream.foreachBatch(write_batch)}

    def _store(self, member_join: MemberJoin, scrapes: DataFrame, _: int) -> None:
        ballots = self._ballots

        def flatten_ballots(votings: DataFrame, n_buckets: int) -> DataFrame:
            require_all_ballots(votings, member_join.flatten)
            return member_join.flatten(
                ballots.with_bucket(votings), n_buckets=n_buckets
            )

        with scratch_space(self.spark):
            votings = current_votings(materialize_records(scrapes))
            BallotTable(ballots, ballots.bucket).apply(votings, flatten_ballots)

    def result(self) -> DataFrame:
        return self._ballots.read().drop("bucket")
