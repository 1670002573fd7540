"""Streaming job that emits an alert when a member switches clubs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.functions.dates import day_of, format_month
from rollcall.operators.ballots import counted_ballots
from rollcall.operators.records import first_in_place, union_all
from rollcall.operators.sizing import broadcast_if_small
from rollcall.schemas import LONG, TEXT, TIME, struct
from rollcall.sources.partitioned import BucketedTable, PartitionedTable
from rollcall.streaming.feeds import StreamJob
from rollcall.workspace import materialize, materialize_records, scratch_space

_SIGHTING = struct(member_id=TEXT, voting_id=LONG, scraped_at=TIME, voted_at=TIME)
_ALERT = struct(_SIGHTING, old_club=TEXT, new_club=TEXT)


def _observation_struct() -> Column:
    """Build a sortable ballot struct whose maximum so far is the last accepted ballot.

    The maximum is the earliest scrape of the latest voting.
    """
    scrape_priority = (F.col("voted_at") - F.col("scraped_at")).alias("earliness")
    return F.struct(
        "voted_at", "voting_id", scrape_priority, "scraped_at", "club"
    ).alias("sighting")


def _extract_observations(records: DataFrame) -> DataFrame:
    ballots = counted_ballots(records, "club").dropna()
    return ballots.select("*", day_of("scraped_at").alias("day"), _observation_struct())


def _latest_observation() -> Column:
    return F.max("sighting").alias("sighting")


def _latest_observations_by_club(records: DataFrame) -> DataFrame:
    """Return the latest observation per member and club, exploding each distinct roster once."""
    hashed = records.withColumn("roster", F.sha2(F.to_json("ballots"), 256))
    latest_first = F.desc("voted_at"), F.desc("voting_id"), "scraped_at"
    latest = first_in_place(hashed, ["roster"], *latest_first).drop("roster")
    return (
        _extract_observations(latest)
        .groupBy("member_id", "club")
        .agg(_latest_observation())
    )


def _switches(observations: DataFrame, daily_latest: DataFrame) -> DataFrame:
    """Return accepted observations whose club differs from the previous accepted observation.

    Ballots are windowed by member and scrape day, and each day is seeded with the maximum of the
    preceding ``daily_latest`` rows. This keeps a member's backlog from landing in a single task.
    """
    preceding = (Window.unboundedPreceding, -1)
    prior_days_window = (
        Window.partitionBy("member_id").orderBy("day").rowsBetween(*preceding)
    )
    seed_rows = daily_latest.withColumn(
        "sighting", F.max("sighting").over(prior_days_window)
    )
    # Seed rows have a null scraped_at, so they sort first within each day.
    day_window = Window.partitionBy("member_id", "day").orderBy(
        "scraped_at", "voting_id"
    )
    previous = F.max("sighting").over(day_window.rowsBetween(*preceding))
    with_previous = union_all([observations, seed_rows]).withColumn("known", previous)
    is_accepted = F.struct("voted_at", "voting_id") > F.struct(
        "known.voted_at", "known.voting_id"
    )
    return with_previous.filter(
        is_accepted & (F.col("club") != F.col("known.club"))
    ).select(
        *_SIGHTING.names,
        F.col("known.club").alias("old_club"),
        F.col("club").alias("new_club"),
    )


class ClubSwitchAlerts(StreamJob):
    """Appends to ``alerts`` whenever an accepted ballot shows a member in a different club.

    Records must arrive in scrape order. A ballot is accepted if its voting is later than that of
    the member's last accepted ballot, which is stored in the ``last_seen`` state table.
    """

    @property
    def _last_seen(self) -> BucketedTable:
        schema = struct(_SIGHTING, club=TEXT)
        return BucketedTable(
            self.spark, f"{self.output}/last_seen", schema, "member_id"
        )

    @property
    def _alerts(self) -> PartitionedTable:
        schema = struct(_ALERT, month=TEXT)
        return PartitionedTable(self.spark, f"{self.output}/alerts", schema, "month")

    def writers(self, scrapes: DataFrame) -> dict[str, DataStreamWriter]:
        arrays = (
            F.col(f"ballots.{name}").alias(name) for name in ("member_id", "club")
        )
        records = scrapes.filter(F.isnotnull("voted_at")).select(
            "voting_id",
            "scraped_at",
            "voted_at",
            F.arrays_zip(*arrays).alias("ballots"),
        )
        return {"alerts": records.writeStream.foreachBatch(self._watch)}

    def _watch(self, records: DataFrame, _: int) -> None:
        with scratch_space(self.spark):
            self._follow(materialize_records(records))

    def _follow(self, records: DataFrame) -> None:
        last_seen = self._last_seen
        latest_by_club = materialize(_latest_observations_by_club(records))
        affected_buckets = last_seen.partitions_of(
            last_seen.with_bucket(latest_by_club)
        )

        def union_with_batch(existing: DataFrame) -> DataFrame:
            return union_all(
                [
                    existing.select("member_id", "club", _observation_struct()),
                    latest_by_club,
                ]
            )

        def merge_state(existing: DataFrame) -> DataFrame:
            latest = (
                union_with_batch(existing)
                .groupBy("member_id")
                .agg(_latest_observation())
            )
            new_state = last_seen.with_bucket(latest.select("member_id", "sighting.*"))
            return new_state.hint("rebalance", "bucket")

        # Only members observed in multiple clubs can trigger an alert, so filter out the rest.
        state = last_seen.read(affected_buckets)
        club_counts = (
            union_with_batch(state)
            .groupBy("member_id")
            .agg(F.count_distinct("club").alias("n"))
        )
        candidates = broadcast_if_small(
            materialize(club_counts.filter("n > 1").drop("n"))
        )
        deduplicated = first_in_place(records, ["voting_id", "scraped_at"], "voted_at")
        observations = _extract_observations(deduplicated).join(
            candidates, "member_id", "semi"
        )
        batch_latest = observations.groupBy("member_id", "day").agg(
            _latest_observation()
        )
        daily_latest = union_all(
            [state.select("member_id", _observation_struct()), batch_latest]
        )

        # Write alerts before state. A replay produces the same alerts, or none if the state was
        # already saved, so merge them with the existing alerts instead of overwriting those.
        switches = _switches(observations, daily_latest)
        alerts = materialize(switches.withColumn("month", format_month("scraped_at")))
        self._alerts.update(
            self._alerts.partitions_of(alerts),
            lambda existing: existing.union(alerts)
            .distinct()
            .hint("rebalance", "month"),
        )
        last_seen.update(affected_buckets, merge_state)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("month")
