"""Member attendance and voting metrics. Only a member's first ballot in each voting is counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions import votes
from rollcall.functions.dates import age_years, day_of, quarter_of
from rollcall.functions.people import region_name, title_count
from rollcall.operators.ballots import repartition_by_chamber, counted_ballots
from rollcall.operators.ordering import runs
from rollcall.operators.records import union_all

_CODE_TALLIES = (
    "n_for",
    "n_against",
    "n_abstain",
    "n_not_voting",
    "n_absent",
    "n_invalid",
)


def _filter_dated_votings(votings: DataFrame) -> DataFrame:
    return votings.filter(F.isnotnull("voted_at"))


def _aggregate_daily_tallies(votings: DataFrame, *tally_cols: str) -> DataFrame:
    """Aggregate ``n_ballots`` and the given tallies by member and day."""
    votings_with_day = repartition_by_chamber(votings).withColumn(
        "day", day_of("voted_at")
    )
    ballots = counted_ballots(votings_with_day, "vote_code")
    agg_exprs = [F.count("*").alias("n_ballots"), *votes.tally_aggregates(*tally_cols)]
    return ballots.groupBy("member_id", "day").agg(*agg_exprs)


def build_member_scorecard(votings: DataFrame) -> DataFrame:
    """Summarize each member's vote code counts, attendance, date range and latest name and club."""
    ballots = counted_ballots(
        repartition_by_chamber(votings), "vote_code", "member_name", "club"
    )
    count_cols = ("n_ballots", *_CODE_TALLIES, "n_present")
    # Strings in an aggregation buffer force a sort-based aggregate, so group by them first.
    partial_totals = ballots.groupBy("member_id", "member_name", "club").agg(
        F.count("*").alias("n_ballots"),
        *votes.tally_aggregates(*count_cols[1:]),
        F.max("voting_id").alias("last_voting_id"),
        F.min("voted_at").alias("first_voted_at"),
        F.max("voted_at").alias("last_voted_at"),
    )
    totals = partial_totals.groupBy("member_id").agg(
        *(
            F.max_by(name, "last_voting_id").alias(name)
            for name in ("member_name", "club")
        ),
        *(F.sum(name).alias(name) for name in count_cols),
        F.min("first_voted_at").alias("first_voted_at"),
        F.max("last_voted_at").alias("last_voted_at"),
    )
    return totals.select(
        "member_id",
        "member_name",
        "club",
        "n_ballots",
        *_CODE_TALLIES,
        (F.col("n_ballots") - F.col("n_present") - F.col("n_absent")).alias("n_other"),
        (F.col("n_present") / F.col("n_ballots")).alias("attendance"),
        "first_voted_at",
        "last_voted_at",
    )


def compute_rolling_attendance(votings: DataFrame, n_days: int = 30) -> DataFrame:
    """Compute daily and trailing ``n_days`` attendance for each member and day with ballots."""
    member_window = Window.partitionBy("member_id").orderBy(F.unix_date("day"))
    rolling_window = member_window.rangeBetween(1 - n_days, 0)
    n_rolling_ballots = F.sum("n_ballots").over(rolling_window)
    return _aggregate_daily_tallies(
        _filter_dated_votings(votings), "n_present"
    ).withColumns(
        {
            f"n_ballots_{n_days}d": n_rolling_ballots,
            f"attendance_{n_days}d": F.sum("n_present").over(rolling_window)
            / n_rolling_ballots,
        }
    )


def absence_streaks(votings: DataFrame, min_ballots: int = 10) -> DataFrame:
    """Find consecutive absences. Streaks continue across days and votings that omit the member."""
    ballots = counted_ballots(_filter_dated_votings(votings), "vote_code")
    is_absent = F.col("vote_code").eqNullSafe(votes.ABSENT)
    streaks = runs(
        ballots, "member_id", ["voted_at", "voting_id"], day_of("voted_at"), is_absent
    )
    return streaks.filter(F.col("state") & (F.col("n_rows") >= min_ballots)).select(
        "member_id",
        "first_voting_id",
        "last_voting_id",
        F.col("first_voted_at").alias("started_at"),
        F.col("last_voted_at").alias("ended_at"),
        F.col("n_rows").alias("n_ballots"),
        F.col("n_parts").alias("n_days"),
        F.isnull("next_time").alias("ongoing"),
    )


def club_spells(votings: DataFrame) -> DataFrame:
    """Build each member's club tenures, numbered by time. Ballots with a null club are ignored."""
    ballots = counted_ballots(_filter_dated_votings(votings), "club").filter(
        F.isnotnull("club")
    )
    tenures = runs(
        ballots,
        "member_id",
        ["voted_at", "voting_id"],
        day_of("voted_at"),
        F.col("club"),
    )
    return tenures.select(
        "member_id",
        F.col("run_no").alias("spell_no"),
        F.col("state").alias("club"),
        F.col("previous_state").alias("previous_club"),
        F.col("first_voted_at").alias("started_at"),
        F.col("last_voted_at").alias("ended_at"),
        F.col("n_rows").alias("n_ballots"),
    )


def club_transfers(tenures: DataFrame) -> DataFrame:
    """Count transfers and distinct members by quarter, source club and destination club."""
    transfers = tenures.filter(F.isnotnull("previous_club")).select(
        quarter_of("started_at").alias("quarter"),
        F.col("previous_club").alias("from_club"),
        F.col("club").alias("to_club"),
        "member_id",
    )
    return transfers.groupBy("quarter", "from_club", "to_club").agg(
        F.count("*").alias("n_moves"), F.count_distinct("member_id").alias("n_members")
    )


def _count_attendance_by_scrape(votings: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Count ballots by member, day and the member's latest ``scraped_at`` as of each ballot.

    The as-of join runs in two passes to avoid join fan-out and to keep a member's ballots from
    landing in a single task. The first pass matches scrapes from the same day. The second fills in
    unmatched ballots, by then aggregated to one row per day, with the latest prior-day scrape.
    """
    ballots = counted_ballots(_filter_dated_votings(votings), "vote_code").select(
        "member_id",
        F.col("voted_at").alias("time"),
        F.coalesce(F.col("vote_code").isin(*votes.PRESENT), F.lit(False)).alias(
            "present"
        ),
    )
    scrape_events = scrapes.select(
        "member_id", F.col("scraped_at").alias("time"), "scraped_at"
    )
    intraday_window = Window.partitionBy("member_id", "day").orderBy("time")
    daily_counts = (
        union_all([ballots, scrape_events])
        .withColumn("day", day_of("time"))
        .withColumn("scraped_at", F.max("scraped_at").over(intraday_window))
        .filter(F.isnotnull("present"))
        .groupBy("member_id", "day", "scraped_at")
        .agg(F.count("*").alias("n_ballots"), F.count_if("present").alias("n_present"))
    )
    last_daily_scrapes = scrapes.groupBy(
        "member_id", day_of("scraped_at").alias("day")
    ).agg(F.max("scraped_at").alias("closing"))
    # Nulls sort first, so a day's last scrape comes after that day's unmatched ballots.
    cross_day_window = Window.partitionBy("member_id", "scraped_at").orderBy(
        "day", "closing"
    )
    filled_scraped_at = F.coalesce(
        "scraped_at", F.max("closing").over(cross_day_window)
    )
    filled = union_all([daily_counts, last_daily_scrapes]).withColumn(
        "scraped_at", filled_scraped_at
    )
    return filled.filter(F.isnull("closing")).drop("closing")


def membership_attendance(votings: DataFrame, member_scrapes: DataFrame) -> DataFrame:
    """Compute attendance by parliamentary body and quarter, using point-in-time memberships."""
    scrape_keys = ["member_id", "scraped_at"]
    scrapes = member_scrapes.select(*scrape_keys, "memberships").distinct()
    quarterly_counts = (
        _count_attendance_by_scrape(votings, scrapes)
        .groupBy(*scrape_keys, quarter_of("day").alias("quarter"))
        .agg(
            F.sum("n_ballots").alias("n_ballots"), F.sum("n_present").alias("n_present")
        )
    )
    membership = F.explode(F.array_distinct(F.array_compact("memberships")))
    return (
        quarterly_counts.join(scrapes, scrape_keys)
        .withColumn("membership", membership)
        .groupBy("membership", "quarter")
        .agg(
            F.count_distinct("member_id").alias("n_members"),
            F.sum("n_ballots").alias("n_ballots"),
            (F.sum("n_present") / F.sum("n_ballots")).alias("attendance"),
        )
    )


def build_demographic_cube(votings: DataFrame, members: DataFrame) -> DataFrame:
    """Build a cube of ballot counts by region, age band on the voting date and title count."""
    tally_cols = ("n_for", "n_abstain", "n_absent")
    dimension_flags = {
        "region": "all_regions",
        "age_band": "all_ages",
        "title_count": "all_titles",
    }
    demographics = members.select(
        "member_id",
        "birth_date",
        region_name(F.col("region")).alias("region"),
        title_count(F.col("titles")).alias("title_count"),
    )
    age = age_years(F.col("birth_date"), F.col("day"))
    n_ballots, *tally_sums = (
        F.sum(name).alias(name) for name in ("n_ballots", *tally_cols)
    )
    # The cube expands each row into eight grouping sets, so pre-aggregate to a row or two per member.
    member_totals = (
        _aggregate_daily_tallies(votings, *tally_cols)
        .join(demographics, "member_id", "left")
        .withColumn("age_band", age - F.pmod(age, F.lit(10)))
        .groupBy("member_id", *dimension_flags)
        .agg(n_ballots, *tally_sums)
    )
    cube = member_totals.cube(*dimension_flags).agg(
        *(
            (F.grouping(name) == 1).alias(flag)
            for name, flag in dimension_flags.items()
        ),
        n_ballots,
        F.count_distinct("member_id").alias("n_members"),
        *tally_sums,
    )
    return cube.select(
        *dimension_flags.values(),
        *dimension_flags,
        "n_ballots",
        "n_members",
        *tally_cols,
    )


def compute_preference_vote_effects(elections: DataFrame) -> DataFrame:
    """Measure how far preference votes moved each party's elected candidates up its list."""
    elected = (
        elections.select(*schemas.CANDIDATE.names)
        .filter(F.isnotnull("party"))
        .distinct()
    )
    rank_gain = F.col("list_position").cast("bigint") - F.col("elected_rank")
    # Pre-aggregation limits each window partition to one row per list position, regardless of how
    # many candidates the party has had.
    position_stats = elected.groupBy("party", "list_position").agg(
        F.count("*").alias("n"),
        F.max(rank_gain).alias("gain"),
        F.sum("pref_votes").alias("total"),
        F.max("pref_votes").alias("top"),
    )
    is_past_seat_cutoff = F.col("list_position") > F.sum("n").over(
        Window.partitionBy("party")
    )
    return (
        position_stats.withColumn(
            "n_climbers", F.when(is_past_seat_cutoff, F.col("n")).otherwise(0)
        )
        .groupBy("party")
        .agg(
            F.sum("n").alias("n_elected"),
            F.sum("n_climbers").alias("n_climbers"),
            F.max("gain").alias("best_gain"),
            F.sum("total").alias("total_pref_votes"),
            F.try_divide(F.max("top"), F.sum("total")).alias("leader_share"),
        )
    )
