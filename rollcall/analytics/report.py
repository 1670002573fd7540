"""The ten statistics of the yearly report.

Voting statistics take a *rollup* with one row per voting, which avoids double-counting tallies at
the ballot grain. Member statistics take the member *activity* or *profiles* DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rollcall import schemas
from rollcall.functions import votes
from rollcall.functions.dates import (
    age_years,
    month_and_day,
    month_of,
    timestamp_ntz_literal,
)
from rollcall.functions.numbers import clip, percent
from rollcall.functions.people import region_name
from rollcall.functions.text import blank_to_null
from rollcall.operators.ballots import (
    all_ballots,
    repartition_by_chamber,
    with_ballot_fields,
)
from rollcall.operators.ordering import with_position
from rollcall.operators.records import (
    current_votings,
    first_per_key,
    exceeds_shuffle_limit,
    union_all,
)


@dataclass(frozen=True)
class ReportSettings:
    """Reporting period (inclusive), coalition vote threshold, age reference date and seat count."""

    start: datetime = datetime(2024, 1, 1)
    end: datetime = datetime(2024, 12, 31)
    threshold: int = 79
    as_of: date = date(2025, 2, 28)
    seats: int = 150


DEFAULT_REPORT_SETTINGS = ReportSettings()

# Key column of each statistic, or None for single-row summaries.
STATISTIC_KEYS = {
    "basic_stats": None,
    "monthly_outcomes": "month",
    "support_histogram": "votes",
    "hourly_histogram": "hour",
    "birthday_stats": None,
    "top_abstainer": "member_id",
    "least_preferred_member": "member_id",
    "members_by_region": "region",
    "members_by_title_count": "title_count",
    "members_by_age": "age",
}


def filter_period(df: DataFrame, settings: ReportSettings) -> DataFrame:
    """Filter to the reporting period. An end time of midnight excludes the rest of that day.

    Also filters on ``year``, if present, to enable partition pruning.
    """
    if "year" in df.columns:
        df = df.filter(F.col("year").between(settings.start.year, settings.end.year))
    start = timestamp_ntz_literal(settings.start)
    end = timestamp_ntz_literal(settings.end)
    return df.filter(F.col("voted_at").between(start, end))


def _get_latest_scrape_times(scrapes: DataFrame) -> DataFrame:
    return scrapes.groupBy("voting_id").agg(F.max("scraped_at").alias("scraped_at"))


def get_latest_votings_in_period(
    scrapes: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the latest record of each voting, if that record falls in the reporting period.

    Outside the period, only ids and scrape times are read, to detect corrections that move a
    voting out of the period.
    """
    if "ballots" in scrapes.columns and exceeds_shuffle_limit(scrapes):
        return filter_period(current_votings(scrapes), settings)
    latest = _get_latest_scrape_times(scrapes)
    return current_votings(filter_period(scrapes, settings)).join(
        latest, latest.columns, "semi"
    )


def build_voting_rollup(ballots: DataFrame) -> DataFrame:
    """Aggregate flattened ballots to one row per voting, with total and invalid ballot counts."""
    return ballots.groupBy("voting_id").agg(
        *(F.max(name).alias(name) for name in schemas.FLAT_VOTING.names),
        F.count("*").alias("n_ballots"),
        F.count_if(F.col("vote_code") == votes.INVALID).alias("n_invalid_ballots"),
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def basic_stats(rollup: DataFrame, threshold: int) -> DataFrame:
    """Compute a single-row summary. A null outcome counts as neither passed nor failed."""
    return rollup.agg(
        F.count("*").alias("total_votes"),
        _sum_or_zero("n_voting").alias("total_votes_count"),
        votes.count_outcome(votes.PASSED).alias("votes_passed"),
        votes.count_outcome(votes.FAILED).alias("votes_failed"),
        _sum_or_zero("n_invalid_ballots").alias("votes_invalid"),
        F.count_if(F.col("n_for") >= threshold).alias("votes_over_threshold"),
    )


def monthly_outcomes(rollup: DataFrame) -> DataFrame:
    """Count passed and failed votings by month, omitting months with neither."""
    decided_votings = rollup.filter(F.isnotnull("outcome")).withColumn(
        "month", month_of("voted_at")
    )
    agg_exprs = (
        votes.count_outcome(name).alias(name) for name in (votes.PASSED, votes.FAILED)
    )
    return decided_votings.groupBy("month").agg(
        F.monthname("month").alias("label"), *agg_exprs
    )


def _build_histogram(
    rollup: DataFrame, bin_col: str, bin_expr: Column, n_bins: int
) -> DataFrame:
    bins = rollup.sparkSession.range(0, n_bins, numPartitions=1)
    empty_bins = bins.select(
        F.col("id").cast("int").alias(bin_col), F.lit(0).alias("n_votings")
    )
    observations = rollup.select(bin_expr, F.lit(1)).dropna()
    return (
        empty_bins.union(observations)
        .groupBy(bin_col)
        .agg(F.sum("n_votings").alias("n_votings"))
    )


def build_support_histogram(rollup: DataFrame, seats: int) -> DataFrame:
    """Count votings by number of votes in favour, with a bin for each value from 0 to ``seats``."""
    return _build_histogram(rollup, "votes", clip(F.col("n_for"), 0, seats), seats + 1)


def build_hourly_histogram(rollup: DataFrame) -> DataFrame:
    """Count votings by hour of day, with a bin for each of the 24 hours."""
    return _build_histogram(rollup, "hour", F.hour("voted_at"), 24)


def _ballot_sort_key() -> Column:
    return F.col("voting_id").cast("decimal(19, 0)") * 2**31 + F.col("ballot_pos")


def count_by_name(ballots: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Aggregate ballot counts and first/last sort keys by member, name and ``extra_group_cols``."""
    # Strings or structs in an aggregation buffer force a sort-based aggregate, so group by name
    # first and encode the ballot order as a single number.
    sort_key = _ballot_sort_key()
    return ballots.groupBy("member_id", "member_name", *extra_group_cols).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        *votes.tally_aggregates("n_abstain"),
        F.count_if(F.col("ballot_pos") == 0).alias("n_opened"),
        F.count("*").alias("count"),
    )


def summarize_member_activity(counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_by_name` output to abstentions and earliest/latest name per member.

    Ballots with a null member id form one extra row. ``n_opened`` counts the votings in which the
    member is listed first, so its sum over all rows equals the number of votings.
    """
    return counts.groupBy("member_id").agg(
        blank_to_null(F.min_by("member_name", "first")).alias("first_listed_as"),
        blank_to_null(F.max_by("member_name", "last")).alias("last_listed_as"),
        *(F.sum(name).alias(name) for name in ("n_abstain", "n_opened")),
    )


def get_member_attributes(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given :func:`count_by_name` grouping columns from each member's first ballot."""
    return first_per_key(counts, ["member_id"], "first").select("member_id", *columns)


def filter_members_with_ballots(votings: DataFrame, details: DataFrame) -> DataFrame:
    """Filter ``details`` to members with a ballot. Rosters are deduplicated before exploding."""
    rosters = votings.select(F.col("ballots.member_id").alias("roster")).distinct()
    member_ids = rosters.select(F.explode("roster").alias("member_id")).distinct()
    return details.join(member_ids, "member_id", "semi")


def get_first_listed_names(votings: DataFrame) -> DataFrame:
    """Return the name on each member's first ballot as ``first_listed_as``.

    Each task pre-aggregates its chambers' ballots by name, so ballots are never sorted or buffered.
    """
    repartitioned = repartition_by_chamber(with_ballot_fields(votings, ["member_name"]))
    ballots = all_ballots(repartitioned, "member_name")
    name_variants = ballots.groupBy("member_id", "member_name").agg(
        F.min(_ballot_sort_key()).alias("first")
    )
    earliest_names = first_per_key(name_variants, ["member_id"], "first")
    return earliest_names.select(
        "member_id", blank_to_null(F.col("member_name")).alias("first_listed_as")
    )


def with_region_and_age(details: DataFrame, as_of: date) -> DataFrame:
    """Normalize ``region`` and add ``age`` as of the given date."""
    age = age_years(F.col("birth_date"), F.lit(as_of))
    return details.withColumns({"region": region_name(F.col("region")), "age": age})


def _join_member_details(activity: DataFrame, details: DataFrame) -> DataFrame:
    return activity.filter(F.isnotnull("member_id")).join(details, "member_id", "left")


def member_profiles(activity: DataFrame, details: DataFrame, as_of: date) -> DataFrame:
    """Return each active member's earliest listed name, details, normalized region and age."""
    profiles = _join_member_details(activity, details).select(
        "member_id",
        F.col("first_listed_as").alias("member_name"),
        *details.drop("member_id").columns,
    )
    return with_region_and_age(profiles, as_of)


def get_latest_member_labels(activity: DataFrame, details: DataFrame) -> DataFrame:
    """Return each active member's party and the name on their latest ballot."""
    latest_name = F.col("last_listed_as").alias("member_name")
    return _join_member_details(activity, details).select(
        "member_id", latest_name, "party"
    )


def get_abstentions_by_member(activity: DataFrame) -> DataFrame:
    """Return abstention counts for members with at least one abstention."""
    return (
        activity.select("member_id", "n_abstain")
        .dropna()
        .filter(F.col("n_abstain") > 0)
    )


def _select_birthdays(details: DataFrame) -> DataFrame:
    birthday = month_and_day(F.col("birth_date")).alias("day")
    return details.select("member_id", birthday, "birth_date")


def filter_birthday_ballots(ballots: DataFrame, details: DataFrame) -> DataFrame:
    """Filter to ballots recorded on the member's birthday, including absences."""
    ballots_with_day = ballots.withColumn("day", month_and_day(F.col("voted_at")))
    return ballots_with_day.join(
        _select_birthdays(details), ["member_id", "day"], "semi"
    ).select(*ballots.columns)


def is_on_birthday() -> Column:
    """Return a boolean column flagging wide-table rows that fall on the member's birthday."""
    is_birthday = month_and_day(F.col("voted_at")) == month_and_day(F.col("birth_date"))
    return is_birthday.alias("on_birthday")


def count_by_day(ballots: DataFrame, details: DataFrame) -> DataFrame:
    """Count ballots by member and day of the year, and add an ``on_birthday`` flag."""
    daily_counts = ballots.groupBy(
        "member_id", month_and_day(F.col("voted_at")).alias("day")
    ).count()
    joined = daily_counts.join(_select_birthdays(details), ["member_id", "day"], "left")
    return joined.withColumn("on_birthday", F.isnotnull("birth_date"))


def birthday_stats(counts: DataFrame) -> DataFrame:
    """Summarize ``on_birthday`` ballot counts in one row. 29 February matches only on leap days."""
    member_totals = counts.groupBy("member_id").agg(
        F.sum("count").alias("n_ballots"),
        F.sum(F.when(F.col("on_birthday"), F.col("count"))).alias("n_on_birthday"),
    )
    return member_totals.agg(
        F.count("member_id").alias("total_members"),
        F.count("n_on_birthday").alias("unique_members"),
        _sum_or_zero("n_on_birthday").alias("birthday_votes"),
        percent(_sum_or_zero("n_on_birthday"), F.sum("n_ballots")).alias(
            "birthday_votes_percentage"
        ),
    )


def _numeric_id_order() -> list[Column]:
    """Return sort keys that order digit-string ids numerically, so 9 sorts before 10."""
    return [F.length("member_id"), F.col("member_id")]


def top_abstainer(activity: DataFrame, details: DataFrame) -> DataFrame:
    """Find the member with the most abstentions, with that count as a percentage of all votings."""
    is_eligible = F.isnotnull("member_id") & (F.col("n_abstain") > 0)
    sort_key = F.when(is_eligible, F.struct(-F.col("n_abstain"), *_numeric_id_order()))
    top_abstainer = activity.agg(
        F.min_by(F.struct("member_id", "n_abstain", "last_listed_as"), sort_key).alias(
            "top"
        ),
        F.sum("n_opened").alias("n_votings"),
    )
    return _join_member_details(
        top_abstainer.select("top.*", "n_votings"), details
    ).select(
        "member_id",
        F.col("n_abstain").alias("member_votes"),
        percent(F.col("n_abstain"), F.col("n_votings")).alias("votes_percentage"),
        F.col("last_listed_as").alias("member_name"),
        F.col("party").alias("member_party"),
    )


def find_least_preferred_member(profiles: DataFrame) -> DataFrame:
    """Find the member elected with the fewest preference votes."""
    least_preferred = profiles.orderBy(
        F.asc_nulls_last("pref_votes"), *_numeric_id_order()
    ).limit(1)
    return least_preferred.select(
        "member_id",
        F.col("pref_votes").alias("member_votes"),
        F.col("pref_share").alias("votes_percentage"),
        "member_name",
        F.col("party").alias("member_party"),
    )


def _count_members_by(profiles: DataFrame, column: str) -> DataFrame:
    return (
        profiles.select(column)
        .dropna()
        .groupBy(column)
        .agg(F.count("*").alias("n_members"))
    )


def _with_row_number(small_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position`` using an unpartitioned window. Use only for low-cardinality aggregates."""
    return small_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def members_by_region(profiles: DataFrame) -> DataFrame:
    """Count members by non-null region, ranked by descending count.

    Regions are free text, so cardinality may be high.
    """
    return with_position(
        _count_members_by(profiles, "region"), [], [F.desc("n_members"), "region"]
    )


def members_by_title_count(profiles: DataFrame) -> DataFrame:
    """Count known members by number of academic titles, ranked by descending count."""
    return _with_row_number(
        _count_members_by(profiles, "title_count"), F.desc("n_members"), "title_count"
    )


def members_by_age(profiles: DataFrame) -> DataFrame:
    """Count members by non-null age, ranked youngest first."""
    return _with_row_number(_count_members_by(profiles, "age"), "age")


def unpivot_statistics(statistics: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all numeric measures into rows of ``statistic``, ``item``, ``measure``, ``value``."""

    def unpivot_statistic(name: str, df: DataFrame) -> DataFrame:
        key_col = STATISTIC_KEYS[name]
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        labelled = df.select(
            F.lit(name).alias("statistic"),
            (F.col(key_col).cast("string") if key_col else F.lit("")).alias("item"),
            *(
                F.col(column).cast("double")
                for column in numeric_cols
                if column != key_col
            ),
        )
        return labelled.unpivot(["statistic", "item"], None, "measure", "value")

    return union_all(unpivot_statistic(name, df) for name, df in statistics.items())
