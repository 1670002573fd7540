"""Queries for the full yearly report and its individual statistics.

Individual statistics are computed directly from the source tables, without building the fact table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.analytics import report
from rollcall.analytics.report import STATISTIC_KEYS, DEFAULT_REPORT_SETTINGS
from rollcall.operators.ballots import (
    all_ballots,
    repartition_by_chamber,
    replace_ballots_with_counts,
    with_ballot_fields,
    with_outcome,
)
from rollcall.operators.facts import member_details
from rollcall.operators.members import election_lookup
from rollcall.operators.records import blanks_to_null, exceeds_shuffle_limit
from rollcall.plans import combine
from rollcall.plans import report as report_job
from rollcall.plans.stages import CrawlToReportPipeline
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.shared_sql import BALLOTS, CURRENT_VOTINGS, age
from rollcall.queries.tables import MEMBER_DETAILS
from rollcall.workspace import make_unique_path


def _rollup(data: QueryInputs) -> DataFrame:
    votings_df = with_outcome(
        report.get_latest_votings_in_period(
            replace_ballots_with_counts(data["votings"]), DEFAULT_REPORT_SETTINGS
        )
    )
    return blanks_to_null(votings_df.filter(F.col("n_ballots") > 0))


def _votings(data: QueryInputs, *fields: str) -> DataFrame:
    scrapes_df = data["votings"]
    if exceeds_shuffle_limit(scrapes_df):
        return with_ballot_fields(
            report.get_latest_votings_in_period(scrapes_df, DEFAULT_REPORT_SETTINGS),
            fields,
        )
    return report.get_latest_votings_in_period(
        with_ballot_fields(scrapes_df, fields), DEFAULT_REPORT_SETTINGS
    )


def _ballots(data: QueryInputs, *fields: str) -> DataFrame:
    return all_ballots(repartition_by_chamber(_votings(data, *fields)), *fields)


def _activity(data: QueryInputs) -> DataFrame:
    return report.summarize_member_activity(
        report.count_by_name(_ballots(data, "vote_code", "member_name"))
    )


def _members(data: QueryInputs) -> DataFrame:
    details_df = report.filter_members_with_ballots(
        _votings(data), member_details(data.members())
    )
    return report.with_region_and_age(details_df, DEFAULT_REPORT_SETTINGS.as_of)


_IN_PERIOD = f"voted_at BETWEEN '{DEFAULT_REPORT_SETTINGS.start}' AND '{DEFAULT_REPORT_SETTINGS.end}'"
_PERIOD_BALLOTS = f"(FROM {BALLOTS} WHERE {_IN_PERIOD})"
_PERIOD_VOTINGS = f"(FROM {CURRENT_VOTINGS} WHERE {_IN_PERIOD} AND len(ballots) > 0)"


def voting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per voting in the reporting period that has ballots."""
    rollup_df = _rollup(QueryInputs(spark, data_dir))
    return rollup_df.select("voting_id", *schemas.FLAT_VOTING.names, "n_ballots")


VOTING_ROLLUP_SQL = f"""
    SELECT voting_id, voted_at, nullif(session_label, '') AS session_label, session_no, vote_no,
           nullif(title, '') AS title, nullif(result_text, '') AS result_text, outcome, n_present,
           n_voting, n_for, n_against, n_abstain, n_not_voting, n_absent, count(*) AS n_ballots
    FROM {_PERIOD_BALLOTS} GROUP BY ALL
"""


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the reporting period."""
    return report.basic_stats(
        _rollup(QueryInputs(spark, data_dir)), DEFAULT_REPORT_SETTINGS.threshold
    )


BASIC_STATS_SQL = f"""
    SELECT count(*) AS total_votes, coalesce(sum(n_voting), 0)::BIGINT AS total_votes_count,
           count(*) FILTER (outcome = 'ano') AS votes_passed,
           count(*) FILTER (outcome = 'nie') AS votes_failed,
           (SELECT count(*) FROM {_PERIOD_BALLOTS} WHERE vote_code = '[X]') AS votes_invalid,
           count(*) FILTER (n_for >= {DEFAULT_REPORT_SETTINGS.threshold}) AS votes_over_threshold
    FROM {_PERIOD_VOTINGS}
"""


def monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed votings per month of the reporting period."""
    return report.monthly_outcomes(_rollup(QueryInputs(spark, data_dir)))


MONTHLY_OUTCOMES_SQL = f"""
    SELECT date_trunc('month', voted_at)::DATE AS month, strftime(voted_at, '%b') AS label,
           count(*) FILTER (outcome = 'ano') AS ano, count(*) FILTER (outcome = 'nie') AS nie
    FROM {_PERIOD_VOTINGS} WHERE outcome IS NOT NULL GROUP BY ALL
"""


def support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votings in the reporting period by number of votes in favour."""
    return report.build_support_histogram(
        _rollup(QueryInputs(spark, data_dir)), DEFAULT_REPORT_SETTINGS.seats
    )


SUPPORT_HISTOGRAM_SQL = f"""
    SELECT votes::INT AS votes, count(n_for) AS n_votings
    FROM generate_series(0, {DEFAULT_REPORT_SETTINGS.seats}) bins(votes)
    LEFT JOIN {_PERIOD_VOTINGS} ON votes = least(greatest(n_for, 0), {DEFAULT_REPORT_SETTINGS.seats})
    GROUP BY 1
"""


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votings in the reporting period by hour of the day."""
    return report.build_hourly_histogram(_rollup(QueryInputs(spark, data_dir)))


HOURLY_HISTOGRAM_SQL = f"""
    SELECT bin::INT AS hour, count(voting_id) AS n_votings
    FROM range(24) bins(bin) LEFT JOIN {_PERIOD_VOTINGS} ON bin = hour(voted_at) GROUP BY 1
"""


def birthday_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ballots in the reporting period that were recorded on the member's birthday."""
    data = QueryInputs(spark, data_dir)
    ballots_df = all_ballots(_votings(data, "vote_code"), "vote_code")
    selected_df = ballots_df.select(
        "voting_id", "ballot_pos", "voted_at", "member_id", "vote_code"
    )
    return report.filter_birthday_ballots(selected_df, data.members())


BIRTHDAY_BALLOTS_SQL = f"""
    SELECT voting_id, ballot_pos, voted_at, member_id, vote_code
    FROM {_PERIOD_BALLOTS} JOIN {MEMBER_DETAILS} USING (member_id)
    WHERE month(voted_at) = month(birth_date) AND day(voted_at) = day(birth_date)
"""


def birthday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often members had a ballot on their birthday in the reporting period."""
    data = QueryInputs(spark, data_dir)
    return report.birthday_stats(report.count_by_day(_ballots(data), data.members()))


BIRTHDAY_STATS_SQL = f"""
    SELECT (SELECT count(DISTINCT member_id) FROM {_PERIOD_BALLOTS}) AS total_members,
           count(DISTINCT member_id) AS unique_members, count(*) AS birthday_votes,
           round_even(100000 * count(*) / (SELECT nullif(count(*), 0) FROM {_PERIOD_BALLOTS}), 0)
               / 1000 AS birthday_votes_percentage
    FROM ({BIRTHDAY_BALLOTS_SQL})
"""


def abstentions_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abstentions for each member who abstained in the reporting period."""
    return report.get_abstentions_by_member(_activity(QueryInputs(spark, data_dir)))


ABSTENTIONS_BY_MEMBER_SQL = f"""
    SELECT member_id, count(*) AS n_abstain FROM {_PERIOD_BALLOTS}
    WHERE vote_code = '[?]' AND member_id IS NOT NULL GROUP BY 1
"""


def latest_member_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's party and the name on their latest ballot in the reporting period."""
    data = QueryInputs(spark, data_dir)
    return report.get_latest_member_labels(
        _activity(data), member_details(data.members())
    )


LATEST_MEMBER_LABELS_SQL = f"""
    SELECT member_id, nullif(member_name, '') AS member_name, party
    FROM {_PERIOD_BALLOTS} LEFT JOIN {MEMBER_DETAILS} USING (member_id) WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY voting_id DESC, ballot_pos DESC) = 1
"""


def top_abstainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the member with the most abstentions in the reporting period."""
    data = QueryInputs(spark, data_dir)
    return report.top_abstainer(_activity(data), member_details(data.members()))


TOP_ABSTAINER_SQL = f"""
    SELECT member_id, n_abstain AS member_votes,
           round_even(100000 * n_abstain / (SELECT count(*) FROM {_PERIOD_VOTINGS}), 0) / 1000
               AS votes_percentage,
           member_name, party AS member_party
    FROM ({ABSTENTIONS_BY_MEMBER_SQL}) JOIN ({LATEST_MEMBER_LABELS_SQL}) USING (member_id)
    ORDER BY n_abstain DESC, length(member_id), member_id LIMIT 1
"""


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biography, age and election result of each member in the reporting period."""
    data = QueryInputs(spark, data_dir)
    details_df = member_details(data.members(), election_lookup(data.elections()))
    names_df = report.get_first_listed_names(_votings(data, "member_name"))
    return report.member_profiles(names_df, details_df, DEFAULT_REPORT_SETTINGS.as_of)


MEMBER_PROFILES_SQL = f"""
    WITH seen AS (
        SELECT member_id, nullif(member_name, '') AS member_name
        FROM {_PERIOD_BALLOTS} WHERE member_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY voting_id, ballot_pos) = 1)
    SELECT * REPLACE (replace(region, ' kraj', '') AS region),
           {age(f"DATE '{DEFAULT_REPORT_SETTINGS.as_of}'")} AS age
    FROM seen LEFT JOIN {MEMBER_DETAILS} USING (member_id)
"""


def least_preferred_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the member in the reporting period who was elected with the fewest preference votes."""
    return report.find_least_preferred_member(member_profiles(spark, data_dir))


LEAST_PREFERRED_MEMBER_SQL = f"""
    SELECT member_id, pref_votes AS member_votes, pref_share AS votes_percentage, member_name,
           party AS member_party
    FROM ({MEMBER_PROFILES_SQL})
    ORDER BY pref_votes NULLS LAST, length(member_id), member_id LIMIT 1
"""


def _distribution_sql(column: str, order: str) -> str:
    return f"""
        SELECT {column}, count(*) AS n_members,
               row_number() OVER (ORDER BY {order})::INT AS position
        FROM ({MEMBER_PROFILES_SQL}) WHERE {column} IS NOT NULL GROUP BY 1
    """


def members_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members in the reporting period by home region, ranked by descending count."""
    return report.members_by_region(_members(QueryInputs(spark, data_dir)))


MEMBERS_BY_REGION_SQL = _distribution_sql("region", "count(*) DESC, region")


def members_by_title_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members in the reporting period by number of academic titles, largest group first."""
    return report.members_by_title_count(_members(QueryInputs(spark, data_dir)))


MEMBERS_BY_TITLE_COUNT_SQL = _distribution_sql(
    "title_count", "count(*) DESC, title_count"
)


def members_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members in the reporting period by age, youngest first."""
    return report.members_by_age(_members(QueryInputs(spark, data_dir)))


MEMBERS_BY_AGE_SQL = _distribution_sql("age", "age")


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and the ten statistics derived from it; return them in long format."""
    data = QueryInputs(spark, data_dir)
    output_path = make_unique_path(spark, "report")
    combine.build_ballot_facts(
        data.votings(), output_path, data.members(), data.elections()
    )
    return report_job.build_report(
        combine.facts_table(spark, output_path).read(), output_path
    )


def _long_form_sql(name: str, query: str, measures: str) -> str:
    return f"""
        SELECT '{name}' AS statistic, {STATISTIC_KEYS[name] or "''"}::VARCHAR AS item,
               unnest({measures.split(", ")}) AS measure, unnest([{measures}]::DOUBLE[]) AS value
        FROM ({query})
    """


BUILD_REPORT_SQL = " UNION ALL ".join(
    _long_form_sql(*statistic)
    for statistic in (
        (
            "basic_stats",
            BASIC_STATS_SQL,
            "total_votes, total_votes_count, votes_passed, votes_failed, votes_invalid, "
            "votes_over_threshold",
        ),
        ("monthly_outcomes", MONTHLY_OUTCOMES_SQL, "ano, nie"),
        ("support_histogram", SUPPORT_HISTOGRAM_SQL, "n_votings"),
        ("hourly_histogram", HOURLY_HISTOGRAM_SQL, "n_votings"),
        (
            "birthday_stats",
            BIRTHDAY_STATS_SQL,
            "total_members, unique_members, birthday_votes, birthday_votes_percentage",
        ),
        ("top_abstainer", TOP_ABSTAINER_SQL, "member_votes, votes_percentage"),
        (
            "least_preferred_member",
            LEAST_PREFERRED_MEMBER_SQL,
            "member_votes, votes_percentage",
        ),
        ("members_by_region", MEMBERS_BY_REGION_SQL, "n_members, position"),
        ("members_by_title_count", MEMBERS_BY_TITLE_COUNT_SQL, "n_members, position"),
        ("members_by_age", MEMBERS_BY_AGE_SQL, "n_members, position"),
    )
)


def crawl_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from stored pages and election sheets to the report."""
    return CrawlToReportPipeline(
        QueryInputs(spark, data_dir), make_unique_path(spark, "stages")
    ).run()
