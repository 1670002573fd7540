"""Queries that run a streaming job over all currently available input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators.ballots import n_ballots
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.shared_sql import (
    CURRENT_VOTINGS,
    DISTINCT_SCRAPES,
    OUTCOME,
    first_ballots_of,
)
from rollcall.queries.tables import FLATTEN_BALLOTS_SQL, FLATTEN_MEMBERS_SQL
from rollcall.streaming.alerts import ClubSwitchAlerts
from rollcall.streaming.counts import HourlyActivity, MonthlyOutcomes, VotingBlocks
from rollcall.streaming.ingest import BallotFacts, VotingIngest
from rollcall.streaming.links import PrintLinks
from rollcall.workspace import make_unique_path


def stream_voting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming voting pages and upsert them into the votings table."""
    job = VotingIngest(spark, make_unique_path(spark, "voting_ingest"))
    return job.run(QueryInputs(spark, data_dir).stream("voting_pages")).select(
        "voting_id",
        F.col("scraped_at").alias("fetched_at"),
        *schemas.SUMMARY.names,
        "n_for",
        "n_against",
        n_ballots().alias("n_ballots"),
    )


_BALLOT_FACT_COLUMNS = "voting_id ballot_pos voted_at outcome member_id club vote party region title_count".split()


def stream_ballot_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming records and corrections to a ballot table enriched with member details."""
    data = QueryInputs(spark, data_dir)
    job = BallotFacts(spark, make_unique_path(spark, "ballot_stream"))
    return job.run(data.stream("votings"), data.members()).select(*_BALLOT_FACT_COLUMNS)


STREAM_BALLOT_FACTS_SQL = f"""
    SELECT {", ".join(_BALLOT_FACT_COLUMNS)}
    FROM ({FLATTEN_BALLOTS_SQL}) LEFT JOIN ({FLATTEN_MEMBERS_SQL}) USING (member_id)
"""


def stream_monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly outcome counts, retracting a record's old count when it is corrected."""
    job = MonthlyOutcomes(spark, make_unique_path(spark, "outcome_stream"))
    return job.run(QueryInputs(spark, data_dir).stream("votings"))


STREAM_MONTHLY_OUTCOMES_SQL = f"""
    SELECT date_trunc('month', voted_at)::DATE AS month, count(*) FILTER (outcome = 'ano') AS ano,
           count(*) FILTER (outcome = 'nie') AS nie, count(*) FILTER (outcome IS NULL) AS unknown
    FROM {CURRENT_VOTINGS} WHERE voted_at IS NOT NULL AND len(ballots) > 0 GROUP BY 1
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time votings in hourly tumbling windows, separating out late records."""
    job = HourlyActivity(spark, make_unique_path(spark, "hourly_activity"))
    return job.run(QueryInputs(spark, data_dir).stream("votings"))


STREAM_HOURLY_ACTIVITY_SQL = f"""
    WITH counted AS (
        FROM votings WHERE scraped_at BETWEEN voted_at AND voted_at + INTERVAL 72 HOUR
        QUALIFY row_number() OVER (PARTITION BY voting_id, voted_at ORDER BY scraped_at) = 1)
    SELECT date_trunc('hour', voted_at) AS hour_start, count(*) AS n_votings,
           count(*) FILTER ({OUTCOME} = 'ano') AS n_passed,
           coalesce(sum(len(ballots)), 0)::BIGINT AS n_ballots
    FROM counted GROUP BY 1
"""


def stream_voting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming votings into blocks separated by inactivity gaps within each session."""
    job = VotingBlocks(spark, make_unique_path(spark, "voting_blocks"))
    return job.run(QueryInputs(spark, data_dir).stream("votings"))


STREAM_VOTING_BLOCKS_SQL = """
    WITH events AS (
        SELECT *, voted_at - lag(voted_at) OVER (PARTITION BY session_no ORDER BY voted_at) AS pause
        FROM (SELECT DISTINCT voting_id, session_no, voted_at FROM votings)
        WHERE session_no IS NOT NULL AND voted_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY session_no ORDER BY voted_at) AS block
        FROM events)
    SELECT session_no, min(voted_at) AS started_at, max(voted_at) AS ended_at, count(*) AS n_events
    FROM numbered GROUP BY session_no, block
"""


def stream_club_switch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as an incoming ballot shows that a member has changed clubs."""
    job = ClubSwitchAlerts(spark, make_unique_path(spark, "club_switches"))
    return job.run(QueryInputs(spark, data_dir).stream("votings"))


STREAM_CLUB_SWITCH_ALERTS_SQL = f"""
    WITH accepted AS (
        FROM {first_ballots_of(DISTINCT_SCRAPES)} WHERE voted_at IS NOT NULL AND club IS NOT NULL
        QUALIFY coalesce(
            (voted_at, voting_id) > max((voted_at, voting_id)) OVER (
                PARTITION BY member_id ORDER BY scraped_at, voting_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            true))
    SELECT member_id, voting_id, scraped_at, voted_at,
           lag(club) OVER (PARTITION BY member_id ORDER BY scraped_at, voting_id) AS old_club,
           club AS new_club
    FROM accepted QUALIFY old_club <> new_club
"""


def stream_print_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the voting and search page streams to link each voting to its print."""
    data = QueryInputs(spark, data_dir)
    job = PrintLinks(spark, make_unique_path(spark, "print_links"))
    return job.run(data.stream("votings"), data.stream("search_pages"))
