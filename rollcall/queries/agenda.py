"""Queries on sessions, prints and titles, plus approximate monthly aggregates."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import agenda, similarity, sketches
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.shared_sql import BALLOTS, CURRENT_VOTINGS, SPACE, distinct_words
from rollcall.sources.tables import write_table
from rollcall.workspace import make_unique_path


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's duration, outcomes, turnout, members and prints."""
    inputs = QueryInputs(spark, data_dir)
    return agenda.session_summary(inputs.votings(), inputs["voting_prints"])


SESSION_SUMMARY_SQL = f"""
    SELECT session_no, count(*) AS n_votings, count(*) FILTER (outcome = 'ano') AS n_passed,
           count(*) FILTER (outcome = 'nie') AS n_failed, min(voted_at) AS started_at,
           max(voted_at) AS ended_at, count(DISTINCT voted_at::DATE) AS n_days,
           median(n_present::DOUBLE) AS median_present,
           (SELECT count(DISTINCT member_id) FROM {BALLOTS} b
            WHERE b.session_no = v.session_no) AS n_members,
           (SELECT count(DISTINCT print_no)
            FROM voting_prints p JOIN {CURRENT_VOTINGS} USING (session_no, vote_no)
            WHERE p.session_no = v.session_no) AS n_prints
    FROM {CURRENT_VOTINGS} v WHERE session_no IS NOT NULL GROUP BY session_no
"""


def print_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each print's voting history, from delivery to the latest outcome."""
    inputs = QueryInputs(spark, data_dir)
    return agenda.print_journeys(inputs.votings(), inputs["voting_prints"])


PRINT_JOURNEYS_SQL = rf"""
    WITH dates AS (
        SELECT print_no, regexp_replace(print_date, '[{SPACE}]+', ' ', 'g') AS written
        FROM voting_prints),
    deliveries AS (
        SELECT print_no, min(try_strptime(written, '%d. %m. %Y')::DATE)
                   FILTER (regexp_full_match(written, '\d\d?\. \d\d?\. \d{{4}}')) AS delivered_on
        FROM dates GROUP BY 1)
    SELECT print_no, count(*) AS n_votings, count(DISTINCT session_no) AS n_sessions,
           count(*) FILTER (outcome = 'ano') AS n_passed,
           count(*) FILTER (outcome = 'nie') AS n_failed,
           min(voted_at) AS first_voted_at, max(voted_at) AS last_voted_at,
           last(outcome ORDER BY voted_at, voting_id) AS last_outcome, delivered_on,
           (min(voted_at)::DATE - delivered_on)::INT AS days_to_first_vote
    FROM {CURRENT_VOTINGS}
    JOIN (SELECT DISTINCT session_no, vote_no, print_no FROM voting_prints)
         USING (session_no, vote_no)
    JOIN deliveries USING (print_no)
    WHERE voted_at IS NOT NULL GROUP BY print_no, delivered_on
"""


def frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in at least 2% of each quarter's voting titles."""
    return agenda.frequent_title_words(QueryInputs(spark, data_dir).votings())


FREQUENT_TITLE_WORDS_SQL = f"""
    WITH titled AS (
        SELECT date_trunc('quarter', voted_at)::DATE AS quarter, title,
               count(*) OVER (PARTITION BY quarter) AS n_votings
        FROM {CURRENT_VOTINGS} WHERE voted_at IS NOT NULL AND title IS NOT NULL)
    SELECT quarter, word, n_votings, count(*) AS estimate
    FROM (SELECT *, unnest({distinct_words("title")}) AS word FROM titled)
    GROUP BY ALL HAVING 50 * count(*) >= n_votings
"""


def resubmitted_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of prints with near-duplicate titles, such as resubmitted bills."""
    return similarity.find_resubmitted_prints(
        QueryInputs(spark, data_dir)["voting_prints"]
    )


RESUBMITTED_PRINTS_SQL = f"""
    WITH sets AS (
        SELECT print_no, {distinct_words("title")} AS words
        FROM (SELECT print_no, max(print_title) AS title FROM voting_prints GROUP BY 1)),
    uses AS (SELECT print_no, len(words) AS size, unnest(words) AS word FROM sets)
    SELECT a.print_no AS print_a, b.print_no AS print_b,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM uses a JOIN uses b ON a.word = b.word AND a.print_no < b.print_no
    GROUP BY a.print_no, b.print_no, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)
"""


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write member sketches per month and vote code, then estimate distinct members per period."""
    monthly = sketches.build_member_sketches(QueryInputs(spark, data_dir).votings())
    return sketches.estimate_active_members(
        write_table(monthly, make_unique_path(spark, "member_sketches"))
    )


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of support for proposals among the members present."""
    return sketches.estimate_support_quantiles(QueryInputs(spark, data_dir).votings())
