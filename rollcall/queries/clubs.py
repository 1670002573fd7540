"""Queries on club voting behaviour."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import clubs
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.shared_sql import (
    CAST_CODES,
    COUNTED_BALLOTS,
    CURRENT_VOTINGS,
    PRESENT_CODES,
)


def club_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's vote counts and majority position (its line) per voting."""
    return clubs.club_lines(QueryInputs(spark, data_dir).votings())


CLUB_LINES_SQL = f"""
    WITH tallies AS (
        SELECT voting_id, club, voted_at, count(*) AS n_members,
               count(*) FILTER (vote_code = '[Z]') AS n_for,
               count(*) FILTER (vote_code = '[P]') AS n_against,
               count(*) FILTER (vote_code = '[?]') AS n_abstain,
               count(*) FILTER (vote_code = '[0]') AS n_absent
        FROM {COUNTED_BALLOTS} WHERE club IS NOT NULL GROUP BY ALL)
    SELECT *, CASE WHEN n_for > n_against + n_abstain THEN '[Z]'
                   WHEN n_against > n_for + n_abstain THEN '[P]'
                   WHEN n_abstain > n_for + n_against THEN '[?]' END AS line
    FROM tallies
"""


def club_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's monthly voting cohesion."""
    return clubs.club_cohesion(QueryInputs(spark, data_dir).votings())


CLUB_COHESION_SQL = f"""
    WITH splits AS (
        SELECT club, date_trunc('month', voted_at)::DATE AS month,
               n_for + n_against + n_abstain AS n_cast, greatest(n_for, n_against, n_abstain) AS top
        FROM ({CLUB_LINES_SQL}) WHERE voted_at IS NOT NULL),
    monthly AS (
        SELECT club, month, count(*) AS n_votings, count(*) FILTER (top = n_cast) AS n_unanimous,
               avg((3 * top - n_cast) / (2 * n_cast)) AS cohesion
        FROM splits WHERE n_cast >= 2 GROUP BY ALL)
    SELECT m.*, p.cohesion AS previous_cohesion
    FROM monthly m LEFT JOIN monthly p ON m.club = p.club AND m.month = p.month + INTERVAL 1 MONTH
"""


def club_rebels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each club's members by how often they vote against the club line."""
    return clubs.club_rebels(QueryInputs(spark, data_dir).votings())


CLUB_REBELS_SQL = f"""
    SELECT club, member_id, count(*) AS n_comparable,
           count(*) FILTER (vote_code <> line) AS n_rebellions,
           n_rebellions / n_comparable AS rebellion_rate,
           row_number() OVER (PARTITION BY club ORDER BY rebellion_rate DESC, member_id)::INT
               AS position
    FROM {COUNTED_BALLOTS} JOIN ({CLUB_LINES_SQL}) USING (voting_id, club)
    WHERE vote_code IN {CAST_CODES} AND line IS NOT NULL
    GROUP BY club, member_id HAVING count(*) >= 20
"""


def club_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly agreement rate between the lines of each pair of clubs."""
    return clubs.club_agreement(QueryInputs(spark, data_dir).votings())


CLUB_AGREEMENT_SQL = f"""
    WITH lines AS (FROM ({CLUB_LINES_SQL}) WHERE line IS NOT NULL AND voted_at IS NOT NULL)
    SELECT date_trunc('quarter', a.voted_at)::DATE AS quarter, a.club AS club_a, b.club AS club_b,
           count(*) AS n_shared, count(*) FILTER (a.line = b.line) AS n_same,
           n_same / n_shared AS agreement
    FROM lines a JOIN lines b ON a.voting_id = b.voting_id AND a.club < b.club GROUP BY 1, 2, 3
"""


def winning_coalitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passed votings by the coalition of clubs that supported them."""
    return clubs.winning_coalitions(QueryInputs(spark, data_dir).votings())


WINNING_COALITIONS_SQL = f"""
    WITH carried AS (
        SELECT voted_at, string_agg(club, ' | ' ORDER BY club) FILTER (line = '[Z]') AS coalition,
               bool_or(line IN ('[P]', '[?]')) AS contested
        FROM ({CLUB_LINES_SQL})
        WHERE voting_id IN (SELECT voting_id FROM {CURRENT_VOTINGS} WHERE outcome = 'ano')
        GROUP BY voting_id, voted_at)
    SELECT coalition, count(*) AS n_votings, count(*) FILTER (contested) AS n_contested,
           min(voted_at) AS first_voted_at, max(voted_at) AS last_voted_at
    FROM carried WHERE coalition IS NOT NULL GROUP BY coalition
"""


def decisive_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed votings that could have passed with one supporting club's absent members."""
    return clubs.decisive_absences(QueryInputs(spark, data_dir).votings())


DECISIVE_ABSENCES_SQL = f"""
    WITH failed AS (
        SELECT voting_id, count(*) FILTER (vote_code = '[Z]') AS n_for,
               count(*) FILTER (vote_code IN {PRESENT_CODES}) AS n_present
        FROM {COUNTED_BALLOTS} WHERE outcome = 'nie' GROUP BY voting_id)
    SELECT voting_id, club, f.n_for, n_present, n_absent, n_present - 2 * f.n_for + 1 AS n_needed
    FROM failed f JOIN ({CLUB_LINES_SQL}) USING (voting_id)
    WHERE line = '[Z]' AND 2 * f.n_for <= n_present
      AND 2 * (f.n_for + n_absent) > n_present + n_absent
"""


def pivotal_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a majority depended on each club's votes, per quarter."""
    return clubs.pivotal_clubs(QueryInputs(spark, data_dir).votings())


PIVOTAL_CLUBS_SQL = f"""
    WITH won AS (
        SELECT voting_id, count(*) FILTER (vote_code = '[Z]') AS all_for,
               count(*) FILTER (vote_code IN {PRESENT_CODES}) AS all_present
        FROM {COUNTED_BALLOTS} GROUP BY voting_id HAVING 2 * all_for > all_present)
    SELECT club, date_trunc('quarter', voted_at)::DATE AS quarter, count(*) AS n_majorities,
           count(*) FILTER (2 * (all_for - n_for) <= all_present) AS n_pivotal,
           n_pivotal / n_majorities AS pivotal_share
    FROM won JOIN ({CLUB_LINES_SQL}) USING (voting_id) WHERE voted_at IS NOT NULL GROUP BY 1, 2
"""


def club_walkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect club walkouts and flag whether the voting then lacked a quorum."""
    return clubs.club_walkouts(QueryInputs(spark, data_dir).votings())


CLUB_WALKOUTS_SQL = f"""
    SELECT voting_id, club, voted_at, lag(voting_id) OVER sitting AS previous_voting_id, n_members,
           n_absent, coalesce(contains(lower(result_text), 'nebol'), false) AS no_quorum
    FROM ({CLUB_LINES_SQL})
    JOIN (SELECT voting_id, result_text FROM {CURRENT_VOTINGS}) USING (voting_id)
    WHERE voted_at IS NOT NULL
    WINDOW sitting AS (PARTITION BY club, voted_at::DATE ORDER BY voted_at, voting_id)
    QUALIFY n_members >= 3 AND 5 * n_absent >= 4 * n_members
        AND lag(2 * n_absent <= n_members) OVER sitting
"""
