"""Queries on member attendance and voting behaviour."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import members
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.shared_sql import COUNTED_BALLOTS, PRESENT_CODES, age
from rollcall.queries.tables import CANDIDATES, FLATTEN_MEMBERS_SQL

_N_PRESENT = f"count(*) FILTER (vote_code IN {PRESENT_CODES})"


def member_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's full voting record."""
    return members.build_member_scorecard(QueryInputs(spark, data_dir).votings())


MEMBER_SCORECARD_SQL = f"""
    SELECT member_id, last(member_name ORDER BY voting_id) AS member_name,
           last(club ORDER BY voting_id) AS club, count(*) AS n_ballots,
           count(*) FILTER (vote_code = '[Z]') AS n_for,
           count(*) FILTER (vote_code = '[P]') AS n_against,
           count(*) FILTER (vote_code = '[?]') AS n_abstain,
           count(*) FILTER (vote_code = '[N]') AS n_not_voting,
           count(*) FILTER (vote_code = '[0]') AS n_absent,
           count(*) FILTER (vote_code = '[X]') AS n_invalid,
           count(*) FILTER (
               coalesce(vote_code, '') NOT IN ('[Z]', '[P]', '[?]', '[N]', '[0]', '[X]')
           ) AS n_other,
           {_N_PRESENT} / count(*) AS attendance,
           min(voted_at) AS first_voted_at, max(voted_at) AS last_voted_at
    FROM {COUNTED_BALLOTS} GROUP BY member_id
"""


def rolling_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's attendance over a trailing 30-day window."""
    return members.compute_rolling_attendance(QueryInputs(spark, data_dir).votings())


ROLLING_ATTENDANCE_SQL = f"""
    WITH days AS (
        SELECT member_id, voted_at::DATE AS day, count(*) AS n_ballots, {_N_PRESENT} AS n_present
        FROM {COUNTED_BALLOTS} GROUP BY ALL)
    SELECT d.*, sum(e.n_ballots)::BIGINT AS n_ballots_30d,
           sum(e.n_present) / sum(e.n_ballots) AS attendance_30d
    FROM days d JOIN days e ON d.member_id = e.member_id AND e.day BETWEEN d.day - 29 AND d.day
    GROUP BY ALL
"""


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of ten or more consecutive absences."""
    return members.absence_streaks(QueryInputs(spark, data_dir).votings())


ABSENCE_STREAKS_SQL = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (vote_code IS DISTINCT FROM '[0]') OVER career AS streak,
               lead(voting_id) OVER career IS NULL AS is_last
        FROM {COUNTED_BALLOTS} WHERE voted_at IS NOT NULL
        WINDOW career AS (PARTITION BY member_id ORDER BY voted_at, voting_id))
    SELECT member_id, first(voting_id ORDER BY voted_at, voting_id) AS first_voting_id,
           last(voting_id ORDER BY voted_at, voting_id) AS last_voting_id,
           min(voted_at) AS started_at, max(voted_at) AS ended_at, count(*) AS n_ballots,
           count(DISTINCT voted_at::DATE) AS n_days, bool_or(is_last) AS ongoing
    FROM numbered WHERE vote_code = '[0]' GROUP BY member_id, streak HAVING count(*) >= 10
"""


def club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each member's club tenures from the ballots."""
    return members.club_spells(QueryInputs(spark, data_dir).votings())


CLUB_SPELLS_SQL = f"""
    WITH paired AS (
        SELECT *, lag(club) OVER (PARTITION BY member_id ORDER BY voted_at, voting_id) AS earlier
        FROM {COUNTED_BALLOTS} WHERE voted_at IS NOT NULL AND club IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (club IS DISTINCT FROM earlier)
                      OVER (PARTITION BY member_id ORDER BY voted_at, voting_id)::INT AS spell_no
        FROM paired)
    SELECT member_id, spell_no, club, first(earlier ORDER BY voted_at, voting_id) AS previous_club,
           min(voted_at) AS started_at, max(voted_at) AS ended_at, count(*) AS n_ballots
    FROM numbered GROUP BY ALL
"""


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member transfers between clubs per quarter."""
    return members.club_transfers(club_spells(spark, data_dir))


CLUB_TRANSFERS_SQL = f"""
    SELECT date_trunc('quarter', started_at)::DATE AS quarter, previous_club AS from_club,
           club AS to_club, count(*) AS n_moves, count(DISTINCT member_id) AS n_members
    FROM ({CLUB_SPELLS_SQL}) WHERE spell_no > 1 GROUP BY ALL
"""


def membership_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly attendance for the members of each committee or other body."""
    inputs = QueryInputs(spark, data_dir)
    return members.membership_attendance(inputs.votings(), inputs["members"])


MEMBERSHIP_ATTENDANCE_SQL = f"""
    WITH seats AS (
        SELECT b.member_id, voted_at, vote_code, unnest(list_distinct(memberships)) AS membership
        FROM {COUNTED_BALLOTS} b ASOF JOIN (SELECT DISTINCT * FROM members) m
          ON b.member_id = m.member_id AND b.voted_at >= m.scraped_at)
    SELECT membership, date_trunc('quarter', voted_at)::DATE AS quarter,
           count(DISTINCT member_id) AS n_members, count(*) AS n_ballots,
           {_N_PRESENT} / count(*) AS attendance
    FROM seats GROUP BY ALL
"""


def demographic_vote_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ballots by region, age band and number of titles, with all subtotals."""
    inputs = QueryInputs(spark, data_dir)
    return members.build_demographic_cube(inputs.votings(), inputs.members())


DEMOGRAPHIC_VOTE_CUBE_SQL = f"""
    WITH described AS (
        SELECT member_id, vote_code, replace(nullif(region, ''), ' kraj', '') AS region,
               (floor({age("voted_at")} / 10) * 10)::INT AS age_band, title_count
        FROM {COUNTED_BALLOTS} LEFT JOIN ({FLATTEN_MEMBERS_SQL}) USING (member_id))
    SELECT grouping(region) = 1 AS all_regions, grouping(age_band) = 1 AS all_ages,
           grouping(title_count) = 1 AS all_titles, region, age_band, title_count,
           count(*) AS n_ballots, count(DISTINCT member_id) AS n_members,
           count(*) FILTER (vote_code = '[Z]') AS n_for,
           count(*) FILTER (vote_code = '[?]') AS n_abstain,
           count(*) FILTER (vote_code = '[0]') AS n_absent
    FROM described GROUP BY CUBE (region, age_band, title_count) HAVING count(*) > 0
"""


def preference_vote_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of preference votes on which candidates were elected, per party."""
    return members.compute_preference_vote_effects(
        QueryInputs(spark, data_dir).elections()
    )


PREFERENCE_VOTE_EFFECTS_SQL = f"""
    SELECT party, count(*) AS n_elected, count(*) FILTER (list_position > seats) AS n_climbers,
           max(list_position::BIGINT - elected_rank) AS best_gain,
           sum(pref_votes)::BIGINT AS total_pref_votes,
           max(pref_votes) / nullif(sum(pref_votes), 0) AS leader_share
    FROM (SELECT *, count(*) OVER (PARTITION BY party) AS seats FROM {CANDIDATES})
    WHERE party IS NOT NULL GROUP BY party
"""
