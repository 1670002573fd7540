"""Graph queries on member co-occurrence and voting agreement."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import networks
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.members import MEMBER_SCORECARD_SQL
from rollcall.queries.shared_sql import CAST_CODES, COUNTED_BALLOTS

_CAST_BALLOTS = f"""(
    SELECT voting_id, member_id, vote_code FROM {COUNTED_BALLOTS} WHERE vote_code IN {CAST_CODES}
)"""


def member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the voting agreement rate for each pair of members."""
    inputs = QueryInputs(spark, data_dir)
    has_long_lists = networks.has_long_lists(inputs["votings"])
    return networks.member_agreement(inputs.votings(), long_lists=has_long_lists)


MEMBER_AGREEMENT_SQL = f"""
    WITH votes AS {_CAST_BALLOTS}
    SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) AS n_shared,
           count(*) FILTER (a.vote_code = b.vote_code) AS n_same, n_same / n_shared AS agreement
    FROM votes a JOIN votes b ON a.voting_id = b.voting_id AND a.member_id < b.member_id
    GROUP BY 1, 2 HAVING count(*) >= 30
"""

_BOTH_WAYS = f"""(
    SELECT unnest([member_a, member_b]) AS member_id, unnest([member_b, member_a]) AS other_id,
           n_shared, n_same, agreement
    FROM ({MEMBER_AGREEMENT_SQL})
)"""


def cross_club_allies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's top three allies in other clubs, ranked by agreement rate."""
    return networks.cross_club_allies(QueryInputs(spark, data_dir).votings())


CROSS_CLUB_ALLIES_SQL = f"""
    WITH cards AS ({MEMBER_SCORECARD_SQL})
    SELECT p.member_id,
           row_number() OVER (
               PARTITION BY p.member_id ORDER BY agreement DESC, n_shared DESC, other_id
           )::INT AS position,
           other_id AS ally_id, own.club, ally.club AS ally_club, n_shared, agreement
    FROM {_BOTH_WAYS} p
    JOIN cards own ON own.member_id = p.member_id JOIN cards ally ON ally.member_id = p.other_id
    WHERE own.club <> ally.club QUALIFY position <= 3
"""

# Connected components. Requires the tables `voters` (vertices) and `links` (bidirectional edges).
_REACH = """
    reach(member_id, reached) AS (
        SELECT member_id, member_id FROM voters
        UNION SELECT other_id, reached FROM reach JOIN links USING (member_id)
              WHERE reached < other_id),
    components AS (SELECT member_id, min(reached) AS component FROM reach GROUP BY 1)
"""


def member_assemblies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify assemblies in pooled data as connected components of members who share votings."""
    return networks.member_assemblies(QueryInputs(spark, data_dir).votings())


MEMBER_ASSEMBLIES_SQL = f"""
    WITH RECURSIVE voters AS (
        SELECT voting_id, member_id, min(member_id) OVER (PARTITION BY voting_id) AS other_id
        FROM {COUNTED_BALLOTS}),
    links AS (SELECT member_id, other_id FROM voters UNION SELECT other_id, member_id FROM voters),
    {_REACH},
    sizes AS (
        SELECT component, count(DISTINCT member_id) AS n_members,
               count(DISTINCT voting_id) AS n_votings
        FROM voters JOIN components USING (member_id) GROUP BY 1)
    SELECT member_id, component AS assembly_id, n_members, n_votings
    FROM components JOIN sizes USING (component)
"""

_CLOSE_LINKS = f"""
    links AS MATERIALIZED (FROM {_BOTH_WAYS} WHERE 10 * n_same >= 9 * n_shared),
    voters AS MATERIALIZED (
        SELECT member_id, count(other_id) AS n_links
        FROM (SELECT DISTINCT member_id FROM {_CAST_BALLOTS}) LEFT JOIN links USING (member_id)
        GROUP BY 1)
"""


def mandate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period a member held a seat, flagging late starts and early exits."""
    return networks.mandate_periods(QueryInputs(spark, data_dir).votings())


MANDATE_PERIODS_SQL = f"""
    WITH seated AS (
        SELECT DISTINCT member_id, assembly_id, voted_at::DATE AS day
        FROM {COUNTED_BALLOTS} JOIN ({MEMBER_ASSEMBLIES_SQL}) USING (member_id)
        WHERE voted_at IS NOT NULL),
    sittings AS (
        SELECT *, lag(day) OVER days AS day_before, lead(day) OVER days AS day_after
        FROM (SELECT DISTINCT assembly_id, day FROM seated)
        WINDOW days AS (PARTITION BY assembly_id ORDER BY day)),
    marked AS (
        SELECT *, coalesce(day_before <> lag(day) OVER own, true) AS opens
        FROM seated JOIN sittings USING (assembly_id, day)
        WINDOW own AS (PARTITION BY member_id ORDER BY day))
    SELECT member_id, period_no, assembly_id, min(day) AS first_day, max(day) AS last_day,
           count(*) AS n_days, bool_and(day_before IS NOT NULL) AS joined_late,
           bool_and(day_after IS NOT NULL) AS left_early
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY day)::INT AS period_no
          FROM marked)
    GROUP BY ALL
"""


def voting_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voting blocs as connected components of the high-agreement graph, ignoring clubs."""
    return networks.voting_blocs(
        networks.close_links(QueryInputs(spark, data_dir).votings())
    )


VOTING_BLOCS_SQL = f"""
    WITH RECURSIVE {_CLOSE_LINKS}, {_REACH}
    SELECT member_id, component AS bloc_id, count(*) OVER (PARTITION BY component) AS bloc_size,
           n_links
    FROM components JOIN voters USING (member_id)
"""


def member_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's PageRank centrality in the high-agreement graph."""
    return networks.member_centrality(
        networks.close_links(QueryInputs(spark, data_dir).votings())
    )


MEMBER_CENTRALITY_SQL = f"""
    WITH RECURSIVE {_CLOSE_LINKS},
    scores(member_id, score, step) AS (
        SELECT member_id, 1::DOUBLE, 0 FROM voters
        UNION ALL
        SELECT other_id, 0.15 + 0.85 * sum(score / n_links), step + 1
        FROM scores JOIN voters USING (member_id) JOIN links USING (member_id)
        WHERE step < 20 GROUP BY other_id, step)
    SELECT member_id, n_links, coalesce(score, 0.15) AS score
    FROM voters LEFT JOIN (FROM scores WHERE step = 20) USING (member_id)
"""
