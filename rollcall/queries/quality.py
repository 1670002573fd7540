"""Data quality and change tracking queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.analytics import quality, similarity
from rollcall.operators.facts import ballot_facts, find_key_violations, member_details
from rollcall.operators.members import election_lookup
from rollcall.operators.prints import print_lookup
from rollcall.operators.rosters import MemberJoin
from rollcall.queries.inputs import QueryInputs
from rollcall.queries.shared_sql import (
    CURRENT_VOTINGS,
    DISTINCT_SCRAPES,
    first_ballots_of,
    last_token,
)
from rollcall.queries.tables import (
    BUILD_BALLOT_FACTS_SQL,
    BUILD_ELECTIONS_SQL,
    CANDIDATES,
    DISTINCT_PRINTS,
    MATCH_MEMBERS_TO_ELECTIONS_SQL,
    match_members_to_elections,
)
from rollcall.sources.tables import write_table
from rollcall.workspace import make_unique_path


def join_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate candidate and print join keys that would fan out the ballot fact table."""
    data = QueryInputs(spark, data_dir)
    return find_key_violations(
        election_lookup(data.elections()), print_lookup(data["voting_prints"])
    )


JOIN_KEY_VIOLATIONS_SQL = f"""
    SELECT lookup, party, first_name, surname, session_no, vote_no, count(*) AS n_rows
    FROM (SELECT 'elections' AS lookup, * FROM {CANDIDATES}
          UNION ALL BY NAME SELECT 'prints' AS lookup, * FROM {DISTINCT_PRINTS})
    GROUP BY ALL HAVING count(*) > 1
"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly ballot counts before and after the joins, and count matches per lookup."""
    data = QueryInputs(spark, data_dir)
    details_df = member_details(data.members(), election_lookup(data.elections()))
    member_join = MemberJoin(
        details_df.select("member_id", "title_count", "elected_rank")
    )
    facts_df = ballot_facts(
        data.votings(), member_join, print_lookup(data["voting_prints"])
    )
    return quality.compute_join_coverage(data.votings(), facts_df)


JOIN_COVERAGE_SQL = f"""
    WITH listed AS (
        SELECT date_trunc('month', voted_at)::DATE AS month, sum(len(ballots))::BIGINT AS n_before
        FROM {CURRENT_VOTINGS} GROUP BY 1),
    joined AS (
        SELECT date_trunc('month', voted_at)::DATE AS month, count(*) AS n_after,
               count(status) AS n_with_member,
               count(*) FILTER (status = 'matched') AS n_with_election,
               count(print_no) AS n_with_print,
               count(DISTINCT member_id) FILTER (status IS NULL) AS n_unknown_members
        FROM ({BUILD_BALLOT_FACTS_SQL})
        LEFT JOIN ({MATCH_MEMBERS_TO_ELECTIONS_SQL}) USING (member_id) GROUP BY 1)
    SELECT l.month, n_before, n_after, n_before = n_after AS ok, j.* EXCLUDE (month, n_after)
    FROM listed l JOIN joined j ON l.month IS NOT DISTINCT FROM j.month
"""


def tally_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published tallies that do not match the ballot counts."""
    return quality.tally_reconciliation(QueryInputs(spark, data_dir)["votings"])


TALLY_RECONCILIATION_SQL = f"""
    WITH recounts AS (
        SELECT voting_id, tally, published,
               coalesce(len(list_filter(ballots, lambda b: list_contains(codes, b.vote_code))), 0)
                   AS counted
        FROM {CURRENT_VOTINGS}, LATERAL (VALUES
            ('n_present', n_present, ['[Z]', '[P]', '[?]', '[N]', '[X]']),
            ('n_voting', n_voting, ['[Z]', '[P]', '[?]']),
            ('n_for', n_for, ['[Z]']), ('n_against', n_against, ['[P]']),
            ('n_abstain', n_abstain, ['[?]']), ('n_not_voting', n_not_voting, ['[N]']),
            ('n_absent', n_absent, ['[0]']), ('n_invalid', n_invalid, ['[X]'])
        ) t(tally, published, codes))
    SELECT *, published - counted AS difference
    FROM recounts WHERE published IS DISTINCT FROM counted
"""


def vote_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the vote number sequence of each session."""
    return quality.vote_number_gaps(QueryInputs(spark, data_dir).votings())


VOTE_NUMBER_GAPS_SQL = f"""
    SELECT session_no,
           lag(vote_no, 1, 0) OVER (PARTITION BY session_no ORDER BY vote_no) + 1 AS first_vote_no,
           vote_no - 1 AS last_vote_no, vote_no - first_vote_no AS n_missing
    FROM {CURRENT_VOTINGS} WHERE session_no IS NOT NULL AND vote_no > 0 QUALIFY n_missing > 0
"""


def election_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match members who have no exact candidate match, for manual review."""
    unmatched_df = match_members_to_elections(spark, data_dir).filter(
        F.col("status") == "unmatched"
    )
    return similarity.suggest_candidates(
        unmatched_df, QueryInputs(spark, data_dir).elections()
    )


_NAME = f"strip_accents(lower(first_name || ' ' || {last_token('last_name')})) AS name"

ELECTION_MATCH_SUGGESTIONS_SQL = f"""
    SELECT member_id, file_name, row_no, c.last_name AS candidate_last_name,
           levenshtein(m.name, c.name)::INT AS distance
    FROM (SELECT *, {_NAME} FROM ({MATCH_MEMBERS_TO_ELECTIONS_SQL})) m
    JOIN (SELECT *, {_NAME} FROM ({BUILD_ELECTIONS_SQL})) c USING (party)
    WHERE status = 'unmatched' AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY distance, file_name, row_no) = 1
"""


def ballot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ballots added, removed or changed between consecutive scrapes of a voting."""
    return quality.ballot_corrections(QueryInputs(spark, data_dir)["votings"])


BALLOT_CORRECTIONS_SQL = f"""
    WITH records AS (
        SELECT voting_id, scraped_at, ballots,
               lag(scraped_at) OVER scrapes AS earlier, lead(scraped_at) OVER scrapes AS later
        FROM {DISTINCT_SCRAPES} WINDOW scrapes AS (PARTITION BY voting_id ORDER BY scraped_at)),
    entries AS {first_ballots_of("records")},
    was AS (
        SELECT voting_id, later AS scraped_at, member_id, scraped_at AS previous_scraped_at,
               vote_code AS old_code, true AS was_listed
        FROM entries WHERE later IS NOT NULL),
    became AS (
        SELECT voting_id, scraped_at, member_id, earlier AS previous_scraped_at,
               vote_code AS new_code, true AS is_listed
        FROM entries WHERE earlier IS NOT NULL)
    SELECT voting_id, scraped_at, member_id, previous_scraped_at,
           CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           old_code, new_code
    FROM was FULL JOIN became USING (voting_id, scraped_at, member_id, previous_scraped_at)
    WHERE change <> 'changed' OR old_code IS DISTINCT FROM new_code
"""


def member_bio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each member's biography versions with their validity intervals (SCD Type 2)."""
    history_df = quality.bio_history(QueryInputs(spark, data_dir)["members"])
    return write_table(history_df, make_unique_path(spark, "bio_history"))


MEMBER_BIO_HISTORY_SQL = f"""
    WITH scrapes AS (
        SELECT DISTINCT member_id, scraped_at,
               struct_pack({", ".join(schemas.MEMBER_CONTENT.names)}) AS bio
        FROM members),
    marked AS (
        SELECT *, bio IS DISTINCT FROM lag(bio) OVER (PARTITION BY member_id ORDER BY scraped_at)
                  AS opens
        FROM scrapes),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY scraped_at)::INT AS version
        FROM marked)
    SELECT member_id, version, min(scraped_at) AS valid_from,
           lead(min(scraped_at)) OVER (PARTITION BY member_id ORDER BY version) AS valid_to,
           count(*) AS n_scrapes, bio.*
    FROM numbered GROUP BY member_id, version, bio
"""
