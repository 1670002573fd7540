"""DuckDB SQL fragments shared across queries."""

SPACE = r"\s\x0b\x{85}\p{Z}"
CAST_CODES = "('[Z]', '[P]', '[?]')"
PRESENT_CODES = "('[Z]', '[P]', '[?]', '[N]', '[X]')"
SITE = "https://snem.example/web/Default.aspx?sid="
IS_USABLE = "status = 200 AND html <> '' AND NOT contains(html, 'unexpected error')"


def whole(expr: str, sql_type: str) -> str:
    """Build SQL that parses a string as an integer, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def last_token(expr: str) -> str:
    """Build SQL that extracts the last whitespace-delimited token, or null if there is none."""
    return f"regexp_extract_all({expr}, '[^{SPACE}]+')[-1]"


def distinct_words(expr: str) -> str:
    """Build SQL that tokenizes a string into distinct lowercase words."""
    tokens = rf"regexp_extract_all({expr}, '[\p{{L}}\p{{Nd}}]+')"
    return f"list_distinct(list_transform({tokens}, lambda run: lower(run)))"


def age(as_of: str) -> str:
    """Build SQL that computes the age in completed years from ``birth_date`` to ``as_of``."""
    is_before_birthday = f"strftime({as_of}, '%m%d') < strftime(birth_date, '%m%d')"
    return f"(year({as_of}) - year(birth_date) - ({is_before_birthday})::INT)::INT"


def blanks_to_null_sql(*columns: str) -> str:
    """Build a ``SELECT *`` modifier that replaces empty strings in ``columns`` with null."""
    return (
        "REPLACE ("
        + ", ".join(f"nullif({name}, '') AS {name}" for name in columns)
        + ")"
    )


OUTCOME = """
    CASE WHEN contains(lower(result_text), 'neprešiel') THEN 'nie'
         WHEN contains(lower(result_text), 'prešiel') THEN 'ano'
         WHEN contains(lower(result_text), 'nebol') THEN 'nie' END
"""

CURRENT_VOTINGS = f"""(
    SELECT *, {OUTCOME} AS outcome FROM votings
    QUALIFY row_number() OVER (PARTITION BY voting_id ORDER BY scraped_at DESC) = 1
)"""

CURRENT_MEMBERS = """(
    SELECT * FROM members
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY scraped_at DESC) = 1
)"""


def ballots_of(relation: str) -> str:
    """Build a subquery that explodes voting records into ballots, keeping the voting columns."""
    return f"""(
        SELECT * EXCLUDE (ballots, ballot), ballot.* FROM (
            SELECT *, (generate_subscripts(ballots, 1) - 1)::INT AS ballot_pos,
                   unnest(ballots) AS ballot
            FROM {relation})
    )"""


def first_ballots_of(relation: str) -> str:
    """Build a subquery for the first ballot per non-null member ID in each voting record."""
    return f"""(
        SELECT * FROM {ballots_of(relation)} WHERE member_id IS NOT NULL
        QUALIFY ballot_pos = min(ballot_pos) OVER (PARTITION BY voting_id, scraped_at, member_id)
    )"""


BALLOTS = ballots_of(CURRENT_VOTINGS)
COUNTED_BALLOTS = first_ballots_of(CURRENT_VOTINGS)
DISTINCT_SCRAPES = "(SELECT DISTINCT ON (voting_id, scraped_at) * FROM votings)"
