"""Explicit schemas for the stored tables. Timestamps are local time without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


BALLOT = struct(vote_code=TEXT, member_id=TEXT, member_name=TEXT, club=TEXT)

SUMMARY = struct(
    voted_at=TIME,
    session_label=TEXT,
    session_no=LONG,
    vote_no=LONG,
    title=TEXT,
    result_text=TEXT,
)

REQUIRED_TALLIES = struct(
    n_present=INT,
    n_voting=INT,
    n_for=INT,
    n_against=INT,
    n_abstain=INT,
    n_not_voting=INT,
    n_absent=INT,
)

TALLIES = struct(REQUIRED_TALLIES, n_invalid=INT)

VOTING_CONTENT = struct(
    SUMMARY, struct(voting_url=TEXT), TALLIES, ballots=ArrayType(BALLOT)
)

VOTINGS = struct(struct(voting_id=LONG, scraped_at=TIME), VOTING_CONTENT)

BIO = struct(
    first_name=TEXT,
    last_name=TEXT,
    titles=TEXT,
    party=TEXT,
    birth_date=DATE,
    nationality=TEXT,
    residence=TEXT,
    region=TEXT,
    email=TEXT,
    www=TEXT,
    photo=TEXT,
)

MEMBER_CONTENT = struct(BIO, memberships=ArrayType(TEXT))

MEMBERS = struct(struct(member_id=TEXT, scraped_at=TIME), MEMBER_CONTENT)

PRINT_DETAILS = struct(
    print_type=TEXT,
    print_date=TEXT,
    print_title=TEXT,
    attachments=ArrayType(struct(link=TEXT, description=TEXT)),
)

PRINT = struct(struct(print_no=TEXT, print_url=TEXT), PRINT_DETAILS)

VOTING_PRINTS = struct(struct(session_no=LONG, vote_no=LONG, voted_at=TIME), PRINT)

ELECTION_SHEETS = struct(file_name=TEXT, row_no=LONG, cells=ArrayType(TEXT))

ELECTION_RESULT = struct(
    pref_votes=LONG, pref_share=DOUBLE, elected_rank=INT, list_position=INT
)

CANDIDATE = struct(struct(party=TEXT, first_name=TEXT, last_name=TEXT), ELECTION_RESULT)

ELECTIONS = struct(struct(file_name=TEXT, row_no=LONG), CANDIDATE)

EXPORT_FILES = struct(file_name=TEXT, saved_at=TIME, kind=TEXT, body=TEXT)

_FETCH = struct(fetched_at=TIME, url=TEXT, status=INT, html=TEXT)

VOTING_PAGES = struct(struct(voting_id=LONG), _FETCH)
MEMBER_PAGES = struct(struct(member_id=TEXT), _FETCH)
PRINT_PAGES = struct(struct(print_no=TEXT), _FETCH)
SEARCH_PAGES = struct(url=TEXT, fetched_at=TIME, status=INT, html=TEXT)

# Voting columns denormalized onto each ballot row.
FLAT_VOTING = struct(SUMMARY, struct(outcome=TEXT), REQUIRED_TALLIES)

FLAT_BALLOTS = struct(
    struct(voting_id=LONG, ballot_pos=INT),
    FLAT_VOTING,
    club=TEXT,
    member_name=TEXT,
    member_id=TEXT,
    vote_code=TEXT,
    vote=TEXT,
)

FLAT_MEMBER = struct(BIO, memberships=TEXT, title_count=INT)

# Member columns denormalized onto each ballot row.
MEMBER_DETAILS = struct(FLAT_MEMBER, ELECTION_RESULT)

BALLOT_FACTS = struct(FLAT_BALLOTS, MEMBER_DETAILS, PRINT)

REPORT = struct(statistic=TEXT, item=TEXT, measure=TEXT, value=DOUBLE)
