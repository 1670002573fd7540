"""Ballot fact table: one row per ballot, joined to its voting, member, election result and print."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.operators.ballots import count_ballots, flatten_ballots
from rollcall.operators.lookups import ValidationError, look_up, look_up_unsorted
from rollcall.operators.members import flatten_members, match_to_elections
from rollcall.operators.prints import VOTE_KEY
from rollcall.operators.records import blanks_to_null, union_all
from rollcall.operators.rosters import MemberJoin
from rollcall.workspace import run_concurrently


def member_details(
    members: DataFrame, election_lookup: DataFrame | None = None
) -> DataFrame:
    """Return the member attributes for the fact table, with empty strings converted to null."""
    details = flatten_members(members)
    if election_lookup is not None:
        details = match_to_elections(details, election_lookup).drop("status")
    return blanks_to_null(details)


def ballot_facts(
    votings: DataFrame,
    member_join: MemberJoin | None = None,
    print_lookup: DataFrame | None = None,
    partition_col: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Flatten ballots, append the lookup columns and convert empty strings to null.

    Prints are joined per voting and the ballot arrays are exploded after the last shuffle, so the
    wide rows are never shuffled and reach the writer grouped by voting, which compresses well.
    ``partition_col`` is taken from ``votings`` and placed last. For ``n_buckets``, see
    :meth:`MemberJoin.flatten`.
    """
    extra_cols = []
    is_repartitioned = member_join is not None and (
        not member_join.is_small or bool(n_buckets)
    )
    if print_lookup is not None:
        join = look_up_unsorted if member_join and not member_join.is_small else look_up
        votings = join(votings, print_lookup.drop("n_rows"), VOTE_KEY)
        extra_cols = schemas.PRINT.names
    if partition_col:
        extra_cols = [*extra_cols, partition_col]
        if not is_repartitioned:
            votings = votings.sortWithinPartitions(partition_col, "voting_id")
    flatten = (
        partial(member_join.flatten, n_buckets=n_buckets)
        if member_join
        else flatten_ballots
    )
    return blanks_to_null(
        flatten(blanks_to_null(votings), extra_cols), schemas.BALLOT.names
    )


def find_key_violations(
    election_lookup: DataFrame, print_lookup: DataFrame
) -> DataFrame:
    """Return the non-unique join keys in either lookup, which would duplicate ballots."""
    keys = union_all(
        [
            election_lookup.select(
                F.lit("elections").alias("lookup"), "name_key.*", "n_rows"
            ),
            print_lookup.select(F.lit("prints").alias("lookup"), *VOTE_KEY, "n_rows"),
        ]
    )
    return keys.filter(F.col("n_rows") > 1).select(
        "lookup", "party", "first_name", "surname", *VOTE_KEY, "n_rows"
    )


def require_row_count(n_ballots: int, written: DataFrame) -> None:
    """Raise ``ValidationError`` if the written row count differs from the ballot count."""
    if (n_rows := written.count()) != n_ballots:
        raise ValidationError(
            f"the joins turned {n_ballots} ballots into {n_rows} rows"
        )


def require_all_ballots(
    votings: DataFrame, flatten: Callable[[DataFrame], DataFrame]
) -> None:
    """Raise ``ValidationError`` unless the joins in ``flatten`` preserve the ballot count.

    To keep the check cheap, it runs the same joins on ballot arrays that contain only member IDs.
    """
    member_ids = F.col("ballots.member_id")
    id_only_ballots = F.arrays_zip(
        *(member_ids.alias(name) for name in schemas.BALLOT.names)
    )
    flattened = flatten(votings.withColumn("ballots", id_only_ballots))
    n_ballots, n_rows = run_concurrently(
        votings.sparkSession, lambda: count_ballots(votings), flattened.count
    )
    if n_ballots != n_rows:
        raise ValidationError(
            f"the joins turned {n_ballots} ballots into {n_rows} rows"
        )


def flatten_with_validation(
    votings: DataFrame, flatten: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Validate the row count with :func:`require_all_ballots`, then return ``flatten(votings)``."""
    require_all_ballots(votings, flatten)
    return flatten(votings)
