"""Flatten member records and join them to election results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions import people
from rollcall.operators.lookups import look_up, collapse_by_key


def flatten_members(members: DataFrame) -> DataFrame:
    """Flatten each member record: normalize the party, concatenate memberships and count titles."""
    derived_cols = {
        "party": people.normalize_party(F.col("party")),
        "memberships": F.concat_ws(";", "memberships"),
        "title_count": people.title_count(F.col("titles")),
    }
    return members.withColumns(derived_cols).select(
        "member_id", *schemas.FLAT_MEMBER.names
    )


def _name_key() -> Column:
    return people.name_join_key(F.col("party"), F.col("first_name"), F.col("last_name"))


def election_lookup(elections: DataFrame) -> DataFrame:
    """Count distinct candidates per ``name_key`` as ``n_rows``, with the result if there is only one."""
    candidates = elections.select(
        _name_key().alias("name_key"), *schemas.CANDIDATE.names
    )
    lookup = collapse_by_key(candidates, ["name_key"])
    return lookup.select("name_key", "n_rows", *schemas.ELECTION_RESULT.names)


def match_to_elections(flat_members: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the election result and a ``status``: ``matched``, ``ambiguous`` or ``unmatched``.

    The sources share no ID, so the join is an exact match on party and name. Candidates with the
    same name on one party list are ambiguous and get a null result.
    """
    status = (
        F.when(F.col("n_rows") == 1, "matched")
        .when(F.col("n_rows") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    joined = look_up(
        flat_members.withColumn("name_key", _name_key()), lookup, "name_key"
    )
    return joined.select(
        *flat_members.columns, status.alias("status"), *schemas.ELECTION_RESULT.names
    )
