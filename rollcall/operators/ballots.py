"""Transform votings with nested ballots into ballot rows.

A voting's ballot array is bounded by the size of one chamber, which limits the work per array.
Ballots stay nested through shuffles wherever possible, because an array is much cheaper to shuffle
than its exploded rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions import votes
from rollcall.operators.records import (
    prevent_inlining,
    current_votings,
    explode_with_position,
    rebalance_by_key,
)


def n_ballots() -> Column:
    """Return the size of a voting's ballot array, or 0 if it is null. Reads only ``vote_code``."""
    return F.coalesce(F.array_size("ballots.vote_code"), F.lit(0))


def count_ballots(votings: DataFrame) -> int:
    """Count the ballots across all votings."""
    return votings.select(F.sum(n_ballots())).first()[0] or 0


def with_outcome(votings: DataFrame) -> DataFrame:
    """Add an ``outcome`` column parsed from ``result_text``."""
    return votings.withColumn("outcome", votes.outcome(F.col("result_text")))


def replace_ballots_with_counts(scrapes: DataFrame) -> DataFrame:
    """Replace ``ballots`` with ``n_ballots`` and ``n_invalid_ballots`` to reduce shuffle size."""
    counts = {
        "n_ballots": n_ballots().cast("bigint"),
        "n_invalid_ballots": votes.count_code(
            F.col("ballots.vote_code"), votes.INVALID
        ),
    }
    return scrapes.withColumns(counts).drop("ballots")


def voting_headers(scrapes: DataFrame) -> DataFrame:
    """Return each voting's latest record, with its outcome and counts in place of ``ballots``."""
    return with_outcome(current_votings(replace_ballots_with_counts(scrapes)))


def flatten_ballots(votings: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per ballot, with its vote label and the voting's columns and outcome.

    ``extra_cols`` lists additional voting columns or ballot fields to keep.
    """
    ballots = explode_with_position(with_outcome(votings), "ballots", "ballot_pos")
    labelled = ballots.withColumn("vote", votes.vote_label(F.col("vote_code")))
    return labelled.select(*schemas.FLAT_BALLOTS.names, *extra_cols)


def chamber_key(member_ids: Column) -> Column:
    """Return the MinHash of the member IDs, which heavily overlapping arrays tend to share."""
    hashes = F.transform(
        member_ids,
        lambda member_id: F.when(member_id.isNotNull(), F.xxhash64(member_id)),
    )
    return F.coalesce(F.array_min(hashes), F.lit(0))


def repartition_by_chamber(votings: DataFrame) -> DataFrame:
    """Co-locate votings that list the same members, splitting skewed partitions.

    Deduplication spreads a chamber's votings across all partitions. Each task would then see a
    member about once, so aggregating by member would shuffle every ballot.
    """
    return rebalance_by_key(votings, chamber_key(F.col("ballots.member_id")))


def mask_duplicate_ids(member_ids: Column) -> Column:
    """Replace duplicate IDs in the array with null, keeping the first occurrence of each."""
    sorted_entries = F.sort_array(
        F.transform(
            member_ids,
            lambda member_id, i: F.struct(member_id.alias("id"), i.alias("at")),
        )
    )
    previous_ids = F.slice(
        F.array_prepend(sorted_entries["id"], None), 1, F.array_size(member_ids)
    )
    masked_entries = F.zip_with(
        sorted_entries,
        previous_ids,
        lambda entry, previous_id: F.struct(
            entry["at"],
            F.when(~entry["id"].eqNullSafe(previous_id), entry["id"]).alias("id"),
        ),
    )
    has_duplicates = F.array_size(F.array_distinct(member_ids)) < F.array_size(
        member_ids
    )
    return F.when(has_duplicates, F.sort_array(masked_entries)["id"]).otherwise(
        member_ids
    )


def with_ballot_fields(
    votings: DataFrame, fields: Sequence[str], member_ids: Column | None = None
) -> DataFrame:
    """Prune each ballot struct to ``member_id`` and the given ``fields``."""
    # Selecting fields by name enables nested column pruning; whole structs would read every field.
    member_ids = F.col("ballots.member_id") if member_ids is None else member_ids
    field_arrays = [F.col(f"ballots.{field}").alias(field) for field in fields]
    return votings.withColumn(
        "ballots", F.arrays_zip(member_ids.alias("member_id"), *field_arrays)
    )


def _explode_ballots(
    votings: DataFrame, member_ids: Column, fields: Sequence[str]
) -> DataFrame:
    pruned = with_ballot_fields(votings, fields, member_ids)
    return explode_with_position(pruned, "ballots", "ballot_pos")


def all_ballots(votings: DataFrame, *fields: str) -> DataFrame:
    """Return one row per ballot: voting columns, ``ballot_pos``, ``member_id`` and ``fields``."""
    return _explode_ballots(votings, F.col("ballots.member_id"), fields)


def counted_ballots(votings: DataFrame, *fields: str) -> DataFrame:
    """Like :func:`all_ballots`, but keep only the first ballot per voting and non-null member."""
    ballots = _explode_ballots(
        votings, mask_duplicate_ids(F.col("ballots.member_id")), fields
    )
    return ballots.filter(F.isnotnull("member_id"))


def sort_ballots_by_club(votings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``voting_id``, ``extra_cols`` and the counted ``ballots`` as an array sorted by club.

    Each ballot contains ``club``, ``ballot_pos``, ``member_id`` and ``vote_code``.
    """
    ballots = F.arrays_zip(
        F.col("ballots.club").alias("club"),
        F.transform("ballots.club", lambda _, i: i).alias("ballot_pos"),
        mask_duplicate_ids(F.col("ballots.member_id")).alias("member_id"),
        F.col("ballots.vote_code").alias("vote_code"),
    )
    sorted_ballots = F.sort_array(
        F.filter(ballots, lambda ballot: ballot["member_id"].isNotNull())
    )
    return votings.select("voting_id", *extra_cols, sorted_ballots.alias("ballots"))


def split_ballots_by_club(df: DataFrame) -> DataFrame:
    """Split ballot arrays already sorted by club into one row per ``club``, including null.

    Unlike grouping exploded ballots, this holds one voting at a time and avoids a shuffle.
    """
    other_cols = [name for name in df.columns if name != "ballots"]
    ballots = F.col("ballots")

    def club_start_index(ballot: Column, i: Column) -> Column:
        return F.when(
            (i == 0) | ~ballot["club"].eqNullSafe(F.get(ballots, i - 1)["club"]), i
        )

    def slice_club(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_starts", i + 1), F.array_size(ballots))
        return F.slice(ballots, start + 1, end - start)

    starts = F.array_compact(F.transform(ballots, club_start_index))
    with_starts = df.withColumn("_starts", prevent_inlining(starts))
    exploded = with_starts.select(
        *other_cols, F.explode(F.transform("_starts", slice_club)).alias("ballots")
    )
    return exploded.withColumn("club", F.get(ballots, 0)["club"])
