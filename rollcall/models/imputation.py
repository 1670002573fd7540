"""Impute missing votes.

The baseline is the vote distribution of the rest of the member's club, smoothed towards that of
the whole chamber. The model then learns per-member lifts: how much more often the member chose each
vote code than the baseline predicts, for each combination of most likely club and chamber vote.
Each known ballot is excluded from its own baseline (leave-one-out), so that training and prediction
use the same information.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import votes
from rollcall.operators.ballots import (
    split_ballots_by_club,
    repartition_by_chamber,
    sort_ballots_by_club,
)
from rollcall.operators.lookups import look_up
from rollcall.operators.records import prevent_inlining
from rollcall.workspace import COMPACT_PARQUET_OPTIONS, materialize_iteration

# Sorted lexicographically so that ties resolve to the smallest code.
_CODES = sorted(votes.CAST)

# Pseudocount, in ballots, for the prior that a member votes like their club.
_PRIOR_BALLOTS = 2

_CONTEXT_COLUMNS = ["member_id", "club_lean", "chamber_lean"]


class Imputation(NamedTuple):
    """Predictions for held-out ballots and absent members, plus one row of evaluation metrics."""

    held_out: DataFrame
    absent: DataFrame
    quality: DataFrame


def _training_vote_indicators() -> list[Column]:
    """Return one indicator per vote code, true if the ballot has that code and is not held out."""
    return [(F.col("vote_code") == code) & ~F.col("held_out") for code in _CODES]


def _most_likely_code(weights: list[Column]) -> Column:
    """Return the code with the highest weight, rounding to nine decimals for reproducibility."""
    rounded = F.array(*(F.floor(weight * 1e9 + 0.5) for weight in weights))
    return F.element_at(
        F.lit(_CODES), F.array_position(rounded, F.array_max(rounded)).cast("int")
    )


def _count_votes_by_club(votings: DataFrame, hold_out_every: int) -> DataFrame:
    """Return one row per voting and club, with its ballots and the club and chamber vote counts.

    Counts are per vote code and exclude held-out ballots.
    """
    modulus = F.lit(hold_out_every)

    def flag_held_out(ballot: Column) -> Column:
        is_sampled = (
            F.pmod(F.pmod("voting_id", modulus) + ballot["ballot_pos"], modulus) == 0
        )
        held_out = ballot["vote_code"].isin(_CODES) & is_sampled
        return ballot.withField("held_out", held_out).dropFields("ballot_pos")

    eligible = F.filter(
        "ballots", lambda ballot: ballot["vote_code"].isin(*_CODES, votes.ABSENT)
    )
    known_codes = F.filter("ballots", lambda ballot: ~ballot["held_out"])["vote_code"]
    counts = F.array(
        *(votes.count_code(known_codes, code).cast("bigint") for code in _CODES)
    )
    flagged = sort_ballots_by_club(votings).select(
        "voting_id",
        prevent_inlining(F.transform(eligible, flag_held_out)).alias("marked"),
    )
    chamber_counts = flagged.withColumnRenamed("marked", "ballots").withColumn(
        "in_chamber", counts
    )
    ballots = F.transform("ballots", lambda ballot: ballot.dropFields("club")).alias(
        "ballots"
    )
    return repartition_by_chamber(
        split_ballots_by_club(chamber_counts).select(
            "voting_id", counts.alias("in_club"), "in_chamber", ballots
        )
    )


def _with_vote_probabilities(club_counts: DataFrame) -> DataFrame:
    """Explode to one row per ballot and add each code's leave-one-out probability ``guess_<n>``."""
    ballots = club_counts.select(
        "voting_id", "in_club", "in_chamber", F.inline("ballots")
    )
    own_counts = [indicator.cast("int") for indicator in _training_vote_indicators()]

    def smoothed_probs(
        counts_col: str, priors: list[Column], prior_weight: int
    ) -> list[Column]:
        peer_counts = [
            F.col(counts_col)[i] - own_count for i, own_count in enumerate(own_counts)
        ]
        return [
            (count + prior) / (sum(peer_counts) + prior_weight)
            for count, prior in zip(peer_counts, priors)
        ]

    def name_columns(prefix: str, columns: list[Column]) -> dict[str, Column]:
        return {f"{prefix}_{i}": column for i, column in enumerate(columns)}

    chamber_probs = name_columns(
        "chamber", smoothed_probs("in_chamber", [F.lit(1)] * len(_CODES), len(_CODES))
    )
    club_probs = name_columns(
        "guess", smoothed_probs("in_club", list(map(F.col, chamber_probs)), 1)
    )
    top_codes = {
        "chamber_lean": _most_likely_code(list(map(F.col, chamber_probs))),
        "club_lean": _most_likely_code(list(map(F.col, club_probs))),
    }
    return (
        ballots.withColumns(chamber_probs)
        .withColumns(club_probs)
        .withColumns(top_codes)
    )


def predict_ballots(votings: DataFrame, hold_out_every: int = 10) -> Imputation:
    """Predict votes for absent members and for a held-out test set of cast ballots.

    A ballot is held out if ``voting_id + ballot_pos`` is divisible by ``hold_out_every``.
    """
    vote_code = F.col("vote_code")
    ballots = _with_vote_probabilities(
        materialize_iteration(
            _count_votes_by_club(votings, hold_out_every), **COMPACT_PARQUET_OPTIONS
        )
    )
    is_training = vote_code.isin(_CODES) & ~F.col("held_out")
    lifts = [
        (F.count_if(indicator) + _PRIOR_BALLOTS)
        / (F.sum(f"guess_{i}") + _PRIOR_BALLOTS)
        for i, indicator in enumerate(_training_vote_indicators())
    ]
    member_lifts = (
        ballots.filter(is_training)
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(F.array(*lifts).alias("lifts"))
    )
    weights = [
        F.col(f"guess_{i}") * F.coalesce(F.col("lifts")[i], F.lit(1.0))
        for i in range(len(_CODES))
    ]
    predictions = materialize_iteration(
        look_up(ballots.filter(~is_training), member_lifts, _CONTEXT_COLUMNS).select(
            "voting_id",
            "member_id",
            vote_code.alias("actual_code"),
            _most_likely_code(weights).alias("predicted_code"),
            "chamber_lean",
        )
    )
    actual = F.col("actual_code")
    test_predictions = predictions.filter(actual != votes.ABSENT)
    return Imputation(
        held_out=test_predictions.drop("chamber_lean"),
        absent=predictions.filter(actual == votes.ABSENT).drop(
            "actual_code", "chamber_lean"
        ),
        quality=test_predictions.agg(
            F.count("*").alias("n_scored"),
            F.avg((actual == F.col("predicted_code")).cast("int")).alias("accuracy"),
            F.avg((actual == F.col("chamber_lean")).cast("int")).alias(
                "majority_accuracy"
            ),
        ),
    )
