"""Approximate aggregations using fixed-size sketches that merge across tasks and periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import votes
from rollcall.functions.dates import month_of, format_month
from rollcall.operators.ballots import all_ballots

# 2**14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_member_sketches(votings: DataFrame) -> DataFrame:
    """Count ballots and build a HyperLogLog sketch of members per month and known vote code."""
    dated = votings.filter(F.isnotnull("voted_at")).withColumn(
        "month", format_month("voted_at")
    )
    return (
        all_ballots(dated, "vote_code")
        .filter(F.isnotnull("member_id") & F.col("vote_code").isin(*votes.LABELS))
        .groupBy("month", "vote_code")
        .agg(
            F.count("*").alias("n_ballots"),
            F.hll_sketch_agg("member_id", _SKETCH_BITS).alias("members"),
        )
    )


def estimate_active_members(sketches: DataFrame) -> DataFrame:
    """Sum ballots and estimate distinct members per vote code and period (month, year, ``all``)."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "vote_code")
        .agg(
            F.sum("n_ballots").alias("n_ballots"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("n_members"),
        )
    )


def estimate_support_quantiles(
    votings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate monthly percentiles of support (``n_for / n_present``) from published tallies."""
    support = F.col("n_for") / F.col("n_present")
    fractions = [percentile / 100 for percentile in percentiles]
    monthly = (
        votings.dropna(subset=["voted_at", "n_for"])
        .filter(F.col("n_present") > 0)
        .groupBy(month_of("voted_at").alias("month"))
        .agg(
            F.count("*").alias("n_votings"),
            F.percentile_approx(support, fractions, _QUANTILE_ACCURACY).alias(
                "supports"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "supports"))
    exploded = monthly.select(
        "month", "n_votings", quantiles.alias("percentile", "support")
    )
    return exploded.select("month", "percentile", "n_votings", "support")
