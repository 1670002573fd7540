"""Data consistency checks and change tracking between scrapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions import votes
from rollcall.functions.dates import month_of
from rollcall.operators.ballots import mask_duplicate_ids, n_ballots
from rollcall.operators.ordering import runs, with_range_slices, with_previous
from rollcall.operators.records import current_votings, first_per_key, union_all


def tally_reconciliation(scrapes: DataFrame) -> DataFrame:
    """Find published tallies of current votings that are null or differ from the ballot counts."""
    codes = list(votes.LABELS)
    counts = F.array(
        *(votes.count_code(F.col("ballots.vote_code"), code) for code in codes)
    )
    votings = current_votings(scrapes.withColumn("counts", counts))
    count_by_code = {
        code: F.col("counts")[i].cast("bigint") for i, code in enumerate(codes)
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("tally"),
            F.col(name).alias("published"),
            sum(count_by_code[code] for code in tally_codes).alias("counted"),
        )
        for name, tally_codes in votes.TALLIED_CODES.items()
    ]
    return (
        votings.select("voting_id", F.inline(F.array(*comparisons)))
        .withColumn("difference", F.col("published") - F.col("counted"))
        .filter(~F.col("difference").eqNullSafe(0))
    )


def vote_number_gaps(votings: DataFrame) -> DataFrame:
    """Find ranges of missing vote numbers between 1 and each session's maximum.

    Many voting ids never get a page, but vote numbers are contiguous within a session. A gap
    therefore indicates votings that took place but are missing from the data.
    """
    vote_numbers = (
        votings.select("session_no", "vote_no")
        .dropna()
        .filter("vote_no > 0")
        .distinct()
    )
    lagged = with_previous(
        vote_numbers,
        by=["session_no"],
        order=["vote_no"],
        part=F.shiftright("vote_no", 16),
        values=["vote_no"],
    )
    gap_start = F.zeroifnull("previous.vote_no") + 1
    gap_end = F.col("vote_no") - 1
    return lagged.filter(gap_start <= gap_end).select(
        "session_no",
        gap_start.alias("first_vote_no"),
        gap_end.alias("last_vote_no"),
        (gap_end - gap_start + 1).alias("n_missing"),
    )


def compute_join_coverage(votings: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare monthly ballot counts before and after the joins, and count matches per lookup."""
    month = month_of("voted_at").alias("month")
    # title_count is non-null for every matched member, and elected_rank for every matched candidate.
    coverage_aggs = {
        "n_with_member": F.count("title_count"),
        "n_with_election": F.count("elected_rank"),
        "n_with_print": F.count("print_no"),
        "n_unknown_members": F.count_distinct(
            F.when(F.isnull("title_count"), F.col("member_id"))
        ),
    }
    pre_join_counts = votings.groupBy(month).agg(F.sum(n_ballots()).alias("n_before"))
    post_join_counts = facts.groupBy(month).agg(
        F.count("*").alias("n_after"),
        *(expr.alias(name) for name, expr in coverage_aggs.items()),
    )
    combined = union_all(
        [pre_join_counts.filter("n_before > 0"), post_join_counts]
    ).fillna(0)
    totals = combined.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    counts_match = (F.col("n_before") == F.col("n_after")).alias("ok")
    return totals.select("month", "n_before", "n_after", counts_match, *coverage_aggs)


def _ballots_by_member(ballots: Column) -> Column:
    """Map each member id to a struct containing the vote code of that member's first ballot."""
    entries = F.zip_with(
        mask_duplicate_ids(ballots["member_ids"]),
        ballots["codes"],
        lambda member_id, code: F.when(
            member_id.isNotNull(), F.struct(member_id, F.struct(code.alias("code")))
        ),
    )
    return F.map_from_entries(F.coalesce(F.array_compact(entries), F.array()))


def ballot_corrections(scrapes: DataFrame) -> DataFrame:
    """Find ballots that were added, removed or changed between consecutive scrapes of a voting."""
    scrape_keys = ["voting_id", "scraped_at"]
    pair_keys = [*scrape_keys, "previous_scraped_at"]
    lagged = with_previous(
        with_range_slices(scrapes.select(*scrape_keys).distinct(), scrape_keys),
        by=["voting_id"],
        order=["scraped_at"],
        part=F.col("_slice"),
        values=["scraped_at"],
    )
    scrape_pairs = lagged.select(
        *scrape_keys, F.col("previous.scraped_at").alias(pair_keys[-1])
    ).dropna()
    ballots = F.struct(
        F.col("ballots.member_id").alias("member_ids"),
        F.col("ballots.vote_code").alias("codes"),
    )
    snapshots = scrapes.select(
        "voting_id", F.col("scraped_at").alias("side"), ballots.alias("ballots")
    )
    snapshots = first_per_key(snapshots, ["voting_id", "side"], "side")
    exploded_pairs = scrape_pairs.withColumn(
        "side", F.explode(F.array("previous_scraped_at", "scraped_at"))
    )
    snapshot_pairs = (
        exploded_pairs.join(snapshots.hint("merge"), ["voting_id", "side"])
        .groupBy(*pair_keys)
        .agg(
            F.min_by("ballots", "side").alias("old"),
            F.max_by("ballots", "side").alias("new"),
        )
    )
    ballot_pairs = F.map_zip_with(
        _ballots_by_member(F.col("old")),
        _ballots_by_member(F.col("new")),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old, new = F.col("pair.old"), F.col("pair.new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        snapshot_pairs.filter(F.col("old") != F.col("new"))
        .select(*pair_keys, F.explode(ballot_pairs).alias("member_id", "pair"))
        .filter(~old.eqNullSafe(new))
        .select(
            *scrape_keys,
            "member_id",
            "previous_scraped_at",
            change_type.alias("change"),
            old["code"].alias("old_code"),
            new["code"].alias("new_code"),
        )
    )


def bio_history(member_scrapes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of member biographies.

    Each version is valid from its first scrape until the start of the next version.
    """
    content = F.struct(*schemas.MEMBER_CONTENT.names)
    scrapes = with_range_slices(member_scrapes.distinct(), ["member_id", "scraped_at"])
    return runs(scrapes, "member_id", ["scraped_at"], F.col("_slice"), content).select(
        "member_id",
        F.col("run_no").alias("version"),
        F.col("first_scraped_at").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("n_rows").alias("n_scrapes"),
        "state.*",
    )
