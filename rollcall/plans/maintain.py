"""Incremental table maintenance jobs. Each is idempotent and safe to restart if interrupted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions import votes
from rollcall.functions.dates import format_month
from rollcall.operators.ballots import flatten_ballots
from rollcall.operators.merge import BallotTable, changes_to, put
from rollcall.operators.records import (
    current_votings,
    first_per_key,
    rebalance_by_key,
    union_all,
)
from rollcall.sources.partitioned import BucketedTable, PartitionedTable
from rollcall.workspace import materialize, materialize_records, run_concurrently


def votings_store(spark: SparkSession, output_dir: str) -> BucketedTable:
    """Return the target table for :func:`upsert_votings`."""
    return BucketedTable(spark, f"{output_dir}/votings", schemas.VOTINGS, "voting_id")


def members_store(spark: SparkSession, output_dir: str) -> BucketedTable:
    """Return the target table for :func:`upsert_members`."""
    return BucketedTable(spark, f"{output_dir}/members", schemas.MEMBERS, "member_id")


def monthly_ballots(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the target table for :func:`refresh_ballots`, partitioned by month."""
    schema = schemas.struct(schemas.FLAT_BALLOTS, month=schemas.TEXT)
    return PartitionedTable(spark, f"{output_dir}/ballots", schema, "month")


def _merge(
    store: BucketedTable,
    initial: DataFrame | None,
    incoming: DataFrame,
    *stored_cols: str,
) -> DataFrame:
    """Initialize the store if needed, upsert the incoming records and return the applied changes."""

    def initialize_store() -> None:
        if initial is not None and not store.exists():
            store.load(store.with_bucket(initial).hint("rebalance", "bucket"))

    _, records = run_concurrently(
        store.spark, initialize_store, lambda: materialize_records(incoming)
    )
    changes = changes_to(store, records, *stored_cols)
    put(store, changes)
    return changes


def upsert_votings(
    incoming: DataFrame, output_dir: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert full records into ``votings``, replacing a row only with a strictly newer one.

    If the table does not exist, it is initialized from ``initial``. Returns the merged table with
    this run's ``action`` for each row: ``inserted``, ``updated`` or ``kept``.
    """
    store = votings_store(incoming.sparkSession, output_dir)
    changes = _merge(store, initial, incoming)
    action = F.when(F.isnull("stored"), "inserted").otherwise("updated")
    actions = changes.select("voting_id", action.alias("action"))
    return (
        store.read()
        .drop("bucket")
        .join(actions, "voting_id", "left")
        .fillna({"action": "kept"})
    )


def upsert_members(
    sources: dict[str, DataFrame], output_dir: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert full records from named sources into ``members``, keeping the latest per member.

    Ties prefer the stored record, then the sources in the order given. If the table does not exist,
    it is initialized from ``initial``. Returns the merged table with each row's ``source`` and this
    run's ``action``: ``inserted``, ``changed`` or ``same``.
    """
    incoming = union_all(
        members.select(*schemas.MEMBERS.names, F.lit(source).alias("source"))
        for source, members in sources.items()
    )
    store = members_store(incoming.sparkSession, output_dir)
    precedence = F.array_position(F.lit(list(sources)), F.col("source"))
    latest = first_per_key(incoming, ["member_id"], F.desc("scraped_at"), precedence)
    content_cols = schemas.MEMBER_CONTENT.names
    changes = _merge(store, initial, latest, *content_cols)
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(
            F.struct(*content_cols) != F.col("stored").dropFields("scraped_at"),
            "changed",
        )
        .otherwise("same")
    )
    actions = changes.select("member_id", "source", action.alias("action"))
    merged = store.read().drop("bucket").join(actions, "member_id", "left")
    return merged.fillna({"source": "store", "action": "same"})


def apply_to_ballots(scrapes: DataFrame, output_dir: str) -> list[str]:
    """Merge ``scrapes`` into the ``ballots`` table and return the rewritten month partitions."""
    month = F.coalesce(format_month("voted_at"), F.lit("unknown"))
    table = BallotTable(monthly_ballots(scrapes.sparkSession, output_dir), month)
    # Rebalance by month before flattening so that each task does not write a file for every month.
    return table.apply(
        current_votings(scrapes),
        lambda votings, _: flatten_ballots(rebalance_by_key(votings, month)),
    )


def refresh_ballots(scrapes: DataFrame, output_dir: str) -> DataFrame:
    """Like :func:`apply_to_ballots`, but return each month's ballot counts before and after."""
    table = monthly_ballots(scrapes.sparkSession, output_dir)
    counts_before = materialize(
        table.read().groupBy("month").agg(F.count("*").alias("n_before"))
    )
    rewritten_months = apply_to_ballots(scrapes, output_dir)
    counts_after = (
        table.read()
        .groupBy("month")
        .agg(
            F.count("*").alias("n_after"),
            F.count_if(F.col("vote_code") == votes.FOR).alias("n_for_after"),
        )
    )
    counts = counts_before.join(counts_after, "month", "full").fillna(0)
    return counts.withColumn("rewritten", F.col("month").isin(rewritten_months))
