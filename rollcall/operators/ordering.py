"""Ordered window operations for groups too large for a single task.

A window function processes a whole group in one task. These operators split each group into
contiguous slices, process the slices in parallel, and combine the results using one or two
summary or boundary rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.workspace import materialize


def with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal slices and add the partition ID as ``_slice``.

    Unlike hourly or daily buckets, range partitions also split bursts of rows. Rows that tie in
    ``order`` share a slice. The result is materialized because Spark samples the range boundaries
    and could choose different ones on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    by: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the inclusive running total of ``amount`` per group. The ``by`` keys must be non-null.

    Range partitioning keeps the slices evenly sized, regardless of group skew.
    """
    sliced = with_range_slices(df.withColumn("_amount", amount), [*by, *order])
    slice_key = [*by, "_slice"]
    cumulative_slice_total = F.sum("_amount").over(
        Window.partitionBy(*by).orderBy("_slice")
    )
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *slice_key, (cumulative_slice_total - F.col("_amount")).alias("_offset")
        )
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    local_running_total = F.sum("_amount").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + local_running_total
    return sliced.join(offsets, slice_key, "left").select(
        *df.columns, total.alias(name)
    )


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the one-based row number within each group."""
    numbered = with_running_total(df, "position", F.lit(1), by, order)
    return numbered.withColumn("position", F.col("position").cast("int"))


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    part: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``values``, or null for a group's first row.

    ``part`` assigns each row to a slice and must be non-decreasing in ``order``.
    """
    value = F.struct(*values)
    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    lagged = df.withColumn("_slice", part).withColumns(
        {
            "previous": F.lag(value).over(slice_window),
            "_more": F.lead(F.lit(True)).over(slice_window),
        }
    )
    # Only the first and last rows of each slice go into the group-wide window partition.
    is_interior = F.isnotnull("previous") & F.isnotnull("_more")
    boundary_window = Window.partitionBy(
        *by, F.when(is_interior, F.col("_slice"))
    ).orderBy(*order)
    previous = F.coalesce("previous", F.lag(value).over(boundary_window))
    return lagged.select(*df.columns, previous.alias("previous"))


def _pieces(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the run segments within each key and ``part``, numbered from 1 in ``piece``."""
    slice_window = Window.partitionBy(key, "part").orderBy(*order)
    state = F.col("state")
    window_cols = {
        "row_no": F.row_number().over(slice_window),
        "opens": ~state.eqNullSafe(F.lag(state).over(slice_window)),
        "closes": ~state.eqNullSafe(F.lead(state).over(slice_window)),
        "next_time": F.lead(order[0]).over(slice_window),
    }
    boundaries = df.withColumns(window_cols).filter("opens OR closes")
    return (
        boundaries.withColumn("piece", F.count_if("opens").over(slice_window))
        .groupBy(key, "part", "piece", "state")
        .agg(
            *(F.min_by(name, "row_no").alias(f"first_{name}") for name in order),
            *(F.max_by(name, "row_no").alias(f"last_{name}") for name in order),
            F.max_by("next_time", "row_no").alias("next_time"),
            (F.max("row_no") - F.min("row_no") + 1).alias("n_rows"),
        )
    )


def runs(
    df: DataFrame, key: str, order: Sequence[str], part: Column, state: Column
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``state`` (gaps and islands).

    ``order`` must start with a non-null time column and be unique within a key. ``part`` assigns
    each row to a slice and must be non-null and non-decreasing in ``order``. The result has one row
    per run, with the key, a one-based ``run_no``, ``state``, ``previous_state``, ``n_rows``,
    ``n_parts``, ``first_<c>`` and ``last_<c>`` for each ``order`` column, and ``next_time``, the
    start time of the next run.
    """
    start_time_col = f"first_{order[0]}"
    states = df.select(key, *order, part.alias("part"), state.alias("state"))
    segments = materialize(_pieces(states, key, order))
    slice_summaries = segments.groupBy(key, "part").agg(
        F.max("piece").alias("n_pieces"),
        F.min(start_time_col).alias("opened_at"),
        F.min_by("state", "piece").alias("opening"),
        F.max_by("state", "piece").alias("closing"),
    )
    key_window = Window.partitionBy(key).orderBy("part")
    prev_slice_state = F.lag("closing").over(key_window)
    n_new_runs = F.col("n_pieces") - F.col("opening").eqNullSafe(prev_slice_state).cast(
        "int"
    )
    slice_context = slice_summaries.select(
        key,
        "part",
        (F.sum(n_new_runs).over(key_window) - F.col("n_pieces")).alias("offset"),
        prev_slice_state.alias("part_before"),
        F.lead("opened_at").over(key_window).alias("part_after"),
    )
    prev_segment_state = F.lag("state").over(
        Window.partitionBy(key, "part").orderBy("piece")
    )
    # Force a sort-merge join: the planner cannot size exploded arrays and might pick a broadcast.
    joined = segments.join(
        slice_context.hint("merge"), [key, "part"], "left"
    ).withColumns(
        {
            "run_no": (F.col("offset") + F.col("piece")).cast("int"),
            "previous_state": F.coalesce(prev_segment_state, "part_before"),
            "next_time": F.coalesce("next_time", "part_after"),
        }
    )
    first_segment_cols = ["previous_state", *(f"first_{name}" for name in order)]
    last_segment_cols = ["next_time", *(f"last_{name}" for name in order)]
    return joined.groupBy(key, "run_no", "state").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_parts"),
        *(F.min_by(name, "part").alias(name) for name in first_segment_cols),
        *(F.max_by(name, "part").alias(name) for name in last_segment_cols),
    )
