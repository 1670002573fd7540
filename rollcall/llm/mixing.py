"""Mix sources to match target weights as closely as possible without splitting documents.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget,
its documents are counted by exact size, a bounded knapsack sets a quota for each size, and a seeded
ordering selects the documents. Only the size histogram is collected in a single task, and a source
of ``n`` words has fewer than ``sqrt(2 n)`` distinct sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.budgets import fill_budget
from rollcall.llm.steps import materialize, select_documents, text_or_empty
from rollcall.llm.words import WORD_PATTERN
from rollcall.operators.lookups import look_up
from rollcall.operators.ordering import with_running_total


def _row_key() -> Column:
    return F.xxhash64(F.isnull("source"), "source", text_or_empty())


def _source_join_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    sources = docs.select("source", F.lit(0).alias("all")).distinct()
    order = [F.asc_nulls_last("source")]
    ranked = with_running_total(sources, "place", F.lit(1), ["all"], order)
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("place") - 1) % len(cycle)].alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale, capped by its repeat limit."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        n_capped, remaining_budget, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _allocate_quotas(seed: int, histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("size")
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    quotas = fill_budget(
        sizes, counts, histogram["budget"][0].as_py(), np.random.default_rng(seed)
    )
    return histogram.select(["source_no", "size"]).append_column(
        "quota", pa.array(quotas)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A ``share`` of the corpus size is allocated in proportion to the ``weight`` of each ``source`` in
    ``weights``. Targets are capped at ``max_repeats`` times the source size, and the excess is
    redistributed by weight. ``size`` measures a document and defaults to its word count. Each output
    row has ``doc_id``, ``size``, ``source_size``, its source's ``target``, the sampled size
    ``taken``, ``copies``, ``source`` and a content hash ``key``. The result is deterministic for the
    same rows and ``seed``.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null or empty texts have size 0 and are included only
    in full epochs. Documents are never truncated. Duplicate rows count as separate documents, and
    null or duplicate ids are allowed. Other columns are ignored, and an empty table returns no rows.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", _source_join_key(), _row_key().alias("key"), size)
    )

    weight = F.greatest(F.sum(F.col("weight").cast("double")), F.lit(0)).alias("weight")
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights.groupBy(_source_join_key()).agg(weight), "origin", "left"
    ).fillna(0)
    sources = materialize(
        sources.withColumn("source_no", F.monotonically_increasing_id())
    )
    target_size = F.round("target").cast("long")
    budget = F.coalesce(F.try_mod(target_size, "source_size"), F.lit(0))
    epochs = ((target_size - budget) / F.greatest("source_size", F.lit(1))).cast("long")
    sources = _with_targets(sources, share, max_repeats)
    doc_sizes = look_up(
        doc_sizes, sources.withColumns({"budget": budget, "epochs": epochs}), "origin"
    )

    histogram = (
        doc_sizes.filter("size > 0").groupBy("source_no", "budget", "size").count()
    )
    quotas = histogram.groupBy("source_no").applyInArrow(
        lambda group: _allocate_quotas(seed, group),
        "source_no long, size long, quota long",
    )
    with_sort_key = doc_sizes.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "key")
    )
    ranked = with_running_total(
        with_sort_key, "rank", F.lit(1), ["source_no", "size"], ["lot", "doc_id"]
    )
    copies = F.col("epochs") + F.when(F.col("rank") <= F.col("quota"), 1).otherwise(0)
    return look_up(ranked, quotas, ["source_no", "size"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "key",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row, with all its columns, as many times as :func:`plan_mix` specifies."""
    return select_documents(docs, plan_mix(docs, weights, **options), _row_key())
