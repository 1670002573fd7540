"""Fuzzy matching of member names and print titles.

Both similarity joins generate candidate pairs from blocking keys that every true match must share,
then verify the full texts. This avoids both false negatives and an all-pairs comparison within a
party or agenda.
"""

from fractions import Fraction
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.analytics.agenda import print_titles
from rollcall.functions.text import fold_name, last_token, words
from rollcall.operators.lookups import look_up
from rollcall.operators.records import first_per_key
from rollcall.workspace import materialize

MAX_EDITS = 2
_NAME_SEGMENTS = 6
_MAX_SIGNATURE_WORDS = 3
_PRINTS_PER_TILE = 250


def _with_normalized_name(people: DataFrame, output_col: str) -> DataFrame:
    name = F.concat("first_name", F.lit(" "), last_token(F.col("last_name")))
    valid_people = people.filter(F.isnotnull("party") & name.isNotNull())
    return valid_people.withColumn(output_col, fold_name(name))


def _name_blocking_keys(name: Column, growths: tuple[int, ...]) -> Column:
    """Generate blocking keys by hashing the name with each possible pair of segments removed.

    Two edits affect at most two segments of a candidate's name; the others are unchanged but may
    shift. The probe side tries every length change in ``growths`` for each removed segment.
    """
    split_specs = [
        f"array({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(_NAME_SEGMENTS), 2)
        for first_delta, second_delta in product(growths, repeat=2)
    ]

    def build_key(split_spec: Column) -> Column:
        first, second, middle_shift, tail_shift = (split_spec[i] for i in range(4))
        indexed_length = F.length(name) - tail_shift

        def segment_offset(segment: Column) -> Column:
            return (segment * indexed_length / _NAME_SEGMENTS).cast("int")

        middle_length = segment_offset(second) - segment_offset(first + 1)
        return F.xxhash64(
            indexed_length,
            first,
            second,
            F.left(name, segment_offset(first)),
            F.substr(name, segment_offset(first + 1) + middle_shift + 1, middle_length),
            F.substr(name, segment_offset(second + 1) + tail_shift + 1),
        )

    return F.explode(
        F.array_distinct(
            F.transform(F.expr(f"array({', '.join(split_specs)})"), build_key)
        )
    )


def suggest_candidates(unmatched: DataFrame, elections: DataFrame) -> DataFrame:
    """Find each member's closest same-party candidate within edit distance 2, ignoring accents."""
    lineage_cols = ["file_name", "row_no"]
    members = materialize(
        _with_normalized_name(unmatched, "name").select("member_id", "party", "name")
    )
    member_names = members.select("party", "name").distinct()
    candidates = first_per_key(
        _with_normalized_name(elections, "candidate"),
        ["party", "candidate"],
        *lineage_cols,
    )
    probes = member_names.withColumn(
        "key", _name_blocking_keys(F.col("name"), growths=(-1, 0, 1))
    )
    index = candidates.withColumn(
        "key", _name_blocking_keys(F.col("candidate"), growths=(0,))
    )
    pairs = probes.join(index.hint("merge"), ["party", "key"])
    scored_pairs = pairs.withColumn(
        "distance", F.levenshtein("name", "candidate", MAX_EDITS)
    )
    best_matches = first_per_key(
        scored_pairs.filter("distance >= 0"),
        ["party", "name"],
        "distance",
        *lineage_cols,
    )
    return look_up(members, best_matches, ["party", "name"], "inner").select(
        "member_id",
        *lineage_cols,
        F.col("last_name").alias("candidate_last_name"),
        "distance",
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ``ceil(size * fraction)`` as an integer column."""
    return F.ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _signature_word_count(size: Column) -> Column:
    """Return the number of words per signature, given the ``size`` of the smaller set in a pair.

    Large sets use shorter signatures to limit the number of word combinations.
    """
    max_words = F.least(size, F.lit(_MAX_SIGNATURE_WORDS))
    return F.when(size > 160, 1).when(size > 40, 2).otherwise(max_words)


def _build_signatures(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix-filter signatures by hashing combinations of each set's rarest words.

    Similar sets differ in few words, so their rarest shared words fall in a short prefix of each
    set when sorted by frequency. Combining several words keeps buckets small even with a small
    vocabulary. ``skipped`` counts the rarer words that were passed over to form a signature.
    """
    occurrences = word_sets.select("set_id", F.explode("words").alias("word"))
    sorted_sets = (
        look_up(occurrences, occurrences.groupBy("word").count(), "word")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "rest"
            )
        )
    )
    size, depth = F.col("size"), F.col("depth")
    min_overlap = _ceil_fraction(size, threshold)
    depths = F.sequence(_signature_word_count(min_overlap), _signature_word_count(size))
    signatures = (
        sorted_sets.withColumn("size", F.size("rest"))
        .withColumn("depth", F.explode(depths))
        .withColumn("rest", F.slice("rest", 1, size - min_overlap + depth))
        .withColumns({"signature": depth.cast("bigint"), "skipped": F.lit(0)})
    )
    for n_selected in range(_MAX_SIGNATURE_WORDS):
        next_words = F.when(depth > n_selected, F.col("rest")).otherwise(
            F.array(F.lit(""))
        )
        signatures = signatures.select(
            "*", F.posexplode(next_words).alias("at", "word")
        ).select(
            "set_id",
            size,
            depth,
            F.slice("rest", F.col("at") + 2, size).alias("rest"),
            F.xxhash64("signature", "word").alias("signature"),
            (F.col("skipped") + F.col("at")).alias("skipped"),
        )
    return signatures.drop("rest")


def _find_similar_sets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find distinct sets ``set_a`` and ``set_b`` whose Jaccard ``similarity`` meets ``threshold``."""
    signatures = materialize(_build_signatures(word_sets, threshold))
    size = F.col("size")
    # The smaller set in a pair allows fewer unmatched words, so it gets a tighter prefix filter.
    # This keeps titles that only share a template out of the same bucket.
    max_skipped = size - _ceil_fraction(size, 2 * threshold / (1 + threshold))
    smaller_set_signatures = signatures.filter(
        (F.col("skipped") <= max_skipped)
        & (F.col("depth") == _signature_word_count(size))
    )
    a, b = (F.struct(size, "set_id").alias(side) for side in "ab")
    pairs = (
        smaller_set_signatures.select("signature", a)
        .join(signatures.select("signature", b).hint("merge"), "signature")
        .filter(F.col("a") < F.col("b"))
        .filter(F.col("a.size") >= _ceil_fraction(F.col("b.size"), threshold))
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
        .distinct()
    )
    for side in "ab":
        pairs = look_up(
            pairs, word_sets.toDF(f"set_{side}", f"words_{side}"), f"set_{side}"
        )
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    matches = pairs.filter(intersection_size >= _ceil_fraction(union_size, threshold))
    return matches.select(
        "set_a", "set_b", (intersection_size / union_size).alias("similarity")
    )


def _expand_print_pairs(
    set_pairs: DataFrame, word_sets: DataFrame, prints: DataFrame
) -> DataFrame:
    """Expand set pairs into print pairs ``a`` and ``b``, emitting each within-set pair only once.

    Each set's prints are split into tiles, and tile pairs are spread across all tasks to avoid skew.
    """
    spark = word_sets.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tile_counts = word_sets.select(
        "set_id", F.ceil(F.col("count") / _PRINTS_PER_TILE).alias("n_tiles")
    )
    tiles = (
        look_up(prints, tile_counts, "set_id")
        .groupBy("set_id", F.pmod(F.xxhash64("print_no"), "n_tiles"))
        .agg(F.sort_array(F.collect_list("print_no")))
    )
    tiles, pairs = materialize(tiles), set_pairs
    for side, first_tile_sql in {"a": "0", "b": "IF(set_a = set_b, tile_a, 0)"}.items():
        tile_index = F.explode(F.sequence(F.expr(first_tile_sql), F.col("n_tiles") - 1))
        pairs = look_up(
            pairs, tile_counts.toDF(f"set_{side}", "n_tiles"), f"set_{side}"
        )
        # Repartition explicitly: the rows are tiny, so AQE would coalesce them into one partition.
        pairs = (
            pairs.withColumn(f"tile_{side}", tile_index)
            .drop("n_tiles")
            .repartition(n_partitions)
        )
    for side in "ab":
        join_keys = [f"set_{side}", f"tile_{side}"]
        pairs = look_up(
            pairs, tiles.toDF(*join_keys, f"prints_{side}"), join_keys, "inner"
        )
    is_diagonal = F.expr("set_a = set_b AND tile_a = tile_b")
    remaining_prints = F.slice("prints_b", F.col("at") + 2, F.size("prints_b"))
    left_exploded = pairs.repartition(n_partitions).select(
        "*", F.posexplode("prints_a").alias("at", "a")
    )
    right_prints = F.when(is_diagonal, remaining_prints).otherwise(F.col("prints_b"))
    return left_exploded.withColumn("b", F.explode(right_prints))


def find_resubmitted_prints(
    voting_prints: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find print pairs whose title word sets have a Jaccard similarity of at least ``threshold``.

    Identical word sets are deduplicated for the similarity join, then expanded back into prints.
    """
    word_set = F.array_sort(F.array_distinct(words(F.col("title"))))
    tokenized = print_titles(voting_prints).select("print_no", word_set.alias("words"))
    set_id = F.unhex(F.sha2(F.array_join("words", " "), 256))
    prints = materialize(tokenized.withColumn("set_id", set_id)).filter(
        F.size("words") > 0
    )
    word_sets = materialize(prints.groupBy("set_id", "words").count())
    exact_matches = word_sets.filter("count > 1").select("set_id", "set_id", F.lit(1.0))
    set_pairs = _find_similar_sets(word_sets.drop("count"), threshold).union(
        exact_matches
    )
    return _expand_print_pairs(set_pairs, word_sets, prints).select(
        F.least("a", "b").alias("print_a"),
        F.greatest("a", "b").alias("print_b"),
        "similarity",
    )
