"""Exact similarity joins that generate candidates with equi-joins instead of comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup, salted_join
from tierlens.scratch import materialize

ROWS_PER_SLICE = 1_000

# Floating-point tolerance, so that a product such as 0.8 * 15 does not exceed its exact integer value.
_EPSILON = 1e-9


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all string pairs from two single-column DataFrames with a Levenshtein ``distance`` of 0 or 1.

    Joins on deletion variants: matching strings become equal when at most one character is deleted from each, and only
    a bounded number of distinct strings can share a variant.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    return (
        _with_deletion_variants(left.distinct(), left_col)
        .join(_with_deletion_variants(right.distinct(), right_col), "variant")
        .select(
            left_col,
            right_col,
            F.levenshtein(left_col, right_col, 1).cast("long").alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``id_1`` < ``id_2`` with Jaccard ``similarity`` >= ``threshold`` and their ``shared`` count.

    ``sets`` has a unique ``id`` and an array of ``items``; empty sets match nothing. Identical sets are deduplicated
    to their lowest id for the comparison, then expanded back to all ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    canonical = sets.select(
        "id", F.sort_array(F.array_distinct("items")).alias("items")
    )
    sets = materialize(canonical).filter(F.size("items") > 0)
    unique = materialize(
        sets.groupBy("items").agg(
            F.min("id").alias("set"), F.count("*").alias("copies")
        )
    )

    self_pairs = unique.filter("copies > 1").select(
        F.col("set").alias("set_1"), F.col("set").alias("set_2")
    )
    pairs = _candidate_pairs(unique, threshold).unionByName(self_pairs)
    for side in (1, 2):
        pairs = lookup(
            pairs,
            _suffix_columns(unique.select("set", "items"), side),
            [f"set_{side}"],
            "inner",
        )
    overlap = F.size(F.array_intersect("items_1", "items_2")).cast("long")
    similarity = overlap / (F.size("items_1") + F.size("items_2") - overlap)
    pairs = pairs.select(
        "set_1", "set_2", overlap.alias("shared"), similarity.alias("similarity")
    )
    pairs = pairs.filter(F.col("similarity") >= threshold)

    # The first expansion yields one row per duplicate; the second fans those out again, so its hot keys are salted.
    members = lookup(sets, unique, ["items"], "inner").select("id", "set", "copies")
    pairs = lookup(
        pairs, _suffix_columns(unique.select("set", "copies"), 2), ["set_2"], "inner"
    )
    pairs = lookup(
        _suffix_columns(members.drop("copies"), 1), pairs, ["set_1"], "inner"
    )
    num_salts = F.ceil(F.col("copies_2") / ROWS_PER_SLICE)
    return (
        salted_join(
            pairs, _suffix_columns(members, 2), ["set_2", "copies_2"], num_salts, "id_1"
        )
        .filter("set_1 != set_2 OR id_1 < id_2")
        .select(
            F.least("id_1", "id_2").alias("id_1"),
            F.greatest("id_1", "id_2").alias("id_2"),
            "shared",
            "similarity",
        )
    )


def _candidate_pairs(unique: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs of distinct sets by prefix filtering, with no false negatives.

    With items sorted by ascending frequency, similar sets must share an item in their prefixes, so common items rarely
    enter the join (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    """
    postings = unique.select("set", F.explode("items").alias("item"))
    frequencies = postings.groupBy("item").agg(F.count("*").alias("frequency"))
    ranked_postings = (
        lookup(postings, frequencies, ["item"], "inner")
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(F.struct("frequency", "item"))).alias("items"))
        .select(
            "set",
            F.size("items").alias("size"),
            F.posexplode("items").alias("index", "entry"),
        )
        .select(
            "entry.*",
            "set",
            "size",
            (F.col("size") - F.col("index")).alias("remaining"),
        )
    )
    # Required overlap as a fraction of the pair's summed sizes. Enough items must remain from the first shared item on.
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    index_prefixes = ranked_postings.filter(
        F.col("remaining") >= 2 * min_overlap_ratio * F.col("size")
    )
    probe_prefixes = ranked_postings.filter(
        F.col("remaining") >= (threshold - _EPSILON) * F.col("size")
    )
    join_keys = ["item", "frequency"]
    num_salts = F.ceil(F.col("frequency") / ROWS_PER_SLICE)
    return (
        salted_join(
            _suffix_columns(probe_prefixes, 2, keep=join_keys),
            _suffix_columns(index_prefixes, 1, keep=join_keys),
            join_keys,
            num_salts,
            "set_2",
        )
        .filter("size_1 < size_2 OR (size_1 = size_2 AND set_1 < set_2)")
        .filter(
            F.least("remaining_1", "remaining_2")
            >= min_overlap_ratio * (F.col("size_1") + F.col("size_2"))
        )
        .select("set_1", "set_2")
        .distinct()
    )


def _with_deletion_variants(texts: DataFrame, column: str) -> DataFrame:
    """Explode to one row per hashed deletion ``variant``. Deleting past the end yields the original string."""

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(column, F.lit(""), position, 1))

    variants = F.transform(F.sequence(F.lit(1), F.length(column) + 1), hash_deletion)
    return texts.withColumn("variant", F.explode(F.array_distinct(variants)))


def _suffix_columns(
    df: DataFrame, suffix: int, keep: list[str] | None = None
) -> DataFrame:
    return df.toDF(
        *(
            column if column in (keep or []) else f"{column}_{suffix}"
            for column in df.columns
        )
    )
