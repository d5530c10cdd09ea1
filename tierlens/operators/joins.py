"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` of any size.

    No join hint is used: adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits the
    skewed partitions of ``rows``. Splitting requires both inputs to come directly from a shuffle, which is not the case
    when the table was just aggregated by the same key. Adding the key's hash to the join condition prevents Spark from
    reusing that partitioning.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(on)}
    # Equal values of different types hash differently, so widen each key by coalescing with a null of the other type.
    left_keys = ", ".join(
        f"coalesce(`{key}`, CAST(NULL AS {right_types[key]}))" for key in on
    )
    right_keys = ", ".join(
        f"coalesce({key_aliases[key]}, CAST(NULL AS {left_types[key]}))" for key in on
    )
    join_condition = F.expr(
        " AND ".join(
            [
                *(f"`{key}` = {key_aliases[key]}" for key in on),
                f"hash({left_keys}) = hash({right_keys})",
            ]
        )
    )
    rows = rows.select(
        *on, *(f"`{name}`" for name in left_types if name not in key_aliases)
    )
    table = table.withColumnsRenamed(key_aliases)
    if how != "inner":
        return rows.join(table, join_condition, how).drop(*key_aliases.values())
    # Use a left join and a filter. In a plain inner join Spark may broadcast the left side, whose size it
    # underestimates after an explode. All matches for a hot key would then be processed in a single task.
    joined_df = rows.join(
        table.withColumn("_found", F.expr(f"hash({right_keys})")),
        join_condition,
        "left",
    )
    return joined_df.filter(f"_found <=> hash({left_keys})").drop(
        *key_aliases.values(), "_found"
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    num_salts: Column,
    salt_by: Column | str,
) -> DataFrame:
    """Inner join with salting, for high fan-out keys whose skew Spark cannot detect from input sizes.

    Each key is split into ``num_salts`` buckets; this expression must have the same value on both sides for that key.
    Each ``left_df`` row goes to one bucket by hashing ``salt_by``, and each ``right_df`` row is replicated to all.
    """
    salted_df = left_df.withColumn("_slice", hash_salt(salt_by, num_salts))
    replicated_df = right_df.withColumn("_slice", explode_salts(num_salts))
    return salted_df.join(replicated_df, [*on, "_slice"]).drop("_slice")


def hash_salt(salt_by: Column | str, num_salts: Column) -> Column:
    """Hash a value to a salt bucket. Unlike a random salt, this is deterministic across task retries."""
    return F.pmod(F.xxhash64(salt_by), num_salts.cast("long"))


def explode_salts(num_salts: Column) -> Column:
    """Generate one row per salt value, from 0 to ``num_salts - 1``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts.cast("long") - 1))
