"""Deduplication, top-k and row numbering within groups, without shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.scratch import materialize, release


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    The remaining columns break ties from left to right, so the result does not depend on input order.
    """
    return _extreme_per_key(rows, keys, order_by, "max")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by ``order_by`` and then by the remaining columns."""
    return _extreme_per_key(rows, keys, order_by, "min")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit inside each input partition first, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k:d}").withColumn(
        rank_col, F.expr(f"bigint({rank_col})")
    )


def number_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    rank_col: str = "position",
) -> DataFrame:
    """Number all rows of each group from 1, ordered by ``block`` and then by ``order_by``.

    Each block is sorted independently. The group-wide window that computes offsets only sees per-block row counts.
    """
    with_block = rows.withColumn("_block", block)
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block")) - F.col(
        "count"
    )
    block_offsets = (
        with_block.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", offset.alias("_ahead"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    ranked = lookup(with_block, block_offsets, [*keys, "_block"], "inner").withColumn(
        rank_col, F.col("_ahead") + local_rank
    )
    return ranked.drop("_block", "_ahead")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str = "position",
    crowd: int = 100_000,
) -> DataFrame:
    """Number all rows of each group from 1, handling skew and any number of ties. Null is a valid key value.

    Group sizes are counted first. Groups with more than ``crowd`` rows are range-partitioned and sorted per partition.
    """
    keyed = rows.withColumn("_group", F.struct(*keys))
    skewed_keys = materialize(
        keyed.groupBy("_group").count().filter(F.col("count") > crowd).drop("count")
    )
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if skewed_keys.isEmpty():
        release(skewed_keys)
        return rows.withColumn(rank_col, row_number)
    unskewed, skewed = (
        lookup(keyed, skewed_keys, ["_group"], how)
        for how in ("left_anti", "left_semi")
    )
    # Tied rows need a unique id to be split across partitions. Materialize it so that task retries see the same ids.
    skewed = materialize(skewed.withColumn("_copy", F.monotonically_increasing_id()))
    partitioned = skewed.repartitionByRange("_group", *order_by, "_copy")
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    release(skewed)
    ranked = number_in_blocks(
        partitioned, ["_group"], F.col("_range"), order_by, rank_col
    ).drop("_copy", "_range")
    return unskewed.withColumn(rank_col, row_number).unionByName(ranked).drop("_group")


def _extreme_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    tie_breakers = [
        column for column in rows.columns if column not in (*keys, *order_by)
    ]
    sort_fields = ", ".join(f"`{column}`" for column in (*order_by, *tie_breakers))
    deduped = rows.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({sort_fields})) AS _winner")
    )
    return deduped.selectExpr(
        *(
            f"`{column}`" if column in keys else f"_winner.`{column}`"
            for column in rows.columns
        )
    )
