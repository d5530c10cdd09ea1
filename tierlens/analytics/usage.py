"""Usage distributions and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.tiers import format_of, generation_of
from tierlens.operators.joins import lookup
from tierlens.operators.periods import compare_periods
from tierlens.operators.ranking import top_per_group
from tierlens.plans.marts import TYPE_COLUMNS
from tierlens.plans.matching import join_pokemon, join_pokemon_not_null
from tierlens.scratch import materialize
from tierlens.sources.tables import SERIES_KEY, SNAPSHOT_KEY

UNKNOWN = "unknown"

_SHIFT_COLUMNS = (
    "month",
    "prev_month",
    "usage_pct",
    "prev_usage_pct",
    "usage_pct_delta",
    "rank",
    "rank_change",
)


def meta_shifts(trends: DataFrame, tier: str, k: int) -> DataFrame:
    """Return the ``k`` largest absolute usage changes across all months of one tier, in descending order."""
    changes = trends.filter((F.col("tier") == tier) & F.col("prev_month").isNotNull())
    return (
        changes.select("pokemon_name", "tier", *_SHIFT_COLUMNS)
        .orderBy(*_shift_sort_order())
        .limit(k)
    )


def meta_shifts_by_tier(trends: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest absolute usage changes per tier."""
    shifts = top_per_group(
        trends.filter(F.col("prev_month").isNotNull()), ["tier"], _shift_sort_order(), k
    )
    return shifts.select("tier", "position", "pokemon_name", *_SHIFT_COLUMNS)


def cross_generation(
    usage: DataFrame, tier_name: str, max_rank: int, min_generations: int, k: int
) -> DataFrame:
    """Return the ``k`` entities that reach a format's top ranks in the most generations, with per-generation stats.

    Mean usage includes only months ranked within ``max_rank``. It is rounded to nine decimals and then to three, so
    that floating-point summation order cannot change the result at a rounding boundary.
    """
    count_column = f"gens_in_top_{max_rank}"
    return (
        usage.filter((format_of("tier") == tier_name) & (F.col("rank") <= max_rank))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("rank").alias("best_rank"),
            F.round(F.round(F.avg("usage_pct"), 9), 3).alias("avg_usage_pct"),
        )
        .withColumn("generation", generation_of("tier"))
        .groupBy("pokemon_name")
        .agg(
            F.size(F.collect_set("generation")).cast("long").alias(count_column),
            F.sort_array(
                F.collect_list(F.struct("generation", "best_rank", "avg_usage_pct"))
            ).alias("gen_details"),
        )
        .filter(F.col(count_column) >= min_generations)
        .orderBy(F.desc(count_column), "pokemon_name")
        .limit(k)
    )


def snapshot_turnover(usage: DataFrame) -> DataFrame:
    """Count new, departed and retained entities between a tier's observed months, and sum absolute usage changes."""
    prev_usage, current_usage = (
        F.coalesce(f"{period}.usage_pct", F.lit(0.0)) for period in ("before", "after")
    )
    return (
        compare_periods(usage, ["tier"], "month", "pokemon_name", ["usage_pct"])
        .groupBy(*SNAPSHOT_KEY, "prev_month")
        .agg(
            F.count_if(F.isnull("before")).alias("entered"),
            F.count_if(F.isnull("after")).alias("departed"),
            F.count_if(F.isnotnull("before") & F.isnotnull("after")).alias("stayed"),
            F.sum(F.abs(current_usage - prev_usage)).alias("usage_moved"),
        )
    )


def type_usage_share(usage: DataFrame, dim_pokemon: DataFrame) -> DataFrame:
    """Compute each type's share of usage per snapshot. A dual-type entity's usage is split evenly between its types."""
    own_types = F.array_distinct(F.array_compact(F.array(*TYPE_COLUMNS)))
    usage_by_type = (
        join_pokemon(
            filter_positive_usage(usage),
            dim_pokemon.withColumn("types", own_types),
            ["types"],
        )
        .withColumn(
            "types",
            F.when(F.size("types") > 0, F.col("types")).otherwise(
                F.array(F.lit(UNKNOWN))
            ),
        )
        .select(
            *SNAPSHOT_KEY,
            (F.col("usage_pct") / F.size("types")).alias("part"),
            F.explode("types").alias("type_name"),
        )
        .groupBy(*SNAPSHOT_KEY, "type_name")
        .agg(F.count("*").alias("entities"), F.sum("part").alias("usage_total"))
    )
    return usage_by_type.withColumn("usage_share", share_of_snapshot("usage_total"))


def stat_profile_rollup(usage: DataFrame, dim_pokemon: DataFrame) -> DataFrame:
    """Roll up the usage-weighted mean base stat total and speed by month, tier, generation and overall."""
    level = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("tier") == 0, "tier")
        .when(F.grouping("generation") == 0, "generation")
        .otherwise("all")
    )
    profiles = (
        join_pokemon_not_null(
            filter_positive_usage(usage),
            dim_pokemon,
            ["pokemon_id", "base_stat_total", "speed"],
            "base_stat_total",
        )
        .withColumn("generation", generation_of("tier"))
        .rollup("generation", *SNAPSHOT_KEY)
        .agg(
            level.alias("level"),
            F.count("*").alias("fact_rows"),
            F.count_distinct("pokemon_id").alias("entities"),
            weighted_mean(F.col("base_stat_total"), "usage_pct").alias(
                "avg_base_stat_total"
            ),
            weighted_mean(F.col("speed"), "usage_pct").alias("avg_speed"),
        )
    )
    return profiles.select("level", *profiles.drop("level").columns)


def filter_positive_usage(usage: DataFrame) -> DataFrame:
    """Return rows with a positive ``usage_pct``."""
    return usage.filter(F.col("usage_pct") > 0)


def latest_months(df: DataFrame) -> DataFrame:
    """Return the latest month per tier, materialized so that joins are planned with accurate size statistics."""
    snapshots = df.select(*SNAPSHOT_KEY).distinct()
    return materialize(
        top_per_group(snapshots, ["tier"], [F.desc("month")], 1).drop("position")
    )


def filter_latest_month(df: DataFrame) -> DataFrame:
    """Return rows from each tier's latest month."""
    return lookup(df, latest_months(df), SNAPSHOT_KEY, "left_semi")


def weighted_mean(value: Column, weight_column: str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(
        F.sum(value.cast("double") * F.col(weight_column)),
        F.sum(F.when(value.isNotNull(), F.col(weight_column))),
    )


def share_of_snapshot(column: str) -> Column:
    """Return each row's share of its snapshot total. Use on data pre-aggregated to a few categories per snapshot."""
    return F.col(column) / F.sum(column).over(Window.partitionBy(*SNAPSHOT_KEY))


def _shift_sort_order() -> list[Column | str]:
    return [F.abs("usage_pct_delta").desc(), "pokemon_name", "month"]
