"""Intermediate models: relations derived from staging that several reports share."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.documents import texts_in
from tierlens.functions.keys import surrogate_key_sql
from tierlens.operators.joins import lookup
from tierlens.plans.staging import EDGE_KEY
from tierlens.sources.tables import SERIES_KEY, SNAPSHOT_KEY

# Types with a higher id exist in the catalog but are not used in battles.
LAST_BATTLE_TYPE_ID = 18

# Damage multiplier for each of an attacking type's damage lists.
MULTIPLIERS = {"double_damage_to": 2.0, "half_damage_to": 0.5, "no_damage_to": 0.0}
NEUTRAL_MULTIPLIER = 1.0
MATCHING_MULTIPLIERS_SQL = " || ".join(
    f"transform(filter({name}, named -> named = defending_type), named -> {multiplier}D)"
    for name, multiplier in MULTIPLIERS.items()
)


def learnable_moves() -> Column:
    """Extract a staged entity's move names, preserving order and duplicates."""
    return texts_in("moves_json", "move", "name")


def movepool(pokemon: DataFrame) -> DataFrame:
    """Build the bridge table from each staged entity to the moves it can learn."""
    return pokemon.select(
        "pokemon_id", "pokemon_name", F.explode(learnable_moves()).alias("move_name")
    )


def type_matchups(types: DataFrame, max_id: int = LAST_BATTLE_TYPE_ID) -> DataFrame:
    """Build the full damage multiplier matrix from the attacking types' sparse lists.

    Each pair yields one row per list entry, or one neutral row if it has none. ``types`` has one row per id, so
    ``max_id`` bounds both axes and the matrix can safely be exploded from a single row.
    """
    damage_lists = {name: texts_in(name, "name") for name in MULTIPLIERS}
    return (
        types.filter(F.col("type_id") <= max_id)
        .withColumns(damage_lists)
        .agg(F.collect_list(F.struct("type_name", *damage_lists)).alias("types"))
        .selectExpr("types.type_name AS defenders", "inline(types)")
        .selectExpr("*", "explode(defenders) AS defending_type")
        .selectExpr(
            "type_name", "defending_type", f"explode_outer({MATCHING_MULTIPLIERS_SQL})"
        )
        .toDF("attacking_type", "defending_type", "effectiveness")
        .fillna({"effectiveness": NEUTRAL_MULTIPLIER})
    )


def with_trend(usage: DataFrame) -> DataFrame:
    """Add the previous observed month of each series, skipping gaps, and the deltas. Improvements are positive."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    lag_cols = {
        f"prev_{column}": F.lag(column).over(window)
        for column in ("month", "usage_pct", "rank")
    }
    return usage.withColumns(lag_cols).selectExpr(
        "*",
        "usage_pct - prev_usage_pct AS usage_pct_delta",
        "prev_rank - rank AS rank_change",
    )


def usage_trends(usage: DataFrame) -> DataFrame:
    """Return staged usage with its month-over-month changes."""
    return with_trend(usage.drop("ingested_at"))


def teammate_pairs(
    teammates: DataFrame,
    usage: DataFrame,
    scope: Sequence[str] = SNAPSHOT_KEY,
    join: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = lookup,
) -> DataFrame:
    """Enrich staged edges with each endpoint's usage and rank within ``scope``, or nulls if it has no usage.

    The surrogate key is computed last, because including it in the joins would double the shuffle size.
    """
    pairs = teammates
    for endpoint in ("pokemon", "teammate"):
        endpoint_usage = usage.selectExpr(
            *scope,
            f"pokemon_name AS {endpoint}_name",
            f"usage_pct AS {endpoint}_usage_pct",
            f"rank AS {endpoint}_rank",
        )
        pairs = join(pairs, endpoint_usage, [*scope, f"{endpoint}_name"])
    return pairs.selectExpr(
        f"{surrogate_key_sql(*EDGE_KEY)} AS teammate_id",
        "pokemon_name",
        "teammate_name",
        *SNAPSHOT_KEY,
        "usage_rate AS co_occurrence_rate",
        "pokemon_usage_pct",
        "pokemon_rank",
        "teammate_usage_pct",
        "teammate_rank",
    )
