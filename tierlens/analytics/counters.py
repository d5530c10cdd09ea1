"""Rank each entity's counters by the expected damage of their observed moves.

Only the defender's types affect the score, so each attacker is aggregated to its expected power per move type and
scored once against each *typing* (type combination) in its snapshot. The number of types bounds the number of typings,
which avoids an all-pairs join between entities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.analytics.type_chart import TypeChart
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import top_per_group
from tierlens.plans.marts import TYPE_COLUMNS
from tierlens.plans.matching import join_pokemon, join_moves
from tierlens.scratch import materialize
from tierlens.sources.tables import ENTITY_KEY, SNAPSHOT_KEY

_TYPING_KEYS = [*SNAPSHOT_KEY, "typing"]


def entity_counters(
    usage: DataFrame,
    move_usage: DataFrame,
    dim_pokemon: DataFrame,
    dim_moves: DataFrame,
    chart: TypeChart,
    k: int,
) -> DataFrame:
    """Return the top ``k`` attackers against each catalog entity in each snapshot, excluding the entity itself.

    ``score`` is power times type multiplier times accuracy, averaged over the attacker's damaging moves and weighted
    by usage. Attackers that deal no damage are excluded.
    """
    typing = F.sort_array(F.array(*map(chart.place, TYPE_COLUMNS))).alias("typing")
    defenders = materialize(
        join_pokemon(
            usage.select(*ENTITY_KEY), dim_pokemon, TYPE_COLUMNS, "inner"
        ).select(*ENTITY_KEY, typing)
    )
    multiplier_sql = "chart[attack.type][typing[0]] * chart[attack.type][typing[1]]"
    damage_sql = f"aggregate(attacks, 0D, (total, attack) -> total + attack.power * {multiplier_sql})"
    scored = (
        lookup(
            _build_attack_profiles(move_usage, dim_moves, chart),
            defenders.select(_TYPING_KEYS).distinct(),
            SNAPSHOT_KEY,
            "inner",
        )
        .withColumn("chart", chart.matrix())
        .selectExpr(
            *_TYPING_KEYS,
            "pokemon_name AS counter_name",
            f"round({damage_sql} / weight, 6) AS score",
        )
    )
    # Keep k + 1 rows, since a defender may be among the top attackers against its own typing.
    top_attackers = (
        top_per_group(scored, _TYPING_KEYS, [F.desc("score"), "counter_name"], k + 1)
        .groupBy(_TYPING_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "counter_name", "score"))
            ).alias("leaders")
        )
    )
    top_k_sql = f"slice(filter(leaders, leader -> leader.score > 0 AND leader.counter_name != pokemon_name), 1, {k:d})"
    counters = lookup(defenders, top_attackers, _TYPING_KEYS).selectExpr(
        *ENTITY_KEY, f"posexplode({top_k_sql}) AS (place, leader)"
    )
    return counters.selectExpr(
        *ENTITY_KEY, "place + 1L AS position", "leader.counter_name", "leader.score"
    )


def _build_attack_profiles(
    move_usage: DataFrame, dim_moves: DataFrame, chart: TypeChart
) -> DataFrame:
    """Aggregate each entity's damaging moves into ``attacks`` (usage-weighted power by type) and a total ``weight``."""
    used_moves = join_moves(
        move_usage.filter("move_usage_pct > 0"),
        dim_moves,
        ["move_type", "power", "accuracy"],
        "inner",
    )
    return (
        used_moves.filter("power > 0")
        .groupBy(*ENTITY_KEY, chart.place("move_type").alias("type"))
        .agg(
            F.expr(
                "sum(move_usage_pct * power * coalesce(accuracy, 100) / 100) AS power"
            ),
            F.sum("move_usage_pct").alias("weight"),
        )
        .groupBy(*ENTITY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("type", "power"))).alias("attacks"),
            F.sum("weight").alias("weight"),
        )
    )
