"""Offensive coverage of teams and attacking types. Sets of types are encoded as bitmasks; see ``type_chart``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.analytics.rosters import lineup
from tierlens.analytics.type_chart import (
    COVERAGE_THRESHOLDS,
    SUPER_EFFECTIVE,
    UNKNOWN_TYPE_MASK,
    TypeChart,
)
from tierlens.analytics.usage import (
    filter_latest_month,
    filter_positive_usage,
    weighted_mean,
)
from tierlens.functions.names import caseless
from tierlens.operators.joins import lookup
from tierlens.plans.intermediate import NEUTRAL_MULTIPLIER
from tierlens.plans.marts import TYPE_COLUMNS
from tierlens.plans.matching import join_pokemon
from tierlens.sources.tables import SNAPSHOT_KEY

# Each key names a bitmask of the attacking types that reach at least this multiplier against a defender's full typing.
EXPOSURE_MULTIPLIERS = {
    "weak_to": SUPER_EFFECTIVE,
    "open_to": NEUTRAL_MULTIPLIER,
    "halves": 0.5,
    "quarters": 0.25,
}


def team_coverage(
    members: DataFrame,
    team_key: Sequence[str],
    dim_pokemon: DataFrame,
    matchups: DataFrame,
) -> DataFrame:
    """Return the best multiplier of each team's own types against each defending type.

    ``members`` has the ``team_key`` columns and a ``pokemon_name``, which matches every entity with that name. Teams
    without a battle type produce no rows.
    """
    effectiveness = F.col("best_effectiveness")
    status = (
        F.when(effectiveness >= SUPER_EFFECTIVE, "Super effective")
        .when(effectiveness >= NEUTRAL_MULTIPLIER, "Neutral")
        .when(effectiveness > 0, "Resisted")
        .otherwise("Immune")
    )
    return (
        _team_coverage_masks(members, team_key, dim_pokemon, TypeChart(matchups))
        .withColumn("defender", F.explode("defenders"))
        .select(
            *team_key,
            F.col("defender.name").alias("defending_type"),
            _best_multiplier(COVERAGE_THRESHOLDS, "defender.bit").alias(
                "best_effectiveness"
            ),
        )
        .withColumn("coverage_status", status)
    )


def type_coverage(
    team: Sequence[str], dim_pokemon: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Return one team's coverage from its member names, weakest first. Names missing from the catalog are ignored."""
    names = F.explode(F.lit(list(team)).cast("array<string>")).alias("pokemon_name")
    team_entities = dim_pokemon.filter(
        caseless("pokemon_name").isin([caseless(F.lit(name)) for name in team])
    )
    coverage = team_coverage(
        dim_pokemon.sparkSession.range(1).select(names), [], team_entities, matchups
    )
    return coverage.orderBy("best_effectiveness", F.asc_nulls_last("defending_type"))


def roster_type_coverage(
    rosters: DataFrame, dim_pokemon: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Count defending types by effectiveness for each saved team, listing resistant or immune types as ``walls``."""
    members = rosters.select("team_id", F.explode_outer(lineup()).alias("pokemon_name"))
    super_effective, at_least_neutral, not_immune = (
        F.bit_count(mask).cast("long") for mask in COVERAGE_THRESHOLDS
    )
    walls = F.expr("filter(defenders, defender -> (defender.bit & hits_fully) = 0)")
    return _team_coverage_masks(
        members, ["team_id"], dim_pokemon, TypeChart(matchups)
    ).select(
        "team_id",
        "matched_entities",
        super_effective.alias("super_effective"),
        (at_least_neutral - super_effective).alias("neutral"),
        (not_immune - at_least_neutral).alias("resisted"),
        (F.size("defenders") - not_immune).alias("immune"),
        F.array_compact(walls["name"]).alias("walls"),
    )


def roster_threats(
    rosters: DataFrame,
    usage: DataFrame,
    dim_pokemon: DataFrame,
    matchups: DataFrame,
    max_rank: int,
) -> DataFrame:
    """For each saved team, return the top entities in its tier's latest month that are weak to none of its types."""
    chart = TypeChart(matchups)
    members = rosters.select(
        "team_id", "tier", F.explode("members").alias("pokemon_name")
    )
    teams = (
        join_pokemon(members, chart.with_reach(dim_pokemon), ["own_types"], "inner")
        .groupBy("team_id", "tier")
        .agg(F.bit_or("own_types").alias("own_types"))
        .filter("own_types != 0")
    )
    top_ranked = filter_latest_month(usage).filter(F.col("rank") <= max_rank)
    opponents = (
        chart.attacked(join_pokemon(top_ranked, dim_pokemon, TYPE_COLUMNS, "inner"))
        .groupBy(
            "tier",
            F.col("pokemon_name").alias("opponent_name"),
            F.col("rank").alias("opponent_rank"),
        )
        .agg(
            *(
                F.expr(f"bit_or(if(multiplier >= {threshold}, bit, 0)) AS {mask}")
                for mask, threshold in EXPOSURE_MULTIPLIERS.items()
            )
        )
    )
    return (
        lookup(teams, opponents, ["tier"], "inner")
        .withColumn(
            "best_multiplier", _best_multiplier(EXPOSURE_MULTIPLIERS, "own_types")
        )
        .filter(F.col("best_multiplier") < SUPER_EFFECTIVE)
        .select("team_id", "opponent_name", "opponent_rank", "best_multiplier")
    )


def attack_type_pressure(
    usage: DataFrame, dim_pokemon: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Compute each attacking type's usage-weighted effectiveness against the entities in each snapshot.

    Entities are aggregated by type combination and repartitioned by snapshot first, so no shuffle is needed after the
    rows fan out by attacking type.
    """
    typings = (
        join_pokemon(filter_positive_usage(usage), dim_pokemon, TYPE_COLUMNS, "inner")
        .groupBy(*SNAPSHOT_KEY, *TYPE_COLUMNS)
        .agg(F.sum("usage_pct").alias("weight"))
        .repartition(*SNAPSHOT_KEY)
    )
    multiplier = F.col("multiplier")
    return (
        TypeChart(matchups)
        .attacked(typings)
        .dropna(subset="attacking_type")
        .groupBy(*SNAPSHOT_KEY, "attacking_type")
        .agg(
            weighted_mean(multiplier, "weight").alias("mean_multiplier"),
            weighted_mean(multiplier >= SUPER_EFFECTIVE, "weight").alias("weak_share"),
            weighted_mean(multiplier == 0, "weight").alias("immune_share"),
        )
    )


def _team_coverage_masks(
    members: DataFrame,
    team_key: Sequence[str],
    dim_pokemon: DataFrame,
    chart: TypeChart,
) -> DataFrame:
    """Return each team's ``matched_entities``, its ``COVERAGE_THRESHOLDS`` bitmasks and the ``defenders`` to report.

    ``defenders`` is empty if the team has no known attacking type.
    """
    mask_aggs = [
        F.expr(f"coalesce(bit_or({mask}), 0) AS {mask}")
        for mask in ("own_types", *COVERAGE_THRESHOLDS)
    ]
    masks_by_name = (
        chart.with_reach(dim_pokemon)
        .groupBy(caseless("pokemon_name").alias("name"))
        .agg(F.count("*").alias("entities"), *mask_aggs)
    )
    can_attack = F.col("own_types") > UNKNOWN_TYPE_MASK
    return (
        lookup(
            members.withColumn("name", caseless("pokemon_name")),
            masks_by_name,
            ["name"],
        )
        .groupBy(*team_key)
        .agg(
            F.coalesce(F.sum("entities"), F.lit(0)).alias("matched_entities"),
            *mask_aggs,
        )
        .withColumn(
            "defenders", F.when(can_attack, chart.defenders()).otherwise(F.array())
        )
    )


def _best_multiplier(thresholds: dict[str, float], type_mask: str) -> Column:
    """Return the multiplier of the first entry in ``thresholds`` whose bitmask overlaps ``type_mask``, or 0 if none."""
    cases = " ".join(
        f"WHEN ({type_mask} & {mask}) != 0 THEN {threshold}D"
        for mask, threshold in thresholds.items()
    )
    return F.expr(f"CASE {cases} ELSE 0D END")
