"""Reports on move and ability usage, recommended sets and learnable moves.

``move_usage`` is ``fct_moveset`` or any table with the same tier, month, name and weight columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.analytics.usage import (
    UNKNOWN,
    latest_months,
    share_of_snapshot,
    weighted_mean,
)
from tierlens.functions.documents import list_at, parse_fields_sql, string_at
from tierlens.functions.json_index import restore_long_keys
from tierlens.functions.names import slug
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import latest_per_key, top_per_group
from tierlens.operators.similarity import similar_sets
from tierlens.plans.intermediate import learnable_moves
from tierlens.plans.marts import TYPE_COLUMNS
from tierlens.plans.matching import join_abilities, join_pokemon, join_moves
from tierlens.plans.staging import DOCUMENT_PRECEDENCE
from tierlens.scratch import materialize
from tierlens.sources.snapshots import shred_abilities, shred_moves
from tierlens.sources.tables import ENTITY_KEY, SNAPSHOT_KEY

MOVE_ATTRIBUTES = ("move_type", "damage_class", "power", "accuracy")


def top_moves(
    move_usage: DataFrame,
    lookup_moves: Callable[[DataFrame], DataFrame],
    name: str,
    tier: str,
    month: str,
    k: int,
) -> DataFrame:
    """Return an entity's top ``k`` moves in a snapshot by descending usage, with attributes from ``lookup_moves``."""
    entity_moves = move_usage.filter(
        (F.col("pokemon_name") == name)
        & (F.col("tier") == tier)
        & (F.col("month") == month)
    )
    order = [F.desc_nulls_last("move_usage_pct"), "move_name"]
    top_k = materialize(
        entity_moves.select("move_name", "move_usage_pct").orderBy(order).limit(k)
    )
    return (
        join_moves(
            top_k, lookup_moves(top_k.select(slug("move_name"))), MOVE_ATTRIBUTES
        )
        .orderBy(order)
        .limit(k)
    )


def top_moves_by_entity(
    move_usage: DataFrame, dim_moves: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most used moves per entity and snapshot. Moves missing from the catalog have null attributes."""
    top_k = top_per_group(
        move_usage, ENTITY_KEY, [F.desc_nulls_last("move_usage_pct"), "move_name"], k
    )
    return join_moves(top_k, dim_moves, MOVE_ATTRIBUTES).select(
        *ENTITY_KEY, "position", "move_name", "move_usage_pct", *MOVE_ATTRIBUTES
    )


def move_class_mix(
    move_usage: DataFrame, dim_pokemon: DataFrame, dim_moves: DataFrame
) -> DataFrame:
    """Compute each damage class's share of move weight and its usage-weighted mean power per snapshot.

    ``same_type_share`` is the usage-weighted share of moves whose type matches one of their user's types.
    """
    used_moves = join_pokemon(
        move_usage.filter(F.col("move_usage_pct") > 0), dim_pokemon, TYPE_COLUMNS
    )
    is_same_type = F.coalesce(
        F.col("move_type").isin(*map(F.col, TYPE_COLUMNS)), F.lit(False)
    )
    return (
        join_moves(used_moves, dim_moves, ["move_type", "damage_class", "power"])
        .fillna({"damage_class": UNKNOWN})
        .groupBy(*SNAPSHOT_KEY, "damage_class")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("move_usage_pct").alias("weight"),
            weighted_mean(F.col("power"), "move_usage_pct").alias("avg_power"),
            weighted_mean(is_same_type, "move_usage_pct").alias("same_type_share"),
        )
        .withColumn("weight_share", share_of_snapshot("weight"))
        .select(
            *SNAPSHOT_KEY,
            "damage_class",
            "fact_rows",
            "weight_share",
            "avg_power",
            "same_type_share",
        )
    )


def ability_usage(movesets: DataFrame, dim_abilities: DataFrame) -> DataFrame:
    """Compute each ability's share of an entity's ability weight per snapshot, joined to the ability dimension.

    All of an entity's rows in a snapshot come from one document, so the window needs no additional shuffle.
    """
    used_abilities = shred_abilities(movesets.select(*SNAPSHOT_KEY, "payload")).filter(
        "weight > 0"
    )
    shares = used_abilities.withColumn(
        "share", F.col("weight") / F.sum("weight").over(Window.partitionBy(*ENTITY_KEY))
    )
    joined = join_abilities(shares, dim_abilities, ["ability_key"])
    return joined.select(*ENTITY_KEY, "ability_name", "ability_key", "weight", "share")


def set_moves(sets: DataFrame) -> DataFrame:
    """Flatten the latest document for each sets URL into one row per move.

    Documents are nested by entity, tier and set name. Each slot in a set's ``moves`` is a name or a list of
    alternatives; any other structure produces no rows.
    """
    set_key = ("source_url", "pokemon_name", "tier", "set_name")
    choices = F.coalesce(list_at("slot_moves"), F.array("slot_moves"))

    def build_map_sql(variant_sql: str, depth: int) -> str:
        map_sql = restore_long_keys(
            f"try_variant_get({variant_sql}, '$', 'map<string, variant>')", "payload"
        )
        return (
            map_sql
            if depth == 1
            else f"transform_values({map_sql}, (name, part) -> {build_map_sql('part', depth - 1)})"
        )

    parsed_sql = parse_fields_sql(
        """'{"entities":' || payload || '}'""", "entities map<string, variant>"
    )
    entities_sql = restore_long_keys(f"{parsed_sql}.entities", "payload")
    nested_map_sql = (
        f"transform_values({entities_sql}, (name, part) -> {build_map_sql('part', 2)})"
    )
    return (
        latest_per_key(sets, ["source_url"], DOCUMENT_PRECEDENCE)
        .selectExpr("source_url", f"explode({nested_map_sql}) AS (pokemon_name, tiers)")
        .select("source_url", "pokemon_name", F.explode("tiers").alias("tier", "sets"))
        .select(
            "source_url",
            "pokemon_name",
            "tier",
            F.explode("sets").alias("set_name", "one_set"),
        )
        .select(
            *set_key,
            F.posexplode(list_at("one_set", "$.moves")).alias("slot", "slot_moves"),
        )
        .select(*set_key, "slot", F.posexplode(choices).alias("choice", "move"))
        .select(
            *set_key,
            (F.col("slot") + 1).cast("long").alias("slot"),
            (F.col("choice") + 1).cast("long").alias("choice"),
            string_at("move").alias("move_name"),
        )
        .dropna(subset="move_name")
    )


def recommended_set_moves(sets: DataFrame, movesets: DataFrame) -> DataFrame:
    """Join recommended moves to their observed usage in the tier's latest snapshot. Older snapshots are not parsed."""
    recommended = set_moves(sets)
    latest = latest_months(movesets)
    observed = (
        shred_moves(lookup(movesets, latest, SNAPSHOT_KEY, "left_semi"))
        .groupBy("tier", "pokemon_name", slug("move_name").alias("slug"))
        .agg(F.max("move_usage_pct").alias("observed_usage"))
    )
    with_month = lookup(recommended, latest, ["tier"]).withColumn(
        "slug", slug("move_name")
    )
    with_usage = lookup(with_month, observed, ["tier", "pokemon_name", "slug"])
    return with_usage.select(*recommended.columns, "month", "observed_usage")


def similar_movepools(pokemon: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of staged entities whose learnable moves have a Jaccard similarity of at least ``threshold``."""
    movepools = pokemon.select(
        F.col("pokemon_id").alias("id"), learnable_moves().alias("items")
    )
    return similar_sets(movepools, threshold).toDF(
        "pokemon_id_1", "pokemon_id_2", "shared_moves", "similarity"
    )
