"""Audits of data loads and of referential integrity between snapshots and the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.names import fold
from tierlens.operators.joins import lookup
from tierlens.operators.periods import compare_periods
from tierlens.operators.ranking import latest_per_key
from tierlens.operators.similarity import within_one_edit
from tierlens.plans.matching import join_pokemon, join_moves
from tierlens.scratch import materialize
from tierlens.sources.snapshots import parse_weights
from tierlens.sources.tables import LOAD_KEY, SNAPSHOT_KEY


def load_reconciliation(
    raw_movesets: DataFrame, raw_usage: DataFrame, raw_teammates: DataFrame
) -> DataFrame:
    """Reconcile each load's row counts against the counts expected from its source document.

    The three tables are written sequentially, so a load can be incomplete or duplicated.
    """

    def add_teammate_count(acc: Column, entry: Column) -> Column:
        return acc + F.coalesce(F.array_size(F.map_keys(entry["Teammates"])), F.lit(0))

    docs_df = raw_movesets.groupBy(*LOAD_KEY).agg(
        F.count("*").alias("documents"), F.max("payload").alias("payload")
    )
    entries = F.coalesce(F.map_values("entries"), F.array())
    loads_df = parse_weights(docs_df, "Teammates").select(
        *LOAD_KEY,
        "documents",
        F.size(entries).cast("long").alias("expected_usage"),
        F.aggregate(entries, F.lit(0).cast("long"), add_teammate_count).alias(
            "expected_teammates"
        ),
    )
    for raw_df, count_col in (
        (raw_usage, "usage_rows"),
        (raw_teammates, "teammate_rows"),
    ):
        loads_df = loads_df.join(
            raw_df.groupBy(*LOAD_KEY).agg(F.count("*").alias(count_col)),
            list(LOAD_KEY),
            "full",
        )
    count_cols = ["documents", "usage_rows", "teammate_rows"]
    status = (
        F.when(F.col("documents") == 0, "no_document")
        .when(
            F.expr("usage_rows < expected_usage OR teammate_rows < expected_teammates"),
            "short",
        )
        .when(
            F.expr(
                "usage_rows > expected_usage OR teammate_rows > expected_teammates OR documents > 1"
            ),
            "repeated",
        )
        .otherwise("complete")
    )
    return loads_df.fillna(0, count_cols).select(
        *LOAD_KEY,
        *count_cols,
        "expected_usage",
        "expected_teammates",
        status.alias("status"),
    )


def reload_changes(raw_usage: DataFrame) -> DataFrame:
    """Return the entities added, dropped or changed by each snapshot reload relative to the previous load."""
    value_cols = ["usage_pct", "rank", "raw_count"]
    loads_df = latest_per_key(raw_usage, [*LOAD_KEY, "pokemon_name"], value_cols)
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "dropped")
        .otherwise("changed")
    )
    return (
        compare_periods(
            loads_df, SNAPSHOT_KEY, "ingested_at", "pokemon_name", value_cols
        )
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            *LOAD_KEY,
            "pokemon_name",
            "prev_ingested_at",
            change_type.alias("change"),
            "after.usage_pct",
            "after.rank",
            F.col("before.usage_pct").alias("prev_usage_pct"),
            F.col("before.rank").alias("prev_rank"),
        )
    )


def unmatched_names(fct_usage: DataFrame, fct_moveset: DataFrame) -> DataFrame:
    """Return the fact tables' entity and move names that have no catalog match, with occurrence statistics."""
    entity = _build_link_status("entity", "pokemon_key", "pokemon_name")
    move = _build_link_status("move", "move_key", "move_name")
    usage_df = fct_usage.select(
        F.lit("fct_usage").alias("fact"), *SNAPSHOT_KEY, F.inline(F.array(entity))
    )
    moveset_df = fct_moveset.select(
        F.lit("fct_moveset").alias("fact"),
        *SNAPSHOT_KEY,
        F.inline(F.array(entity, move)),
    )
    return (
        usage_df.unionByName(moveset_df)
        .filter("is_unlinked")
        .groupBy("fact", "kind", "name")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("tier").alias("tiers"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )


def name_resolution(usage: DataFrame, dim_pokemon: DataFrame) -> DataFrame:
    """Suggest the closest entity for each unmatched usage name, by normalized name or species within one edit."""
    entities_df = materialize(
        dim_pokemon.select("pokemon_id", "pokemon_name", "species_name")
    )
    names_df = join_pokemon(
        usage.select("pokemon_name").distinct(), entities_df, ["pokemon_id"]
    )
    unmatched_df = materialize(
        names_df.filter("pokemon_id IS NULL").select(
            "pokemon_name", fold("pokemon_name").alias("sought")
        )
    )
    aliases_df = entities_df.select(
        "pokemon_id",
        F.col("pokemon_name").alias("catalog_name"),
        F.explode(
            F.array_distinct(F.array(fold("pokemon_name"), fold("species_name")))
        ).alias("known"),
    ).filter("known != ''")
    fuzzy_matches_df = within_one_edit(
        unmatched_df.select("sought").filter("sought != ''"), aliases_df.select("known")
    )
    best_matches_df = (
        lookup(aliases_df, fuzzy_matches_df, ["known"], "inner")
        .groupBy("sought")
        .agg(
            F.min(F.struct("distance", "pokemon_id", "catalog_name")).alias("best"),
            F.count_distinct("pokemon_id").alias("candidates"),
        )
    )
    return (
        lookup(unmatched_df, best_matches_df, ["sought"])
        .select(
            "pokemon_name",
            "best.pokemon_id",
            "best.catalog_name",
            "best.distance",
            "candidates",
        )
        .fillna({"candidates": 0})
    )


def move_legality(
    move_usage: DataFrame,
    dim_pokemon: DataFrame,
    dim_moves: DataFrame,
    movepool: DataFrame,
) -> DataFrame:
    """Return reported moves that are missing from the entity's movepool, for moves and entities in the catalog.

    Merge hints prevent broadcasting the catalog. Spark estimates its size from the compressed documents rather than the
    exploded rows, and would otherwise collect millions of rows on the driver.
    """
    entities_df = dim_pokemon.withColumn("catalog_pokemon", F.col("pokemon_name")).hint(
        "merge"
    )
    moves_df = dim_moves.withColumn("catalog_move", F.col("move_name")).hint("merge")
    joined_df = join_pokemon(
        move_usage, entities_df, ["pokemon_id", "catalog_pokemon"], "inner"
    )
    joined_df = join_moves(joined_df, moves_df, ["move_id", "catalog_move"], "inner")
    learnable_df = movepool.select(
        "pokemon_id", F.col("move_name").alias("catalog_move")
    ).hint("merge")
    return (
        lookup(joined_df, learnable_df, ["pokemon_id", "catalog_move"], "left_anti")
        .groupBy(
            "pokemon_id",
            "move_id",
            F.col("catalog_pokemon").alias("pokemon_name"),
            F.col("catalog_move").alias("move_name"),
        )
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("tier").alias("tiers"),
            F.max("month").alias("last_month"),
            F.max("move_usage_pct").alias("max_usage"),
        )
    )


def _build_link_status(kind: str, key_col: str, name_col: str) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(name_col).alias("name"),
        F.isnull(key_col).alias("is_unlinked"),
    )
