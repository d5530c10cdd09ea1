"""The star schema: five dimensions and two fact tables.

A fact's surrogate keys are wider than the rest of its row and compress poorly, so only the natural keys are shuffled
and the surrogate keys are computed after the last shuffle.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions import tiers
from tierlens.functions.documents import integer_at, text_at, parse_variant_sql
from tierlens.functions.keys import surrogate_key
from tierlens.functions.names import caseless
from tierlens.operators.columns import with_column_once
from tierlens.operators.joins import lookup
from tierlens.plans.matching import NameNormalizer, join_pokemon, join_moves
from tierlens.plans.staging import USAGE_KEY
from tierlens.sources.snapshots import shred_moves
from tierlens.sources.tables import SNAPSHOT_KEY, Table

# An entity's types and base stats, in source document order.
TYPE_COLUMNS = ("type_1", "type_2")
STAT_COLUMNS = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")

DIM_POKEMON = Table(
    "dim_pokemon",
    {
        "pokemon_key": "string",
        "pokemon_id": "bigint",
        "pokemon_name": "string",
        "species_name": "string",
        **dict.fromkeys(TYPE_COLUMNS, "string"),
        **dict.fromkeys(STAT_COLUMNS, "bigint"),
        "base_experience": "bigint",
        "height": "bigint",
        "weight": "bigint",
        "sort_order": "bigint",
        "sprite_url": "string",
        "base_stat_total": "bigint",
    },
)
DIM_MOVES = Table(
    "dim_moves",
    {
        "move_key": "string",
        "move_id": "bigint",
        "move_name": "string",
        "move_type": "string",
        "damage_class": "string",
        "power": "bigint",
        "accuracy": "bigint",
        "pp": "bigint",
        "priority": "bigint",
        "target": "string",
        "effect_short": "string",
    },
)
DIM_ABILITIES = Table(
    "dim_abilities",
    {
        "ability_key": "string",
        "ability_id": "bigint",
        "ability_name": "string",
        "is_main_series": "boolean",
        "generation": "string",
        "effect_short": "string",
    },
)
DIM_TIERS = Table(
    "dim_tiers",
    {
        "tier_key": "string",
        "tier_id": "string",
        "generation": "bigint",
        "tier_name": "string",
    },
)
DIM_MONTHS = Table(
    "dim_months",
    {
        "month_key": "string",
        "month_id": "string",
        "year": "bigint",
        "month_number": "bigint",
        "month_start_date": "date",
    },
)
FCT_USAGE = Table(
    "fct_usage",
    {
        "usage_key": "string",
        "pokemon_key": "string",
        "tier_key": "string",
        "month_key": "string",
        "pokemon_name": "string",
        "tier": "string",
        "month": "string",
        "usage_pct": "double",
        "rank": "bigint",
        "raw_count": "bigint",
    },
    by_month=True,
    compression="zstd",
)
FCT_MOVESET = Table(
    "fct_moveset",
    {
        "moveset_key": "string",
        "pokemon_key": "string",
        "move_key": "string",
        "tier_key": "string",
        "month_key": "string",
        "pokemon_name": "string",
        "move_name": "string",
        "tier": "string",
        "month": "string",
        "move_usage_pct": "double",
    },
    by_month=True,
    compression="zstd",
)

DIMENSIONS = (DIM_POKEMON, DIM_MOVES, DIM_ABILITIES, DIM_TIERS, DIM_MONTHS)
FACTS = (FCT_USAGE, FCT_MOVESET)
MARTS = (*DIMENSIONS, *FACTS)

# A transform that repartitions a fact's rows before their surrogate keys are added.
LayoutFn = Callable[[DataFrame], DataFrame]


def dim_pokemon(pokemon: DataFrame) -> DataFrame:
    """Build the entity dimension. Expects one staged row per id."""
    keyed = with_types_and_stats(pokemon).withColumn(
        "pokemon_key", surrogate_key("pokemon_id")
    )
    return keyed.selectExpr(*DIM_POKEMON.columns)


def with_types_and_stats(pokemon: DataFrame) -> DataFrame:
    """Add types and base stats to staged entities, by list position. The total is null if any stat is null."""
    parsed_lists = F.expr(
        f"struct({parse_variant_sql('types_json')} AS types, {parse_variant_sql('stats_json')} AS stats)"
    )
    types = {
        name: text_at("lists.types", f"$[{index}].type.name")
        for index, name in enumerate(TYPE_COLUMNS)
    }
    stats = {
        name: integer_at("lists.stats", f"$[{index}].base_stat")
        for index, name in enumerate(STAT_COLUMNS)
    }
    return (
        with_column_once(pokemon, "lists", parsed_lists)
        .withColumns(types | stats)
        .withColumn("base_stat_total", reduce(F.try_add, STAT_COLUMNS))
        .drop("lists")
    )


def dim_moves(moves: DataFrame) -> DataFrame:
    """Build the move dimension. Expects one staged row per id."""
    return moves.withColumn("move_key", surrogate_key("move_id")).selectExpr(
        *DIM_MOVES.columns
    )


def dim_abilities(abilities: DataFrame) -> DataFrame:
    """Build the ability dimension. Expects one staged row per id."""
    return abilities.withColumn("ability_key", surrogate_key("ability_id")).selectExpr(
        *DIM_ABILITIES.columns
    )


def dim_tiers(usage: DataFrame) -> DataFrame:
    """Build the tier dimension from the tiers in usage, splitting each into generation and format name."""
    distinct_tiers = usage.selectExpr("tier AS tier_id").distinct()
    return distinct_tiers.select(
        surrogate_key("tier_id").alias("tier_key"),
        "tier_id",
        tiers.generation_of("tier_id").alias("generation"),
        tiers.format_of("tier_id").alias("tier_name"),
    )


def dim_months(usage: DataFrame) -> DataFrame:
    """Build the month dimension from the months in usage. Gaps are not filled."""
    distinct_months = usage.selectExpr("month AS month_id").distinct()
    return distinct_months.select(
        surrogate_key("month_id").alias("month_key"),
        "month_id",
        tiers.year_of("month_id").alias("year"),
        tiers.month_number_of("month_id").alias("month_number"),
        tiers.first_day_of("month_id").alias("month_start_date"),
    )


def fct_usage(
    usage: DataFrame,
    pokemon: DataFrame,
    spelling: NameNormalizer = caseless,
    arrange: LayoutFn | None = None,
) -> DataFrame:
    """Build the usage fact table. Rows whose name is not in the catalog are kept with a null ``pokemon_key``."""
    return add_usage_keys(usage, pokemon, spelling, arrange).selectExpr(
        *FCT_USAGE.columns
    )


def add_usage_keys(
    usage: DataFrame,
    pokemon: DataFrame,
    spelling: NameNormalizer = caseless,
    arrange: LayoutFn | None = None,
) -> DataFrame:
    """Add surrogate keys to staged usage. The tier and month dimensions are derived from it, so they need no join."""
    joined = join_pokemon(
        usage, pokemon, ["pokemon_id"], spelling=spelling
    ).withColumnRenamed("usage_id", "usage_key")
    keys = {
        "usage_key": surrogate_key(*USAGE_KEY),
        "pokemon_key": _catalog_key("pokemon_id"),
        "tier_key": surrogate_key("tier"),
        "month_key": surrogate_key("month"),
    }
    return (arrange(joined) if arrange else joined).withColumns(keys).drop("pokemon_id")


def dated_moves(
    movesets: DataFrame, tier_dimension: DataFrame, month_dimension: DataFrame
) -> DataFrame:
    """Explode staged snapshots into move rows with tier and month keys, looked up once per document."""
    documents = movesets.select(*SNAPSHOT_KEY, "payload")
    documents = lookup(
        documents, tier_dimension.selectExpr("tier_id AS tier", "tier_key"), ["tier"]
    )
    documents = lookup(
        documents,
        month_dimension.selectExpr("month_id AS month", "month_key"),
        ["month"],
    )
    return shred_moves(documents)


def fct_moveset(
    move_usage: DataFrame,
    pokemon: DataFrame,
    moves: DataFrame,
    spelling: NameNormalizer = caseless,
    arrange: LayoutFn | None = None,
) -> DataFrame:
    """Join the output of ``dated_moves`` to the catalog. Names keep the snapshot's spelling, matched or not."""
    move_usage = move_usage.withColumns(
        {f"has_{column}": F.isnotnull(f"{column}_key") for column in SNAPSHOT_KEY}
    )
    joined = join_pokemon(move_usage, pokemon, ["pokemon_id"], spelling=spelling)
    joined = join_moves(joined, moves, ["move_id"], spelling=spelling)
    keys = {
        "moveset_key": surrogate_key("pokemon_name", "move_name", *SNAPSHOT_KEY),
        "pokemon_key": _catalog_key("pokemon_id"),
        "move_key": _catalog_key("move_id"),
        **{
            f"{column}_key": F.when(F.col(f"has_{column}"), surrogate_key(column))
            for column in SNAPSHOT_KEY
        },
    }
    return (
        (arrange(joined) if arrange else joined)
        .withColumns(keys)
        .selectExpr(*FCT_MOVESET.columns)
    )


def _catalog_key(id_col: str) -> Column:
    return F.when(F.isnotnull(id_col), surrogate_key(id_col))
