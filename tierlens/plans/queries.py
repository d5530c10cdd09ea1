"""Entry points for the warehouse models in ``data_dir``. Marts not yet built are derived from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tierlens.operators.gathering import copartitioned_session
from tierlens.plans import abilities, history, staging
from tierlens.plans.warehouse import Warehouse
from tierlens.sources.store import TableStore
from tierlens.sources.tables import RAW_MOVESETS, RAW_POKEMON


def stage_pokemon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded entity document as typed columns."""
    return Warehouse.at(spark, data_dir).stage_pokemon


def stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded move document as typed columns."""
    return Warehouse.at(spark, data_dir).stage_moves


def stage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded type document with its six damage lists."""
    return Warehouse.at(spark, data_dir).stage_types


def stage_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loaded ability document as typed columns."""
    return Warehouse.at(spark, data_dir).stage_abilities


def stage_evolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, base species and JSON tree of every loaded evolution chain."""
    return Warehouse.at(spark, data_dir).stage_evolutions


def stage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usage row for each entity, tier and month."""
    return Warehouse.at(spark, data_dir).stage_usage


def stage_teammates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each directed teammate edge."""
    return Warehouse.at(spark, data_dir).stage_teammates


def stage_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full moveset document for each tier and month."""
    return Warehouse.at(spark, data_dir).all_movesets


def stage_movesets_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stage_movesets``, but deduplicate on narrow columns and fetch by file and row, at any table size."""
    return staging.stage_movesets(
        TableStore(spark, data_dir).read(RAW_MOVESETS), fetch_late=True
    )


def stage_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended sets from every load."""
    return Warehouse.at(spark, data_dir).stage_sets


def movepool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves that each entity can learn."""
    return Warehouse.at(spark, data_dir).movepool


def type_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the damage multiplier for every pair of battle types."""
    return Warehouse.at(spark, data_dir).type_matchups


def usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's usage and rank alongside those of its previous observed month in the tier."""
    return Warehouse.at(spark, data_dir).usage_trends


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every teammate edge with the usage and rank of both endpoints."""
    return Warehouse.at(copartitioned_session(spark), data_dir).all_teammate_pairs


def dim_pokemon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity dimension: types, base stats and their total."""
    return Warehouse.at(spark, data_dir).dim_pokemon


def dim_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move dimension: type, class, power and accuracy."""
    return Warehouse.at(spark, data_dir).dim_moves


def dim_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ability dimension."""
    return Warehouse.at(spark, data_dir).dim_abilities


def dim_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier dimension: generation and format name."""
    return Warehouse.at(spark, data_dir).dim_tiers


def dim_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month dimension, derived from the months observed in usage."""
    return Warehouse.at(spark, data_dir).dim_months


def fct_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage fact table, with foreign keys to the entity, tier and month dimensions."""
    return Warehouse.at(spark, data_dir).fct_usage


def fct_moveset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moveset fact table, with foreign keys to the entity, move, tier and month dimensions."""
    return Warehouse.at(spark, data_dir).fct_moveset


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an entity's name, types and stats, with its validity period (SCD Type 2)."""
    return history.catalog_history(TableStore(spark, data_dir).read(RAW_POKEMON))


def entity_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity-ability bridge table, including which side of the catalog lists each pair."""
    warehouse = Warehouse.at(spark, data_dir)
    return abilities.entity_abilities(
        warehouse.current_pokemon, warehouse.current_abilities
    )
