"""Joins from snapshot data to the catalog on normalized names.

If several catalog ids share a name the lowest is used, so a join never fans out.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.names import caseless, fold, slug
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import first_per_key

NameNormalizer = Callable[[Column | str], Column]


def join_pokemon(
    df: DataFrame,
    dim_pokemon: DataFrame,
    columns: Sequence[str],
    how: str = "left",
    spelling: NameNormalizer = caseless,
) -> DataFrame:
    """Add entity ``columns`` by joining on ``pokemon_name``. With ``how="inner"``, drop unmatched rows."""
    return _join_on_name(
        df,
        spelling("pokemon_name"),
        _build_name_lookup(dim_pokemon, "pokemon", columns, spelling),
        how,
    )


def join_pokemon_not_null(
    df: DataFrame, dim_pokemon: DataFrame, columns: Sequence[str], required_col: str
) -> DataFrame:
    """Like ``join_pokemon``, but keep only rows where ``required_col``, one of the ``columns``, is not null."""
    name_lookup = _build_name_lookup(dim_pokemon, "pokemon", columns, caseless).filter(
        F.isnotnull(required_col)
    )
    return _join_on_name(df, caseless("pokemon_name"), name_lookup, "inner")


def join_moves(
    df: DataFrame,
    dim_moves: DataFrame,
    columns: Sequence[str],
    how: str = "left",
    spelling: NameNormalizer = caseless,
) -> DataFrame:
    """Add move ``columns`` by joining on ``move_name``. Spaces in the name match the catalog's hyphens."""
    return _join_on_name(
        df,
        spelling(slug("move_name")),
        _build_name_lookup(dim_moves, "move", columns, spelling),
        how,
    )


def join_abilities(
    df: DataFrame, dim_abilities: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ability ``columns`` by joining on ``ability_name``, ignoring word separators."""
    name_lookup = _build_name_lookup(dim_abilities, "ability", columns, fold).filter(
        "_name != ''"
    )
    return _join_on_name(df, fold("ability_name"), name_lookup, "left")


def build_key_lookup(dimension: DataFrame, key_col: str) -> DataFrame:
    """Map each normalized ``name`` to its surrogate ``key``, with the key column's name in ``link``."""
    name_lookup = _build_name_lookup(
        dimension, key_col.removesuffix("_key"), [key_col], caseless
    ).filter("_name IS NOT NULL")
    return name_lookup.selectExpr(
        f"'{key_col}' AS link", "_name AS name", f"{key_col} AS key"
    )


def _build_name_lookup(
    dimension: DataFrame, prefix: str, columns: Sequence[str], spelling: NameNormalizer
) -> DataFrame:
    normalized = dimension.withColumns(
        {"_name": spelling(f"{prefix}_name"), "_id": F.col(f"{prefix}_id")}
    )
    return first_per_key(
        normalized.select("_name", "_id", *columns), ["_name"], ["_id"]
    ).drop("_id")


def _join_on_name(
    df: DataFrame, join_key: Column, name_lookup: DataFrame, how: str
) -> DataFrame:
    return lookup(df.withColumn("_name", join_key), name_lookup, ["_name"], how).drop(
        "_name"
    )
