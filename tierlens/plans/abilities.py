"""Bridge table between entities and abilities, a relationship that the catalog records on both sides."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import (
    boolean_at,
    integer_at,
    list_at,
    string_at,
    parse_variant_sql,
)
from tierlens.operators.joins import lookup
from tierlens.scratch import materialize

_ENTITY_COLUMNS = ("pokemon_id", "pokemon_name")
_ABILITY_COLUMNS = ("ability_id", "ability_name")


def entity_abilities(pokemon: DataFrame, abilities: DataFrame) -> DataFrame:
    """Return every staged entity-ability pair, with ``listed_by`` showing which sides list it.

    A listed name joins to every id with exactly that name, or gets a null id if unmatched. ``slot`` and ``is_hidden``
    come from the entity's first entry for the ability.
    """
    pokemon = materialize(
        pokemon.select(*_ENTITY_COLUMNS, F.col("abilities_json").alias("listed"))
    )
    abilities = materialize(
        abilities.select(*_ABILITY_COLUMNS, F.col("pokemon_json").alias("listed"))
    )
    entries = F.posexplode(list_at(F.expr(parse_variant_sql("listed")))).alias(
        "place", "mention"
    )
    details = F.struct(
        "place",
        _read_unquoted_field("slot", integer_at),
        _read_unquoted_field("is_hidden", boolean_at),
    )
    entity_entries = pokemon.select(*_ENTITY_COLUMNS, entries).select(
        *_ENTITY_COLUMNS,
        string_at("mention", "$.ability.name").alias("ability_name"),
        details.alias("details"),
    )
    ability_entries = abilities.select(*_ABILITY_COLUMNS, entries).select(
        *_ABILITY_COLUMNS, string_at("mention", "$.pokemon.name").alias("pokemon_name")
    )
    pairs = lookup(
        entity_entries.dropna(subset="ability_name"),
        abilities.drop("listed"),
        ["ability_name"],
    ).unionByName(
        lookup(
            ability_entries.dropna(subset="pokemon_name"),
            pokemon.drop("listed"),
            ["pokemon_name"],
        ),
        allowMissingColumns=True,
    )
    listed_by_sql = "CASE count(details) WHEN count(*) THEN 'entity' WHEN 0 THEN 'ability' ELSE 'both' END AS listed_by"
    deduped = pairs.groupBy(*_ENTITY_COLUMNS, *_ABILITY_COLUMNS).agg(
        F.min("details").alias("first"), F.expr(listed_by_sql)
    )
    return deduped.select(
        *_ENTITY_COLUMNS,
        *_ABILITY_COLUMNS,
        "first.slot",
        "first.is_hidden",
        "listed_by",
    )


def _read_unquoted_field(field: str, extract: Callable[[str, str], Column]) -> Column:
    """Extract a field from a list entry. Unlike with catalog ids, a quoted value is read as null."""
    return F.when(
        string_at("mention", f"$.{field}").isNull(), extract("mention", f"$.{field}")
    ).alias(field)
