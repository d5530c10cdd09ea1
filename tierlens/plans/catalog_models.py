"""Staging models for catalog documents. The DataFrame models and the published views share the same SQL steps."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierlens.functions import json_index
from tierlens.functions.documents import (
    boolean_sql,
    extract_field_sql,
    integer_sql,
    parse_with_fallback_sql,
    text_sql,
)

# The lists under "damage_relations" in a type's document.
DAMAGE_LISTS = (
    "double_damage_to",
    "half_damage_to",
    "no_damage_to",
    "double_damage_from",
    "half_damage_from",
    "no_damage_from",
)

DOCUMENT_ID = json_index.let(integer_sql("id"), id=extract_field_sql("payload", "id"))


@dataclass(frozen=True)
class DocumentModel:
    """Projection of a JSON ``payload`` into typed columns, followed by the row's ingestion metadata.

    Attributes:
        fields: The top-level fields that are parsed as variants into the struct ``doc``.
        columns: The SQL expression for each output column, over the structs ``doc`` and ``subtree``.
        subtrees: The fields kept as JSON strings, preserving the payload's exact values.
        inside: The top-level field that contains the subtrees, if they are nested.
    """

    fields: tuple[str, ...]
    columns: Mapping[str, str]
    subtrees: tuple[str, ...] = ()
    inside: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the model to a DataFrame of raw documents."""
        for step in self._steps():
            df = df.selectExpr(*step)
        return df

    def query(self, sql: str) -> str:
        """Return SQL that applies the model to a query of raw documents."""
        for step in self._steps():
            sql = f"SELECT {', '.join(step)} FROM ({sql})"
        return sql

    def _steps(self) -> list[list[str]]:
        """Build the projections. Spark does not inline generators into filters, so each payload is parsed once."""
        string_fields = [f"{name} string" for name in self.subtrees]
        schema_fields = [f"`{name}` variant" for name in self.fields]
        schema_fields += (
            [f"{self.inside} struct<{', '.join(string_fields)}>"]
            if self.inside
            else string_fields
        )
        steps = [
            [
                "*",
                f"inline(array({parse_with_fallback_sql('payload', ', '.join(schema_fields))}))",
            ]
        ]
        if self.subtrees:
            steps.append(["*", f"explode(array({self._exact_subtrees()})) AS subtree"])
        return [
            *steps,
            [
                *(f"{sql} AS {name}" for name, sql in self.columns.items()),
                "ingested_at",
                "source_url",
            ],
        ]

    def _exact_subtrees(self) -> str:
        """Return SQL for the parsed subtrees, falling back to raw payload substrings if parsing could be lossy.

        The parser rounds fractions and exponents, and strips the quotes from string fields. A parsed value that starts
        with a bracket can only have been a string if the payload has a quote before that kind of bracket, or before an
        escape sequence.
        """
        parsed_cols = [
            ".".join(filter(None, ("doc", self.inside, name))) for name in self.subtrees
        ]
        may_differ = rf"""copy RLIKE r'\.[0-9]' OR contains(copy, 'Infinity') OR left(copy, 1) NOT IN ('{{', '[')
            OR contains(payload, '"' || left(copy, 1)) OR contains(payload, r'"\u00')"""
        parent_sql = (
            f"{json_index.subtrees('payload', (self.inside,))}[0]"
            if self.inside
            else "payload"
        )
        raw_sql = json_index.let(
            json_index.subtrees("holder", self.subtrees), holder=parent_sql
        )
        parsed_sql = f"array({', '.join(parsed_cols)})"
        exact_sql = f"if(is_abridged OR exists({parsed_sql}, copy -> {may_differ}), {raw_sql}, {parsed_sql})"
        struct_fields = ", ".join(
            f"texts[{index}] AS {name}" for index, name in enumerate(self.subtrees)
        )
        return json_index.let(f"struct({struct_fields})", texts=exact_sql)


_ENTITY_LISTS = ("types", "stats", "abilities", "moves")

POKEMON = DocumentModel(
    (
        "id",
        "name",
        "base_experience",
        "height",
        "weight",
        "order",
        "species",
        "sprites",
    ),
    {
        "pokemon_id": integer_sql("doc.id"),
        "pokemon_name": text_sql("doc.name"),
        "base_experience": integer_sql("doc.base_experience"),
        "height": integer_sql("doc.height"),
        "weight": integer_sql("doc.weight"),
        "sort_order": integer_sql("doc.order"),
        "species_name": text_sql("doc.species", "$.name"),
        **{f"{name}_json": f"subtree.{name}" for name in _ENTITY_LISTS},
        "sprite_url": text_sql("doc.sprites", "$.front_default"),
    },
    subtrees=_ENTITY_LISTS,
)

MOVES = DocumentModel(
    (
        "id",
        "name",
        "type",
        "damage_class",
        "power",
        "accuracy",
        "pp",
        "priority",
        "target",
        "effect_entries",
    ),
    {
        "move_id": integer_sql("doc.id"),
        "move_name": text_sql("doc.name"),
        "move_type": text_sql("doc.type", "$.name"),
        "damage_class": text_sql("doc.damage_class", "$.name"),
        "power": integer_sql("doc.power"),
        "accuracy": integer_sql("doc.accuracy"),
        "pp": integer_sql("doc.pp"),
        "priority": integer_sql("doc.priority"),
        "target": text_sql("doc.target", "$.name"),
        "effect_short": text_sql("doc.effect_entries", "$[0].short_effect"),
    },
)

TYPES = DocumentModel(
    ("id", "name"),
    {
        "type_id": integer_sql("doc.id"),
        "type_name": text_sql("doc.name"),
        **{name: f"subtree.{name}" for name in DAMAGE_LISTS},
    },
    subtrees=DAMAGE_LISTS,
    inside="damage_relations",
)

ABILITIES = DocumentModel(
    ("id", "name", "is_main_series", "generation", "effect_entries"),
    {
        "ability_id": integer_sql("doc.id"),
        "ability_name": text_sql("doc.name"),
        "is_main_series": boolean_sql("doc.is_main_series"),
        "generation": text_sql("doc.generation", "$.name"),
        "effect_short": text_sql("doc.effect_entries", "$[0].short_effect"),
        "pokemon_json": "subtree.pokemon",
    },
    subtrees=("pokemon",),
)

EVOLUTIONS = DocumentModel(
    ("id",),
    {
        "chain_id": integer_sql("doc.id"),
        "base_species": json_index.let(
            text_sql("species", "$.name"),
            species=extract_field_sql("subtree.chain", "species"),
        ),
        "chain_json": "subtree.chain",
    },
    subtrees=("chain",),
)
