"""Fuzz tests comparing Spark parsing with a plain Python reference on randomly mutated synthetic documents."""

import json
import random

from tests.comparison import rows
from tests.samples import load_timestamp, make_df, species
from tierlens.analytics.evolution import evolution_tree
from tierlens.plans import marts, staging
from tierlens.sources.snapshots import is_valid_snapshot, shred_moves
from tierlens.sources.tables import RAW_EVOLUTIONS, RAW_POKEMON

UNEXPECTED_VALUES = [
    None,
    True,
    7,
    -2.5,
    "",
    "12",
    "NaN",
    [],
    [[1], {"name": "x"}],
    {},
    {"name": {"name": 1}},
]


def mutate_document(document, count=600):
    rng = random.Random(10)

    def mutate(value):
        if rng.random() < 0.08:
            return rng.choice(UNEXPECTED_VALUES)
        if isinstance(value, dict):
            return {
                key: mutate(child)
                for key, child in rng.sample(list(value.items()), len(value))
            }
        return [mutate(child) for child in value] if isinstance(value, list) else value

    return [mutate(document) for _ in range(count)]


def make_raw_df(spark, table, documents):
    """Build a raw DataFrame, using each document's zero-padded index as its source URL."""
    return make_df(
        spark,
        table,
        [
            (load_timestamp(0), f"{i:04}", json.dumps(payload))
            for i, payload in enumerate(documents)
        ],
    )


def at(value, *path):
    for key in path:
        if isinstance(value, list):
            value = dict(enumerate(value))
        value = value.get(key) if isinstance(value, dict) else None
    return value


def members(value):
    return value.items() if isinstance(value, dict) else []


def text(value):
    if value is None or isinstance(value, dict | list):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def to_integer(value):
    return int(text(value)) if (text(value) or "").isdigit() else None


def is_null_or_type(value, *kinds):
    return value is None or type(value) in kinds


def test_snapshot_parsing_matches_reference(spark):
    entry = {
        "usage": 0.5,
        "Raw count": 3,
        "Teammates": {"B": 1},
        "Moves": {"x": 1.5, "y": 2, "z": 3},
        "Other": [1],
    }
    documents = mutate_document(
        {"info": {"battles": 1}, "data": {"A": entry, "B": entry}}
    )
    raw_df = make_raw_df(spark, RAW_POKEMON, documents)

    def is_valid_entry(value):
        weight_maps = [at(value, "Teammates"), at(value, "Moves")]
        fields_valid = (
            is_null_or_type(value, dict)
            and is_null_or_type(at(value, "usage"), int, float)
            and is_null_or_type(at(value, "Raw count"), int)
        )
        weights = [
            weight for weight_map in weight_maps for _, weight in members(weight_map)
        ]
        maps_valid = all(
            is_null_or_type(weight_map, dict) for weight_map in weight_maps
        )
        return (
            fields_valid
            and maps_valid
            and all(is_null_or_type(weight, int, float) for weight in weights)
        )

    def is_valid(payload):
        data = at(payload, "data")
        return (
            isinstance(payload, dict)
            and is_null_or_type(data, dict)
            and all(is_valid_entry(value) for _, value in members(data))
        )

    validation_results = rows(raw_df.select("source_url", is_valid_snapshot("payload")))
    assert [valid for _, valid in validation_results] == [
        is_valid(payload) for payload in documents
    ]
    assert rows(shred_moves(raw_df.drop("ingested_at"))) == sorted(
        (f"{i:04}", name, move, weight if is_null_or_type(weight, int, float) else None)
        for i, payload in enumerate(documents)
        for name, value in members(at(payload, "data"))
        for move, weight in members(at(value, "Moves"))
    )


def test_entity_parsing_matches_reference(spark):
    types = [{"type": {"name": name}} for name in ("ember", "tide")]
    stats = [{"base_stat": stat} for stat in range(6)]
    documents = mutate_document(
        {
            "id": 1,
            "name": "alpha",
            "species": {"name": "a"},
            "types": types,
            "stats": stats,
        }
    )
    staged_df = marts.with_types_and_stats(
        staging.stage_pokemon(make_raw_df(spark, RAW_POKEMON, documents))
    )
    assert rows(
        staged_df,
        "source_url",
        "pokemon_id",
        "pokemon_name",
        "species_name",
        "type_2",
        "speed",
    ) == [
        (
            f"{i:04}",
            to_integer(at(payload, "id")),
            text(at(payload, "name")),
            text(at(payload, "species", "name")),
            text(at(payload, "types", 1, "type", "name")),
            to_integer(at(payload, "stats", 5, "base_stat")),
        )
        for i, payload in enumerate(documents)
    ]


def test_evolution_chain_parsing_matches_reference(spark):
    chains = mutate_document(
        species("a", species("b", species("c"), species("d")), species("e"))
    )

    def walk(node, path, parent):
        name = text(at(node, "species", "name"))
        evolves_to = at(node, "evolves_to")
        indexed_children = enumerate(
            evolves_to if isinstance(evolves_to, list) else [], start=1
        )
        children = [
            (position, child)
            for position, child in indexed_children
            if isinstance(child, dict)
        ]
        yield path, name, parent, not children
        for position, child in children:
            yield from walk(child, f"{path}.{position}", name)

    raw_df = make_raw_df(
        spark,
        RAW_EVOLUTIONS,
        [{"id": chain_id, "chain": chain} for chain_id, chain in enumerate(chains)],
    )
    tree_df = evolution_tree(staging.stage_evolutions(raw_df))
    assert rows(
        tree_df, "chain_id", "node_path", "species_name", "parent_species", "is_final"
    ) == [
        (chain_id, *node)
        for chain_id, root in enumerate(chains)
        if isinstance(root, dict)
        for node in walk(root, "1", None)
    ]
