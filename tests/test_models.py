"""Test the warehouse models and the five core reports on a dataset small enough to verify by hand."""

import json

import pytest

from tests.comparison import rows
from tests.samples import (
    battle_type_row,
    load_timestamp,
    document_row,
    entity,
    make_df,
    move,
    snapshot_row,
    species,
)
from tierlens import Warehouse
from tierlens.analytics import queries
from tierlens.analytics.evolution import evolution_tree
from tierlens.functions.names import fold
from tierlens.plans import marts, staging
from tierlens.plans.history import catalog_history
from tierlens.plans.intermediate import movepool
from tierlens.sources import tables
from tierlens.sources.snapshots import shred_teammates, shred_usage
from tierlens.sources.store import TableStore

JANUARY = {
    "Alpha": {"usage": 0.5, "Teammates": {"Beta Max": 40}, "Moves": {"Cinder Jab": 90}},
    "Beta Max": {"usage": 0.25},
    "Gamma": {"usage": 0.125},
}
MARCH = {
    "Alpha": {"usage": 0.375},
    "Omega": {"usage": 0.0625, "Moves": {"Cinder Jab": 9}},
}
MARCH_CORRECTED = {
    "Beta Max": {
        "usage": 0.625,
        "Teammates": {"Alpha": 50, "Gamma": 20, "Stranger": 5},
        "Moves": {"Gloom Orb": 70},
    },
    "Gamma": {"usage": 0.25, "Raw count": 250},
    "Alpha": {"usage": 0.25, "Moves": {"cinder jab": 80, "gloomorb": 60, "": 5}},
    "Delta": {},
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("history")))
    snapshot_rows = [
        snapshot_row(JANUARY, "2026-01"),
        snapshot_row(MARCH),
        snapshot_row(MARCH_CORRECTED, loaded=1),
        snapshot_row({"Alpha": {"usage": 0.5}}, "2022-10", "gen8ou"),
    ]
    snapshots_df = make_df(spark, tables.RAW_MOVESETS, snapshot_rows)
    store.append(tables.RAW_MOVESETS, snapshots_df)
    store.append(tables.RAW_USAGE, shred_usage(snapshots_df))
    store.append(tables.RAW_TEAMMATES, shred_teammates(snapshots_df))
    type_rows = [
        battle_type_row(1, "ember", double=["leaf"], half=["ember", "tide"]),
        battle_type_row(2, "tide", double=["ember"]),
        battle_type_row(3, "leaf"),
        battle_type_row(4, "plain", none=["wisp"]),
        battle_type_row(5, "wisp"),
        battle_type_row(19, "extra", double=["ember"]),
    ]
    pokemon_rows = [
        entity(1, "alpha"),
        entity(2, "beta-max", ["tide", "leaf"]),
        entity(3, "gamma", ["plain"]),
    ] * 2
    move_rows = [move(1, "cinder-jab", power=40), move(2, "gloom-orb", power=80)]
    for table, table_rows in (
        (tables.RAW_TYPES, type_rows),
        (tables.RAW_POKEMON, pokemon_rows),
        (tables.RAW_MOVES, move_rows),
    ):
        store.append(table, make_df(spark, table, table_rows))
    return Warehouse(store)


def collect_tuples(df, *columns):
    return [tuple(row[column] for column in columns) for row in df.collect()]


def test_usage_ranks_ties_in_document_order_and_retains_rows_missing_from_reload(
    warehouse,
):
    march_df = warehouse.stage_usage.filter("month = '2026-03'")
    assert rows(march_df, "rank", "pokemon_name", "usage_pct", "raw_count") == [
        (1, "Beta Max", 0.625, 0),
        (2, "Gamma", 0.25, 250),
        (2, "Omega", 0.0625, 0),
        (3, "Alpha", 0.25, 0),
        (4, "Delta", 0.0, 0),
    ]


def test_reload_replaces_all_moves_in_snapshot(warehouse):
    march_df = warehouse.fct_moveset.filter("month = '2026-03'").selectExpr(
        "move_name", "move_key IS NOT NULL"
    )
    assert rows(march_df) == [
        ("", False),
        ("Gloom Orb", True),
        ("cinder jab", True),
        ("gloomorb", False),
    ]


def test_unmatched_names_are_retained_and_name_folding_matches_more_rows(warehouse):
    assert warehouse.fct_usage.count() == 9
    unmatched_df = warehouse.fct_usage.filter("pokemon_key IS NULL")
    assert rows(unmatched_df, "pokemon_name") == [
        ("Beta Max",),
        ("Beta Max",),
        ("Delta",),
        ("Omega",),
    ]
    normalized_df = marts.fct_moveset(
        warehouse.dated_moves, warehouse.dim_pokemon, warehouse.dim_moves, spelling=fold
    )
    assert rows(
        normalized_df.filter("pokemon_key IS NULL OR move_key IS NULL"), "move_name"
    ) == [("",)]


def test_type_matrix_is_dense(warehouse):
    assert rows(warehouse.type_matchups.groupBy("effectiveness").count()) == [
        (0, 1),
        (0.5, 2),
        (1, 20),
        (2, 2),
    ]


def test_meta_shifts_span_missing_months_and_sort_largest_first(spark, warehouse):
    shifts_df = queries.meta_shifts(spark, warehouse.raw.root)
    assert collect_tuples(
        shifts_df, "pokemon_name", "prev_month", "usage_pct_delta", "rank_change"
    ) == [
        ("Beta Max", "2026-01", 0.375, 1),
        ("Alpha", "2026-01", -0.25, -2),
        ("Gamma", "2026-01", 0.125, 1),
    ]


def test_top_moves_are_sorted_by_usage_descending(spark, warehouse):
    top_moves_df = queries.top_moves(spark, warehouse.raw.root, name="Alpha")
    assert collect_tuples(top_moves_df, "move_name", "power") == [
        ("cinder jab", 40),
        ("gloomorb", None),
        ("", None),
    ]


def test_top_team_is_sorted_by_slot(spark, warehouse):
    assert queries.top_team(spark, warehouse.raw.root).collect() == [
        (1, "Beta Max", 0.625, None),
        (2, "Alpha", None, 50),
        (3, "Gamma", None, 20),
        (4, "Stranger", None, 5),
    ]


def test_type_coverage_sorts_weakest_first_and_drops_unmatched_members(
    spark, warehouse
):
    coverage_df = queries.type_coverage(
        spark, warehouse.raw.root, ["ALPHA", "Beta Max"]
    )
    assert collect_tuples(coverage_df, "defending_type", "coverage_status") == [
        ("ember", "Resisted"),
        ("tide", "Resisted"),
        ("plain", "Neutral"),
        ("wisp", "Neutral"),
        ("leaf", "Super effective"),
    ]
    assert queries.type_coverage(spark, warehouse.raw.root, ["Gamma"]).first() == (
        "wisp",
        0,
        "Immune",
    )


def test_cross_generation(spark, warehouse):
    assert queries.cross_generation(spark, warehouse.raw.root).collect() == [
        ("Alpha", 2, [(8, 1, 0.5), (9, 1, 0.375)])
    ]


def test_subtrees_remain_json_for_any_value_type(spark):
    raw_df = make_df(
        spark,
        tables.RAW_POKEMON,
        [document_row({"types": "ember", "stats": [{"z": 1, "a": None}], "moves": 5})],
    )
    assert rows(
        staging.stage_pokemon(raw_df),
        "types_json",
        "stats_json",
        "abilities_json",
        "moves_json",
    ) == [('"ember"', '[{"z": 1, "a": null}]', None, "5")]


def test_json_like_strings_remain_strings(spark):
    payload = {"types": "[abc", "stats": "{}", "abilities": {}, "moves": ["["]}
    raw_df = make_df(spark, tables.RAW_POKEMON, [document_row(payload)])
    assert rows(
        staging.stage_pokemon(raw_df),
        "types_json",
        "stats_json",
        "abilities_json",
        "moves_json",
    ) == [('"[abc"', '"{}"', "{}", '["["]')]


def test_movepool_keeps_only_scalar_move_names(spark):
    raw_df = make_df(
        spark,
        tables.RAW_POKEMON,
        [entity(1, "alpha", moves=[{"x": 1}, ["jab"], None, "[jab", "jab"])],
    )
    assert rows(movepool(staging.stage_pokemon(raw_df)), "move_name") == [
        ("[jab",),
        ("jab",),
    ]


def test_reverting_to_previous_values_creates_new_version(spark):
    raw_rows = [
        entity(1, name, loaded=load_index)
        for load_index, name in enumerate([None, None, "beta", None])
    ]
    versions = (
        catalog_history(make_df(spark, tables.RAW_POKEMON, raw_rows))
        .orderBy("version")
        .toArrow()
    )
    assert versions["valid_from"].to_pylist() == [
        load_timestamp(0),
        load_timestamp(2),
        load_timestamp(3),
    ]
    assert versions["valid_to"].to_pylist() == [
        load_timestamp(2),
        load_timestamp(3),
        None,
    ]


def test_evolution_tree_supports_deep_chains(spark):
    chain = species("last")
    for depth in reversed(range(200)):
        chain = species(f"stage-{depth}", chain)
    raw_df = make_df(
        spark, tables.RAW_EVOLUTIONS, [document_row({"id": 1, "chain": chain})]
    )
    tree_df = evolution_tree(staging.stage_evolutions(raw_df))
    assert rows(
        tree_df.filter("is_final"), "depth", "parent_species", "base_species"
    ) == [(200, "stage-199", "stage-0")]


def test_evolution_tree_supports_chains_exceeding_parser_depth_limit(spark):
    chain = species("fork", 7, species(None), species('la"st'), [species("not a node")])
    for depth in reversed(range(600)):
        chain = species(f"stage-{depth}", chain)
    staged_df = staging.stage_evolutions(
        make_df(
            spark, tables.RAW_EVOLUTIONS, [document_row({"chain": chain, "id": "1"})]
        )
    )
    assert rows(staged_df, "chain_id", "base_species", "chain_json") == [
        (1, "stage-0", json.dumps(chain))
    ]
    tree_rows = rows(
        evolution_tree(staged_df),
        "depth",
        "node_path",
        "species_name",
        "parent_species",
        "is_final",
    )
    assert len(tree_rows) == 603
    assert tree_rows[0] == (0, "1", "stage-0", None, False)
    assert tree_rows[-2:] == [
        (601, "1." * 601 + "2", None, "fork", True),
        (601, "1." * 601 + "3", 'la"st', "fork", True),
    ]
