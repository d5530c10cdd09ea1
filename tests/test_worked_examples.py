"""Test named queries on a small synthetic warehouse against hand-calculated results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.samples import (
    CATALOG_URL,
    battle_type_row,
    load_timestamp,
    document_row,
    edge,
    entity,
    listing_response,
    move,
    page_response,
    responses,
    snapshot_row,
    snapshot_url,
    species,
    usage,
    write_tables,
)
from tierlens.registry import discover_queries

JANUARY = "2026-01"
MARCH = "2026-03"
APRIL = "2026-04"
SETS_URL = "https://sets.example/sets"


def ability_entry(name, slot, is_hidden):
    return {"ability": {"name": name}, "slot": slot, "is_hidden": is_hidden}


FEED = responses(
    listing_response(APRIL),
    (snapshot_url("gen9ou", APRIL), 503, None),
    (
        snapshot_url("gen9ou", APRIL),
        200,
        '{"data": {"Alpha": {"usage": 1, "Teammates": {"Beta": 2, "Gamma": null}}}}',
    ),
    (snapshot_url("gen9uu", APRIL), 404, None),
    (snapshot_url("gen9ru", APRIL), 200, '{"data":'),
    (snapshot_url("gen9nu", APRIL), 429, None),
    (snapshot_url("gen9nu", APRIL), None, None),
    (f"{SETS_URL}/good.json", 200, "[]"),
    (f"{SETS_URL}/refused.json", 403, None),
)

TABLES = {
    "raw_types": [
        battle_type_row(
            1, "ember", double=["leaf"], half=["ember", "leaf"], none=["wisp"]
        ),
        document_row(
            {
                "id": 2,
                "name": "leaf",
                "damage_relations": {"double_damage_from": [{"name": "ember"}]},
            }
        ),
        document_row(
            {
                "id": 3,
                "name": "wisp",
                "damage_relations": {"no_damage_from": [{"name": "ember"}] * 2},
            }
        ),
    ],
    "raw_pokemon": [
        entity(1, "zeta"),
        entity(
            "1",
            "alpha",
            moves=["jab", "lost", "lost"],
            loaded=1,
            abilities=[
                ability_entry("grit", 1, False),
                ability_entry("grit", 2, True),
                ability_entry("odd", "3", "true"),
            ],
        ),
        entity(2, "beta", ["leaf", "wisp"], [20] * 6),
        entity(3, "gamma", ["leaf"], [1]),
        entity(4, "GAMMA", ["wisp"]),
        entity(None, "nameless"),
        entity(None, "nameless"),
    ],
    "raw_moves": [
        move(1, "jab", "Physical"),
        move(1, "jab", "physical", loaded=1, power=40, accuracy=50),
        move(2, "leaf-cut", "weird", power=100, type={"name": "leaf"}),
        move(3, "rest", None),
    ],
    "raw_abilities": [
        document_row(
            {
                "id": 7,
                "name": "grit",
                "pokemon": [
                    {"pokemon": {"name": name}} for name in ("alpha", "Beta", 5)
                ],
            }
        )
    ],
    "raw_evolutions": [
        document_row({"id": 1, "chain": species("alpha", species("beta"))}),
        document_row(
            {"id": 2, "chain": species(None, species("beta"), species("gamma"))}
        ),
    ],
    "raw_usage": [
        usage("Alpha", JANUARY, 0.5),
        usage("Gama", JANUARY, 0.25, 2),
        *[usage("Alpha", JANUARY, 0.75, loaded=1)] * 2,
        usage("Qq", JANUARY, 0.0, 2, loaded=1),
        usage("Alpha", MARCH, 0.5),
        usage("Beta", MARCH, 0.25),
        usage("Gamma", MARCH, 0.25, 21),
    ],
    "raw_teammates": [
        edge("Alpha", "Gamma", 3),
        edge("Alpha", "Beta", 3),
        edge("Alpha", "Alpha", 9),
        edge("Beta", "Gamma", 3),
        edge("Gamma", "empty", -1),
        edge("Beta", "Alpha", 1, JANUARY),
    ],
    "raw_movesets": [
        snapshot_row(
            {
                "Alpha": {"Moves": {"Jab": 3, "Leaf Cut": 1, "": None}},
                "Beta": {"Moves": {"leafcut": 4}},
                "Stranger": {"Moves": {"Jab": 2}},
            }
        ),
        snapshot_row({"Alpha": {"Moves": {"Jab": 0}}}, "2020-01", "casual"),
    ],
    "raw_sets": [
        document_row(
            {
                "Alpha": {
                    "gen9ou": {
                        "Lead": {"moves": ["jab", ["leaf-cut", "Rest"]]},
                        "Bad": [],
                    }
                }
            }
        )
    ],
    "team_rosters": [
        (1, None, "gen9ou", ["ALPHA", "alpha", None]),
        (2, None, "gen9ou", ["Alpha", "Beta", "c", "d", "e"]),
        (3, None, None, ["Alpha"]),
    ],
    "feed_responses": FEED,
    "catalog_responses": responses(
        page_response("pokemon", 0, 1, [0, 2, 9, 9]),
        (
            f"{CATALOG_URL}/pokemon/0/",
            200,
            '{"id": 0, "name": "wrong", "name": "stranger"}',
        ),
        (f"{CATALOG_URL}/pokemon/2/", 200, '{"id": 2, "name": "renamed"}'),
    ),
}

LOAD_TOTALS = [
    ("catalog", "failed", f"{CATALOG_URL}/pokemon/9/", 2),
    ("catalog", "rows", "raw_pokemon", 2),
    *(
        ("catalog", "rows", f"raw_{name}", 0)
        for name in ("moves", "types", "abilities", "evolutions")
    ),
    ("sets", "failed", f"{SETS_URL}/refused.json", 1),
    ("sets", "rows", "raw_sets", 1),
    *(
        ("snapshots", "failed", snapshot_url(tier, APRIL), 1)
        for tier in ("gen9nu", "gen9ru")
    ),
    *(
        ("snapshots", "rows", f"raw_{name}", 1)
        for name in ("usage", "movesets", "teammates")
    ),
    ("snapshots", "skipped", "not found", 1),
]

# Maps each query name to the columns to compare and the expected rows.
EXPECTED = {
    "check_not_null": (
        "move_name, tier, null_columns",
        [
            ("", "gen9ou", ["move_usage_pct"]),
            ("Jab", "casual", ["month_key", "tier_key"]),
        ],
    ),
    "check_unique": (
        "model, value, occurrences",
        [("stage_moves", "1", 2), ("stage_pokemon", "1", 2)],
    ),
    "check_accepted_values": (
        "model, value, occurrences",
        [
            ("dim_moves", "weird", 1),
            ("stage_moves", "Physical", 1),
            ("stage_moves", "weird", 1),
        ],
    ),
    "check_relationships": (
        "model, value, orphan_rows",
        [
            ("movepool", "lost", 2),
            ("stage_movesets", "casual", 1),
            ("stage_teammates", "empty", 1),
        ],
    ),
    "load_reconciliation": (
        "month, documents, usage_rows, teammate_rows, expected_usage, expected_teammates, status",
        [
            ("2020-01", 1, 0, 0, 1, 0, "short"),
            (JANUARY, 0, 2, 1, None, None, "no_document"),
            (JANUARY, 0, 3, 0, None, None, "no_document"),
            (MARCH, 1, 3, 5, 3, 0, "repeated"),
        ],
    ),
    "reload_changes": (
        "pokemon_name, change, usage_pct, prev_usage_pct",
        [
            ("Alpha", "changed", 0.75, 0.5),
            ("Gama", "dropped", None, 0.25),
            ("Qq", "added", 0.0, None),
        ],
    ),
    "unmatched_names": (
        "fact, kind, name, fact_rows",
        [
            ("fct_moveset", "entity", "Stranger", 1),
            ("fct_moveset", "move", "", 1),
            ("fct_moveset", "move", "leafcut", 1),
            ("fct_usage", "entity", "Gama", 1),
            ("fct_usage", "entity", "Qq", 1),
        ],
    ),
    "name_resolution": ("*", [("Gama", 3, "gamma", 1, 2), ("Qq", None, None, None, 0)]),
    "move_legality": ("*", [(1, 2, "alpha", "leaf-cut", 1, 1, MARCH, 1.0)]),
    "load_outcomes": (
        "tier, outcome",
        [
            ("gen9ou", "loaded"),
            ("gen9ru", "failed"),
            ("gen9nu", "failed"),
            *((f"gen9{suffix}", "skipped") for suffix in ("uu", "pu", "ubers", "lc")),
        ],
    ),
    "load_summary": ("*", LOAD_TOTALS),
    "resource_manifest": (
        "position, name, outcome",
        [
            (1, "stub-0", "loaded"),
            (2, "stub-2", "loaded"),
            (3, "stub-9", "failed"),
            (4, "stub-9", "failed"),
        ],
    ),
    "retry_queue": (
        "url, failures, last_status, retry_at",
        [(snapshot_url("gen9nu", APRIL), 2, None, FEED[6][1] + timedelta(seconds=4))],
    ),
    "greedy_team": (
        "month, slot, pokemon_name, linked_to, co_occurrence_rate",
        [
            (JANUARY, 1, "Alpha", None, None),
            (MARCH, 1, "Alpha", None, None),
            (MARCH, 2, "Beta", "Alpha", 3.0),
            (MARCH, 3, "Gamma", "Alpha", 3.0),
            (MARCH, 4, "empty", "Gamma", -1.0),
        ],
    ),
    "roster_threats": (
        "*",
        [
            (1, "Alpha", 1, 0.5),
            (1, "Beta", 1, 0.0),
            (2, "Alpha", 1, 1.0),
            (2, "Beta", 1, 1.0),
        ],
    ),
    "roster_suggestions": (
        "*",
        [(1, 1, "Beta", 3.0), (1, 2, "Gamma", 3.0), (2, 1, "Gamma", 6.0)],
    ),
    "attack_type_pressure": (
        "month, attacking_type, mean_multiplier, weak_share, immune_share",
        [
            (JANUARY, "ember", 0.5, 0.0, 0.0),
            (MARCH, "ember", 0.75, 0.25, 0.25),
            *(
                (month, attacker, 1.0, 0.0, 0.0)
                for month in (JANUARY, MARCH)
                for attacker in ("leaf", "wisp")
            ),
        ],
    ),
    "teammate_synergy": (
        "pokemon_name, teammate_name, edge_share, expected_share, lift",
        [
            ("Alpha", "Beta", 0.5, 0.5, 1.0),
            ("Alpha", "Gamma", 0.5, 0.5, 1.0),
            ("Beta", "Gamma", 1.0, 1 / 3, 3.0),
        ],
    ),
    "family_usage": (
        "month, chain_id, base_species, members, usage_total, best_rank, best_member",
        [
            (JANUARY, 1, "alpha", 1, 0.75, 1, "Alpha"),
            (MARCH, 1, "alpha", 2, 0.75, 1, "Alpha"),
            (MARCH, 2, None, 1, 0.25, 21, "Gamma"),
        ],
    ),
    "snapshot_turnover": ("*", [("gen9ou", MARCH, JANUARY, 2, 2, 1, 1.0)]),
    "stat_profile_rollup": (
        "level, month, fact_rows, entities, avg_base_stat_total, avg_speed",
        [
            ("month", JANUARY, 1, 1, 210.0, 60.0),
            ("month", MARCH, 2, 2, 180.0, 140 / 3),
            *(
                (level, None, 3, 2, 195.0, 160 / 3)
                for level in ("tier", "generation", "all")
            ),
        ],
    ),
    "type_usage_share": (
        "month, type_name, entities, usage_share",
        [
            (JANUARY, "ember", 1, 0.75),
            (JANUARY, "unknown", 1, 0.25),
            (MARCH, "ember", 1, 0.5),
            (MARCH, "leaf", 2, 0.375),
            (MARCH, "wisp", 1, 0.125),
        ],
    ),
    "move_class_mix": (
        "damage_class, fact_rows, weight_share, avg_power, same_type_share",
        [
            ("physical", 2, 0.5, 40.0, 0.6),
            ("unknown", 1, 0.4, None, 0.0),
            ("weird", 1, 0.1, 100.0, 0.0),
        ],
    ),
    "recommended_set_moves": (
        "slot, choice, move_name, month, observed_usage",
        [
            (1, 1, "jab", MARCH, 3.0),
            (2, 1, "leaf-cut", MARCH, 1.0),
            (2, 2, "Rest", MARCH, None),
        ],
    ),
    "approx_frequent_pairs": (
        "*",
        [
            ("Alpha", "Beta", 2, 2),
            ("Alpha", "Gamma", 1, 2),
            ("Beta", "Gamma", 1, 2),
            ("Gamma", "empty", 1, 2),
        ],
    ),
    "entity_counters": (
        "pokemon_name, position, counter_name, score",
        [
            ("Alpha", 1, "Stranger", 10.0),
            ("Beta", 1, "Alpha", 25.0),
            ("Gamma", 1, "Alpha", 55.0),
            ("Gamma", 2, "Stranger", 40.0),
        ],
    ),
    "entity_abilities": (
        "*",
        [
            (1, "alpha", 7, "grit", 1, False, "both"),
            (1, "alpha", None, "odd", None, None, "entity"),
            (None, "Beta", 7, "grit", None, None, "ability"),
        ],
    ),
    "type_chart_audit": (
        "attacking_id, defending_id, dealt, taken, status",
        [
            (1, 1, [0.5], [1.0], "mismatch"),
            (1, 2, [0.5, 2.0], [2.0], "ambiguous"),
            (1, 3, [0.0], [0.0], "agreed"),
            *(
                (attacker, defender, [1.0], [1.0], "agreed")
                for attacker in (2, 3)
                for defender in (1, 2, 3)
            ),
        ],
    ),
    "catalog_refresh": (
        "mart, action, pokemon_key IS NULL, move_key IS NULL",
        [
            ("dim_pokemon", "inserted", False, True),
            ("dim_pokemon", "updated", False, True),
            ("fct_usage", "updated", True, True),
            ("fct_moveset", "updated", True, True),
            ("fct_moveset", "updated", False, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def answers(spark, folder) -> Iterator[dict[str, Future]]:
    def run_query(name):
        return (
            discover_queries()[name](spark, folder)
            .selectExpr(*EXPECTED[name][0].split(", "))
            .toArrow()
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), EXPECTED[name][1])


def test_bootstrap_summarises_loads_marts_and_checks(spark, folder):
    totals = discover_queries()["warehouse_bootstrap"](spark, folder)
    row_counts = {"dim_pokemon": 2, "dim_tiers": 1, "dim_months": 1, "fct_usage": 1}
    row_counts |= dict.fromkeys(["dim_moves", "dim_abilities", "fct_moveset"], 0)
    mart_totals = [("marts", "rows", *item) for item in row_counts.items()]
    assert_same_rows(
        totals.filter("stage != 'checks'").toArrow(), LOAD_TOTALS + mart_totals
    )
    failure_counts = dict(
        totals.filter("stage = 'checks'").select("subject", "total").collect()
    )
    assert len(failure_counts) == 20
    assert {model for model, total in failure_counts.items() if total} == {
        "stage_pokemon",
        "dim_pokemon",
    }


def test_name_superseded_by_reload_no_longer_matches(spark, folder):
    coverage = discover_queries()["type_coverage"]
    assert coverage(spark, folder, ["Zeta"]).isEmpty()
    assert coverage(spark, folder, ["Alpha"]).count() == 3


def test_ability_shares_keep_unmatched_names(spark, tmp_path):
    overrides = {
        "raw_movesets": [
            snapshot_row({"Alpha": {"Abilities": {"Grit": 3, "unheard": 1}}})
        ]
    }
    shares = discover_queries()["ability_usage"](
        spark, write_tables(tmp_path, TABLES | overrides)
    )
    actual = shares.selectExpr("ability_name", "ability_key IS NULL", "share")
    assert_same_rows(actual.toArrow(), [("Grit", False, 0.75), ("unheard", True, 0.25)])


def test_schema_drift_counts_values_and_flags_new_paths_and_types(spark, tmp_path):
    loads = [
        document_row({"a": [1, 2, {}]}),
        document_row([]),
        *[document_row({"a": ["1", None], 'q"': True}, loaded=1)] * 2,
    ]
    drift = discover_queries()["catalog_schema_drift"](
        spark, write_tables(tmp_path, {"raw_moves": loads})
    )
    expected = [
        (load_timestamp(0), "$", "array", 1, 1, 0.5, False),
        (load_timestamp(0), "$", "object", 1, 1, 0.5, False),
        (load_timestamp(0), "$.a", "array", 1, 1, 0.5, False),
        (load_timestamp(0), "$.a[]", "number", 2, 1, 0.5, False),
        (load_timestamp(0), "$.a[]", "object", 1, 1, 0.5, False),
        (load_timestamp(1), "$", "object", 2, 2, 1.0, False),
        (load_timestamp(1), "$.a", "array", 2, 2, 1.0, False),
        (load_timestamp(1), "$.a[]", "string", 2, 2, 1.0, True),
        (load_timestamp(1), "$.a[]", "null", 2, 2, 1.0, True),
        (load_timestamp(1), '$.q"', "boolean", 2, 2, 1.0, True),
    ]
    assert_same_rows(drift.drop("raw_table").toArrow(), expected)
