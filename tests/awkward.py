"""A complete set of input tables covering edge cases. The malformed payloads are synthetic test data."""

import json

from tests.samples import (
    CATALOG_URL,
    STATS_URL,
    battle_type_row,
    load_timestamp,
    document_row,
    edge,
    entity,
    listing_response,
    move,
    page_response,
    page_url,
    responses,
    snapshot_row,
    snapshot_url,
    species,
    usage,
)

_GOOD_SNAPSHOT = json.dumps(
    {
        "data": {
            "Gamma": {
                "usage": 0.25,
                "Raw count": 5,
                "Teammates": {"Alpha": 3, "Gamma": 0, "Nobody": None},
            },
            "Alpha": {
                "usage": 0.25,
                "Teammates": None,
                "Moves": {"Cinder Jab": 7, "": None},
            },
            "Delta": None,
            "Beta Max": {"usage": 1, "Raw count": None},
        }
    },
    indent=2,
)

_FEED_RESPONSES = responses(
    listing_response("2016-10", "2022-10", "2022-11", "2026-03", "2026-04", "2026-04"),
    (f"{STATS_URL}/", 503, '<a href="2026-09/">'),
    (f"{STATS_URL}/", 200, None),
    (snapshot_url("gen9ou", "2026-04"), 429, "slow down"),
    (snapshot_url("gen9ou", "2026-04"), 200, _GOOD_SNAPSHOT),
    (snapshot_url("gen8ou", "2022-10"), 200, _GOOD_SNAPSHOT),
    (snapshot_url("gen8ou", "2022-11"), 200, _GOOD_SNAPSHOT),
    (snapshot_url("gen9uu", "2026-04"), 200, _GOOD_SNAPSHOT),
    (snapshot_url("gen9uu", "2026-04"), 404, None),
    (snapshot_url("gen9ru", "2026-04"), 200, '{"data":'),
    (snapshot_url("gen9nu", "2026-04"), 200, '{"data": {}} and more'),
    (snapshot_url("gen9pu", "2026-04"), 200, '{"info": {"a": 1, "a": 2}}'),
    (snapshot_url("gen9lc", "2026-04"), 200, '{"data": {"Alpha": {"Raw count": 1.5}}}'),
    (
        snapshot_url("gen9lc", "2026-03"),
        200,
        '{"data": {"Alpha": {"Moves": {"x": "1"}}}}',
    ),
    (snapshot_url("gen9ubers", "2026-04"), 200, "{}"),
    (snapshot_url("gen9ubers", "2026-03"), None, None),
    (snapshot_url("gen92v2", "2026-04"), 200, _GOOD_SNAPSHOT),
    (f"{STATS_URL}/2026-04/chaos/gen9ou-1630.json", 200, _GOOD_SNAPSHOT),
    (snapshot_url("gen7ou", "2016-10") + ".gz", 200, _GOOD_SNAPSHOT),
    ("https://sets.example/sets/a.json", 200, " [1,\n2] "),
    ("https://sets.example/sets/b.json", 200, '{"cut": '),
    ("https://sets.example/sets/c.json", 200, ""),
    ("https://sets.example/sets/d.json", 403, "{}"),
    ("https://sets.example/sets/e.json", 200, "null"),
)

_CATALOG_RESPONSES = responses(
    page_response("pokemon", 0, 1, [1, 1, 2]),
    page_response("pokemon", 1, 2, [3]),
    page_response("pokemon", 2, 1, [4]),
    page_response("pokemon", 9, None, [1]),
    page_response("move", 0, 1, [1]),
    (page_url("move", 1), 500, None),
    page_response("move", 2, None, [1]),
    (page_url("type", 0), 200, '{"next": null}'),
    (page_url("ability", 0), 200, '{"results": [{"name": "no-url"}, 7]}'),
    page_response("berry", 0, None, [1]),
    (f"{CATALOG_URL}/pokemon/1/", 200, '{"id": 1}'),
    (f"{CATALOG_URL}/pokemon/2/", 200, "[]"),
    (f"{CATALOG_URL}/pokemon/3/", 200, '{"id": 3}'),
    (f"{CATALOG_URL}/pokemon/3/", 404, "gone"),
    *[(f"{CATALOG_URL}/type/1/", status, None) for status in (503, 200, 429, None)],
    *[(f"{CATALOG_URL}/type/2/", 502, None)] * 70,
    (f"{CATALOG_URL}/move/1/", None, None),
    (f"{CATALOG_URL}/move/1/", 200, '\n{"id": 1}\n'),
)

TABLES = {
    "raw_types": [
        battle_type_row(
            1, "ember", double=["leaf", "extra"], half=["ember", "tide", "leaf"]
        ),
        battle_type_row(2, "tide", double=["ember"], half=["leaf", "tide"]),
        battle_type_row(3, "leaf"),
        battle_type_row(4, "plain", none=["wisp"]),
        battle_type_row(4, "plain", none=["wisp"]),
        battle_type_row(5, "wisp"),
        battle_type_row(6, None),
        battle_type_row(7, "leaf", none=["ember"]),
        battle_type_row(19, "extra", double=["ember"]),
        document_row({"id": 8, "name": "odd", "damage_relations": []}),
    ],
    "raw_pokemon": [
        entity(1, "alpha", moves=["cinder-jab", "gloom-orb", None, "cinder-jab"]),
        entity("1", "alpha", ["tide"], moves=["cinder-jab"], loaded=1),
        entity(1, "alpha", moves=["cinder-jab", "gloom-orb", "lost-art"], loaded=2),
        entity(1, "alpha", moves=["cinder-jab", "gloom-orb", "lost-art"], loaded=3),
        entity(
            2,
            "beta-max",
            ["tide", "leaf", "wisp"],
            moves=["lost-art", "gloom-orb", "cinder-jab"],
        ),
        entity(3, "gamma", ["plain", "plain"], height="12", weight="heavy"),
        entity(3, "gamma", ["plain"]),
        entity(4, "GAMMA", ["extra"], stats=[1, 2, 3]),
        entity(5, "épsilon", ["tide", "leaf"], stats=[5, "6", 7, 8, 9, 10, 11]),
        entity(6, None, [], stats=[]),
        entity(7, "zeta", ["extra"], stats=[0] * 6, species={"name": "beta-max"}),
        entity(8, "eta", ["wisp"], stats=[1, None, 1, 1, 1, 1]),
        entity(9, "theta", []),
        entity(None, "omega"),
        document_row(
            {
                "id": 10,
                "name": "iota",
                "types": [7, {"type": {"name": "tide"}}],
                "stats": {},
                "species": [],
            }
        ),
        document_row([]),
    ],
    "raw_moves": [
        move(
            1,
            "cinder-jab",
            power=40,
            accuracy="100",
            priority=-1,
            effect_entries=[{"short_effect": "a\nb"}],
        ),
        move(2, "gloom-orb", "Special", power=80, effect_entries=[]),
        move(2, "gloom-orb", "physical", power=None, loaded=1),
        move(3, "Cinder-Jab", "status"),
        move(4, "stray", "cosmic", type=None),
        move(None, None),
        document_row("notice"),
    ],
    "raw_abilities": [
        document_row(
            {
                "id": 1,
                "name": "grit",
                "is_main_series": False,
                "pokemon": [{"z": 1, "a": 2}],
            }
        ),
        document_row(
            {"id": "1", "name": None, "generation": {"name": "generation-i"}}, loaded=1
        ),
        document_row({"id": 2, "name": "iron-will"}),
        document_row({"id": 3, "name": "?"}),
        document_row({}),
    ],
    "raw_evolutions": [
        document_row(
            {
                "id": 2,
                "chain": species(
                    "alpha",
                    5,
                    species(None, species("beta-max")),
                    species("gamma", None),
                ),
            }
        ),
        document_row({"id": 1, "chain": species(None, species("gamma"))}),
        document_row(
            {
                "id": 3,
                "chain": {
                    "species": {"name": "eta"},
                    "evolves_to": {"species": {"name": "theta"}},
                },
            }
        ),
        document_row({"id": 4}),
        document_row({"id": 5, "chain": []}),
    ],
    "raw_usage": [
        usage("Alpha", "2026-01", 0.5),
        usage("Alpha", "2026-01", 0.5),
        usage("Beta Max", "2026-01", 0.25, 2),
        usage("Gamma", "2026-01", 0.125, 3),
        usage("Alpha", "2026-02", 0.0, 21, loaded=100),
        usage("Alpha", "2026-03", 0.375, loaded=96),
        usage("Omega", "2026-03", 0.0625, 2, loaded=96),
        usage("Beta Max", "2026-03", 0.625, loaded=98),
        usage("Gamma", "2026-03", 0.25, 2, loaded=98),
        usage("Gamma", "2026-03", 0.25, 1, loaded=98),
        usage("Alpha", "2026-03", 0.25, 3, loaded=98),
        usage("Épsilon", "2026-03", 0.125, 4, loaded=98),
        usage("Eta", "2026-03", 0.125, 5, loaded=98),
        usage("Theta", "2026-03", 0.125, 6, loaded=98),
        usage("Epsilom ", "2026-03", 0.0, 7, loaded=98),
        usage("…", "2026-03", 0.01, 8, loaded=98),
        usage("Alpha", "2022-10", 0.5005, tier="gen8ou"),
        usage("Alpha", "2025-13", 0.5, tier="gen91v1"),
        usage("", "", 0.5, tier="gen99999999999999999999ou"),
        usage("Zeta", "soon", 0.5, tier="casual"),
    ],
    "raw_teammates": [
        edge("Beta Max", "Alpha", 40),
        edge("Beta Max", "Alpha", 50, loaded=98),
        edge("Beta Max", "Alpha", 45, loaded=98),
        edge("Beta Max", "Gamma", 20),
        edge("Beta Max", "Gamma", 20, loaded=98),
        edge("Beta Max", "Beta Max", 60, loaded=98),
        edge("Beta Max", "Stranger", -5),
        edge("Alpha", "Beta Max", 30),
        edge("Alpha", "Gamma", 20),
        edge("ALPHA", "Gamma", 1),
        edge("Alpha", "GAMMA", 2),
        edge("Gamma", "Alpha", 10),
        edge("Gamma", "Beta Max", 25),
        edge("Gamma", "Eta", 0),
        edge("Alpha", "Beta Max", 40, month="2026-01"),
        edge("a-b", "c", 1, month="", tier="casual"),
        edge("a", "b-c", 1, month="", tier="casual", loaded=98),
    ],
    "raw_movesets": [
        snapshot_row(
            {"Alpha": {"Moves": {"Cinder Jab": 90}}, "Omega": {"Moves": {"stray": 9}}}
        ),
        snapshot_row(
            {
                "Broken": 5,
                "Alpha": {
                    "Moves": {
                        "Cinder Jab": 80,
                        "cinderjab": "60",
                        "": 5,
                        "Stray": 5,
                        "x": None,
                        "y": True,
                    }
                },
                "Beta Max": {
                    "Moves": {"Gloom Orb": 70},
                    "Teammates": {"Alpha": 50, "Gamma": None},
                },
                "Gamma": {
                    "Moves": [1],
                    "Abilities": {
                        "Iron Will": 3,
                        "ironwill": 1,
                        "": 4,
                        "Unused": 0,
                        "Odd": "1",
                    },
                },
                "Zorvanth": {"Moves": {"gloom-orb": 1e3, "nothing": {}}},
            },
            loaded=98,
        ),
        snapshot_row({"Alpha": {"Moves": {"stray": None}}}, month="2026-01"),
        snapshot_row(None, month="2026-01", loaded=98),
        snapshot_row([1], tier="gen9uu"),
        snapshot_row(
            {"Gamma": {"Moves": {"Stray": 0}}}, month="1999-01", tier="gen1rare"
        ),
    ],
    "raw_sets": [
        document_row({"Alpha": {"gen9ou": {"Old": {"moves": ["Stray"]}}}}),
        document_row(
            {
                "notice": "none",
                "Alpha": {
                    "gen9ou": {
                        "Lead": {"moves": ["cinder-jab", 4, ["Stray", None, "x"]]},
                        "Bare": {},
                    }
                },
                "Gamma": {"gen3ou": {"Wall": {"moves": ["Stray"]}}, "gen9ou": []},
            },
            loaded=1,
        ),
    ],
    "team_rosters": [
        (1, load_timestamp(0), "gen9ou", ["Alpha", "ALPHA", None, "Beta Max"]),
        (2, None, "gen9ou", ["gamma"]),
        (3, load_timestamp(0), "gen9ou", []),
        (4, load_timestamp(0), "gen9ou", None),
        (5, load_timestamp(0), None, ["Alpha"]),
        (6, load_timestamp(0), "gen9ou", ["Zeta", " Alpha"]),
        (
            7,
            load_timestamp(0),
            "gen9ou",
            ["Alpha", "Gamma", "Eta", "Theta", "Zeta", "ÉPSILON"],
        ),
        (8, load_timestamp(0), "unplayed", ["Theta"]),
        (9, load_timestamp(0), "gen9ou", ["Iota"]),
    ],
    "feed_responses": _FEED_RESPONSES + _FEED_RESPONSES[4:6],
    "catalog_responses": _CATALOG_RESPONSES + _CATALOG_RESPONSES[:1],
}
