"""Test JSON that exceeds Spark's parser limits against Python's parser. All documents and corruptions are synthetic."""

import json
import random
import time
from decimal import Decimal

import pytest

from tests.comparison import rows
from tests.samples import (
    CATALOG_URL,
    load_timestamp,
    make_df,
    listing_response,
    page_response,
    responses,
    snapshot_url,
    usage,
    write_tables,
)
from tierlens.functions import json_index
from tierlens.registry import discover_queries
from tierlens.session import run_concurrently
from tierlens.sources.files import scan_rows
from tierlens.sources.tables import RAW_SETS

LONG_NAME = "k" * 60_000

# Object members that cause Spark's parser to reject the entire document.
PARSER_LIMIT_CASES = [
    '"deep": ' + '[{"a":' * 600 + "1" + "}]" * 600,
    f'"{LONG_NAME}": 1',
    '"large": ' + "9" * 1_100,
]


def exact(text):
    return json.loads(text, parse_float=Decimal)


def random_json(rng, depth=0):
    """Generate JSON with random whitespace, differently escaped duplicate keys, and strings containing JSON syntax."""
    strings = [
        '"a"',
        r'"\u0061"',
        '"b"',
        '""',
        r'"\""',
        r'"\\"',
        '"]},"',
        r'"\"a\":["',
        '"é😀"',
    ]
    space = rng.choice(["", "", " ", "\n\t"])
    kind = rng.random() + depth / 8
    if kind < 0.45:
        keys = rng.choices(strings, k=rng.randrange(5))
        members = (f"{key}{space}:{random_json(rng, depth + 1)}" for key in keys)
        return f"{space}{{{space}{','.join(members)}}}{space}"
    if kind < 0.7:
        return f"{space}[{','.join(random_json(rng, depth + 1) for _ in range(rng.randrange(4)))}{space}]"
    return (
        space
        + rng.choice(
            [*strings, "null", "true", "0", "-12", "1e400", "0.12345678901234567890123"]
        )
        + space
    )


def evaluate(spark, texts, *expressions):
    results = (
        make_df(spark, "text string", [(text,) for text in set(texts)])
        .selectExpr("text", *expressions)
        .collect()
    )
    assert len(results) == len(set(texts))
    return results


def run_queries(spark, data_dir, **columns_by_query):
    """Run the named queries concurrently and return the selected columns of each, keyed by query name."""
    queries = discover_queries()
    tasks = (
        lambda name=name: rows(
            queries[name](spark, data_dir), *columns_by_query[name].split()
        )
        for name in columns_by_query
    )
    return dict(zip(columns_by_query, run_concurrently(spark, tasks), strict=True))


def test_is_well_formed_matches_python_on_corrupted_json(spark):
    rng = random.Random(0)
    texts = [
        "",
        " ",
        "1,[2]",
        "[1],",
        "][",
        "[}",
        "[[1]2]",
        "[1[2]]",
        '{"a"}',
        '["a":1]',
        '"\t"',
    ]
    for _ in range(4_000):
        text = random_json(rng)
        offset = rng.randrange(len(text))
        texts += [
            text,
            text[:offset]
            + rng.choice(["", *'[]{},:"\\0e.x\x0c'])
            + text[offset + rng.randrange(2) :],
        ]

    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    results = evaluate(spark, texts, json_index.is_well_formed("text"))
    assert [
        text for text, well_formed in results if well_formed != is_valid(text)
    ] == []
    assert 1_000 < sum(well_formed for _, well_formed in results) < len(results) - 1_000


def test_subtree_extraction_and_key_deduplication_match_python(spark):
    def has_duplicate_keys(text):
        duplicate_flags = []
        json.loads(
            text,
            object_pairs_hook=lambda pairs: duplicate_flags.append(
                len(dict(pairs)) < len(pairs)
            ),
        )
        return any(duplicate_flags)

    rng, keys = random.Random(1), ("a", "b", "é😀")
    expressions = [json_index.subtrees("text", keys)]
    expressions += [
        json_index.has_unique_keys("text"),
        json_index.deduplicate_keys_sql("text"),
    ]
    for text, subtrees, is_unique, deduplicated in evaluate(
        spark, [random_json(rng) for _ in range(3_000)], *expressions
    ):
        members = exact(text) if isinstance(exact(text), dict) else {}
        assert [subtree and exact(subtree) for subtree in subtrees] == [
            members.get(key) for key in keys
        ]
        assert all(subtree in text for subtree in filter(None, subtrees))
        assert is_unique == (deduplicated == text) != has_duplicate_keys(text)
        assert exact(deduplicated) == exact(text) and not has_duplicate_keys(
            deduplicated
        )


def test_nesting_depth_is_unlimited(spark):
    nested_json = '[{"a":' * 50_000 + "1" + "}]" * 50_000
    texts = [
        f'{{"tower": {nested_json}, "id": 7}}',
        f'{{"tower": {nested_json.replace("1}]", "1]}")}, "id": 7}}',
    ]
    results = evaluate(
        spark,
        texts,
        json_index.is_well_formed("text"),
        json_index.subtrees("text", ("id", "tower")),
    )
    assert {text: well_formed for text, well_formed, _ in results} == {
        texts[0]: True,
        texts[1]: False,
    }
    assert ["7", nested_json] in [subtrees for *_, subtrees in results]


def test_latest_catalog_document_is_used_when_it_exceeds_parser_limits(spark, tmp_path):
    def make_raw_rows(fields):
        older = [
            (load_timestamp(0), "url", json.dumps({"id": i, "name": "older"}))
            for i in (0, 1)
        ]
        newer = (f'{{ODD, "id": {i}, "name": "n{i}", {fields}}}' for i in range(3))
        return older + [
            (load_timestamp(1), "url", text.replace("ODD", limit_case))
            for text, limit_case in zip(newer, PARSER_LIMIT_CASES, strict=True)
        ]

    array_fields = '"types": [{ODD, "type": {"name": "n0"}}], "moves": [{ODD}, {"move": {"name": "jab"}}]'
    table_rows = {
        "raw_pokemon": make_raw_rows(
            array_fields + ', "abilities": [{"ability": {ODD, "name": "n0"}}]'
        ),
        "raw_moves": make_raw_rows('"type": {ODD, "name": "n0"}'),
        "raw_abilities": make_raw_rows('"is_main_series": true'),
        "raw_types": make_raw_rows(
            '"damage_relations": {ODD, "no_damage_to": [{"name": "n0", ODD}]}'
        ),
    }
    results = run_queries(
        spark,
        write_tables(tmp_path, table_rows),
        dim_pokemon="pokemon_name type_1",
        dim_moves="move_name move_type",
        dim_abilities="ability_name is_main_series",
        movepool="pokemon_name move_name",
        entity_abilities="pokemon_name ability_name",
        type_matchups="effectiveness attacking_type defending_type",
    )
    assert [row[1:] for row in results.pop("type_matchups") if row[0] == 0] == results[
        "dim_moves"
    ]
    for name, expected in zip(results, ["n0", "n0", True, "jab", "n0"], strict=True):
        assert results[name] == [(f"n{i}", expected) for i in range(3)], name


def test_evolution_tree_and_family_usage_support_600_level_chains(spark, tmp_path):
    def make_chain_row(chain_id, depth, extra_member):
        nodes = "".join(
            f'{{"species": {{"name": "s{chain_id}-{level}"}}, "evolves_to": ['
            for level in range(depth)
        )
        return (
            load_timestamp(0),
            "url",
            f'{{"chain": {nodes}{"]}" * (depth - 1)}], {extra_member}}}, "id": {chain_id}}}',
        )

    table_rows = {
        "raw_evolutions": [
            *(
                make_chain_row(chain_id, 3, limit_case)
                for chain_id, limit_case in enumerate(PARSER_LIMIT_CASES)
            ),
            make_chain_row(3, 600, '"a": 1'),
        ],
        "raw_pokemon": [
            (
                load_timestamp(0),
                "url",
                '{"id": 1, "name": "last", "species": {"name": "s3-599"}}',
            )
        ],
        "raw_usage": [usage("Last", "2026-03", 0.5)],
    }
    tree_columns = "chain_id depth species_name base_species"
    results = run_queries(
        spark,
        write_tables(tmp_path, table_rows),
        evolution_tree=tree_columns,
        family_usage="chain_id",
    )
    expected_nodes = [
        (chain_id, level)
        for chain_id, depth in enumerate([3, 3, 3, 600])
        for level in range(depth)
    ]
    assert results["evolution_tree"] == [
        (chain_id, level, f"s{chain_id}-{level}", f"s{chain_id}-0")
        for chain_id, level in expected_nodes
    ]
    assert results["family_usage"] == [(3,)]


def test_loaders_accept_valid_bodies_exceeding_parser_limits_and_reject_invalid_ones(
    spark, tmp_path
):
    entry = (
        f'{{"usage": 0.5, "Teammates": {{"{LONG_NAME}": 2}}, "Moves": {{"jab": 3}}}}'
    )
    valid_bodies = [
        f'{{{limit_case}, "data": {{"{LONG_NAME}": {entry}}}}}'
        for limit_case in PARSER_LIMIT_CASES
    ]
    bodies = [
        *valid_bodies,
        valid_bodies[0][:-1],
        valid_bodies[0].replace("0.5", '"0.5"'),
        valid_bodies[0].replace('{"a":1}', '{"a":0,"a":1}'),
    ]
    url, status, first_page = page_response("move", 0, None, range(len(bodies)))
    feed_responses = [
        listing_response("2026-04"),
        *(
            (snapshot_url(f"gen9t{i}", "2026-04"), 200, body)
            for i, body in enumerate(bodies)
        ),
        *(
            (f"https://sets.example/sets/{i}.json", 200, body)
            for i, body in enumerate(bodies)
        ),
    ]
    move_responses = [
        (f"{CATALOG_URL}/move/{i}/", 200, body) for i, body in enumerate(bodies)
    ]
    table_rows = {
        "feed_responses": responses(*feed_responses),
        "catalog_responses": responses(
            (url, status, f"{{{PARSER_LIMIT_CASES[0]}, {first_page[1:]}"),
            *move_responses,
        ),
        "raw_sets": [
            (
                load_timestamp(0),
                "z",
                f'{{"A": {{"{LONG_NAME}": {{"set": {{{PARSER_LIMIT_CASES[0]}, "moves": ["jab"]}}}}}}}}',
            )
        ],
    }
    results = run_queries(
        spark,
        write_tables(tmp_path, table_rows),
        snapshot_outcomes="tier outcome",
        shred_usage="pokemon_name usage_pct",
        shred_teammates="pokemon_name teammate_name usage_rate",
        sets_ingest="source_url payload",
        catalog_ingest="endpoint rows_loaded failures",
        recommended_set_moves="tier move_name",
    )
    assert [outcome for _, outcome in results["snapshot_outcomes"]] == [
        "loaded"
    ] * 3 + ["failed"] * 3
    assert results["shred_usage"] == [(LONG_NAME, 0.5)] * 3
    assert results["shred_teammates"] == [(LONG_NAME, LONG_NAME, 2.0)] * 3
    assert [payload for _, payload in results["sets_ingest"][:-1]] == [
        *valid_bodies,
        bodies[4],
        valid_bodies[0],
    ]
    assert ("move", 5, 1) in results["catalog_ingest"]
    assert results["recommended_set_moves"] == [(LONG_NAME, "jab")]


def test_scan_rows_accepts_lines_exceeding_parser_limits(spark, tmp_path):
    fields = (
        '"ingested_at": "2026-01-01T00:00:00Z", "source_url": "url", "payload": "{}"'
    )
    (tmp_path / "rows.json").write_text(
        "".join(f"{{{limit_case}, {fields}}}\n" for limit_case in PARSER_LIMIT_CASES)
    )
    assert (
        rows(scan_rows(spark, str(tmp_path), RAW_SETS), "outcome")
        == [("appended",)] * 3
    )


def test_subtrees_preserve_exact_values(spark, tmp_path):
    values = [
        "[1e400]",
        "[0.12345678901234567890123, 1E-400]",
        '{"n": ' + "7" * 1_100 + "}",
        '"[1]"',
        "2e400",
        "[]",
    ]
    values += ["[" * depth + "1" + "]" * depth for depth in (100, 1_100)]
    templates = {
        "raw_pokemon": '"stats": VALUE',
        "raw_types": '"damage_relations": {"half_damage_to": VALUE}',
        "raw_abilities": f'{PARSER_LIMIT_CASES[0]}, "pokemon": VALUE',
        "raw_evolutions": '"chain": VALUE',
    }
    table_rows = {
        table: [
            (load_timestamp(0), str(i), f"{{{template.replace('VALUE', value)}}}")
            for i, value in enumerate(values)
        ]
        for table, template in templates.items()
    }
    results = run_queries(
        spark,
        write_tables(tmp_path, table_rows),
        stage_pokemon="source_url stats_json",
        stage_types="source_url half_damage_to",
        stage_abilities="source_url pokemon_json",
        stage_evolutions="source_url chain_json",
    )
    for name, staged_rows in results.items():
        assert [exact(subtree) for _, subtree in staged_rows] == list(
            map(exact, values)
        ), name


@pytest.mark.parametrize("distinct_keys", [299_999, 100])
def test_5mb_document_with_duplicate_keys_loads_within_time_limit(
    spark, tmp_path, distinct_keys
):
    body = (
        "{" + ", ".join(f'"k{i % distinct_keys:06}": {i}' for i in range(300_000)) + "}"
    )
    data_dir = write_tables(
        tmp_path,
        {
            "feed_responses": responses(
                ("https://sets.example/sets/all.json", 200, body)
            )
        },
    )
    start_time = time.monotonic()
    ((payload,),) = run_queries(spark, data_dir, sets_ingest="payload")["sets_ingest"]
    assert len(body) > 5_000_000 and time.monotonic() - start_time < 60
    assert (
        json.loads(payload) == json.loads(body) and payload.count(":") == distinct_keys
    )
