import json
from collections import Counter

import pyarrow.parquet as pq

from tests.samples import (
    battle_type_row,
    document_row,
    edge,
    entity,
    make_df,
    move,
    snapshot_row,
    species,
    usage,
    write_tables,
)
from tierlens import Warehouse
from tierlens.quality import rules
from tierlens.quality.queries import catalog_schema_drift
from tierlens.quality.report import quality_report
from tierlens.sources.tables import CATALOG_TABLES


def test_clean_tables_pass_all_declared_checks(spark, tmp_path):
    tables = {
        "raw_pokemon": [entity(1, "alpha", moves=["jab"])],
        "raw_moves": [move(1, "jab")],
        "raw_types": [battle_type_row(1, "ember", half=["ember"])],
        "raw_abilities": [document_row({"id": 1, "name": "grit"})],
        "raw_evolutions": [document_row({"id": 1, "chain": species("alpha")})],
        "raw_usage": [usage("Alpha", "2026-03", 0.5)] * 2,
        "raw_teammates": [edge("Alpha", "Beta", 1)],
        "raw_movesets": [snapshot_row({"Alpha": {"Moves": {"Jab": 1}}})],
    }
    report = quality_report(
        spark,
        Warehouse.at(spark, write_tables(tmp_path, tables)).model,
        rules.ALL_EXPECTATIONS,
    )
    assert report.passed
    check_counts = Counter(result.check_name for result in report.results)
    assert check_counts == {
        "not_null": 103,
        "unique": 21,
        "accepted_values": 3,
        "relationships": 4,
    }


def test_violations_are_counted_per_check_type(spark):
    values = [None, None, "", "a", "a", "a", "b", "b", "c"]
    models = {
        "child": make_df(spark, "value string", [(value,) for value in values]),
        "parent": make_df(spark, "id string", [("a",), ("a",), (None,), ("unused",)]),
    }
    expectations = rules.Expectations(
        "child",
        keys=["value"],
        accepted_values={"value": ["c"]},
        relationships={"value": ("parent", "id")},
    )
    report = quality_report(spark, models.get, [expectations])
    assert not report.passed
    assert {result.check_name: result.failures for result in report.results} == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 3,
        "relationships": 4,
    }
    assert {result.model_rows for result in report.results} == {9}


def test_schema_drift_counts_match_python_json_parser(spark, data_root):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def iter_path_types(value, path):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for key, member in value.items():
                yield from iter_path_types(member, f"{path}.{key}")
        elif isinstance(value, list):
            for element in value:
                yield from iter_path_types(element, f"{path}[]")

    expected = Counter(
        (table.name, *path_and_type)
        for table in CATALOG_TABLES
        for payload in pq.read_table(data_root / "sf0.01" / f"{table.name}.parquet")[
            "payload"
        ].to_pylist()
        for path_and_type in iter_path_types(json.loads(payload), "$")
    )
    drift_df = catalog_schema_drift(spark, str(data_root / "sf0.01"))
    actual = (
        drift_df.groupBy("raw_table", "path", "json_type").sum("occurrences").collect()
    )
    assert {row[:3]: row[3] for row in actual} == expected
