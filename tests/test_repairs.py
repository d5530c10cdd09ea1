"""Test in-place mart repairs: each must match a full rebuild, skip unaffected data and recover from failures."""

import shutil
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import rows
from tests.samples import (
    load_timestamp,
    edge,
    entity,
    make_df,
    move,
    snapshot_row,
    usage,
    write_tables,
)
from tierlens import TableStore, Warehouse
from tierlens.filesystem import Location
from tierlens.jobs import maintenance
from tierlens.jobs.build import store_marts
from tierlens.jobs.relink import propagate_catalog
from tierlens.jobs.rollback import quarantine_table, roll_back_loads
from tierlens.plans.marts import DIMENSIONS, FACTS, MARTS
from tierlens.session import run_concurrently
from tierlens.sources.tables import (
    RAW_MOVES,
    RAW_POKEMON,
    RAW_TEAMMATES,
    RAW_USAGE,
    SNAPSHOT_TABLES,
)

BAD_LOAD_DAY = 5
CONTENTS = {
    "raw_pokemon": [entity(5, "alpha"), entity(6, "beta")],
    "raw_moves": [move(5, "cinder-jab")],
    "raw_usage": [
        *(
            usage("Alpha", "2026-01", 0.1),
            usage("Beta", "2026-02", 0.2),
            usage("Gamma", "2026-03", 0.3),
        ),
        *[usage("Beta", "2026-02", 0.9, loaded=BAD_LOAD_DAY)] * 2,
        usage("Beta", "2026-04", 0.4, tier="gen9uu", loaded=BAD_LOAD_DAY),
    ],
    "raw_movesets": [
        snapshot_row({"Alpha": {"Moves": {"Cinder Jab": 1}}}, "2026-01"),
        snapshot_row({"Delta": {"Moves": {"Tide Cut": 2}}}, "2026-02"),
        snapshot_row(
            {"Beta": {"Moves": {"Glitch": 9}}}, "2026-02", loaded=BAD_LOAD_DAY
        ),
        snapshot_row({"Gamma": {"Moves": {"Tide Cut": 3}}}, "2026-03", tier="gen9uu"),
    ],
    "raw_teammates": [
        *(
            edge("A", "B", 1),
            edge("A", "B", 9, loaded=BAD_LOAD_DAY),
            edge("A", "C", 9, loaded=BAD_LOAD_DAY),
        ),
        *(
            edge("A", "D", 9, loaded=BAD_LOAD_DAY),
            edge("A", "D", 2, loaded=BAD_LOAD_DAY + 1),
        ),
    ],
}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("built")))
    maintenance.copy_tables(
        TableStore(spark, write_tables(tmp_path_factory.mktemp("raw"), CONTENTS)), store
    )
    store_marts(Warehouse(store, built=store), DIMENSIONS, FACTS)
    return store


@pytest.fixture
def built(original, store):
    shutil.copytree(original.root, store.root)
    return store


def assert_equals_rebuild(store):
    def assert_mart_matches(mart):
        assert rows(store.read(mart)) == rows(Warehouse(store).derive(mart)), mart.name

    run_concurrently(
        store.spark, (lambda mart=mart: assert_mart_matches(mart) for mart in MARTS)
    )


@contextmanager
def unreadable(store, tables, months="*"):
    """Temporarily corrupt the matching month partitions so reads fail, and assert that they are not rewritten."""
    roots = (Path(store.path(table)) for table in tables)
    backups = {
        file: file.read_bytes()
        for root in roots
        for file in root.glob(f"month={months}/part*")
    }
    assert backups
    for file in backups:
        file.write_bytes(b"spoiled")
    yield
    for file, contents in backups.items():
        assert file.read_bytes() == b"spoiled"
        file.write_bytes(contents)


@contextmanager
def outage_before_the_facts(monkeypatch):
    def fail_on_facts(
        store, table, *args, original_replace_months=TableStore.replace_months
    ):
        if table in FACTS:
            raise InterruptedError
        original_replace_months(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "replace_months", fail_on_facts)
        yield


def test_catalog_load_without_name_changes_reads_no_fact_files(spark, built):
    built.append(
        RAW_POKEMON,
        make_df(
            spark,
            RAW_POKEMON,
            [entity(5, "ALPHA", height=3, loaded=1), entity(7, "beta")],
        ),
    )
    with unreadable(built, FACTS):
        changes = rows(propagate_catalog(built), "mart", "action")
    assert changes == [("dim_pokemon", "inserted"), ("dim_pokemon", "updated")]
    assert_equals_rebuild(built)


def test_propagate_catalog_reads_only_partitions_with_changed_names(spark, built):
    built.append(RAW_POKEMON, make_df(spark, RAW_POKEMON, [entity(7, "gamma")]))
    assert propagate_catalog(built).count() == 3
    built.append(RAW_POKEMON, make_df(spark, RAW_POKEMON, [entity(1, "alpha")]))
    built.append(RAW_MOVES, make_df(spark, RAW_MOVES, [move(5, "renamed", loaded=1)]))
    with unreadable(built, FACTS, "2026-0[234]"):
        changes_df = propagate_catalog(built).filter(
            "mart LIKE 'fct%' AND pokemon_key = md5('1')"
        )
        assert rows(changes_df, "mart", "move_key") == [
            ("fct_moveset", None),
            ("fct_usage", None),
        ]
    assert_equals_rebuild(built)


def test_propagate_catalog_recovers_from_failure_between_dimension_and_fact_writes(
    spark, built, monkeypatch
):
    built.append(RAW_MOVES, make_df(spark, RAW_MOVES, [move(6, "tide-cut")]))
    with outage_before_the_facts(monkeypatch):
        propagate_catalog(built)
    assert rows(propagate_catalog(built), "mart") == [("fct_moveset",)]
    with unreadable(built, FACTS):
        assert propagate_catalog(built).isEmpty()
    assert_equals_rebuild(built)


def test_rollback_reports_expected_changes_and_quarantines_rows(built):
    with unreadable(built, FACTS, "2026-01"):
        changes = rows(
            roll_back_loads(built, [load_timestamp(BAD_LOAD_DAY)]),
            "model",
            "action",
            "old_value",
            "new_value",
        )
    assert changes == [
        ("dim_months", "deleted", None, None),
        ("dim_tiers", "deleted", None, None),
        ("fct_moveset", "deleted", 9, None),
        ("fct_moveset", "restored", None, 2),
        ("fct_moveset", "updated", 3, 3),
        ("fct_usage", "deleted", 0.4, None),
        ("fct_usage", "updated", 0.9, 0.2),
        ("stage_teammates", "deleted", 9, None),
        ("stage_teammates", "updated", 9, 1),
    ]
    assert roll_back_loads(
        built, [load_timestamp(BAD_LOAD_DAY), load_timestamp(77)]
    ).isEmpty()
    for table in SNAPSHOT_TABLES:
        remaining_df = built.read(table)
        quarantined_df = built.read(quarantine_table(table))
        assert rows(remaining_df.union(quarantined_df)) == rows(
            make_df(built.spark, table, CONTENTS[table.name])
        )
        assert remaining_df.filter(
            remaining_df.ingested_at == load_timestamp(BAD_LOAD_DAY)
        ).isEmpty()
    assert_equals_rebuild(built)


def test_failed_rollback_can_be_retried_and_restored_names_relinked(
    spark, built, monkeypatch
):
    built.append(RAW_POKEMON, make_df(spark, RAW_POKEMON, [entity(7, "gamma")]))
    propagate_catalog(built)
    with outage_before_the_facts(monkeypatch):
        roll_back_loads(built, [load_timestamp(BAD_LOAD_DAY)])
    roll_back_loads(built, [load_timestamp(BAD_LOAD_DAY)])
    assert built.read(quarantine_table(RAW_USAGE)).count() == 3
    built.append(RAW_POKEMON, make_df(spark, RAW_POKEMON, [entity(8, "delta")]))
    assert rows(propagate_catalog(built), "mart") == [
        ("dim_pokemon",),
        ("fct_moveset",),
    ]
    assert_equals_rebuild(built)


def test_rollback_requires_marts_and_timezone_aware_timestamps(store):
    with pytest.raises(ValueError, match="time zone"):
        roll_back_loads(store, [datetime(2026, 1, 1)])
    with pytest.raises(FileNotFoundError, match="Build the marts first"):
        roll_back_loads(store, [load_timestamp(0)])


@pytest.mark.parametrize("renames", range(1, 6))
def test_partition_swap_recovers_from_failure_after_any_rename(
    spark, store, monkeypatch, renames
):
    edges = [edge("A", "B", 1, month) for month in ("", "a/b%", "stays")]
    completed_renames = []
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, edges))

    def fail_after_nth_rename(location, path, original_move_to=Location.move_to):
        completed_renames.append(original_move_to(location, path))
        if len(completed_renames) == renames:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_after_nth_rename)
        replacement_df = make_df(
            spark, RAW_TEAMMATES, [edge("A", "B", 2, "a/b%"), edge("A", "B", 3, "new")]
        )
        store.replace_months(RAW_TEAMMATES, replacement_df, ["", "a/b%", "new"])
    assert rows(store.read_for_update(RAW_TEAMMATES), "month", "usage_rate") == [
        ("a/b%", 2),
        ("new", 3),
        ("stays", 1),
    ]


def test_replace_months_supports_single_file_tables(spark, tmp_path):
    edges = [edge("A", "B", 1), edge("A", "B", 2, "2026-01")]
    store = TableStore(spark, write_tables(tmp_path, {"raw_teammates": edges}))
    store.replace_months(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, []), ["2026-03"])
    assert rows(store.read(RAW_TEAMMATES), "usage_rate") == [(2,)]
