from pathlib import Path

import pytest

from tests import awkward
from tests.comparison import assert_matches_sql, connect, rows
from tests.samples import load_timestamp, snapshot_row, usage, write_tables
from tierlens import Warehouse, crosscheck
from tierlens.jobs import maintenance, queries
from tierlens.jobs.build import build_marts
from tierlens.jobs.refresh import QUALITY_RESULTS, refresh
from tierlens.jobs.relink import refresh_catalog
from tierlens.plans.marts import MARTS
from tierlens.registry import discover_queries
from tierlens.sources import tables
from tierlens.sources.queries import DEFAULT_RUN_TIME
from tierlens.sources.store import TableStore

APPENDED = {
    "raw_usage": "newest_usage",
    "raw_teammates": "newest_teammates",
    "raw_movesets": "newest_snapshots",
    "raw_sets": "landed_sets",
}


def connect_refreshed(data_dir):
    """Return a DuckDB connection with the expected state of the tables after the monthly loads."""
    connection = connect(Path(data_dir))
    for table, query_name in APPENDED.items():
        new_rows_sql = crosscheck.statement(query_name)
        connection.execute(
            f"CREATE TABLE new_{table} AS FROM {table} UNION ALL FROM ({new_rows_sql})"
        )
        connection.execute(f"CREATE OR REPLACE VIEW {table} AS FROM new_{table}")
    return connection


@pytest.fixture
def landing(spark, tmp_path):
    return TableStore(spark, write_tables(tmp_path / "landing", awkward.TABLES))


def test_refresh_writes_marts_idempotently_despite_failed_checks(spark, landing, store):
    reference_db = connect_refreshed(landing.root)
    maintenance.copy_tables(landing, store)
    report = refresh(landing, store, DEFAULT_RUN_TIME)
    assert not report.quality.passed
    assert report.snapshots.totals["failed"] == 4
    quality_df = store.read(QUALITY_RESULTS).drop("checked_at")
    assert_matches_sql(quality_df, reference_db, crosscheck.statement("quality_report"))

    refresh(landing, store, load_timestamp(200))
    for mart in MARTS:
        assert_matches_sql(
            store.read(mart), reference_db, crosscheck.statement(mart.name)
        )
    assert_matches_sql(
        spark.table("usage_trends"), reference_db, crosscheck.statement("usage_trends")
    )


def test_reports_read_stored_marts_and_rebuild_replaces_them(spark, landing, store):
    maintenance.copy_tables(landing, store)
    build_marts(TableStore(spark, write_tables(Path(landing.root, "empty"), {})), store)
    assert Warehouse.at(spark, store.root).usage.isEmpty()

    build_marts(store, store)
    for name in (
        "top_moves",
        "move_class_mix",
        "cross_generation",
        "type_usage_share",
        "unmatched_names",
    ):
        report_df = discover_queries()[name](spark, store.root)
        assert not any("/raw_" in path for path in report_df.inputFiles())
        assert_matches_sql(
            report_df, connect(Path(landing.root)), crosscheck.statement(name)
        )


def test_restarted_refresh_matches_uninterrupted_run(spark, data_root):
    data_dir = data_root / "sf0.01"
    counts_df = queries.refresh_restart(spark, str(data_dir))
    assert_matches_sql(
        counts_df,
        connect_refreshed(data_dir),
        crosscheck.statement("snapshot_row_counts"),
    )


def test_failed_rebuild_preserves_old_fact_table_and_retry_completes(spark, tmp_path):
    moves = {"A": {"Moves": {"jab": 1, "cut": 2}}}
    raw_tables = {
        "raw_usage": [usage("A", "2026-02", 1), usage("A", "2026-03", 1, loaded=100)],
        "raw_movesets": [
            snapshot_row(moves, "2026-02"),
            snapshot_row(moves, loaded=100),
        ],
    }
    df = queries.marts_rebuild_recovery(spark, write_tables(tmp_path, raw_tables))
    assert rows(df.filter("mart LIKE 'fct%'")) == [
        ("fct_moveset", 2, 2, 2, 2, 4, 4),
        ("fct_usage", 1, 1, 2, 2, 2, 2),
    ]


def test_catalog_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data_root, store
):
    landing = TableStore(spark, str(data_root / "sf0.001"))
    maintenance.copy_tables(landing, store)
    build_marts(store, store)
    assert not refresh_catalog(landing, store, DEFAULT_RUN_TIME).changes.isEmpty()
    for mart in MARTS:
        assert rows(store.read(mart)) == rows(Warehouse(store).derive(mart))
    assert refresh_catalog(landing, store, load_timestamp(200)).changes.isEmpty()


def test_compaction_preserves_models_and_is_idempotent(spark, landing, store):
    maintenance.compact_snapshot_tables(landing, store)
    for model in ("stage_usage", "stage_teammates", "stage_movesets"):
        assert rows(Warehouse(store).model(model)) == rows(
            Warehouse(landing).model(model)
        )
    rerun_stats_df = maintenance.compact_snapshot_tables(
        store, TableStore.temporary(spark)
    )
    assert rerun_stats_df.filter("rows_before != rows_after").isEmpty()


def test_compaction_refuses_to_overwrite_source(landing):
    with pytest.raises(FileExistsError):
        maintenance.compact_snapshot_tables(landing, landing)
    assert landing.read(tables.RAW_USAGE).count() == len(awkward.TABLES["raw_usage"])
