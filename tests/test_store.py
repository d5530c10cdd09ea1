from dataclasses import replace
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.samples import load_timestamp, edge, make_df
from tierlens import scratch
from tierlens.filesystem import Location
from tierlens.sources.store import TableStore
from tierlens.sources.tables import EDGE, RAW_TEAMMATES

LAYOUTS = [
    pytest.param(RAW_TEAMMATES, id="by month"),
    pytest.param(replace(RAW_TEAMMATES, by_tier=True), id="by month and tier"),
    pytest.param(replace(RAW_TEAMMATES, by_month=False), id="without folders"),
]


def data_files(store, month):
    return sorted(Path(store.path(RAW_TEAMMATES), f"month={month}").glob("*.parquet"))


def test_rows_round_trip_with_unusual_partition_values(spark, store):
    edges_df = make_df(
        spark,
        RAW_TEAMMATES,
        [edge("A", "B", 1, month) for month in ("2026-03", "", "007", "a/b=c")] * 2,
    )
    store.append(RAW_TEAMMATES, edges_df)
    assert rows(store.read(RAW_TEAMMATES)) == rows(edges_df)


def test_raw_table_columns_are_non_nullable(spark, store):
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 1)]))
    assert not any(
        field.nullable for field in pq.read_schema(data_files(store, "2026-03")[0])
    )
    with pytest.raises(
        SparkRuntimeException, match="raw_teammates.usage_rate is required"
    ):
        store.append(
            RAW_TEAMMATES,
            make_df(spark, RAW_TEAMMATES, [edge("A", "C", 1), edge("A", "D", None)]),
        )
    assert store.read(RAW_TEAMMATES).count() == 1


def test_append_once_completes_partial_load_and_preserves_duplicates(spark, store):
    batch = [edge("A", "B", 1), edge("A", "B", 1), edge("A", "C", 2)]
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, batch[:1]))
    for _ in range(2):
        store.append_once(
            RAW_TEAMMATES,
            make_df(spark, RAW_TEAMMATES, batch),
            F.col("ingested_at") == load_timestamp(0),
        )
    assert rows(store.read(RAW_TEAMMATES), "teammate_name") == [("B",), ("B",), ("C",)]


def test_append_ignores_uncommitted_output_from_killed_application(spark, store):
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 1)]))
    uncommitted_dir = Path(
        store.path(RAW_TEAMMATES),
        "_temporary",
        "0",
        "task_1_0001_m_000000",
        "month=2026-03",
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(
        data_files(store, "2026-03")[0].read_bytes()
    )
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "C", 1)]))
    assert rows(store.read(RAW_TEAMMATES), "teammate_name") == [("B",), ("C",)]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    edges = [edge("A", "B", 1, "2026-01"), edge("A", "B", 2), edge("A", "C", 3)]
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, edges))
    january_files = data_files(store, "2026-01")
    store.upsert(
        RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 4)]), EDGE
    )
    assert rows(store.read(RAW_TEAMMATES), "usage_rate") == [(1,), (3,), (4,)]
    assert data_files(store, "2026-01") == january_files


@pytest.mark.parametrize("table", LAYOUTS)
def test_upsert_writes_once_and_deletes_no_files(spark, store, monkeypatch, table):
    def record_write(writer, path, original_write=DataFrameWriter.parquet):
        written_paths.append(path)
        original_write(writer, path)

    store.append(
        table,
        make_df(
            spark, table, [edge("A", "B", 1, ""), edge("A", "B", 2), edge("A", "C", 3)]
        ),
    )
    written_paths = []
    existing_files = {file.name for file in Path(store.root).rglob("part-*")}
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    store.upsert(
        table,
        make_df(spark, table, [edge("A", "B", 4, ""), edge("A", "B", 5, "a/b=c")]),
        EDGE,
    )
    assert rows(store.read(table), "usage_rate") == [(2,), (3,), (4,), (5,)]
    assert len(written_paths) == 1 and existing_files <= {
        file.name for file in Path(store.root).rglob("part-*")
    }


@pytest.mark.parametrize("table", LAYOUTS)
@pytest.mark.parametrize("last_rename", [1, 2, 3, 4])
def test_upsert_interrupted_during_directory_swap_applies_exactly_once(
    spark, store, monkeypatch, table, last_rename
):
    def fail_after_nth_rename(location, path, original_move_to=Location.move_to):
        original_move_to(location, path)
        if next(rename_counter) == last_rename:
            raise InterruptedError

    rename_counter = count(1)
    store.append(table, make_df(spark, table, [edge("A", "B", 1), edge("A", "C", 2)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_after_nth_rename)
        store.upsert(
            table,
            make_df(spark, table, [edge("A", "B", 3), edge("A", "B", 5, "2026-04")]),
            EDGE,
        )
    store.upsert(table, make_df(spark, table, [edge("A", "D", 4)]), EDGE)
    assert rows(store.read_for_update(table), "usage_rate") == [(2,), (3,), (4,), (5,)]


def test_replaced_table_is_complete_without_success_markers(spark, store):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    TableStore(session, store.root).replace(
        RAW_TEAMMATES, make_df(session, RAW_TEAMMATES, [edge("A", "B", 1)])
    )
    assert not Path(store.path(RAW_TEAMMATES), "_SUCCESS").exists()
    assert store.is_complete(RAW_TEAMMATES)


def test_failed_replace_leaves_table_consistent(spark, store, monkeypatch):
    store.replace(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 1)]))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            RAW_TEAMMATES,
            make_df(spark, RAW_TEAMMATES, [edge("A", "B", 2), edge("A", "C", None)]),
        )
    assert rows(store.read(RAW_TEAMMATES), "usage_rate") == [(1,)]

    def fail_between_renames(location, path, original_move_to=Location.move_to):
        original_move_to(location, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_between_renames)
        store.replace(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 3)]))
    assert rows(store.read(RAW_TEAMMATES), "usage_rate") == [(3,)]
    store.replace(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 4)]))
    assert rows(store.read(RAW_TEAMMATES), "usage_rate") == [(4,)]


def test_release_deletes_scratch_tables_and_ignores_derived_dataframes(spark):
    materialized_df = scratch.materialize(spark.range(3))
    file = Location(spark, materialized_df.inputFiles()[0])
    scratch.release(materialized_df.select("id"))
    assert file.exists()
    scratch.release(materialized_df)
    assert not file.exists()


def test_only_tables_created_inside_context_are_tracked(spark):
    untracked_df = scratch.materialize(spark.range(3))
    with scratch.tracked_tables() as outer_tables:
        first_df = scratch.materialize(untracked_df)
        with scratch.tracked_tables() as inner_tables:
            second_df = scratch.materialize(first_df)
    result_df = scratch.materialize(second_df)
    assert (outer_tables, inner_tables) == ([first_df, second_df], [second_df])
    scratch.release(*outer_tables)
    assert rows(result_df) == rows(untracked_df) == [(0,), (1,), (2,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.create_scratch_dir(session)
