"""Test storage and read optimizations (deltas, bucketing and late fetching), none of which may change results."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.comparison import rows
from tests.samples import edge, make_df, append_file, snapshot_row, usage
from tierlens.cli import main
from tierlens.jobs import incremental
from tierlens.jobs.colocated import PairStore
from tierlens.operators.late_fetch import latest_by_address
from tierlens.operators.ranking import latest_per_key, number_rows
from tierlens.plans import intermediate, staging, warehouse
from tierlens.sources.deltas import DeltaLog, find_compaction_start
from tierlens.sources.store import TableStore
from tierlens.sources.tables import RAW_MOVESETS, RAW_TEAMMATES, RAW_USAGE, SNAPSHOT_KEY

BY_SNAPSHOT = replace(RAW_TEAMMATES, by_tier=True, merge_key=SNAPSHOT_KEY)


def generate_edges(spark, num_rows):
    columns = (
        "timestamp_seconds(0)",
        "'gen' || id % 9",
        "'2026-03'",
        "md5(string(id))",
        "'B'",
        "double(id)",
    )
    return spark.range(num_rows).selectExpr(*columns).toDF(*RAW_TEAMMATES.columns)


def files(store):
    return {file: file.stat().st_size for file in Path(store.root).rglob("part-*")}


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_bytes_written_scale_with_batch_size_not_table_size(spark, store):
    store = replace(store, max_deltas=2)
    incremental.merge_teammates(store, generate_edges(spark, 100_000), "history")
    base_files, written_files = files(store), {}
    for batch_id in range(4):
        batch_df = make_df(
            spark, RAW_TEAMMATES, [edge("A", "B", batch_id, tier="gen1")]
        )
        incremental.merge_teammates(store, batch_df, str(batch_id))
        written_files |= files(store)
    assert (
        base_files.items() <= files(store).items()
        and len(files(store)) <= len(base_files) + 2
    )
    assert sum(written_files.values()) < 1.01 * sum(base_files.values())
    merged_df = store.read(incremental.CURRENT_TEAMMATES)
    assert merged_df.count() == 100_001 and rows(
        merged_df.filter("pokemon_name = 'A'"), "usage_rate"
    ) == [(3,)]

    assert main(["fold-deltas", "--warehouse", store.root], spark) == 0
    assert (
        spark.read.parquet(store.path(incremental.CURRENT_TEAMMATES)).count() == 100_001
    )


def test_merged_table_stays_correct_across_compaction_failures_and_rebucketing(
    spark, store, monkeypatch
):
    def retire_first_then_fail(log, deltas, original_retire=DeltaLog.retire):
        original_retire(log, deltas[:1])
        raise InterruptedError

    rng = random.Random(0)
    expected = {}
    store = replace(store, max_deltas=3)
    snapshots = [(f"gen{i}", month) for i in range(6) for month in ("2026-03", "")]
    for step in range(9):
        batch = {
            (tier, month): [
                edge("A", name, step, month, tier)
                for name in rng.sample("BCD", rng.randint(1, 3))
            ]
            for tier, month in rng.sample(snapshots, 5)
        }
        expected |= batch
        store.merge(BY_SNAPSHOT, make_df(spark, BY_SNAPSHOT, sum(batch.values(), [])))
        if step == 2:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(DeltaLog, "retire", retire_first_then_fail)
                store.compact(BY_SNAPSHOT)
        if step == 6:
            store.rebucket(BY_SNAPSHOT, 64)
        assert rows(store.read(BY_SNAPSHOT)) == rows(
            make_df(spark, BY_SNAPSHOT, sum(expected.values(), []))
        )
    assert (
        spark.read.parquet(store.path(BY_SNAPSHOT)).filter("tier_bucket >= 4").count()
        > 0
    )
    updates_df = make_df(spark, BY_SNAPSHOT, next(iter(batch.values())))
    assert rows(store.read_for_update(BY_SNAPSHOT, updates_df)) == rows(updates_df)


def test_delta_without_commit_marker_is_ignored(spark, store):
    for rate in (1, 2):
        store.merge(BY_SNAPSHOT, make_df(spark, BY_SNAPSHOT, [edge("A", "B", rate)]))
    for marker in Path(store.path(BY_SNAPSHOT), "_deltas", "live").iterdir():
        marker.unlink()
    assert rows(store.read(BY_SNAPSHOT), "usage_rate") == [(1,)]


def test_delta_compaction_limits_write_amplification():
    delta_sizes, rows_rewritten = [], 0
    for _ in range(10_000):
        delta_sizes.append(1)
        if len(delta_sizes) > TableStore.max_deltas:
            start = find_compaction_start(delta_sizes)
            delta_sizes[start:] = [sum(delta_sizes[start:])]
            rows_rewritten += delta_sizes[-1]
    assert rows_rewritten < 8 * 10_000


def test_bucketed_pairs_avoid_shuffle_and_split_skewed_key(spark, store):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    names = [f"n{i}" for i in range(1_500)]
    skewed_edges = [
        edge(*pair, 1) for name in names for pair in (("Hub", name), (name, "Hub"))
    ]
    batches = [
        (
            skewed_edges + [edge("A", "B", 1, tier="gen1ou")],
            [usage(name, "2026-03", 0.1) for name in names[::2]],
        ),
        (
            skewed_edges[:9] + [edge("Hub", "n0", 2, loaded=1), edge("A", "A", 1, "")],
            [usage("Hub", "2026-03", 0.9)],
        ),
    ]
    for i, (edge_rows, usage_rows) in enumerate(batches):
        raw_dfs = make_df(session, RAW_TEAMMATES, edge_rows), make_df(
            session, RAW_USAGE, usage_rows
        )
        PairStore(session, store.root, buckets=16 + i).append(
            *raw_dfs, edges_per_slice=100
        )
    edges_df = make_df(
        session, RAW_TEAMMATES, [row for edge_rows, _ in batches for row in edge_rows]
    )
    usage_df = make_df(
        session, RAW_USAGE, [row for _, usage_rows in batches for row in usage_rows]
    )
    unbucketed_df = intermediate.teammate_pairs(
        staging.stage_teammates(edges_df), staging.stage_usage(usage_df)
    )
    pairs_df = PairStore(session, store.root).teammate_pairs()

    assert rows(pairs_df) == rows(unbucketed_df)
    assert final_plan(unbucketed_df).count("Exchange hashpartitioning") >= 5
    assert (
        "Exchange" not in final_plan(pairs_df)
        and final_plan(pairs_df).count("SortMergeJoin") == 2
    )
    partition_sizes = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < len(skewed_edges) / 4


@pytest.mark.parametrize("fails_once", [False, True])
def test_large_snapshot_in_later_batch_is_sliced_and_joined_to_earlier_usage(
    spark, store, monkeypatch, fails_once
):
    def fail_append(*_):
        raise InterruptedError

    names = [f"n{i}" for i in range(600)]
    history_df = make_df(spark, RAW_TEAMMATES, [edge("A", "B", 1, "2026-02")])
    usage_df = make_df(
        spark, RAW_USAGE, [usage(name, "2026-03", 0.1) for name in ("Hub", *names[::2])]
    )
    skewed_df = make_df(spark, RAW_TEAMMATES, [edge("Hub", name, 1) for name in names])
    correction_df = make_df(
        spark, RAW_TEAMMATES, [edge("Hub", name, 2, loaded=1) for name in names[:9]]
    )
    pair_store = PairStore(spark, store.root, buckets=16)
    pair_store.append(history_df, usage_df, edges_per_slice=20)
    if fails_once:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(TableStore, "append", fail_append)
            pair_store.append(skewed_df, usage_df.limit(0), edges_per_slice=10)
    for batch_df in (skewed_df, correction_df):
        pair_store.append(batch_df, usage_df.limit(0), edges_per_slice=20)

    edges_df = staging.stage_teammates(history_df.union(skewed_df).union(correction_df))
    pairs_df = pair_store.teammate_pairs()
    assert rows(pairs_df) == rows(
        intermediate.teammate_pairs(edges_df, staging.stage_usage(usage_df))
    )
    assert "Exchange hashpartitioning" not in final_plan(pairs_df)
    partition_sizes = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < len(names) / 4


@pytest.fixture
def documents(spark, tmp_path):
    """Return a store with reloads in separate files, exact duplicates, and distinct documents with tied timestamps."""
    tiers = [f"gen{i}" for i in range(200)]
    append_file(
        tmp_path,
        RAW_MOVESETS,
        [snapshot_row({"old": {}}, tier=tier) for tier in tiers] * 2,
    )
    append_file(
        tmp_path,
        RAW_MOVESETS,
        [
            snapshot_row({"new": {"Moves": {"jab": 1}}}, tier=tier, loaded=1)
            for tier in tiers[2:]
        ],
    )
    append_file(
        tmp_path, RAW_MOVESETS, [snapshot_row({"tied": {}}, tier=tiers[2], loaded=1)]
    )
    append_file(tmp_path, RAW_MOVESETS, [snapshot_row({}, tier=tiers[3], loaded=2)])
    append_file(tmp_path, RAW_USAGE, [])
    return TableStore(spark, str(tmp_path))


@pytest.mark.parametrize("max_words", [1_000, 3])
def test_latest_by_address_matches_latest_per_key_regardless_of_batching(
    documents, max_words
):
    raw_df = documents.read(RAW_MOVESETS)
    order_by = staging.DOCUMENT_PRECEDENCE
    assert rows(latest_by_address(raw_df, SNAPSHOT_KEY, order_by, max_words)) == rows(
        latest_per_key(raw_df, SNAPSHOT_KEY, order_by)
    )


def test_only_tied_payloads_are_shuffled(documents, store):
    store.append(RAW_MOVESETS, documents.read(RAW_MOVESETS))
    raw_df = store.read(RAW_MOVESETS)
    no_ties_df = staging.stage_movesets(
        raw_df.filter("tier NOT IN ('gen0', 'gen1', 'gen2')"), fetch_late=True
    )
    assert (
        "hashpartitioning" not in final_plan(no_ties_df) and no_ties_df.count() == 197
    )

    staged_df = staging.stage_movesets(raw_df, fetch_late=True)
    _, shuffle_input_plan = final_plan(staged_df).split("Exchange hashpartitioning")
    assert (
        re.search(r"BroadcastHashJoin.*_chosen", shuffle_input_plan)
        and "NOT _is_tied" not in shuffle_input_plan
    )
    assert rows(staged_df) == rows(staging.stage_movesets(raw_df))


def test_warehouse_uses_late_fetch_for_large_tables(documents, monkeypatch):
    baseline_df = warehouse.Warehouse(documents).dated_moves
    monkeypatch.setattr(warehouse, "FETCH_LATE_ABOVE", 0)
    late_fetch_df = warehouse.Warehouse(documents).dated_moves
    assert (
        rows(late_fetch_df) == rows(baseline_df)
        and "_chosen" in final_plan(late_fetch_df)
        and "_chosen" not in final_plan(baseline_df)
    )


def test_number_rows_handles_skewed_group_with_duplicate_rows(spark):
    skewed_df = spark.range(3_000).selectExpr(
        "if(id % 100 = 0, id, NULL) AS key", "id % 3 AS value"
    )
    numbered_df = number_rows(skewed_df, ["key"], ["value"], crowd=50)
    assert "_range" in final_plan(numbered_df) and rows(numbered_df) == rows(
        number_rows(skewed_df, ["key"], ["value"])
    )
