"""Streaming results must match batch despite out-of-order rows, duplicates, a restart and a replayed micro-batch."""

import random
from pathlib import Path

import pytest

from tests import awkward
from tests.comparison import assert_matches_sql, connect, rows
from tests.samples import load_timestamp, make_df, append_file, usage, write_tables
from tierlens import Warehouse, crosscheck
from tierlens.sources import tables
from tierlens.sources.store import TableStore
from tierlens.streaming import health, pairs, snapshots
from tierlens.streaming import usage as usage_streams


@pytest.fixture
def whole(tmp_path):
    return write_tables(tmp_path / "whole", awkward.TABLES)


@pytest.fixture
def run_roughly(spark, tmp_path, store):
    """Stream the tables in three chunks, with duplicate rows in the last one.

    The checkpoint commits are deleted after the first chunk to force a replay on restart.
    """
    source = TableStore(spark, str(tmp_path / "arriving"))

    def append_chunk(source_tables, chunk):
        for table in source_tables:
            records = awkward.TABLES[table.name]
            shuffled = random.Random(6).sample(records, len(records))
            append_file(
                Path(source.root),
                table,
                shuffled[chunk::3] + (shuffled[::2] if chunk == 2 else []),
            )

    def run(start_query, *source_tables):
        append_chunk(source_tables, 0)
        start_query(
            *(source.stream(table, files_per_batch=1) for table in source_tables)
        ).awaitTermination()
        commits = list(Path(store.root).glob("*.checkpoint/commits/*"))
        assert commits
        for commit in commits:
            commit.unlink()
        append_chunk(source_tables, 1)
        append_chunk(source_tables, 2)
        start_query(
            *(source.stream(table, files_per_batch=1) for table in source_tables)
        ).awaitTermination()

    return run


def assert_matches_batch_sql(result, source_dir, query_name):
    assert_matches_sql(
        result, connect(Path(source_dir)), crosscheck.statement(query_name)
    )


def test_each_snapshot_response_is_loaded_once(run_roughly, store, whole):
    run_roughly(
        lambda responses: snapshots.ingest_snapshots(responses, store),
        tables.FEED_RESPONSES,
    )
    loads = store.read(snapshots.STREAMED_LOADS)
    assert_matches_batch_sql(loads, whole, "stream_snapshot_ingest")
    recorded_counts = loads.selectExpr(
        "sum(usage_rows)", "count(*)", "sum(teammate_rows)"
    ).first()
    assert (
        tuple(store.read(table).count() for table in tables.SNAPSHOT_TABLES)
        == recorded_counts
    )
    assert store.read(snapshots.INVALID_SNAPSHOTS).count() == 5


def test_usage_fact_matches_batch(spark, run_roughly, store, whole):
    dim_pokemon = Warehouse.at(spark, whole).dim_pokemon
    run_roughly(
        lambda raw: usage_streams.maintain_usage_fact(raw, dim_pokemon, store),
        tables.RAW_USAGE,
    )
    assert_matches_batch_sql(
        store.read(usage_streams.LIVE_USAGE_FACT).drop("ingested_at"),
        whole,
        "fct_usage",
    )


def test_usage_movers_match_batch(run_roughly, store, whole):
    run_roughly(
        lambda raw: usage_streams.track_usage_movers(raw, store), tables.RAW_USAGE
    )
    assert_matches_batch_sql(
        usage_streams.usage_movers(store), whole, "stream_usage_movers"
    )


def test_teammate_pairs_match_batch(run_roughly, store, whole):
    run_roughly(
        lambda *raw: pairs.match_teammate_pairs(*raw, store),
        tables.RAW_TEAMMATES,
        tables.RAW_USAGE,
    )
    assert_matches_batch_sql(
        pairs.read_matched_pairs(store), whole, "stream_teammate_pairs"
    )
    revisions = store.read(pairs.PAIR_REVISIONS)
    assert revisions.count() == revisions.distinct().count()


def test_fetch_health_matches_batch(run_roughly, store, whole):
    def start_query(feed, catalog):
        return health.count_fetches(
            {"feed_responses": feed, "catalog_responses": catalog}, store
        )

    run_roughly(start_query, tables.FEED_RESPONSES, tables.CATALOG_RESPONSES)
    assert_matches_batch_sql(health.fetch_health(store), whole, "stream_fetch_health")


def test_fetch_health_counts_distinct_response_ids_across_int64_range(
    spark, tmp_path, store
):
    ids = [-(2**63) + 1, -32768, -1, 0, 1, 32768, 32769, 2**63 - 1]
    append_file(
        tmp_path,
        tables.FEED_RESPONSES,
        [(response_id, load_timestamp(0), "url", 200, None) for response_id in ids * 2],
    )
    feed = TableStore(spark, str(tmp_path)).stream(tables.FEED_RESPONSES)
    health.count_fetches({"feed": feed}, store).awaitTermination()
    assert rows(health.fetch_health(store), "responses") == [(len(ids),)]


def test_running_movers_stream_emits_no_revisions_for_stale_rows(spark, store):
    steps = [
        (usage("A", "2026-03", 0.5), (None, None), 1),
        (usage("A", "2026-01", 0.125), ("2026-01", 0.375), 2),
        (usage("A", "2026-02", 0.25, loaded=2), ("2026-02", 0.25), 3),
        (usage("A", "2026-02", 0.75, loaded=1), ("2026-02", 0.25), 3),
        (usage("A", "2026-01", 0.75, loaded=3), ("2026-02", 0.25), 3),
    ]
    store.create(tables.RAW_USAGE)
    query = usage_streams.track_usage_movers(
        store.stream(tables.RAW_USAGE), store, interval="100 milliseconds"
    )
    try:
        for row, expected_change, expected_revisions in steps:
            store.append(tables.RAW_USAGE, make_df(spark, tables.RAW_USAGE, [row]))
            query.processAllAvailable()
            assert rows(
                usage_streams.usage_movers(store), "prev_month", "usage_pct_delta"
            ) == [expected_change]
            assert (
                store.read(usage_streams.MOVER_REVISIONS).count() == expected_revisions
            )
    finally:
        query.stop()
