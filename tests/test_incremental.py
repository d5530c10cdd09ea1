from pathlib import Path

from tests.comparison import rows
from tests.samples import edge, make_df, snapshot_row, usage
from tierlens.jobs import incremental
from tierlens.plans.intermediate import with_trend
from tierlens.plans.staging import stage_usage
from tierlens.sources.store import TableStore
from tierlens.sources.tables import RAW_MOVESETS, RAW_TEAMMATES, RAW_USAGE


def test_merge_teammates_labels_actions_and_is_idempotent(spark, store):
    initial_rows = [edge("A", name, 1, loaded=5) for name in "BCDE"] + [
        edge("A", "F", 1, "2026-01")
    ]
    batch = [edge("A", "B", rate, loaded=6) for rate in (2, 3)]
    batch += [
        edge("A", "C", 1, loaded=6),
        edge("A", "D", 9, loaded=1),
        edge("A", "G", 4),
    ]
    incremental.merge_teammates(
        store, make_df(spark, RAW_TEAMMATES, initial_rows), "past"
    )
    for _ in range(2):
        incremental.merge_teammates(
            store, make_df(spark, RAW_TEAMMATES, batch), "batch"
        )
        assert rows(
            incremental.get_teammate_merge_results(store, "batch"),
            "teammate_name",
            "usage_rate",
            "action",
        ) == [
            ("B", 3, "updated"),
            ("C", 1, "confirmed"),
            ("D", 1, "confirmed"),
            ("E", 1, "kept"),
            ("F", 1, "kept"),
            ("G", 4, "inserted"),
        ]


def test_replace_snapshots_overwrites_even_with_empty_data_and_ignores_stale_loads(
    spark, store
):
    moves = {"A": {"Moves": {"same": None, "gone": 1, "changed": None}}}
    initial_df = make_df(
        spark,
        RAW_MOVESETS,
        [
            snapshot_row(moves),
            snapshot_row(moves, tier="gen9uu"),
            snapshot_row(moves, "2026-01"),
        ],
    )
    updated_moves = {"A": {"Moves": {"same": None, "changed": 2, "new": 3}}}
    batch_df = make_df(
        spark,
        RAW_MOVESETS,
        [snapshot_row(updated_moves, loaded=1), snapshot_row({}, "2026-01", loaded=1)],
    )
    incremental.replace_snapshots(store, initial_df)
    assert rows(incremental.replace_snapshots_audited(store, batch_df)) == [
        ("gen9ou", "2026-01", True, 3, 0, 0, 3, 0),
        ("gen9ou", "2026-03", True, 3, 3, 1, 1, 1),
        ("gen9uu", "2026-03", False, 3, 3, 0, 0, 0),
    ]
    stored_rows = rows(incremental.read_current_moves(store))
    assert len(stored_rows) == 6
    for replayed_df in (batch_df, initial_df):
        incremental.replace_snapshots(store, replayed_df)
        assert rows(incremental.read_current_moves(store)) == stored_rows


def test_incremental_trends_match_full_rebuild_after_every_batch(spark, store):
    batches_and_changes = [
        (
            [usage("A", "2026-01", 0.1), usage("A", "2026-03", 0.3)],
            [("2026-01", "inserted"), ("2026-03", "inserted")],
        ),
        (
            [usage("A", "2026-02", 0.2, loaded=1)],
            [("2026-02", "inserted"), ("2026-03", "relinked")],
        ),
        (
            [usage("A", "2026-01", 0.4, loaded=2)],
            [("2026-01", "corrected"), ("2026-02", "relinked")],
        ),
        ([usage("A", "2026-01", 0.4, loaded=9)], []),
        ([usage("A", "2026-01", 0.7, loaded=5)], []),
    ]
    ingested_rows = []
    for batch, expected_changes in batches_and_changes:
        ingested_rows += batch
        assert (
            rows(
                incremental.repair_trends(store, make_df(spark, RAW_USAGE, batch)),
                "month",
                "action",
            )
            == expected_changes
        )
        rebuilt_df = with_trend(stage_usage(make_df(spark, RAW_USAGE, ingested_rows)))
        assert rows(
            store.read(incremental.CURRENT_TRENDS), *rebuilt_df.columns
        ) == rows(rebuilt_df)


def test_single_tier_batch_does_not_read_or_rewrite_other_buckets(spark, store):
    initial_df = make_df(
        spark,
        RAW_USAGE,
        [
            usage("A", "2026-03", 0.5, tier=f"gen{generation}ou")
            for generation in range(1, 10)
        ],
    )
    incremental.build_trends(TableStore(spark, store.root, tier_buckets=16), initial_df)
    table_path = Path(store.path(incremental.CURRENT_TRENDS))
    target_bucket = (
        spark.read.parquet(str(table_path))
        .filter("tier = 'gen9ou'")
        .first()
        .tier_bucket
    )
    other_bucket_files = [
        file
        for file in table_path.rglob("part-*")
        if file.parent.name != f"tier_bucket={target_bucket}"
    ]
    # Corrupt the other buckets so that any attempt to read them fails.
    for file in other_bucket_files:
        file.write_bytes(b"spoiled")
    changes_df = incremental.repair_trends(
        store, make_df(spark, RAW_USAGE, [usage("A", "2026-02", 0.25)])
    )
    assert rows(changes_df, "month", "action") == [
        ("2026-02", "inserted"),
        ("2026-03", "relinked"),
    ]
    assert len(other_bucket_files) > 3 and all(
        file.read_bytes() == b"spoiled" for file in other_bucket_files
    )
