"""Test that compacting the bucketed edge and usage tables changes their layout but not the teammate pairs."""

from pathlib import Path

import pytest

from tests import awkward
from tests.comparison import rows
from tests.samples import edge, make_df, usage, write_tables
from tierlens.cli import main
from tierlens.jobs.colocated import SLICED_USAGE, PairStore
from tierlens.plans import intermediate, queries, staging
from tierlens.sources.buckets import BucketedStore
from tierlens.sources.tables import RAW_TEAMMATES, RAW_USAGE

NAMES = [f"n{i}" for i in range(600)]
USAGE_ROWS = [usage(name, "2026-03", 0.1) for name in ("Hub", *NAMES[::2])]

# A partial load followed by the full snapshot.
BATCHES = (
    [edge("Hub", name, 1) for name in NAMES[:9]],
    [edge("Hub", name, 2, loaded=1) for name in NAMES],
)


@pytest.fixture
def grown(spark, store):
    pairs = PairStore(spark, store.root, buckets=2)
    for edges in BATCHES:
        assert not pairs.is_worn(edges_per_slice=20)
        pairs.append(
            make_df(spark, RAW_TEAMMATES, edges),
            make_df(spark, RAW_USAGE, USAGE_ROWS),
            edges_per_slice=20,
        )
    return pairs


def expected_pairs(spark, extra_edges=(), extra_usage=()):
    edges_df = staging.stage_teammates(
        make_df(spark, RAW_TEAMMATES, [*BATCHES[0], *BATCHES[1], *extra_edges])
    )
    usage_df = staging.stage_usage(
        make_df(spark, RAW_USAGE, [*USAGE_ROWS, *extra_usage])
    )
    return rows(intermediate.teammate_pairs(edges_df, usage_df))


def max_partition_size(df):
    sizes_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return max(size for _, size in sizes_df.collect())


def test_compaction_splits_oversized_slices_and_drops_superseded_rows(
    spark, store, grown
):
    pre_compaction_df = grown.teammate_pairs()
    assert grown.is_worn(edges_per_slice=20) and max_partition_size(
        pre_compaction_df
    ) == len(NAMES)
    assert grown.is_worn(files_per_bucket=0) and not grown.is_worn()
    grown.compact(buckets=16, edges_per_slice=20)

    assert (
        rows(pre_compaction_df) == rows(grown.teammate_pairs()) == expected_pairs(spark)
    )
    assert max_partition_size(grown.teammate_pairs()) < len(NAMES) / 4
    assert not grown.is_worn(edges_per_slice=20, files_per_bucket=1)
    (edges_path,) = Path(store.root).glob("compacted/versions/*/sliced_edges.parquet")
    assert spark.read.parquet(str(edges_path)).count() == len(NAMES)


def test_failed_compaction_changes_nothing_and_appends_work_after_retry(
    spark, store, grown, monkeypatch
):
    original_append = BucketedStore.append

    def fail_on_usage(bucketed_store, table, batch):
        if table is SLICED_USAGE:
            raise InterruptedError
        original_append(bucketed_store, table, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedStore, "append", fail_on_usage)
        grown.compact()
    assert rows(grown.teammate_pairs()) == expected_pairs(spark)

    PairStore(spark, store.root).compact(edges_per_slice=100)
    new_edges = [edge("Hub", "n1", 3, loaded=2), edge("Hub", "n2", 9)]
    new_usage = [usage("n1", "2026-03", 0.5)]
    grown.append(
        make_df(spark, RAW_TEAMMATES, new_edges), make_df(spark, RAW_USAGE, new_usage)
    )
    assert rows(grown.teammate_pairs()) == expected_pairs(spark, new_edges, new_usage)


def test_cli_stores_duplicate_loads_and_compacts_them(spark, store, tmp_path):
    warehouse = write_tables(tmp_path / "warehouse", awkward.TABLES)
    path_args = ["--warehouse", warehouse, "--output", store.root]
    assert (
        main(
            ["store-pairs", *path_args, "--buckets", "2", "--since", "2100-01-01"],
            spark,
        )
        == 0
    )
    assert PairStore(spark, store.root).teammate_pairs().isEmpty()
    for _ in range(2):
        assert main(["store-pairs", *path_args], spark) == 0
    assert main(["compact-pairs", "--output", store.root, "--buckets", "3"], spark) == 0
    assert [
        path.read_text()
        for path in Path(store.root).glob("compacted/versions/*/buckets.txt")
    ] == ["3"]
    assert rows(PairStore(spark, store.root).teammate_pairs()) == rows(
        queries.teammate_pairs(spark, warehouse)
    )
