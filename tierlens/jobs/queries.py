"""Dry runs of the jobs: each executes against a temporary store and returns its report.

``data_dir`` is only read. Use these to preview a job's effect on production tables without modifying them.
"""

import logging
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.jobs import bootstrap, build, incremental, ingest, maintenance, publish
from tierlens.jobs.colocated import PairStore
from tierlens.jobs.ingest import IngestRun
from tierlens.jobs.refresh import refresh
from tierlens.jobs.relink import propagate_catalog, refresh_catalog
from tierlens.jobs.rollback import roll_back_loads
from tierlens.plans.marts import DIMENSIONS, FACTS, FCT_MOVESET, MARTS
from tierlens.plans.warehouse import Warehouse
from tierlens.scratch import materialize
from tierlens.session import run_concurrently, clone_session
from tierlens.sources import feeds, tables
from tierlens.sources.queries import DEFAULT_RUN_TIME
from tierlens.sources.store import TableStore
from tierlens.sources.tables import SNAPSHOT_KEY, Table
from tierlens.sources.versions import VersionedStore, VersionUnavailable

logger = logging.getLogger(__name__)

# Cutoffs used by the incremental dry runs to split loads into existing history and a new batch.
DEFAULT_CATALOG_START = datetime(2026, 2, 1, tzinfo=UTC)
DEFAULT_EARLY_START = datetime(2026, 3, 1, tzinfo=UTC)
DEFAULT_BATCH_START = datetime(2026, 4, 1, tzinfo=UTC)
DEFAULT_LATE_START = datetime(2026, 4, 8, tzinfo=UTC)

# Ingestion timestamps of the loads reverted by the rollback dry run.
DEFAULT_BAD_RUNS = (
    datetime(2026, 4, 7, 6, 0, 6, tzinfo=UTC),
    datetime(2026, 4, 22, 8, 31, 17, tzinfo=UTC),
)


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    generation: int | None = None,
    suffix: str | None = None,
    months: int = feeds.MONTHS_PER_GENERATION,
) -> DataFrame:
    """Backfill each generation's latest monthly snapshots into empty raw tables, and report on each snapshot."""
    responses = TableStore(spark, data_dir).read(tables.FEED_RESPONSES)
    run = IngestRun(TableStore.temporary(spark), run_time)
    return ingest.load_snapshots(responses, run, generation, suffix, months).details


def load_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run all three loads into empty raw tables, and report row counts per table, skips and failed URLs."""
    return bootstrap.load_all_sources(
        TableStore(spark, data_dir), TableStore.temporary(spark), run_time
    ).totals


def backfill_totals(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run a backfill and return snapshot and row counts by outcome, with a grand total."""
    totals = (
        F.sum(count_col).alias(count_col) for count_col in ingest.ROW_COUNT_TABLES
    )
    details = snapshot_backfill(spark, data_dir, run_time)
    return (
        details.rollup("outcome")
        .agg(F.count("*").alias("snapshots"), *totals)
        .fillna({"outcome": "total"})
    )


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load, build and validate a new warehouse, and return the run summary."""
    return bootstrap.bootstrap(
        TableStore(spark, data_dir), TableStore.temporary(spark), run_time
    ).totals


def snapshot_outcomes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Validate the landed snapshots, quarantine those that cannot be loaded, and return each snapshot's outcome."""
    attempts = feeds.filter_snapshot_responses(
        TableStore(spark, data_dir).read(tables.FEED_RESPONSES)
    )
    classified_df = materialize(feeds.classify_snapshots(attempts))
    IngestRun(TableStore.temporary(spark), run_time).append(
        (ingest.UNLOADED_RESPONSES, ingest.unloaded(classified_df))
    )
    return feeds.snapshot_outcomes(attempts, classified_df)


def catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    endpoint: str | None = None,
) -> DataFrame:
    """Load the catalog into empty raw tables, and return counts per endpoint, with a grand total."""
    responses = TableStore(spark, data_dir).read(tables.CATALOG_RESPONSES)
    report = ingest.load_catalog(
        responses, IngestRun(TableStore.temporary(spark), run_time), endpoint
    )
    sums = (F.sum(count_col).alias(count_col) for count_col in report.totals)
    total = report.details.agg(F.lit("total").alias("endpoint"), *sums)
    return report.details.unionByName(total, allowMissingColumns=True)


def sets_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the recommended sets into a copy of their raw table, and return all staged loads."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)
    maintenance.copy_tables(source, store, [tables.RAW_SETS])
    ingest.load_sets(source.read(tables.FEED_RESPONSES), IngestRun(store, run_time))
    return Warehouse(store).stage_sets


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven marts and return a summary of each table."""
    return build.mart_summary(
        build.build_marts(TableStore(spark, data_dir), TableStore.temporary(spark))
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the monthly refresh on a copy of the raw tables, and return the data quality results."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)
    maintenance.copy_tables(source, store)
    return refresh(source, store, run_time).quality.as_dataframe(spark)


def refresh_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Test recovery: interrupt a monthly refresh after its first table, retry it, and count rows per snapshot."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)
    maintenance.copy_tables(source, store)
    with suppress(InterruptedError):
        refresh(source, _UsageOnlyStore(spark, store.root), run_time)
    refresh(source, store, run_time)

    warehouse = Warehouse(store, built=store)
    edges, _ = warehouse.gathered_teammates()
    counts = [
        warehouse.fct_usage.groupBy(*SNAPSHOT_KEY).agg(
            F.count("*").alias("usage_rows"),
            F.sum("raw_count").alias("raw_count_total"),
        ),
        warehouse.fct_moveset.groupBy(*SNAPSHOT_KEY).agg(
            F.count("*").alias("move_rows")
        ),
        edges.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("teammate_rows")),
    ]
    combined = reduce(
        lambda left, right: left.join(right, list(SNAPSHOT_KEY), "full"), counts
    )
    return combined.select(
        *SNAPSHOT_KEY, "usage_rows", "move_rows", "teammate_rows", "raw_count_total"
    ).fillna(0)


def catalog_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the marts, load the landed catalog into a copy of its tables, and return the changed mart rows."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)
    maintenance.copy_tables(source, store, tables.CATALOG_TABLES)
    build.build_marts(source, store)
    return refresh_catalog(source, store, run_time).changes


def catalog_propagation(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_CATALOG_START
) -> DataFrame:
    """Build the marts from the catalog as of ``batch_start``, apply its later loads, and return the changed rows."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)
    stale_source = _PointInTimeStore(
        spark, data_dir, until=batch_start, only=tables.CATALOG_TABLES
    )
    build.store_marts(Warehouse(stale_source, built=store), DIMENSIONS, FACTS)
    maintenance.copy_tables(source, store, tables.CATALOG_TABLES)
    return propagate_catalog(store)


def load_rollback(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = DEFAULT_BAD_RUNS
) -> DataFrame:
    """Build the marts, roll back ``runs`` in a copy of the snapshot tables, and return the changed rows."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)
    copy = partial(maintenance.copy_tables, source, store, tables.SNAPSHOT_TABLES)
    run_concurrently(
        spark,
        [
            copy,
            partial(
                build.store_marts, Warehouse(source, built=store), DIMENSIONS, FACTS
            ),
        ],
    )
    return roll_back_loads(store, runs)


def marts_versioned_publish(
    spark: SparkSession,
    data_dir: str,
    first: datetime = DEFAULT_EARLY_START,
    second: datetime = DEFAULT_BATCH_START,
) -> DataFrame:
    """Publish marts as of ``first``, ``second`` and now, retain two versions, and summarise what five readers see."""
    output = VersionedStore(spark, TableStore.temporary(spark).root)

    def read_version_summary(
        reader: str, version_number: int | None = None
    ) -> DataFrame:
        try:
            version = output.open(version_number)
        except VersionUnavailable as exc:
            logger.warning("A reader was refused: %s", exc)
            return spark.createDataFrame(
                [(reader, mart.name) for mart in MARTS], "reader string, mart string"
            )
        summary = build.mart_summary(Warehouse(version.store, built=version.store))
        id_exprs = (f"'{reader}' AS reader", "mart", f"{version.number}L AS version")
        return summary.selectExpr(*id_exprs, *summary.columns[1:])

    publish.publish_marts(_PointInTimeStore(spark, data_dir, until=first), output)
    pinned_summary = read_version_summary("held")
    with output.next_version() as version:
        next_warehouse = Warehouse(
            _PointInTimeStore(spark, data_dir, until=second), built=version.store
        )
        build.store_marts(next_warehouse, DIMENSIONS)
        summaries = [materialize(read_version_summary("during"))]
        build.store_marts(next_warehouse, FACTS)
    summaries.append(materialize(pinned_summary))
    publish.publish_marts(TableStore(spark, data_dir), output)
    summaries += [
        read_version_summary("latest"),
        read_version_summary("previous", 2),
        read_version_summary("expired", 1),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def publish_models(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_BATCH_START
) -> DataFrame:
    """Publish the models, append the later loads and republish, counting rows in a new session after each step."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)

    def append_later_loads(table: Table) -> None:
        store.append(
            table, source.read(table).filter(F.col("ingested_at") >= batch_start)
        )

    maintenance.copy_tables(
        _PointInTimeStore(spark, data_dir, until=batch_start), store
    )
    publish.publish_models(store)
    counts = [_count_in_new_session(spark, store.root)]
    run_concurrently(
        spark, (partial(append_later_loads, table) for table in tables.RAW_TABLES)
    )
    counts.append(_count_in_new_session(spark, store.root))
    publish.publish_models(store)
    counts.append(_count_in_new_session(spark, store.root))
    return spark.createDataFrame(
        [
            (*model, *(step_counts[model] for step_counts in counts))
            for model in counts[0]
        ],
        "model string, layer string, kind string, rows_published long, rows_after_append long, rows_after_rebuild long",
    )


def marts_rebuild_recovery(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_BATCH_START
) -> DataFrame:
    """Test recovery: count mart rows before a rebuild that fails midway, after the failure and after a retry."""
    source = TableStore(spark, data_dir)
    store = TableStore.temporary(spark)

    def count_mart_rows(phase: str) -> DataFrame:
        count_exprs = (
            f"row_count AS rows_{phase}",
            f"unlinked_rows AS unlinked_{phase}",
        )
        return materialize(
            build.mart_summary(Warehouse.at(spark, store.root)).selectExpr(
                "mart", *count_exprs
            )
        )

    build.build_marts(_PointInTimeStore(spark, data_dir, until=batch_start), store)
    before = count_mart_rows("before")
    try:
        build.build_marts(source, _MovesetWriteFailureStore(spark, store.root))
    except SparkRuntimeException as exc:
        logger.warning(
            "The rebuild failed, as the drill intends: %s", exc.getMessageParameters()
        )
    after_failure = count_mart_rows("after_failure")
    build.build_marts(source, store)
    return before.join(after_failure, "mart").join(
        count_mart_rows("after_retry"), "mart"
    )


def teammates_upsert(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_BATCH_START
) -> DataFrame:
    """Write the edges loaded before ``batch_start``, upsert the rest, and return each edge's merge result."""
    history, batch = _split_loads(spark, data_dir, tables.RAW_TEAMMATES, batch_start)
    store = TableStore.temporary(spark)
    incremental.merge_teammates(store, history, "initial")
    incremental.merge_teammates(store, batch, batch_start.isoformat())
    return incremental.get_teammate_merge_results(store, batch_start.isoformat())


def teammates_merge_on_read(
    spark: SparkSession, data_dir: str, max_deltas: int = 2
) -> DataFrame:
    """Merge the edges as one delta per ingestion month, compacting as needed, and return the merged table."""
    store = TableStore(spark, TableStore.temporary(spark).root, max_deltas=max_deltas)
    load_month = F.expr(
        "left(string(date_from_unix_date(int(floor(unix_seconds(ingested_at) / 86400)))), 7)"
    )
    edges = TableStore(spark, data_dir).read(tables.RAW_TEAMMATES)
    store.create(incremental.CURRENT_TEAMMATES)
    for (month,) in sorted(edges.select(load_month).distinct().collect()):
        incremental.merge_teammates(store, edges.filter(load_month == month), month)
    merged = store.read(incremental.CURRENT_TEAMMATES)
    return merged.select(
        "pokemon_name",
        "teammate_name",
        *SNAPSHOT_KEY,
        "usage_rate",
        "ingested_at",
        "batch",
    )


def teammate_pairs_bucketed(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_BATCH_START
) -> DataFrame:
    """Write co-bucketed edges and usage, append a later batch, and bucket-join both endpoints of every edge."""
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _build_two_batch_pair_store(
        spark, data_dir, batch_start, num_buckets
    ).teammate_pairs()


def teammate_pairs_compacted(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_BATCH_START
) -> DataFrame:
    """Write two co-bucketed batches, compact into twice as many buckets, and join both endpoints of every edge."""
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pair_store = _build_two_batch_pair_store(spark, data_dir, batch_start, num_buckets)
    pair_store.compact(2 * num_buckets)
    return pair_store.teammate_pairs()


def moveset_snapshot_replace(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_BATCH_START
) -> DataFrame:
    """Write the moves loaded before ``batch_start``, replace the snapshots loaded since, and count the changes."""
    history, batch = _split_loads(spark, data_dir, tables.RAW_MOVESETS, batch_start)
    store = TableStore.temporary(spark)
    incremental.replace_snapshots(store, history)
    return incremental.replace_snapshots_audited(store, batch)


def usage_trends_repair(
    spark: SparkSession, data_dir: str, batch_start: datetime = DEFAULT_LATE_START
) -> DataFrame:
    """Build trends from loads before ``batch_start``, apply the later loads, and return the changed rows."""
    history, batch = _split_loads(spark, data_dir, tables.RAW_USAGE, batch_start)
    store = TableStore.temporary(spark)
    incremental.build_trends(store, history)
    return incremental.repair_trends(store, batch)


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compacted copies of the three snapshot tables, and report the reduction per month."""
    return maintenance.compact_snapshot_tables(
        TableStore(spark, data_dir), TableStore.temporary(spark)
    )


class _UsageOnlyStore(TableStore):
    """Simulates an outage between table writes by failing appends to every table except raw usage."""

    def append(self, table: Table, df: DataFrame) -> None:
        if table != tables.RAW_USAGE:
            raise InterruptedError(f"Stopped before {table.name} was written.")
        super().append(table, df)


@dataclass(frozen=True, kw_only=True)
class _PointInTimeStore(TableStore):
    """Filters the tables in ``only`` (all raw tables by default) to rows ingested before ``until``."""

    until: datetime
    only: Sequence[Table] = tables.RAW_TABLES

    def read(self, table: Table) -> DataFrame:
        df = super().read(table)
        return (
            df.filter(F.col("ingested_at") < self.until) if table in self.only else df
        )


class _MovesetWriteFailureStore(TableStore):
    """Simulates a task failure while writing the moveset fact table."""

    def replace(self, table: Table, df: DataFrame, is_arranged: bool = False) -> None:
        if table == FCT_MOVESET:
            failing_df = self.spark.range(1).selectExpr(
                "string(raise_error('Outage in task ' || id)) AS moveset_key"
            )
            df = df.unionByName(failing_df, allowMissingColumns=True)
        super().replace(table, df, is_arranged)


def _count_in_new_session(
    spark: SparkSession, warehouse_dir: str
) -> dict[tuple[str, str, str], int]:
    """Count each published model's rows in a new session.

    Sessions in one application share a catalog, so a unique schema prefix isolates this one from existing tables.
    """
    session = clone_session(spark)
    prefix = f"trial_{uuid.uuid4().hex}_"

    def count_rows(group: Sequence[tuple[str, str, str]]) -> list[tuple[str, int]]:
        queries = (
            f"SELECT '{model}', count(*) FROM {prefix}{layer}.{model}"
            for model, layer, _ in group
        )
        return session.sql(" UNION ALL ".join(queries)).collect()

    try:
        models = [
            definition[:3]
            for definition in publish.register_published_models(
                session, warehouse_dir, prefix
            )
        ]
        # Query both edge views in one statement so they reuse the same shuffle.
        edge_models = [
            model
            for model in models
            if model[0] in ("stage_teammates", "teammate_pairs")
        ]
        groups = [
            edge_models,
            *([model] for model in models if model not in edge_models),
        ]
        counts = dict(
            chain.from_iterable(
                run_concurrently(
                    session, (partial(count_rows, group) for group in groups)
                )
            )
        )
        return {model: counts[model[0]] for model in models}
    finally:
        for layer in publish.LAYERS:
            session.sql(f"DROP SCHEMA IF EXISTS {prefix}{layer} CASCADE")


def _build_two_batch_pair_store(
    spark: SparkSession, data_dir: str, batch_start: datetime, num_buckets: int
) -> PairStore:
    pair_store = PairStore(spark, TableStore.temporary(spark).root, num_buckets)
    batches = (
        _split_loads(spark, data_dir, table, batch_start)
        for table in (tables.RAW_TEAMMATES, tables.RAW_USAGE)
    )
    for edges, usage in zip(*batches, strict=True):
        pair_store.append(edges, usage)
    return pair_store


def _split_loads(
    spark: SparkSession, data_dir: str, table: Table, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    df = TableStore(spark, data_dir).read(table)
    return df.filter(F.col("ingested_at") < cutoff), df.filter(
        F.col("ingested_at") >= cutoff
    )
