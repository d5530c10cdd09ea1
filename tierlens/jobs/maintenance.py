"""Copy and compact raw tables. The source store is never modified."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.ranking import latest_per_key
from tierlens.plans import staging
from tierlens.session import run_concurrently
from tierlens.sources import tables
from tierlens.sources.store import TableStore
from tierlens.sources.tables import Table

# Each snapshot table with the key and precedence that staging uses to deduplicate it.
_DEDUP_SPECS = (
    (tables.RAW_USAGE, tables.ENTITY_KEY, staging.USAGE_PRECEDENCE),
    (tables.RAW_TEAMMATES, tables.EDGE, staging.EDGE_PRECEDENCE),
    (tables.RAW_MOVESETS, tables.SNAPSHOT_KEY, staging.DOCUMENT_PRECEDENCE),
)


def copy_tables(
    source: TableStore, target: TableStore, copied: Iterable[Table] = tables.RAW_TABLES
) -> None:
    """Copy tables to ``target`` in the layout that the load jobs append to. They must not already exist there."""
    _append_tables(target, [(table, source.read(table)) for table in copied])


def compact_snapshot_tables(source: TableStore, target: TableStore) -> DataFrame:
    """Write deduplicated copies of the three snapshot tables to ``target``. Downstream models are unaffected.

    Returns the row counts before and after, and the oldest retained ``ingested_at``, for each table and month.
    """
    _append_tables(
        target,
        [
            (table, latest_per_key(source.read(table), *dedup_args))
            for table, *dedup_args in _DEDUP_SPECS
        ],
    )
    source_stats = (
        _read_loads(source)
        .groupBy("raw_table", "month")
        .agg(F.count("*").alias("rows_before"))
    )
    target_stats = (
        _read_loads(target)
        .groupBy("raw_table", "month")
        .agg(
            F.count("*").alias("rows_after"), F.min("ingested_at").alias("oldest_kept")
        )
    )
    return source_stats.join(target_stats, ["raw_table", "month"])


def _append_tables(target: TableStore, writes: list[tuple[Table, DataFrame]]) -> None:
    for table, _ in writes:
        if target.exists(table):
            raise FileExistsError(target.path(table))
    run_concurrently(
        target.spark, (partial(target.append, table, df) for table, df in writes)
    )


def _read_loads(store: TableStore) -> DataFrame:
    load_dfs = (
        store.read(table).select(
            F.lit(table.name).alias("raw_table"), "month", "ingested_at"
        )
        for table in tables.SNAPSHOT_TABLES
    )
    return reduce(DataFrame.union, load_dfs)
