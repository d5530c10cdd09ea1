"""Roll back bad snapshot loads in an existing warehouse, restoring the rows they superseded.

Only month partitions containing a bad load are rewritten, and only its snapshots are recomputed. Bad rows are
quarantined before deletion. The quarantine identifies the affected snapshots, so it is safe to retry after any failure.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.plans import marts, staging
from tierlens.plans.name_index import update_name_index
from tierlens.scratch import materialize, materialize_with_metrics
from tierlens.session import run_concurrently
from tierlens.sources.store import TableStore
from tierlens.sources.tables import (
    EDGE,
    ENTITY_KEY,
    RAW_MOVESETS,
    RAW_TEAMMATES,
    RAW_USAGE,
    SNAPSHOT_KEY,
    Table,
)


def quarantine_table(table: Table) -> Table:
    """Return the quarantine table for rows rolled back from a raw table."""
    return replace(table, name=f"withdrawn_{table.name}", by_month=False)


def roll_back_loads(store: TableStore, runs: Sequence[datetime]) -> DataFrame:
    """Delete the rows ingested by any of ``runs`` from the three snapshot tables, and update the marts.

    Returns each row of a mart or of ``stage_teammates`` that was ``deleted``, ``restored`` or ``updated``, with its old
    and new measure. An unknown or already rolled-back run is a no-op. Catalog and sets loads are not affected.
    """
    if any(run.tzinfo is None for run in runs):
        raise ValueError(
            "A run's time needs a time zone; otherwise it would depend on the machine."
        )
    if missing := [mart.name for mart in marts.MARTS if not store.is_complete(mart)]:
        raise FileNotFoundError(
            f"Build the marts first. {store.root} lacks {', '.join(missing)}."
        )
    is_bad = F.col("ingested_at").isin(list(runs))
    steps = (
        partial(step, store, is_bad) for step in (_roll_back_edges, _roll_back_marts)
    )
    return reduce(DataFrame.union, run_concurrently(store.spark, steps))


class _KeyScope:
    """Restricts table reads to a set of keys, which must include the month for partition pruning."""

    def __init__(self, store: TableStore, keys: DataFrame) -> None:
        self.keys, metrics = materialize_with_metrics(
            keys.distinct(), months=F.collect_set("month")
        )
        self.store, self.months = store, metrics["months"]

    def rows(self, table: Table) -> DataFrame:
        return lookup(
            self.store.read_months(table, self.months),
            self.keys,
            self.keys.columns,
            "left_semi",
        )


def _roll_back_edges(store: TableStore, is_bad: Column) -> DataFrame:
    scope = _quarantine_bad_rows(store, RAW_TEAMMATES, is_bad)
    raw_edges = scope.rows(RAW_TEAMMATES)
    before = staging.stage_teammates(raw_edges)
    after = staging.stage_teammates(raw_edges.filter(~is_bad))
    changes = materialize(
        _diff_rows("stage_teammates", before, after, EDGE, "usage_rate").drop("month")
    )
    _delete_bad_rows(scope, RAW_TEAMMATES, is_bad)
    return changes


def _roll_back_marts(store: TableStore, is_bad: Column) -> DataFrame:
    def roll_back_table(table: Table) -> _KeyScope:
        scope = _quarantine_bad_rows(store, table, is_bad)
        _delete_bad_rows(scope, table, is_bad)
        return scope

    usage_scope, moveset_scope = run_concurrently(
        store.spark,
        (partial(roll_back_table, table) for table in (RAW_USAGE, RAW_MOVESETS)),
    )
    changes, stale_keys = [], moveset_scope.keys
    for dimension, column in ((marts.DIM_TIERS, "tier"), (marts.DIM_MONTHS, "month")):
        if (unused_keys := _find_keys_without_usage(usage_scope, column)) is not None:
            changes.append(
                _delete_dimension_rows(
                    store, dimension, unused_keys.toDF(f"{column}_id")
                )
            )
            # Moves referencing a deleted tier or month lose that foreign key, even if their loads were not rolled back.
            orphaned_keys = lookup(
                store.read(RAW_MOVESETS).select(*SNAPSHOT_KEY),
                unused_keys,
                [column],
                "left_semi",
            )
            stale_keys = stale_keys.unionByName(orphaned_keys)
    moveset_scope = _KeyScope(store, stale_keys)

    entities, moves, _, tiers, months = map(store.read, marts.DIMENSIONS)
    usage_rows = marts.fct_usage(
        staging.stage_usage(usage_scope.rows(RAW_USAGE)), entities
    )
    dated_moves = marts.dated_moves(
        staging.stage_movesets(moveset_scope.rows(RAW_MOVESETS)), tiers, months
    )
    move_rows = marts.fct_moveset(dated_moves, entities, moves)
    updates = (
        partial(
            _update_fact,
            usage_scope,
            marts.FCT_USAGE,
            usage_rows,
            ENTITY_KEY,
            "usage_pct",
        ),
        partial(
            _update_fact,
            moveset_scope,
            marts.FCT_MOVESET,
            move_rows,
            (*ENTITY_KEY, "move_name"),
            "move_usage_pct",
        ),
    )
    return reduce(DataFrame.union, changes + run_concurrently(store.spark, updates))


def _quarantine_bad_rows(store: TableStore, table: Table, is_bad: Column) -> _KeyScope:
    """Copy bad rows to the quarantine table and return their snapshot keys, including those from earlier attempts."""
    store.append_once(
        quarantine_table(table),
        store.read_for_update(table).filter(is_bad),
        this_load=is_bad,
    )
    return _KeyScope(
        store, store.read(quarantine_table(table)).filter(is_bad).select(*SNAPSHOT_KEY)
    )


def _delete_bad_rows(scope: _KeyScope, table: Table, is_bad: Column) -> None:
    store = scope.store
    affected_months_df = (
        store.read_months(table, scope.months).filter(is_bad).select("month").distinct()
    )
    months = [month for (month,) in affected_months_df.collect()]
    store.replace_months(
        table, store.read_months(table, months).filter(~is_bad), months
    )


def _find_keys_without_usage(scope: _KeyScope, column: str) -> DataFrame | None:
    """Return the tiers or months in ``scope`` with no remaining usage rows, or None if there are none.

    The full table is scanned only if a tier has no usage in the scope's own months.
    """
    store = scope.store
    unused_keys = scope.keys.select(column).distinct()
    for usage in (
        store.read_months(RAW_USAGE, scope.months),
        *([store.read(RAW_USAGE)] if column == "tier" else []),
    ):
        unused_keys = materialize(
            unused_keys.join(usage.select(column).distinct(), column, "left_anti")
        )
        if unused_keys.isEmpty():
            return None
    return unused_keys


def _delete_dimension_rows(
    store: TableStore, dimension: Table, keys_to_delete: DataFrame
) -> DataFrame:
    before = store.read(dimension)
    after = before.join(keys_to_delete, keys_to_delete.columns, "left_anti").select(
        before.columns
    )
    changes = materialize(
        _diff_rows(dimension.name, before, after, keys_to_delete.columns)
    )
    if not changes.isEmpty():
        store.replace(dimension, after)
    return changes


def _update_fact(
    scope: _KeyScope, fact: Table, rows: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    store, rows = scope.store, materialize(rows)
    diff_df = _diff_rows(fact.name, scope.rows(fact), rows, keys, measure)
    changes, metrics = materialize_with_metrics(diff_df, months=F.collect_set("month"))
    if months := metrics["months"]:
        rows = rows.filter(F.col("month").isin(months))
        unaffected_df = lookup(
            store.read_months(fact, months), scope.keys, SNAPSHOT_KEY, "left_anti"
        )
        update_name_index(store, fact, rows)
        store.replace_months(fact, unaffected_df.unionByName(rows), months)
    return changes.drop("month")


def _diff_rows(
    model: str,
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    measure: str | None = None,
) -> DataFrame:
    """Return the rows that differ, joined on their natural ``keys``. The surrogate key is the model's first column."""
    row_struct = F.struct(*after.columns)
    old = before.select(*keys, row_struct.alias("old"))
    new = after.select(*keys, row_struct.alias("new"))
    value_exprs = (
        f"double({f'{side}.{measure}' if measure else 'NULL'}) AS {side}_value"
        for side in ("old", "new")
    )
    return (
        old.join(new, list(keys), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"'{model}' AS model",
            f"coalesce(old, new).{after.columns[0]} AS row_key",
            "CASE WHEN new IS NULL THEN 'deleted' WHEN old IS NULL THEN 'restored' ELSE 'updated' END AS action",
            *value_exprs,
            *({"month"} & set(keys)),
        )
    )
