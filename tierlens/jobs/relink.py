"""Apply new catalog documents to an existing warehouse without rebuilding its fact tables.

A fact row changes only if its name now resolves to a different id. Remapped names are detected from the dimensions
alone, so a typical refresh, which has none, reads no fact files. Otherwise an index identifies the affected months.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.jobs.ingest import LoadReport, IngestRun, load_catalog
from tierlens.operators.joins import lookup
from tierlens.plans import marts
from tierlens.plans.matching import build_key_lookup
from tierlens.plans.name_index import get_join_name_columns, find_months_with_names
from tierlens.plans.warehouse import Warehouse
from tierlens.scratch import materialize, materialize_with_metrics
from tierlens.session import run_concurrently
from tierlens.sources.deltas import DeltaLog
from tierlens.sources.store import TableStore
from tierlens.sources.tables import CATALOG_RESPONSES, Table

CATALOG_DIMENSIONS = (marts.DIM_POKEMON, marts.DIM_MOVES, marts.DIM_ABILITIES)

# Maps each catalog foreign key in the fact tables to the dimension it references.
CATALOG_KEYS = {"pokemon_key": marts.DIM_POKEMON, "move_key": marts.DIM_MOVES}


@dataclass(frozen=True)
class CatalogRefresh:
    """The catalog load report and the ``inserted`` or ``updated`` mart rows, with their current keys."""

    load: LoadReport
    changes: DataFrame


def refresh_catalog(
    landing: TableStore, store: TableStore, run_time: datetime
) -> CatalogRefresh:
    """Load the landed catalog, then run ``propagate_catalog``."""
    load_report = load_catalog(
        landing.read(CATALOG_RESPONSES), IngestRun(store, run_time)
    )
    return CatalogRefresh(load_report, propagate_catalog(store))


def propagate_catalog(store: TableStore) -> DataFrame:
    """Update the three catalog dimensions from the raw tables, remap fact foreign keys, and return the changed rows.

    Unchanged marts are not written, and only affected fact partitions are rewritten, once each. Remapped names are
    logged before their dimension is written and cleared after the facts are, so it is safe to retry after any failure.
    """
    pending = DeltaLog(
        store.spark, f"{store.root}/pending_relinks", "link string, name string"
    )
    changes = run_concurrently(
        store.spark,
        (
            partial(_update_dimension, store, table, pending)
            for table in CATALOG_DIMENSIONS
        ),
    )
    if pending_deltas := pending.live():
        entities, moves = (
            build_key_lookup(store.read(table), fk_col)
            for fk_col, table in CATALOG_KEYS.items()
        )
        names = pending.read(pending_deltas).select("link", "name").distinct()
        names = materialize(lookup(names, entities.union(moves), names.columns))
        fact_changes = run_concurrently(
            store.spark,
            (partial(_relink_fact, store, fact, names) for fact in marts.FACTS),
        )
        changes += [df for df in fact_changes if df is not None]
        pending.retire(pending_deltas)
    return reduce(DataFrame.union, changes)


def _update_dimension(
    store: TableStore, dimension: Table, pending: DeltaLog
) -> DataFrame:
    new_df = materialize(Warehouse(store).derive(dimension))
    existing_df = store.read(dimension)
    key = next(iter(dimension.columns))
    joined_df = new_df.join(
        existing_df.select(key, F.struct("*").alias("old")), key, "left"
    )
    changed_df = joined_df.filter(
        ~F.struct(*dimension.columns).eqNullSafe(F.col("old"))
    )
    changes = materialize(
        _format_changes(dimension, changed_df, "if(old IS NULL, 'inserted', 'updated')")
    )
    if changes.isEmpty():
        return changes
    if key in CATALOG_KEYS:
        mappings = build_key_lookup(existing_df, key).union(
            build_key_lookup(new_df, key)
        )
        remapped_names = materialize(
            mappings.groupBy(mappings.columns)
            .count()
            .filter("count = 1")
            .select("link", "name")
        )
        if not remapped_names.isEmpty():
            pending.add(remapped_names)
    store.replace(dimension, new_df)
    return changes


def _relink_fact(store: TableStore, fact: Table, names: DataFrame) -> DataFrame | None:
    foreign_keys = get_join_name_columns(fact)
    names = names.filter(F.col("link").isin(*foreign_keys))
    if names.isEmpty() or not (months := find_months_with_names(store, fact, names)):
        return None

    def remap_keys(months: list[str]) -> DataFrame:
        df = store.read_months(fact, months).withColumn("old", F.struct(*foreign_keys))
        for fk_col, name_expr in foreign_keys.items():
            new_keys = names.filter(F.col("link") == fk_col).selectExpr(
                "name", "struct(key) AS new"
            )
            df = lookup(df.withColumn("name", name_expr), new_keys, ["name"])
            df = df.withColumn(fk_col, F.expr(f"nvl2(new, new.key, {fk_col})")).drop(
                "new"
            )
        return df

    changed_df = _format_changes(
        fact,
        remap_keys(months).filter(F.struct(*foreign_keys) != F.col("old")),
        "'updated'",
        "month",
    )
    changes, metrics = materialize_with_metrics(
        changed_df, months=F.collect_set("month")
    )
    store.replace_months(fact, remap_keys(metrics["months"]), metrics["months"])
    return changes.drop("month")


def _format_changes(
    mart: Table, df: DataFrame, action_expr: str, *extra_cols: str
) -> DataFrame:
    keys = (
        key if key in mart.columns else f"string(NULL) AS {key}" for key in CATALOG_KEYS
    )
    primary_key = next(iter(mart.columns))
    return df.selectExpr(
        f"'{mart.name}' AS mart",
        f"{primary_key} AS row_key",
        f"{action_expr} AS action",
        *keys,
        *extra_cols,
    )
