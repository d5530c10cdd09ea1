"""Rebuild the persisted star schema from the raw tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.keys import pack_key, unpack_key
from tierlens.plans.marts import DIMENSIONS, FACTS, MARTS
from tierlens.plans.warehouse import INTERMEDIATE_MODELS, STAGING_MODELS, Warehouse
from tierlens.session import run_concurrently
from tierlens.sources.store import TableStore, arranged
from tierlens.sources.tables import Table


def build_marts(
    raw_store: TableStore, output_store: TableStore, shared_models: Sequence[str] = ()
) -> Warehouse:
    """Overwrite the seven marts in ``output_store`` and register all twenty models as views.

    Dimensions are built first so that the facts join persisted tables whose size the planner knows. The returned
    warehouse reads its marts from ``output_store`` and computes the staging models in ``shared_models`` only once.
    If the run fails, each mart is left complete, in either its old or its new state.
    """
    warehouse = Warehouse(raw_store, built=output_store).store_staged(*shared_models)
    create_views = partial(
        warehouse.create_views, (*STAGING_MODELS, *INTERMEDIATE_MODELS)
    )
    run_concurrently(
        raw_store.spark,
        [partial(store_marts, warehouse, DIMENSIONS, FACTS), create_views],
    )
    warehouse.create_views(mart.name for mart in MARTS)
    return warehouse


def store_marts(warehouse: Warehouse, *groups: Sequence[Table]) -> None:
    """Build marts into ``warehouse.built``. Groups run sequentially; the marts within a group run concurrently."""

    def rebuild_mart(mart: Table) -> None:
        warehouse.built.replace(
            mart,
            warehouse.derive(mart, partial(arranged, mart)),
            is_arranged=mart in FACTS,
        )

    for group in groups:
        run_concurrently(
            warehouse.raw.spark, (partial(rebuild_mart, mart) for mart in group)
        )


def mart_summary(warehouse: Warehouse) -> DataFrame:
    """Return each mart's row count, primary key cardinality and range, and number of rows with a null foreign key."""
    return reduce(
        DataFrame.union,
        (_summarize(mart, warehouse.model(mart.name)) for mart in MARTS),
    )


def _summarize(mart: Table, df: DataFrame) -> DataFrame:
    primary_key, *foreign_keys = (
        column for column in mart.columns if column.endswith("_key")
    )
    has_null_foreign_key = (
        " OR ".join(f"{key} IS NULL" for key in foreign_keys) or "false"
    )
    count_exprs = F.expr("count(*) AS rows"), F.expr(
        f"count_if({has_null_foreign_key}) AS unlinked"
    )
    counts_by_key = (
        df.groupBy(*pack_key(primary_key))
        .agg(*count_exprs)
        .withColumn(primary_key, unpack_key(primary_key))
    )
    return counts_by_key.selectExpr(
        f"'{mart.name}' AS mart",
        "coalesce(sum(rows), 0) AS row_count",
        f"count({primary_key}) AS distinct_keys",
        f"min({primary_key}) AS min_key",
        f"max({primary_key}) AS max_key",
        "coalesce(sum(unlinked), 0) AS unlinked_rows",
    )
