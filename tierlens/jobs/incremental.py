"""Incrementally update persisted models from batches of raw rows.

The tables are partitioned by month and tier bucket. A batch reads only the affected partitions and writes only its own
rows, as a merge-on-read delta. Applying a batch is idempotent. The first batch creates the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.plans import staging
from tierlens.plans.intermediate import with_trend
from tierlens.scratch import materialize
from tierlens.sources.snapshots import shred_moves
from tierlens.sources.store import TableStore
from tierlens.sources.tables import (
    EDGE,
    ENTITY_KEY,
    LOAD_KEY,
    RAW_TEAMMATES,
    RAW_USAGE,
    SERIES_KEY,
    SNAPSHOT_KEY,
    Table,
)

CURRENT_TEAMMATES = Table(
    "current_teammates",
    {**RAW_TEAMMATES.columns, "batch": "string", "action": "string"},
    by_month=True,
    by_tier=True,
    merge_key=EDGE,
)

# Each snapshot also has one marker row with null names, which records the load even if there are no moves.
CURRENT_MOVES = Table(
    "current_moves",
    {
        "tier": "string",
        "month": "string",
        "ingested_at": "timestamp",
        "pokemon_name": "string",
        "move_name": "string",
        "move_usage_pct": "double",
    },
    by_month=True,
    by_tier=True,
    merge_key=SNAPSHOT_KEY,
)

CURRENT_TRENDS = Table(
    "current_trends",
    {
        "usage_id": "string",
        **RAW_USAGE.columns,
        "prev_month": "string",
        "prev_usage_pct": "double",
        "prev_rank": "bigint",
        "usage_pct_delta": "double",
        "rank_change": "bigint",
    },
    by_month=True,
    by_tier=True,
    merge_key=ENTITY_KEY,
)


def merge_teammates(store: TableStore, raw_edges: DataFrame, batch_id: str) -> None:
    """Upsert raw edges into ``current_teammates``. The latest load takes precedence, and no rows are deleted.

    Each edge in the batch is tagged with ``batch_id`` and an action: ``inserted``, ``updated`` or ``confirmed``.
    """
    version = F.struct(*staging.EDGE_PRECEDENCE)
    batch_snapshots = materialize(raw_edges.select(*SNAPSHOT_KEY).distinct())
    target_df = store.read_for_update(CURRENT_TEAMMATES, touched_by=batch_snapshots)
    existing_edges = lookup(target_df, batch_snapshots, SNAPSHOT_KEY, "left_semi")
    combined_edges = existing_edges.select(
        *EDGE, version.alias("old"), F.struct("batch", "action").alias("label")
    ).unionByName(
        raw_edges.select(*EDGE, version.alias("new")), allowMissingColumns=True
    )
    latest_version = F.greatest("old", "new")
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(latest_version["usage_rate"] != F.col("old.usage_rate"), "updated")
        .otherwise("confirmed")
    )
    is_replay = (F.col("label.batch") == batch_id) & (latest_version == F.col("old"))
    label = F.when(is_replay, F.col("label")).otherwise(
        F.struct(F.lit(batch_id).alias("batch"), action.alias("action"))
    )
    merged_edges = (
        combined_edges.groupBy(*EDGE)
        .agg(*(F.max(column).alias(column) for column in ("old", "new", "label")))
        .filter(F.isnotnull("new"))
        .select(*EDGE, latest_version.alias("winner"), label.alias("label"))
    )
    store.merge(CURRENT_TEAMMATES, merged_edges.select(*EDGE, "winner.*", "label.*"))


def get_teammate_merge_results(store: TableStore, batch_id: str) -> DataFrame:
    """Return every stored edge with the merge action from the latest batch, ``batch_id``.

    Edges that were not in the batch are reported as ``kept``.
    """
    action = F.when(F.col("batch") == batch_id, F.col("action")).otherwise("kept")
    return store.read(CURRENT_TEAMMATES).select(
        "pokemon_name",
        "teammate_name",
        *SNAPSHOT_KEY,
        "usage_rate",
        "ingested_at",
        action.alias("action"),
    )


def replace_snapshots(store: TableStore, raw_documents: DataFrame) -> None:
    """Overwrite the ``current_moves`` rows of each snapshot in the batch, unless a later load is already stored."""
    store.merge(CURRENT_MOVES, _incoming_moves(store, raw_documents))


def replace_snapshots_audited(store: TableStore, raw_documents: DataFrame) -> DataFrame:
    """Like ``replace_snapshots``, but return counts of added, removed and changed moves for every stored snapshot."""
    incoming_moves = _incoming_moves(store, raw_documents)
    existing_moves = lookup(
        store.read_for_update(CURRENT_MOVES, incoming_moves),
        _get_load_markers(incoming_moves),
        SNAPSHOT_KEY,
        "left_semi",
    )
    move_value = F.when(F.isnotnull("move_name"), F.struct("move_usage_pct"))
    old, new = F.col("old"), F.col("new")
    change_counts = materialize(
        existing_moves.withColumn("old", move_value)
        .unionByName(
            incoming_moves.withColumn("new", move_value), allowMissingColumns=True
        )
        .groupBy(*ENTITY_KEY, "move_name")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count(old).alias("rows_before"),
            F.count_if(old.isNull() & new.isNotNull()).alias("added"),
            F.count_if(old.isNotNull() & new.isNull()).alias("removed"),
            F.count_if(old != new).alias("changed"),
        )
    )
    store.merge(CURRENT_MOVES, incoming_moves)
    row_counts = (
        store.read(CURRENT_MOVES)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count("move_name").alias("rows_after"))
    )
    return (
        row_counts.join(change_counts, list(SNAPSHOT_KEY), "left")
        .select(
            *SNAPSHOT_KEY,
            F.isnotnull("rows_before").alias("replaced"),
            F.coalesce("rows_before", "rows_after").alias("rows_before"),
            "rows_after",
            "added",
            "removed",
            "changed",
        )
        .fillna(0)
    )


def read_current_moves(store: TableStore) -> DataFrame:
    """Read ``current_moves``, excluding the load marker rows."""
    return store.read(CURRENT_MOVES).filter(F.isnotnull("move_name"))


def build_trends(store: TableStore, raw_usage: DataFrame) -> None:
    """Fully rebuild ``current_trends``. ``repair_trends`` produces the same table but also computes the changes."""
    store.replace(CURRENT_TRENDS, with_trend(staging.stage_usage(raw_usage)))


def repair_trends(store: TableStore, raw_usage: DataFrame) -> DataFrame:
    """Upsert late-arriving or corrected usage rows into ``current_trends`` and return the rows whose values changed.

    Only the series in the batch are recomputed. A row is ``inserted`` if it is new, ``corrected`` if its own metrics
    changed, and ``relinked`` if only its previous-period values changed.
    """
    metric_columns = ("usage_pct", "rank", "raw_count")
    lag_columns = ("prev_month", "prev_usage_pct", "prev_rank")
    version = F.struct(*staging.USAGE_PRECEDENCE, "usage_id").alias("version")
    batch_series = raw_usage.select(*SERIES_KEY).distinct()
    existing_df = store.read_for_update(CURRENT_TRENDS, batch_series).join(
        batch_series, list(SERIES_KEY), "left_semi"
    )
    merged_df = (
        existing_df.select(
            *ENTITY_KEY,
            version,
            F.struct("ingested_at", *metric_columns, *lag_columns).alias("old"),
        )
        .unionByName(
            staging.stage_usage(raw_usage).select(*ENTITY_KEY, version),
            allowMissingColumns=True,
        )
        .groupBy(*ENTITY_KEY)
        .agg(F.max("version").alias("version"), F.max("old").alias("old"))
        .select(*ENTITY_KEY, "version.*", "old")
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(_differs_from_old(metric_columns), "corrected")
        .when(_differs_from_old(lag_columns), "relinked")
    )
    # Also write reloads with unchanged values: their timestamp determines whether a later batch may overwrite the row.
    recomputed_df = with_trend(merged_df).withColumn("action", action)
    upserts_df = materialize(
        recomputed_df.filter(
            "action IS NOT NULL OR ingested_at != old.ingested_at"
        ).drop("old")
    )
    store.merge(CURRENT_TRENDS, upserts_df)
    return upserts_df.filter(F.isnotnull("action")).select(
        "pokemon_name",
        *SNAPSHOT_KEY,
        "action",
        "usage_pct",
        "rank",
        "prev_month",
        "usage_pct_delta",
        "rank_change",
    )


def _incoming_moves(store: TableStore, raw_documents: DataFrame) -> DataFrame:
    existing_loads = _get_load_markers(
        store.read_for_update(CURRENT_MOVES, touched_by=raw_documents)
    )
    latest_documents = (
        staging.stage_movesets(raw_documents)
        .join(
            existing_loads.withColumnRenamed("ingested_at", "stored_at"),
            list(SNAPSHOT_KEY),
            "left",
        )
        .filter("stored_at IS NULL OR ingested_at >= stored_at")
        .select(*LOAD_KEY, "payload")
    )
    return materialize(
        shred_moves(latest_documents).unionByName(
            latest_documents.drop("payload"), allowMissingColumns=True
        )
    )


def _get_load_markers(moves: DataFrame) -> DataFrame:
    return moves.filter(F.isnull("move_name")).select(*LOAD_KEY)


def _differs_from_old(columns: tuple[str, ...]) -> Column:
    return F.struct(*columns) != F.struct(*(f"old.{column}" for column in columns))
