"""Staging models: parse catalog documents into typed columns and deduplicate the append-only snapshot tables.

The catalog models retain every load so that quality checks can detect reloads. A field that is missing or cannot be
cast becomes null without affecting the other fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import integer_sql, text_sql
from tierlens.functions.keys import surrogate_key
from tierlens.functions.names import caseless
from tierlens.operators.columns import with_column_once
from tierlens.operators.joins import lookup
from tierlens.operators.late_fetch import latest_by_address
from tierlens.operators.ranking import latest_per_key
from tierlens.plans import catalog_models
from tierlens.scratch import materialize
from tierlens.sources.tables import EDGE, ENTITY_KEY, SNAPSHOT_KEY

# Input columns of each surrogate key, in hash order.
USAGE_KEY = ("pokemon_name", "tier", "month")
EDGE_KEY = ("pokemon_name", "teammate_name", "tier", "month")

# Deduplication sort order (descending): keep the latest load and break ties on the value columns.
USAGE_PRECEDENCE = ("ingested_at", "usage_pct", "rank", "raw_count")
EDGE_PRECEDENCE = ("ingested_at", "usage_rate")
DOCUMENT_PRECEDENCE = ("ingested_at", "payload")


def get_latest_documents(raw_df: DataFrame, per_load: bool = False) -> DataFrame:
    """Return the latest document per catalog id, or per id and load. Documents without an id are dropped."""
    keyed_df = _extract_document_id(raw_df)
    if per_load:
        return latest_per_key(keyed_df, ["id", "ingested_at"], ["payload"]).drop("id")
    return latest_per_key(keyed_df, ["id"], DOCUMENT_PRECEDENCE).drop("id")


def filter_by_historical_names(raw_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return all loads of the catalog ids that match one of the names (case-insensitively) in any load.

    Names can change between loads, so a plain name filter is unsafe before ``get_latest_documents``. This one is safe.
    """
    fields = {"id": integer_sql("doc.id"), "name": text_sql("doc.name")}
    history_df = (
        catalog_models.DocumentModel(tuple(fields), fields)
        .apply(raw_df)
        .withColumn("name", caseless("name"))
    )
    target_names_df = names_df.select(caseless(names_df[0]).alias("name"))
    ids_df = materialize(
        lookup(history_df, target_names_df, ["name"], "left_semi").select("id")
    )
    return lookup(_extract_document_id(raw_df), ids_df, ["id"], "left_semi").drop("id")


def stage_pokemon(raw_df: DataFrame) -> DataFrame:
    """Parse entity documents into columns, keeping their four arrays as JSON strings."""
    return catalog_models.POKEMON.apply(raw_df)


def stage_moves(raw_df: DataFrame) -> DataFrame:
    """Parse move documents into columns, taking the first effect text regardless of language."""
    return catalog_models.MOVES.apply(raw_df)


def stage_types(raw_df: DataFrame) -> DataFrame:
    """Parse type documents into columns, keeping their six damage arrays as JSON strings."""
    return catalog_models.TYPES.apply(raw_df)


def stage_abilities(raw_df: DataFrame) -> DataFrame:
    """Parse ability documents into columns, keeping the array of entities with the ability as a JSON string."""
    return catalog_models.ABILITIES.apply(raw_df)


def stage_evolutions(raw_df: DataFrame) -> DataFrame:
    """Parse evolution chains into their id, base species and full tree (any depth) as a JSON string."""
    return catalog_models.EVOLUTIONS.apply(raw_df)


def stage_usage(raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest usage per entity, tier and month. An entity missing from a reload keeps its earlier row.

    ``within`` lists additional columns to group by and include in the output.
    """
    value_cols = ("usage_pct", "rank", "raw_count", "ingested_at")
    return latest_per_key(raw_df, (*ENTITY_KEY, *within), USAGE_PRECEDENCE).select(
        surrogate_key(*USAGE_KEY).alias("usage_id"), *USAGE_KEY, *value_cols, *within
    )


def stage_teammates(raw_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest rate per directed teammate edge. An edge missing from a reload keeps its earlier row."""
    return latest_per_key(raw_df, (*EDGE, *within), EDGE_PRECEDENCE).select(
        surrogate_key(*EDGE_KEY).alias("teammate_id"),
        *EDGE_KEY,
        "usage_rate",
        "ingested_at",
        *within
    )


def stage_movesets(raw_df: DataFrame, fetch_late: bool = False) -> DataFrame:
    """Return the latest document per snapshot. A reload fully replaces it, even if the new document is empty.

    ``fetch_late`` enables late materialization for Parquet scans: the latest rows are selected eagerly on the narrow
    columns, and only payloads tied on ``ingested_at`` are shuffled. Without it, downstream filters can be pushed down.
    """
    deduplicate = latest_by_address if fetch_late else latest_per_key
    return deduplicate(raw_df, SNAPSHOT_KEY, DOCUMENT_PRECEDENCE).select(
        surrogate_key(*SNAPSHOT_KEY).alias("moveset_file_id"),
        *SNAPSHOT_KEY,
        "source_url",
        "payload",
        "ingested_at"
    )


def stage_sets(raw_df: DataFrame) -> DataFrame:
    """Return every load of the recommended sets, unparsed."""
    return raw_df.select("ingested_at", "source_url", "payload")


def _extract_document_id(raw_df: DataFrame) -> DataFrame:
    return with_column_once(raw_df, "id", F.expr(catalog_models.DOCUMENT_ID)).filter(
        "id IS NOT NULL"
    )
