"""The staging and intermediate models as plain Spark SQL, which a session can run without this library.

The queries read the raw directories directly rather than through catalog tables. Spark then lists the files on each
query, so views reflect every load immediately, including new month partitions, without a table refresh or repair.
"""

from collections.abc import Sequence

from tierlens.functions.documents import texts_sql
from tierlens.functions.keys import surrogate_key_sql
from tierlens.plans import catalog_models, intermediate, staging
from tierlens.sources import tables
from tierlens.sources.tables import Table

# Placeholders for the raw table directory and the staging view schema, substituted per session.
WAREHOUSE_PLACEHOLDER = "<warehouse>"
STAGING_PLACEHOLDER = "<staging>"

_DOCUMENT_ORDER = (*staging.DOCUMENT_PRECEDENCE, "source_url")


def build_staging_views(num_partitions: int) -> dict[str, str]:
    """Return the SQL for each staging model. Edges are repartitioned by snapshot into ``num_partitions`` partitions."""
    usage_key = staging.USAGE_KEY
    edge_key = staging.EDGE_KEY
    edges_sql = f"SELECT /*+ REPARTITION({num_partitions:d}, tier, month) */ * FROM ({_build_raw_table_sql(tables.RAW_TEAMMATES)})"
    return {
        "stage_pokemon": catalog_models.POKEMON.query(
            _build_raw_table_sql(tables.RAW_POKEMON)
        ),
        "stage_moves": catalog_models.MOVES.query(
            _build_raw_table_sql(tables.RAW_MOVES)
        ),
        "stage_types": catalog_models.TYPES.query(
            _build_raw_table_sql(tables.RAW_TYPES)
        ),
        "stage_abilities": catalog_models.ABILITIES.query(
            _build_raw_table_sql(tables.RAW_ABILITIES)
        ),
        "stage_evolutions": catalog_models.EVOLUTIONS.query(
            _build_raw_table_sql(tables.RAW_EVOLUTIONS)
        ),
        "stage_usage": f"""
            SELECT {surrogate_key_sql(*usage_key)} AS usage_id, {", ".join(usage_key)}, usage_pct, rank, raw_count, ingested_at
            FROM ({_build_latest_records_sql(_build_raw_table_sql(tables.RAW_USAGE), usage_key, staging.USAGE_PRECEDENCE)})""",
        "stage_teammates": f"""
            SELECT {surrogate_key_sql(*edge_key)} AS teammate_id, {", ".join(edge_key)}, usage_rate, ingested_at
            FROM ({_build_latest_records_sql(edges_sql, edge_key, staging.EDGE_PRECEDENCE)})""",
        "stage_movesets": f"""
            SELECT {surrogate_key_sql(*tables.SNAPSHOT_KEY)} AS moveset_file_id, tier, month,
                source_url, payload, ingested_at
            FROM ({_build_latest_records_sql(_build_raw_table_sql(tables.RAW_MOVESETS), tables.SNAPSHOT_KEY)})""",
        "stage_sets": _build_raw_table_sql(tables.RAW_SETS),
    }


def build_intermediate_views() -> dict[str, str]:
    """Return the SQL for each intermediate model."""
    damage_arrays_sql = ", ".join(
        f"{texts_sql(name, 'name')} AS {name}" for name in intermediate.MULTIPLIERS
    )
    return {
        "movepool": f"""
            SELECT pokemon_id, pokemon_name, explode({texts_sql("moves_json", "move", "name")}) AS move_name
            FROM ({catalog_models.POKEMON.query(_current(tables.RAW_POKEMON))})""",
        "type_matchups": f"""
            SELECT type_name AS attacking_type, defending_type,
                coalesce(multiplier, {intermediate.NEUTRAL_MULTIPLIER}D) AS effectiveness
            FROM (
                SELECT collect_list(struct(type_name, {damage_arrays_sql})) AS types
                FROM ({catalog_models.TYPES.query(_current(tables.RAW_TYPES))})
                WHERE type_id <= {intermediate.LAST_BATTLE_TYPE_ID}
            )
            LATERAL VIEW inline(types) attackers
            LATERAL VIEW explode(types.type_name) defenders AS defending_type
            LATERAL VIEW OUTER explode({intermediate.MATCHING_MULTIPLIERS_SQL}) mentions AS multiplier""",
        "usage_trends": f"""
            SELECT *, usage_pct - prev_usage_pct AS usage_pct_delta, prev_rank - rank AS rank_change
            FROM (
                SELECT * EXCEPT (ingested_at), lag(month) OVER series AS prev_month,
                    lag(usage_pct) OVER series AS prev_usage_pct, lag(rank) OVER series AS prev_rank
                FROM {STAGING_PLACEHOLDER}.stage_usage
                WINDOW series AS (PARTITION BY tier, pokemon_name ORDER BY month)
            )""",
        "teammate_pairs": f"""
            SELECT teammate_id, edge.pokemon_name, teammate_name, edge.tier, edge.month,
                usage_rate AS co_occurrence_rate, own.usage_pct AS pokemon_usage_pct, own.rank AS pokemon_rank,
                mate.usage_pct AS teammate_usage_pct, mate.rank AS teammate_rank
            FROM {STAGING_PLACEHOLDER}.stage_teammates edge
            LEFT JOIN {STAGING_PLACEHOLDER}.stage_usage own
                ON own.tier = edge.tier AND own.month = edge.month AND own.pokemon_name = edge.pokemon_name
            LEFT JOIN {STAGING_PLACEHOLDER}.stage_usage mate
                ON mate.tier = edge.tier AND mate.month = edge.month AND mate.pokemon_name = teammate_name""",
    }


def _build_raw_table_sql(table: Table) -> str:
    """Build a typed SELECT over a raw table, restoring empty month partition values, which are read back as null."""
    cast_exprs = {
        name: f"CAST({name} AS {sql_type})" for name, sql_type in table.columns.items()
    }
    if table.by_month:
        cast_exprs["month"] = f"coalesce({cast_exprs['month']}, '')"
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in cast_exprs.items())
    return f"SELECT {select_list} FROM parquet.`{WAREHOUSE_PLACEHOLDER}/{table.name}.parquet`"


def _build_latest_records_sql(
    source_sql: str, keys: Sequence[str], order_by: Sequence[str] = _DOCUMENT_ORDER
) -> str:
    key_sql = ", ".join(keys)
    agg_sql = f"SELECT {key_sql}, max(struct({', '.join(order_by)})) AS winner FROM ({source_sql}) GROUP BY {key_sql}"
    return f"SELECT {key_sql}, winner.* FROM ({agg_sql})"


def _current(table: Table) -> str:
    keyed_sql = f"SELECT *, explode(array({catalog_models.DOCUMENT_ID})) AS id FROM ({_build_raw_table_sql(table)})"
    return _build_latest_records_sql(
        f"SELECT * FROM ({keyed_sql}) WHERE id IS NOT NULL", ["id"]
    )
