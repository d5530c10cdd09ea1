"""Explicit schemas for the input tables. The library never relies on schema inference."""

from dataclasses import dataclass

# Key columns for a snapshot and, within a snapshot, for an entity, a directed teammate edge and a load.
SNAPSHOT_KEY = ("tier", "month")
ENTITY_KEY = (*SNAPSHOT_KEY, "pokemon_name")
EDGE = (*ENTITY_KEY, "teammate_name")
LOAD_KEY = (*SNAPSHOT_KEY, "ingested_at")

# Key columns for an entity's monthly time series within a tier.
SERIES_KEY = ("tier", "pokemon_name")


@dataclass(frozen=True)
class Table:
    """A Parquet table definition.

    Attributes:
        name: The table is stored as ``<name>.parquet``, which may be a single file or a directory.
        columns: Ordered mapping of column name to SQL type.
        by_month: Whether the table is partitioned by ``month``.
        by_tier: Whether the table is partitioned by a hash of ``tier``, so that an update touches few tiers.
        required: Whether a null in any column fails a write.
        merge_key: If set, batches are stored as deltas and merged on read: a batch's rows replace all earlier rows
            with the same key. The key columns must be non-null and must determine a row's partition.
        compression: Overrides the session's Parquet codec. Snappy compresses hex keys and JSON documents poorly.
    """

    name: str
    columns: dict[str, str]
    by_month: bool = False
    by_tier: bool = False
    required: bool = False
    merge_key: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )


_DOCUMENT_COLUMNS = {
    "ingested_at": "timestamp",
    "source_url": "string",
    "payload": "string",
}
_LOAD_COLUMNS = {"ingested_at": "timestamp", "tier": "string", "month": "string"}
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "url": "string",
    "http_status": "int",
    "body": "string",
}

RAW_POKEMON = Table("raw_pokemon", _DOCUMENT_COLUMNS, required=True)
RAW_MOVES = Table("raw_moves", _DOCUMENT_COLUMNS, required=True)
RAW_TYPES = Table("raw_types", _DOCUMENT_COLUMNS, required=True)
RAW_ABILITIES = Table("raw_abilities", _DOCUMENT_COLUMNS, required=True)
RAW_EVOLUTIONS = Table("raw_evolutions", _DOCUMENT_COLUMNS, required=True)
RAW_SETS = Table("raw_sets", _DOCUMENT_COLUMNS, required=True)

RAW_USAGE = Table(
    "raw_usage",
    {
        **_LOAD_COLUMNS,
        "pokemon_name": "string",
        "usage_pct": "double",
        "rank": "bigint",
        "raw_count": "bigint",
    },
    by_month=True,
    required=True,
)
RAW_MOVESETS = Table(
    "raw_movesets",
    {**_LOAD_COLUMNS, "source_url": "string", "payload": "string"},
    by_month=True,
    required=True,
    compression="zstd",
)
RAW_TEAMMATES = Table(
    "raw_teammates",
    {
        **_LOAD_COLUMNS,
        "pokemon_name": "string",
        "teammate_name": "string",
        "usage_rate": "double",
    },
    by_month=True,
    required=True,
)

CATALOG_TABLES = (RAW_POKEMON, RAW_MOVES, RAW_TYPES, RAW_ABILITIES, RAW_EVOLUTIONS)
SNAPSHOT_TABLES = (RAW_USAGE, RAW_MOVESETS, RAW_TEAMMATES)
RAW_TABLES = (*CATALOG_TABLES, *SNAPSHOT_TABLES, RAW_SETS)

FEED_RESPONSES = Table("feed_responses", _RESPONSE_COLUMNS)
CATALOG_RESPONSES = Table("catalog_responses", _RESPONSE_COLUMNS)
RESPONSE_LOGS = (FEED_RESPONSES, CATALOG_RESPONSES)

TEAM_ROSTERS = Table(
    "team_rosters",
    {
        "team_id": "bigint",
        "saved_at": "timestamp",
        "tier": "string",
        "members": "array<string>",
    },
)
