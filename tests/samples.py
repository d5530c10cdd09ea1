"""Builders for small test inputs. All names, URLs and documents are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierlens.sources import tables
from tierlens.sources.tables import Table

INPUT_TABLES = (
    *tables.RAW_TABLES,
    tables.FEED_RESPONSES,
    tables.CATALOG_RESPONSES,
    tables.TEAM_ROSTERS,
)
STATS_URL = "https://stats.example/stats"
CATALOG_URL = "https://catalog.example/api/v2"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def load_timestamp(days: float) -> datetime:
    """Return a load timestamp the given number of days after 2026-01-01 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=days)


def arrow(schema: Table | str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a ``Table`` or a ``name type, name type`` schema string."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(field.split() for field in schema.split(","))
    )
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows))


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write each input table as a single Parquet file. Tables missing from ``rows_by_table`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def append_file(data_dir: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to a table stored as a directory."""
    (data_dir / f"{table.name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow(table, rows),
        data_dir / f"{table.name}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )


def document_row(payload: object, loaded: float = 0) -> tuple:
    return (
        load_timestamp(loaded),
        f"{CATALOG_URL}/resource/",
        json.dumps(payload, ensure_ascii=False),
    )


def entity(
    entity_id: object,
    name: str | None,
    types: Sequence[str] = ("ember",),
    stats: Sequence[object] = (10, 20, 30, 40, 50, 60),
    moves: Sequence[str | None] = (),
    loaded: float = 0,
    **overrides: object,
) -> tuple:
    payload = {
        "id": entity_id,
        "name": name,
        "species": {"name": name},
        "types": [{"type": {"name": type_name}} for type_name in types],
        "stats": [{"base_stat": stat} for stat in stats],
        "moves": [{"move": {"name": move_name}} for move_name in moves],
    }
    return document_row(payload | overrides, loaded)


def move(
    move_id: object,
    name: str | None,
    damage_class: str = "special",
    loaded: float = 0,
    **overrides: object,
) -> tuple:
    payload = {
        "id": move_id,
        "name": name,
        "type": {"name": "ember"},
        "damage_class": {"name": damage_class},
    }
    return document_row(payload | overrides, loaded)


def battle_type_row(
    type_id: int,
    name: str | None,
    double: Sequence[str] = (),
    half: Sequence[str] = (),
    none: Sequence[str] = (),
) -> tuple:
    targets_by_relation = {
        "double_damage_to": double,
        "half_damage_to": half,
        "no_damage_to": none,
    }
    relations = {
        key: [{"name": target} for target in targets]
        for key, targets in targets_by_relation.items()
    }
    return document_row({"id": type_id, "name": name, "damage_relations": relations})


def species(name: str | None, *children: object) -> dict:
    return {"species": {"name": name}, "evolves_to": list(children)}


def usage(
    name: str,
    month: str,
    share: float,
    rank: int = 1,
    tier: str = "gen9ou",
    loaded: float = 0,
) -> tuple:
    return load_timestamp(loaded), tier, month, name, share, rank, 100


def edge(
    source: str,
    target: str,
    rate: float,
    month: str = "2026-03",
    tier: str = "gen9ou",
    loaded: float = 0,
) -> tuple:
    return load_timestamp(loaded), tier, month, source, target, rate


def snapshot_row(
    data: object, month: str = "2026-03", tier: str = "gen9ou", loaded: float = 0
) -> tuple:
    return (
        load_timestamp(loaded),
        tier,
        month,
        snapshot_url(tier, month),
        json.dumps({"data": data}, ensure_ascii=False),
    )


def snapshot_url(tier: str, month: str) -> str:
    return f"{STATS_URL}/{month}/chaos/{tier}-{1695 if tier[4:] == 'ou' else 1630}.json"


def listing_response(*months: str) -> tuple:
    return (
        f"{STATS_URL}/",
        200,
        "".join(f'<a href="{month}/">{month}</a>' for month in months),
    )


def page_url(endpoint: str, offset: int, pack: int = 1) -> str:
    return f"{CATALOG_URL}/{endpoint}?pack={pack}&limit=1&offset={offset}"


def page_response(
    endpoint: str,
    offset: int,
    next_offset: int | None,
    item_ids: Sequence[int],
    pack: int = 1,
) -> tuple:
    body = {
        "next": None if next_offset is None else page_url(endpoint, next_offset, pack),
        "results": [
            {"name": f"stub-{item_id}", "url": f"{CATALOG_URL}/{endpoint}/{item_id}/"}
            for item_id in item_ids
        ],
    }
    return page_url(endpoint, offset, pack), 200, json.dumps(body)


def responses(*attempts: tuple[str, int | None, str | None]) -> list[tuple]:
    """Build response rows from (url, status, body) attempts, with sequential IDs and timestamps a few minutes apart."""
    return [
        (i, load_timestamp(126 + i / 333), *attempt)
        for i, attempt in enumerate(attempts, start=1)
    ]
