"""Identify, validate and flatten usage snapshots.

A snapshot is ``{"data": {entity: {"usage", "Raw count", "Teammates", "Moves", "Abilities"}}}``. Each document is
processed within its own row, so no shuffle is needed. The ``shred_*`` functions pass through every input column
except ``payload``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import (
    from_json,
    is_json_object,
    is_json_with_unique_keys,
    parse_fields_sql,
)
from tierlens.functions.json_index import (
    truncate_to_parser_limits,
    has_unique_keys,
    let,
    restore_long_keys,
)
from tierlens.functions.tiers import rating_of
from tierlens.operators.columns import with_column_once

# Matches the suffix of a snapshot URL or file path: /{month}/chaos/{tier}-{rating}.json
SNAPSHOT_PATH_PATTERN = r"/(([0-9]{4}-[0-9]{2})/chaos/([a-z0-9]+)-([0-9]+)\.json)\z"

_USAGE_FIELDS = "usage: double, `Raw count`: bigint"
_WEIGHTS_TYPE = "map<string, double>"


def parse_snapshot_paths(df: DataFrame, path_column: str) -> DataFrame:
    """Filter to snapshots at their tier's rating, parsing ``tier``, ``month`` and ``source_path`` from the path."""
    source_path, month, tier, rating = (
        F.regexp_extract(path_column, SNAPSHOT_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return df.filter(rating == rating_of(tier).cast("string")).withColumns(
        {"tier": tier, "month": month, "source_path": source_path}
    )


def is_valid_snapshot(payload: str) -> Column:
    """Check for a single JSON object with no duplicate keys whose known fields are absent, null or correctly typed."""
    parsed = parse_fields_sql(
        payload,
        _build_data_schema(
            f"{_USAGE_FIELDS}, Teammates: {_WEIGHTS_TYPE}, Moves: {_WEIGHTS_TYPE}"
        ),
    )
    is_well_formed = is_json_with_unique_keys(payload) | has_unique_keys_per_entry(
        payload
    )
    return is_well_formed & F.expr(f"{parsed}.mismatch IS NULL")


def has_unique_keys_per_entry(payload: str) -> Column:
    """Check entry by entry that ``payload`` is a single JSON object with no duplicate keys.

    This is the slower fallback for snapshots that cannot be parsed as a single variant. The JSON text is indexed only
    if per-entry parsing also fails.
    """
    unique_keys_sql = (
        "({0} IS NULL OR size(array_distinct(map_keys({0}))) = size({0}))".format
    )
    is_container = "left(member.value, 1) IN ('{', '[')"
    is_valid_member = f"member.key = 'data' OR NOT ({is_container}) <=> true OR try_parse_json(member.value) IS NOT NULL"
    all_entries_valid = let(
        f"entries.mismatch IS NULL AND {unique_keys_sql('entries.data')} AND {unique_keys_sql('members')}"
        f" AND forall(map_entries(members), member -> {is_valid_member})",
        entries=from_json(payload, "data map<string, variant>, mismatch string"),
        members=from_json(payload, "map<string, string>"),
    )
    return is_json_object(payload) & F.expr(
        f"if({all_entries_valid}, true, {has_unique_keys(payload)})"
    )


def shred_usage(snapshots: DataFrame) -> DataFrame:
    """Flatten each valid snapshot into one row per entity, ranked 1 to n by descending usage.

    Ties are broken by document order, and missing values default to 0.
    """
    passthrough_columns = snapshots.drop("payload").columns
    sort_struct = """struct(
        -coalesce(entry.value.usage, 0) AS descending_usage, position, entry.key AS pokemon_name,
        coalesce(entry.value.usage, 0) AS usage_pct, coalesce(entry.value.`Raw count`, 0) AS raw_count
    )"""
    fallback_data = restore_long_keys(
        f"{from_json(truncate_to_parser_limits('payload'), _build_data_schema(_USAGE_FIELDS))}.data",
        "payload",
    )
    entries = f"map_entries(if(typed.mismatch IS NULL, typed.data, {fallback_data}))"
    sorted_entries = (
        f"sort_array(transform({entries}, (entry, position) -> {sort_struct}))"
    )
    return (
        with_column_once(snapshots, "typed", _parse_snapshot("payload", _USAGE_FIELDS))
        .selectExpr(
            *passthrough_columns, f"posexplode({sorted_entries}) AS (index, entry)"
        )
        .selectExpr(
            *passthrough_columns,
            "entry.pokemon_name",
            "entry.usage_pct",
            "index + 1L AS rank",
            "entry.raw_count",
        )
    )


def shred_teammates(snapshots: DataFrame) -> DataFrame:
    """Flatten each snapshot into one directed edge per entity and teammate, with its published rate, even if null."""
    return _shred_weights(snapshots, "Teammates", "teammate_name", "usage_rate")


def shred_moves(snapshots: DataFrame) -> DataFrame:
    """Flatten each snapshot into one row per entity and move. Non-numeric weights become null."""
    return _shred_weights(snapshots, "Moves", "move_name", "move_usage_pct")


def shred_abilities(snapshots: DataFrame) -> DataFrame:
    """Flatten each snapshot into one row per entity and ability. Non-numeric weights become null."""
    return _shred_weights(snapshots, "Abilities", "ability_name", "weight")


def parse_weights(snapshots: DataFrame, field: str) -> DataFrame:
    """Replace ``payload`` with ``entries``, a map from each entity to a struct holding the weights map ``field``.

    A single type mismatch makes the typed parser drop sibling values too. These rare documents, and those that exceed
    the parser's limits, are reparsed value by value.
    """
    numeric_value = "CASE WHEN schema_of_variant(value) NOT IN ('STRING', 'BOOLEAN') THEN try_cast(value AS double) END"
    variant_weights = restore_long_keys(
        f"try_variant_get(entry, '$.{field}', 'map<string, variant>')", "payload"
    )
    weights = f"transform_values({variant_weights}, (key, value) -> {numeric_value})"
    variant_data = restore_long_keys(
        f"{parse_fields_sql('payload', 'data map<string, variant>')}.data", "payload"
    )
    fallback_data = f"transform_values({variant_data}, (name, entry) -> struct({weights} AS {field}))"
    return (
        with_column_once(
            snapshots, "typed", _parse_snapshot("payload", f"{field}: {_WEIGHTS_TYPE}")
        )
        .withColumn(
            "entries",
            F.expr(f"if(typed.mismatch IS NULL, typed.data, {fallback_data})"),
        )
        .drop("payload", "typed")
    )


def _shred_weights(
    snapshots: DataFrame, field: str, name_column: str, weight_column: str
) -> DataFrame:
    passthrough_columns = snapshots.drop("payload").columns
    return (
        parse_weights(snapshots, field)
        .selectExpr(
            *passthrough_columns, "explode_outer(entries) AS (pokemon_name, entry)"
        )
        .selectExpr(
            *passthrough_columns,
            "pokemon_name",
            f"explode(entry.{field}) AS ({name_column}, {weight_column})",
        )
    )


def _build_data_schema(fields: str) -> str:
    return f"data map<string, struct<{fields}>>"


def _parse_snapshot(payload: str, fields: str) -> Column:
    """Parse a snapshot into typed ``data`` and a ``mismatch`` field that is null if there is no parse or type error."""
    return F.expr(from_json(payload, f"{_build_data_schema(fields)}, mismatch string"))
