"""Audits of the catalog documents: schema drift and type chart consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.documents import texts_in
from tierlens.functions.json_tokens import is_closing, tokenize_with_paths, unquote
from tierlens.operators.joins import lookup, salted_join
from tierlens.plans.intermediate import MULTIPLIERS, NEUTRAL_MULTIPLIER

# Maps the first character of a JSON value to its type. Any other character indicates a number.
JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_LOAD_KEY = ["raw_table", "ingested_at"]
_CHART_SLICES = 8


def detect_schema_drift(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each JSON path and type per table and load, flagging combinations not seen in an earlier load.

    A path such as ``$.types[].type.name`` covers all array elements. Nothing in a table's first load is flagged as new.
    """
    docs_df = reduce(
        DataFrame.union,
        (df.withColumn("raw_table", F.lit(name)) for name, df in raw_tables.items()),
    )
    tokens = F.filter(tokenize_with_paths("payload"), lambda token: ~is_closing(token))
    flag_first_sql = "(shape, at) -> struct(shape.path, shape.json_type, NOT shape <=> get(shapes, at - 1) AS is_first)"
    counts_df = (
        docs_df.select(
            *_LOAD_KEY,
            F.explode(
                F.array(F.sort_array(F.transform(tokens, _extract_path_and_type)))
            ).alias("shapes"),
        )
        .selectExpr(*_LOAD_KEY, f"inline(transform(shapes, {flag_first_sql}))")
        .groupBy(*_LOAD_KEY, "path", "json_type")
        .agg(
            F.count("*").alias("occurrences"), F.count_if("is_first").alias("documents")
        )
    )
    first_load, first_seen = (
        F.min("ingested_at").over(Window.partitionBy("raw_table", *keys))
        for keys in ((), ("path", "json_type"))
    )
    loads_df = (
        docs_df.groupBy(_LOAD_KEY)
        .agg(F.count("*").alias("load_rows"))
        .withColumn("first_load", first_load)
    )
    return lookup(
        counts_df.withColumn("first_seen", first_seen), loads_df, _LOAD_KEY
    ).selectExpr(
        *counts_df.columns,
        "documents / load_rows AS document_share",
        "ingested_at = first_seen AND ingested_at > first_load AS is_new",
    )


def type_chart_audit(types_df: DataFrame) -> DataFrame:
    """Compare the attacker's and defender's damage multipliers for each ordered pair of staged types.

    ``status`` is ``ambiguous`` if either side lists several, ``mismatch`` if they differ, and ``agreed`` otherwise.
    """
    attackers_df, defenders_df = (
        types_df.select(
            F.col("type_id").alias(f"{side}_id"),
            F.col("type_name").alias(f"{side}_type"),
            F.array(
                *(texts_in(name.replace("_to", suffix), "name") for name in MULTIPLIERS)
            ).alias(f"{side}_lists"),
        )
        for side, suffix in (("attacking", "_to"), ("defending", "_from"))
    )
    pairs_df = salted_join(
        attackers_df, defenders_df, [], F.lit(_CHART_SLICES), "attacking_id"
    ).select(
        "attacking_id",
        "defending_id",
        "attacking_type",
        "defending_type",
        _multipliers("attacking_lists", "defending_type").alias("dealt"),
        _multipliers("defending_lists", "attacking_type").alias("taken"),
    )
    status = (
        F.when(F.expr("size(dealt) > 1 OR size(taken) > 1"), "ambiguous")
        .when(F.expr("dealt != taken"), "mismatch")
        .otherwise("agreed")
    )
    return pairs_df.withColumn("status", status)


def _extract_path_and_type(token: Column) -> Column:
    def format_segment(segment: Column, index: Column) -> Column:
        return F.when(
            segment.startswith('"'), F.concat(F.lit("."), unquote(segment))
        ).when(index > 1, "[]")

    segments = F.transform(F.split(token["path"], "\n"), format_segment)
    type_map = F.create_map(
        *(F.lit(part) for entry in JSON_TYPES.items() for part in entry)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, token["value"].substr(1, 1)), F.lit("number")
    )
    return F.struct(
        F.concat(F.lit("$"), F.array_join(segments, "")).alias("path"),
        json_type.alias("json_type"),
    )


def _multipliers(damage_arrays_col: str, type_col: str) -> Column:
    """Return the ascending multipliers of the damage arrays containing the type, defaulting to the neutral one."""
    match_exprs = (
        F.when(
            F.array_contains(F.col(damage_arrays_col)[index], F.col(type_col)),
            multiplier,
        )
        for index, multiplier in enumerate(MULTIPLIERS.values())
    )
    multipliers = F.sort_array(F.array_compact(F.array(*match_exprs)))
    return F.when(F.size(multipliers) > 0, multipliers).otherwise(
        F.array(F.lit(NEUTRAL_MULTIPLIER))
    )
