"""Parse JSON with no guaranteed schema and no limit on nesting depth or token length.

Values are parsed as variants and cast individually, so a field of the wrong type becomes null without affecting other
fields. Spark's parser is tried first, and only documents it rejects fall back to ``json_index``.

String and variant inputs are column names or SQL expressions. The functions are written as SQL because models use
dozens of them, chained Column calls are many times slower to build, and published views need the same SQL as text.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.functions.json_index import (
    truncate_to_parser_limits,
    is_well_formed,
    deduplicate_keys_sql,
)

# Disable two non-standard extensions that Spark's JSON reader accepts by default, and lift two configurable limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "mismatch",
}

# Input of at most this many bytes cannot exceed any of the parser's limits.
_SAFE_PARSE_BYTES = 1000


def from_json(json_text: str, schema: str) -> str:
    """Build SQL for a single parse attempt. A ``mismatch`` field in the schema is null if the whole input conforms."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items()
    )
    return f"from_json({json_text}, '{schema}', map({options}))"


def parse_with_fallback_sql(json_text: str, fields: str) -> str:
    """Build SQL that parses JSON and, on a mismatch, retries with the input truncated to the parser's limits.

    The result is a struct of ``doc`` (see ``parse_fields_sql``) and ``is_abridged``, which is true after a retry.
    """
    schema = f"struct<{fields}, mismatch string>"
    doc = from_json(
        f"if(is_abridged, {truncate_to_parser_limits(json_text)}, {json_text})", schema
    )
    attempt = f"if(is_abridged AND earlier.doc.mismatch IS NULL, earlier, struct({doc} AS doc, is_abridged))"
    initial_value = f"CAST(NULL AS struct<doc {schema}, is_abridged boolean>)"
    return f"aggregate(array(false, true), {initial_value}, (earlier, is_abridged) -> {attempt})"


def parse_fields_sql(json_text: str, fields: str) -> str:
    """Build SQL that parses any valid JSON into a struct of ``fields`` plus ``mismatch`` (null if all conform)."""
    return f"{parse_with_fallback_sql(json_text, fields)}.doc"


def extract_field_sql(json_text: str, name: str) -> str:
    """Build SQL that extracts one top-level JSON field as a variant. Other fields are skipped, not converted."""
    return f"{parse_fields_sql(json_text, f'`{name}` variant')}.`{name}`"


def parse_variant_sql(json_text: str) -> str:
    """Build SQL that parses an entire valid JSON document as a variant."""
    wrapped = f"'[' || {truncate_to_parser_limits(json_text)} || ']'"
    return f"coalesce(try_parse_json({json_text}), get({from_json(wrapped, 'array<variant>')}, 0))"


def text_sql(document: str, path: str = "$") -> str:
    """Build SQL for ``text_at``. The type is only checked for values that start with ``{`` or ``[``."""
    text = f"try_variant_get({document}, '{path}', 'string')"
    is_scalar = f"left({text}, 1) NOT IN ('{{', '[') OR schema_of_variant({_variant_at_sql(document, path)}) = 'STRING'"
    return f"CASE WHEN {is_scalar} THEN {text} END"


def integer_sql(document: str, path: str = "$") -> str:
    """Build SQL for ``integer_at``."""
    return f"try_cast(regexp_substr(try_variant_get({document}, '{path}', 'string'), '(?s)^-?[0-9]+(?!.)') AS bigint)"


def boolean_sql(document: str, path: str = "$") -> str:
    """Build SQL for ``boolean_at``."""
    return f"CASE try_variant_get({document}, '{path}', 'string') WHEN 'true' THEN true WHEN 'false' THEN false END"


def texts_sql(json_array: str, *fields: str) -> str:
    """Build SQL for ``texts_in``."""
    elements = (
        f"try_variant_get({parse_variant_sql(json_array)}, '$', 'array<variant>')"
    )
    strings = f"transform({elements}, element -> {text_sql('element', '.'.join(['$', *fields]))})"
    return f"coalesce(array_compact({strings}), array())"


def string_at(document: str, path: str = "$") -> Column:
    """Extract a JSON string; null for any other type."""
    node = _variant_at_sql(document, path)
    return F.expr(
        f"CASE WHEN schema_of_variant({node}) = 'STRING' THEN cast({node} AS string) END"
    )


def text_at(document: str, path: str = "$") -> Column:
    """Extract any scalar as a string; null for objects and arrays."""
    return F.expr(text_sql(document, path))


def integer_at(document: str, path: str = "$") -> Column:
    """Extract an integer or a string of digits as a long; null for anything else."""
    return F.expr(integer_sql(document, path))


def number_at(document: str, path: str = "$") -> Column:
    """Extract a JSON number as a double; null for anything else, including numeric strings."""
    node = _variant_at_sql(document, path)
    return F.expr(
        f"if(schema_of_variant({node}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({node} AS double))"
    )


def boolean_at(document: str, path: str = "$") -> Column:
    """Extract a quoted or unquoted ``true`` or ``false`` as a boolean; null for anything else."""
    return F.expr(boolean_sql(document, path))


def list_at(document: Column | str, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants; null for anything else."""
    return F.try_variant_get(document, path, "array<variant>")


def texts_in(json_array: str, *fields: str) -> Column:
    """Extract the scalar at the nested ``fields`` path of each JSON array element as a string, preserving order."""
    return F.expr(texts_sql(json_array, *fields))


def is_json(text: str) -> Column:
    """Check whether a string is exactly one JSON value. Duplicate keys are allowed."""
    is_parsed = f"get({from_json(_wrap_with_checksum(text), 'array<string>')}, 1) <=> ({_seal(text)})"
    return F.expr(f"if({is_parsed}, true, {_is_json_beyond_limits(text)})")


def is_json_object(text: str) -> Column:
    """Check whether a string is exactly one JSON object."""
    return F.expr(text).rlike(r"\A\s*\{") & is_json(text)


def is_json_with_unique_keys(text: str) -> Column:
    """Check whether Spark's parser accepts a string as exactly one JSON value with no duplicate keys."""
    return F.expr(
        f"try_variant_get(try_parse_json({_wrap_with_checksum(text)}), '$[1]._seal', 'bigint') <=> xxhash64({text})"
    )


def deduplicate_json_keys(json_text: str) -> Column:
    """Deduplicate object keys in valid JSON, keeping the last value. JSON without duplicates is unchanged."""
    return F.expr(
        f"if(try_parse_json({json_text}) IS NULL, {deduplicate_keys_sql(json_text)}, {json_text})"
    )


def parse_json_object(text: str, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of variants; null unless the input is exactly one JSON object."""
    schema = (
        "array<struct<"
        + "".join(f"`{field}`: variant, " for field in fields)
        + "_seal: bigint>>"
    )
    verified = f"filter(array({from_json(_wrap_with_checksum(text), schema)}), both -> get(both, 1)._seal = xxhash64({text}))"
    fallback = from_json(
        f"if({_is_json_beyond_limits(text)}, '[' || {truncate_to_parser_limits(text)} || ']', NULL)",
        schema,
    )
    return F.expr(f"get(coalesce(get({verified}, 0), {fallback}), 0)")


def _variant_at_sql(document: str, path: str) -> str:
    return document if path == "$" else f"try_variant_get({document}, '{path}')"


def _is_json_beyond_limits(text: str) -> str:
    return (
        f"if(octet_length({text}) > {_SAFE_PARSE_BYTES}, {is_well_formed(text)}, false)"
    )


def _wrap_with_checksum(text: str) -> str:
    """Wrap the input in the JSON array ``[text, {"_seal": checksum}]`` to detect trailing content.

    Spark's parsers stop after the first value and ignore whatever follows. The checksum object is parsed as the
    array's second element only if the input is exactly one value.
    """
    return f"'[' || {text} || ',' || {_seal(text)} || ']'"


def _seal(text: str) -> str:
    return f"""'{{"_seal":' || string(xxhash64({text})) || '}}'"""
