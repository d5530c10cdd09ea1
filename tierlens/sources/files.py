"""Read documents and rows from landed files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.documents import (
    integer_at,
    is_json,
    number_at,
    string_at,
    parse_json_object,
)
from tierlens.operators.columns import with_column_once
from tierlens.sources.snapshots import parse_snapshot_paths
from tierlens.sources.tables import Table

APPENDED = "appended"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
MISSING_FIELD = "missing_field"


def scan_documents(
    spark: SparkSession,
    input_dir: str,
    ingested_at: datetime,
    whole_files: bool = False,
) -> DataFrame:
    """Read the unparsed documents in ``input_dir/<raw table>/``, adding their source URL and ingestion timestamp.

    A document is a non-empty line or, with ``whole_files``, a non-empty file.
    """
    return _read_texts(spark, input_dir, whole_files).select(
        F.regexp_extract("source_url", r"([^/]+)/[^/]+\z", 1).alias("raw_table"),
        F.lit(ingested_at).alias("ingested_at"),
        "source_url",
        "payload",
    )


def scan_snapshots(
    spark: SparkSession, input_dir: str, ingested_at: datetime
) -> DataFrame:
    """Read each ``input_dir/<month>/chaos/<tier>-<rating>.json`` at its tier's rating as one row, without validation.

    The path filter is applied before files are opened, so files for other ratings are listed but never read.
    """
    snapshot_files = parse_snapshot_paths(
        _read_texts(spark, input_dir, whole_files=True), "source_url"
    )
    return snapshot_files.select(
        F.lit(ingested_at).alias("ingested_at"),
        "tier",
        "month",
        "source_path",
        "payload",
    )


def scan_rows(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read newline-delimited JSON, validating each line independently against the table's schema.

    The result has the typed ``row``, its ``outcome``, the ``source_url`` of its file and, for rejected rows,
    the original ``line``.
    """
    payload = F.col("payload")
    fields = parse_json_object("payload", table.columns)
    lines = with_column_once(
        _read_texts(spark, input_dir, whole_files=False), "fields", fields
    )
    row = F.struct(
        *(
            _cast_field(f"fields.{name}", sql_type).alias(name)
            for name, sql_type in table.columns.items()
        )
    )
    is_complete = " AND ".join(f"row.{name} IS NOT NULL" for name in table.columns)
    has_type_mismatch = " OR ".join(
        f"row.{name} IS NULL AND to_json(fields.{name}) != 'null'"
        for name in table.columns
    )
    outcome = (
        F.when(F.expr(is_complete), APPENDED)
        .when(~is_json("payload"), MALFORMED)
        .when(F.expr(has_type_mismatch), WRONG_TYPE)
        .otherwise(MISSING_FIELD)
    )
    return with_column_once(lines, "row", row).select(
        "row",
        outcome.alias("outcome"),
        "source_url",
        F.when(~F.expr(is_complete), payload).alias("line"),
    )


def _read_texts(spark: SparkSession, input_dir: str, whole_files: bool) -> DataFrame:
    raw_df = spark.read.text(input_dir, wholetext=whole_files, recursiveFileLookup=True)
    documents = raw_df.select(
        F.col("_metadata.file_path").alias("source_url"),
        F.col("value").alias("payload"),
    )
    return documents.filter(F.col("payload") != "")


def _cast_field(field: str, sql_type: str) -> Column:
    extractor = {"double": number_at, "bigint": integer_at}.get(sql_type, string_at)
    return extractor(field).try_cast(sql_type)
