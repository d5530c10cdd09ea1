"""Publish the warehouse to consumers: versioned marts, and all twenty models under stable catalog names."""

import json
import re
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from tierlens.filesystem import Location
from tierlens.jobs.build import store_marts
from tierlens.operators.gathering import tasks_for_bytes
from tierlens.plans import views
from tierlens.plans.marts import DIMENSIONS, FACTS, MARTS
from tierlens.plans.warehouse import Warehouse
from tierlens.sources.store import (
    HIVE_DEFAULT_PARTITION,
    MONTH_PARTITION_PREFIX,
    TableStore,
)
from tierlens.sources.tables import RAW_TABLES, RAW_TEAMMATES
from tierlens.sources.versions import Version, VersionedStore

LAYERS = ("staging", "intermediate", "marts")
DEFINITIONS_FILE = "models.json"


class ModelDefinition(NamedTuple):
    """A published model. ``sql`` holds the query for a ``view``, or the column DDL for a ``table``."""

    model: str
    layer: str
    kind: str
    sql: str


def publish_marts(
    raw_store: TableStore, output_store: VersionedStore, versions_to_keep: int = 2
) -> Version:
    """Build the seven marts as a new version, and make it current once all of them are written.

    Readers stay pinned to the version they opened, so set ``versions_to_keep`` high enough to cover the longest query.
    """
    with output_store.next_version(versions_to_keep) as version:
        store_marts(Warehouse(raw_store, built=version.store), DIMENSIONS, FACTS)
    return version


def published(spark: SparkSession, warehouse_path: str) -> VersionedStore:
    """Return the versioned store that ``publish_models`` writes to under ``warehouse_path``."""
    return VersionedStore(spark, f"{warehouse_path}/published")


def publish_models(store: TableStore, versions_to_keep: int = 2) -> Version:
    """Publish a new version of the marts, with the names and definitions of all models, under the warehouse root."""
    for table in RAW_TABLES:
        store.describe_in_files(table)
    with published(store.spark, store.root).next_version(versions_to_keep) as version:
        store_marts(Warehouse(store, built=version.store), DIMENSIONS, FACTS)
        for fact in FACTS:
            # External readers would read an empty-string month partition as null, so rewrite such facts unpartitioned.
            if Location(
                store.spark,
                f"{version.store.path(fact)}/{MONTH_PARTITION_PREFIX}{HIVE_DEFAULT_PARTITION}",
            ).exists():
                version.store.replace(
                    replace(fact, by_month=False), version.store.read(fact)
                )
        definitions_json = json.dumps(
            [definition._asdict() for definition in _iter_model_definitions(store)],
            indent=1,
        )
        Location(store.spark, f"{version.store.root}/{DEFINITIONS_FILE}").create_with(
            definitions_json
        )
    return version


def register_published_models(
    spark: SparkSession,
    warehouse_path: str,
    prefix: str = "",
    version: int | None = None,
) -> list[ModelDefinition]:
    """Register a warehouse's published models in the session catalog as ``<prefix><layer>.<model>``.

    All metadata is read from ``warehouse_path``. With a metastore, one call after each publish covers every session;
    without one, each application must call this at startup. Views always reflect the current raw data. Marts stay
    pinned to the requested version (by default the current one) until the next call.
    """
    if not re.fullmatch(r"\w*", prefix, re.ASCII):
        raise ValueError("A prefix may have only letters, digits and underscores.")
    root = Location(spark, warehouse_path).uri()
    versioned_store = published(spark, root)
    version_dir = versioned_store.open(version).store.root
    definitions = [
        ModelDefinition(**entry)
        for entry in json.loads(
            Location(spark, f"{version_dir}/{DEFINITIONS_FILE}").text()
        )
    ]
    for layer in LAYERS:
        schema_location = Location(
            spark, f"{versioned_store.root}/schemas/{prefix}{layer}"
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION {schema_location.sql()}"
        )
    for model, layer, kind, sql in definitions:
        qualified_name = f"{prefix}{layer}.{model}"
        if kind == "view":
            query = sql.replace(views.STAGING_PLACEHOLDER, f"{prefix}staging").replace(
                views.WAREHOUSE_PLACEHOLDER, root.replace("`", "``")
            )
            spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
        else:
            table_location = Location(spark, f"{version_dir}/{model}.parquet").sql()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({sql}) USING parquet LOCATION {table_location}"
            )
            spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {table_location}")
    return definitions


def _iter_model_definitions(store: TableStore) -> Iterator[ModelDefinition]:
    staging_views = views.build_staging_views(
        tasks_for_bytes(store.spark, store.size(RAW_TEAMMATES))
    )
    for layer, queries in (
        ("staging", staging_views),
        ("intermediate", views.build_intermediate_views()),
    ):
        yield from (
            ModelDefinition(model, layer, "view", query)
            for model, query in queries.items()
        )
    yield from (
        ModelDefinition(mart.name, "marts", "table", mart.schema) for mart in MARTS
    )
