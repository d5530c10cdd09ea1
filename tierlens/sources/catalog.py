"""Parse the catalog response log: paginated list pages and the resources they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import (
    extract_field_sql,
    is_json_object,
    list_at,
    text_at,
)
from tierlens.operators.columns import constant
from tierlens.operators.graphs.chains import follow_chains
from tierlens.operators.joins import lookup
from tierlens.sources import tables
from tierlens.sources.responses import (
    FAILED,
    HTTP_OK,
    get_latest_responses,
    loaded,
    derive_load_outcome,
)

# Target raw table for each catalog endpoint.
ENDPOINT_TABLES = {
    "pokemon": tables.RAW_POKEMON,
    "move": tables.RAW_MOVES,
    "type": tables.RAW_TYPES,
    "ability": tables.RAW_ABILITIES,
    "evolution-chain": tables.RAW_EVOLUTIONS,
}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per URL with its ``outcome``: loaded for HTTP 200 with a JSON object, else failed."""
    is_valid = (F.col("http_status") == HTTP_OK) & is_json_object("payload")
    return get_latest_responses(responses).select(
        "source_url",
        "http_status",
        "payload",
        derive_load_outcome(is_valid).alias("outcome"),
    )


def prune_resource_bodies(responses: DataFrame) -> DataFrame:
    """Null out resource bodies that pagination does not need, keeping any that may contain a ``next`` link."""
    is_resource = F.col("url").endswith("/") & ~F.col("url").contains("?")
    may_have_next_link = F.col("body").contains('"next"') | F.col("body").rlike(
        r"\\u00[67]"
    )
    return responses.withColumn(
        "body", F.when(~is_resource | may_have_next_link, F.col("body"))
    )


def classify_resource_stubs(stubs: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each stub to its classified response. Bodies of unreferenced URLs are neither sorted nor parsed."""
    stub_urls = stubs.selectExpr("source_url AS url")
    return join_responses(
        stubs, classify_responses(lookup(responses, stub_urls, ["url"], "left_semi"))
    )


def get_list_pages(classified_responses: DataFrame) -> DataFrame:
    """Return all list pages of the known endpoints, whether or not another page links to them."""
    return _with_endpoint(
        classified_responses.filter(F.col("source_url").contains("?"))
    )


def follow_pagination(classified_responses: DataFrame) -> DataFrame:
    """Return the distinct pages reachable from a first page by following ``next`` links.

    A missing or invalid page ends its chain and is returned as failed.
    """
    first_pages = classified_responses.filter(
        F.col("source_url").endswith("&offset=0")
    ).select(F.col("source_url").alias("node"))
    links = loaded(classified_responses).select(
        F.col("source_url").alias("node"),
        text_at(extract_field_sql("payload", "next")).alias("next"),
    )
    visited_pages = follow_chains(first_pages, links).select(
        F.col("node").alias("source_url")
    )
    return join_responses(_with_endpoint(visited_pages), classified_responses)


def extract_resource_stubs(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per stub, with its position on the page, name, ``source_url`` and raw table."""
    stubs = F.posexplode(
        list_at(F.expr(extract_field_sql("payload", "results")))
    ).alias("index", "stub")
    return (
        loaded(pages)
        .select(F.col("source_url").alias("page_url"), "endpoint", stubs)
        .select(
            "page_url",
            (F.col("index") + 1).cast("long").alias("position"),
            "endpoint",
            get_raw_table_name("endpoint").alias("raw_table"),
            text_at("stub", "$.name").alias("name"),
            text_at("stub", "$.url").alias("source_url"),
        )
    )


def join_responses(df: DataFrame, classified_responses: DataFrame) -> DataFrame:
    """Left join ``df`` to the classified responses on ``source_url``. URLs never fetched are marked as failed."""
    return lookup(df, classified_responses, ["source_url"]).fillna({"outcome": FAILED})


def resource_manifest(classified_responses: DataFrame) -> DataFrame:
    """Return every stub on every landed page, with its target raw table and load outcome."""
    stubs = join_responses(
        extract_resource_stubs(get_list_pages(classified_responses)),
        classified_responses,
    )
    return stubs.select(
        "page_url",
        "position",
        "endpoint",
        "raw_table",
        "name",
        F.col("source_url").alias("url"),
        "outcome",
    )


def get_raw_table_name(endpoint: Column | str) -> Column:
    """Return the raw table name for an endpoint."""
    table_by_endpoint = constant(
        {name: table.name for name, table in ENDPOINT_TABLES.items()},
        "map<string, string>",
    )
    return F.try_element_at(table_by_endpoint, endpoint)


def _with_endpoint(pages: DataFrame) -> DataFrame:
    last_segment = F.substring_index(F.substring_index("source_url", "?", 1), "/", -1)
    return pages.withColumn("endpoint", last_segment).filter(
        F.col("endpoint").isin(*ENDPOINT_TABLES)
    )
