"""Streaming ingestion of snapshot responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens.session import run_concurrently
from tierlens.sources import feeds
from tierlens.sources.responses import HTTP_OK
from tierlens.sources.snapshots import is_valid_snapshot, shred_teammates, shred_usage
from tierlens.sources.store import TableStore
from tierlens.sources.tables import (
    LOAD_KEY,
    RAW_MOVESETS,
    RAW_TEAMMATES,
    RAW_USAGE,
    SNAPSHOT_KEY,
    Table,
)
from tierlens.streaming.runner import MicroBatch, start

STREAMED_LOADS = Table(
    "streamed_loads",
    {
        "response_id": "bigint",
        "tier": "string",
        "month": "string",
        "ingested_at": "timestamp",
        "usage_rows": "bigint",
        "teammate_rows": "bigint",
        "lead_name": "string",
    },
)
INVALID_SNAPSHOTS = Table(
    "invalid_snapshots",
    {
        "response_id": "bigint",
        "ingested_at": "timestamp",
        "source_url": "string",
        "payload": "string",
    },
)


def ingest_snapshots(
    responses: DataFrame, target: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each valid snapshot response to the three raw tables exactly once.

    ``ingested_at`` is the fetch time truncated to the second. Each load is recorded in ``streamed_loads``, and invalid
    documents are quarantined in ``invalid_snapshots``.
    """
    target.create(STREAMED_LOADS)
    target.create(INVALID_SNAPSHOTS)
    documents_df = feeds.filter_snapshot_responses(
        responses.filter(F.col("http_status") == HTTP_OK)
    ).select(
        "response_id",
        *SNAPSHOT_KEY,
        F.date_trunc("second", "fetched_at").alias("ingested_at"),
        F.col("url").alias("source_url"),
        F.col("body").alias("payload"),
        is_valid_snapshot("body").alias("is_valid"),
    )
    return start("snapshots", documents_df, target, _load_batch, interval)


def _load_batch(batch: MicroBatch) -> None:
    """Load new responses. Load records are written last so that a replay completes any partial raw table writes."""
    new_responses_df = batch.keep("unseen", _filter_new_responses(batch))
    valid_df = new_responses_df.filter("is_valid")
    usage_df = shred_usage(valid_df)
    edges_df = shred_teammates(valid_df).dropna(subset="usage_rate")
    writes = [
        (RAW_MOVESETS, valid_df),
        (RAW_USAGE, usage_df),
        (RAW_TEAMMATES, edges_df),
        (INVALID_SNAPSHOTS, new_responses_df.filter("NOT is_valid")),
    ]
    usage_counts_df = usage_df.groupBy("response_id").agg(
        F.count("*").alias("usage_rows"),
        F.min_by("pokemon_name", "rank").alias("lead_name"),
    )
    loads_df = (
        valid_df.select("response_id", *LOAD_KEY)
        .join(usage_counts_df, "response_id", "left")
        .join(
            edges_df.groupBy("response_id").agg(F.count("*").alias("teammate_rows")),
            "response_id",
            "left",
        )
        .fillna(0)
    )
    run_concurrently(
        batch.target.spark, (partial(batch.append, table, df) for table, df in writes)
    )
    batch.append(STREAMED_LOADS, loads_df)


def _filter_new_responses(batch: MicroBatch) -> DataFrame:
    """Deduplicate the batch by response ID and drop responses that were already processed.

    IDs increase over time, so filtering on the batch's ID range skips nearly all older files.
    """
    min_id, max_id = batch.rows.agg(F.min("response_id"), F.max("response_id")).first()
    loaded_df, invalid_df = (
        batch.target.read(table).select("response_id")
        for table in (STREAMED_LOADS, INVALID_SNAPSHOTS)
    )
    processed_df = loaded_df.union(invalid_df).filter(
        F.col("response_id").between(min_id, max_id)
    )
    return batch.rows.dropDuplicates(["response_id"]).join(
        processed_df, "response_id", "left_anti"
    )
