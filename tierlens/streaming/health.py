"""Streaming health metrics for feed responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens.sources.responses import FETCH_RESULTS, classify_fetch_attempts
from tierlens.sources.store import TableStore
from tierlens.sources.tables import Table
from tierlens.streaming.runner import start

_COUNTER_KEY = {
    "source": "string",
    "window_start": "timestamp",
    "result": "string",
    "id_range": "bigint",
}

# Each counter update appends a row. Counters never decrease, so the maximum is the current value.
FETCH_COUNTS = Table("fetch_counts", {**_COUNTER_KEY, "responses": "bigint"})


def count_fetches(
    responses: Mapping[str, DataFrame],
    target: TableStore,
    window: str = "10 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct responses by source stream, window and result, appending updates to ``fetch_counts``.

    Response IDs are tracked in one bitmap per ID range. This gives exact counts, uses a few bits per response when IDs
    are time-ordered, deduplicates before the shuffle and spreads a hot window across many tasks.
    """
    counts_df = (
        classify_fetch_attempts(responses)
        .withColumn("id_range", F.bitmap_bucket_number("response_id"))
        .groupBy("source", F.window("fetched_at", window), "result", "id_range")
        .agg(
            F.bitmap_count(
                F.bitmap_construct_agg(F.bitmap_bit_position("response_id"))
            ).alias("responses")
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return start(
        "fetch_health",
        counts_df,
        target,
        lambda batch: batch.append(FETCH_COUNTS, batch.rows),
        interval,
        "update",
    )


def fetch_health(store: TableStore) -> DataFrame:
    """Return total and per-result response counts for each source and window, as of the latest batch."""
    latest_counts_df = (
        store.read(FETCH_COUNTS)
        .groupBy(*_COUNTER_KEY)
        .agg(F.max("responses").alias("count"))
    )
    result_aggs = (
        F.expr(f"sum(if(result = '{name}', count, 0)) AS {name}")
        for name in FETCH_RESULTS
    )
    return latest_counts_df.groupBy("source", "window_start").agg(
        F.sum("count").alias("responses"), *result_aggs
    )
