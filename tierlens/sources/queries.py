"""Read-only queries that inspect the response logs in ``data_dir`` and preview load results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.sources import catalog, feeds, responses, snapshots
from tierlens.sources.store import TableStore
from tierlens.sources.tables import (
    CATALOG_RESPONSES,
    FEED_RESPONSES,
    RAW_MOVESETS,
    RESPONSE_LOGS,
    SNAPSHOT_KEY,
)

# A fixed timestamp keeps previews and dry runs reproducible. Production loads pass their own.
DEFAULT_RUN_TIME = datetime(2026, 5, 7, 6, tzinfo=UTC)
DEFAULT_STATS_URL = "https://stats.example/stats"


def discover_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months published by the statistics site, newest first."""
    return feeds.discover_months(_read_feed_responses(spark, data_dir)).orderBy(
        F.desc("month")
    )


def era_months(
    spark: SparkSession,
    data_dir: str,
    months: int = feeds.MONTHS_PER_GENERATION,
    generation: int | None = None,
) -> DataFrame:
    """Return the published months to backfill for each generation."""
    return feeds.select_era_months(
        feeds.discover_months(_read_feed_responses(spark, data_dir)), months, generation
    )


def snapshot_manifest(
    spark: SparkSession,
    data_dir: str,
    months: int = feeds.MONTHS_PER_GENERATION,
    generation: int | None = None,
    suffix: str | None = None,
    base_url: str = DEFAULT_STATS_URL,
) -> DataFrame:
    """Return the snapshots expected in a backfill, flagging those already loaded."""
    loaded_snapshots = TableStore(spark, data_dir).read(RAW_MOVESETS)
    suffixes = feeds.get_tier_suffixes(loaded_snapshots)
    if suffix is not None:
        suffixes = suffixes.filter(F.col("suffix") == suffix)
    return feeds.snapshot_manifest(
        era_months(spark, data_dir, months, generation),
        suffixes,
        loaded_snapshots,
        base_url,
    )


def load_outcomes(
    spark: SparkSession, data_dir: str, months: int = feeds.MONTHS_PER_GENERATION
) -> DataFrame:
    """Preview the outcome (loaded, skipped or failed) of each expected snapshot, including those never fetched."""
    return feeds.get_manifest_outcomes(
        snapshot_manifest(spark, data_dir, months),
        _read_classified_snapshots(spark, data_dir),
    )


def resource_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every resource on a catalog list page, with its target raw table and load outcome."""
    return catalog.resource_manifest(
        catalog.classify_responses(TableStore(spark, data_dir).read(CATALOG_RESPONSES))
    )


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose latest attempt failed with a transient error, with their next retry time."""
    return responses.retry_queue(
        {log.name: TableStore(spark, data_dir).read(log) for log in RESPONSE_LOGS}
    )


def shred_usage(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the ranked usage rows from all valid landed snapshots."""
    return snapshots.shred_usage(_read_timestamped_snapshots(spark, data_dir, run_time))


def shred_teammates(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the directed teammate edges from all valid landed snapshots."""
    return snapshots.shred_teammates(
        _read_timestamped_snapshots(spark, data_dir, run_time)
    )


def shred_moves(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the move weights from all valid landed snapshots."""
    return snapshots.shred_moves(_read_timestamped_snapshots(spark, data_dir, run_time))


def _read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableStore(spark, data_dir).read(FEED_RESPONSES)


def _read_classified_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.classify_snapshots(
        feeds.filter_snapshot_responses(_read_feed_responses(spark, data_dir))
    )


def _read_timestamped_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    documents = feeds.filter_loadable_snapshots(
        _read_classified_snapshots(spark, data_dir)
    )
    return documents.select(
        F.lit(run_time).alias("ingested_at"), *SNAPSHOT_KEY, "payload"
    )
