"""One-off streaming runs: each processes all available data in ``data_dir`` and returns the resulting state."""

from pyspark.sql import DataFrame, SparkSession

from tierlens.operators.gathering import copartitioned_session
from tierlens.plans.warehouse import Warehouse
from tierlens.sources import tables
from tierlens.sources.store import TableStore
from tierlens.streaming import health, pairs, snapshots, usage


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid snapshot response exactly once and return the load records."""
    source = TableStore(spark, data_dir)
    target = TableStore.temporary(spark)
    snapshots.ingest_snapshots(
        source.stream(tables.FEED_RESPONSES), target
    ).awaitTermination()
    return target.read(snapshots.STREAMED_LOADS)


def stream_usage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the usage fact table incrementally from a stream of usage rows."""
    source = TableStore(spark, data_dir)
    target = TableStore.temporary(spark)
    usage.maintain_usage_fact(
        source.stream(tables.RAW_USAGE), Warehouse(source).dim_pokemon, target
    ).awaitTermination()
    return target.read(usage.LIVE_USAGE_FACT).drop("tier_key", "month_key")


def stream_usage_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month-over-month change per entity and tier, accounting for late and corrected rows."""
    source = TableStore(spark, data_dir)
    target = TableStore.temporary(spark)
    usage.track_usage_movers(source.stream(tables.RAW_USAGE), target).awaitTermination()
    return usage.usage_movers(target)


def stream_teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each load's teammate edges to that load's usage rows from a second stream."""
    source = TableStore(spark, data_dir)
    target = TableStore.temporary(copartitioned_session(spark))
    edges_df = source.stream(tables.RAW_TEAMMATES)
    usage_df = source.stream(tables.RAW_USAGE)
    pairs.match_teammate_pairs(edges_df, usage_df, target).awaitTermination()
    return pairs.read_matched_pairs(target)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, gaps and errors in both response logs over ten-minute windows."""
    source = TableStore(spark, data_dir)
    target = TableStore.temporary(spark)
    response_streams = {
        table.name: source.stream(table) for table in tables.RESPONSE_LOGS
    }
    health.count_fetches(response_streams, target).awaitTermination()
    return health.fetch_health(target)
