"""Summary statistics for the edge table (the largest table), with low memory use regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.sources.tables import SNAPSHOT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_teammates(raw_edges: DataFrame) -> DataFrame:
    """Return the edge row count and approximate distinct teammate and snapshot counts per entity."""
    return raw_edges.groupBy("pokemon_name").agg(
        F.count("*").alias("edge_rows"),
        _estimate_distinct("teammate_name").alias("teammates"),
        _estimate_distinct(*SNAPSHOT_KEY).alias("snapshots"),
    )


def rate_quantiles(edges: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Return each tier's rate range and approximate quantiles, with relative rank error at most ``relative_error``."""
    estimates = F.percentile_approx(
        "usage_rate", list(QUANTILES.values()), int(1 / relative_error)
    )
    return edges.groupBy("tier").agg(
        F.count("*").alias("edges"),
        F.min("usage_rate").alias("min_rate"),
        F.max("usage_rate").alias("max_rate"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def frequent_pairs(raw_edges: DataFrame, min_share: float) -> DataFrame:
    """Return pairs with an edge in either direction in at least ``min_share`` of all snapshots.

    Counts are exact. Reloaded rows must be deduplicated per pair and snapshot anyway, and that shuffle dominates the
    cost, so a sketch would save very little.
    """
    endpoints = ("pokemon_name", "teammate_name")
    total_snapshots = raw_edges.agg(F.count_distinct(*SNAPSHOT_KEY)).scalar()
    return (
        raw_edges.filter("pokemon_name != teammate_name")
        .groupBy(
            F.least(*endpoints).alias("name_1"), F.greatest(*endpoints).alias("name_2")
        )
        .agg(F.count_distinct(*SNAPSHOT_KEY).alias("snapshots"))
        .withColumn("total_snapshots", total_snapshots)
        .filter(F.col("snapshots") / F.col("total_snapshots") >= min_share)
    )


def _estimate_distinct(*columns: str) -> Column:
    """Estimate a distinct count with a theta sketch: exact up to 4,096 values, with about 1.6% error above that."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*columns), 12))
