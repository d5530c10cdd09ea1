"""Teammate graph analytics: pair synergy, three-member cores, connected components and centrality."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tierlens.analytics.teams import top_k_edges
from tierlens.analytics.usage import filter_positive_usage
from tierlens.operators.graphs.centrality import pagerank
from tierlens.operators.graphs.grouping import connected_components, symmetrize_links
from tierlens.operators.graphs.triangles import strongest_triangles
from tierlens.operators.joins import lookup
from tierlens.scratch import materialize
from tierlens.sources.tables import EDGE, ENTITY_KEY, SNAPSHOT_KEY


def filter_partner_edges(edges: DataFrame) -> DataFrame:
    """Return edges with a positive usage rate, excluding self-loops."""
    return edges.filter("usage_rate > 0 AND pokemon_name != teammate_name").select(
        *EDGE, "usage_rate"
    )


def group_by_pair(edges: DataFrame) -> GroupedData:
    """Group edges by snapshot and undirected pair, with the endpoints ordered as ``low`` and ``high``."""
    endpoints = ("pokemon_name", "teammate_name")
    return edges.groupBy(
        *SNAPSHOT_KEY,
        F.least(*endpoints).alias("low"),
        F.greatest(*endpoints).alias("high"),
    )


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return pairs (``low`` < ``high``) with edges in both directions, using the smaller rate as ``weight``."""
    return (
        group_by_pair(edges)
        .agg(F.min("usage_rate").alias("weight"), F.count("*").alias("directions"))
        .filter("directions = 2")
        .drop("directions")
    )


def teammate_synergy(edges: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute lift: each teammate's share of an entity's edge weight divided by the share expected from usage alone."""
    entity_usage = filter_positive_usage(usage).select(*ENTITY_KEY, "usage_pct")
    teammate_usage = entity_usage.toDF(*SNAPSHOT_KEY, "teammate_name", "teammate_usage")
    matched_edges = materialize(
        lookup(
            filter_partner_edges(edges),
            teammate_usage,
            [*SNAPSHOT_KEY, "teammate_name"],
            "inner",
        )
    )

    snapshot_totals = entity_usage.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("usage_pct").alias("total_usage")
    )
    entity_totals = (
        matched_edges.groupBy(*ENTITY_KEY)
        .agg(F.sum("usage_rate").alias("total_rate"))
        .join(
            lookup(entity_usage, snapshot_totals, SNAPSHOT_KEY, "inner"),
            list(ENTITY_KEY),
        )
        .select(
            *ENTITY_KEY,
            "total_rate",
            (F.col("total_usage") - F.col("usage_pct")).alias("others_usage"),
        )
    )
    # others_usage includes the teammate, but floating-point subtraction can lose a tiny value, so clamp it.
    expected_share = F.col("teammate_usage") / F.greatest(
        "others_usage", "teammate_usage"
    )
    edge_share = F.col("usage_rate") / F.col("total_rate")
    return lookup(matched_edges, entity_totals, ENTITY_KEY, "inner").select(
        *EDGE,
        edge_share.alias("edge_share"),
        expected_share.alias("expected_share"),
        (edge_share / expected_share).alias("lift"),
    )


def teammate_cores(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` triangles of mutual teammates per snapshot, ranked by minimum edge weight."""
    member_columns = (
        F.col("members")[index].alias(f"member_{index + 1}") for index in range(3)
    )
    cores = strongest_triangles(
        mutual_links(filter_partner_edges(edges)), SNAPSHOT_KEY, k
    )
    return cores.select(*SNAPSHOT_KEY, "position", *member_columns, "strength")


def teammate_groups(edges: DataFrame, k: int) -> DataFrame:
    """Find connected components per snapshot, linking entities that are in each other's top ``k`` teammates."""
    partner_edges = filter_partner_edges(edges)
    links = symmetrize_links(mutual_links(top_k_edges(partner_edges, k))).select(
        *SNAPSHOT_KEY, "node", "neighbour"
    )
    nodes = partner_edges.select(
        *SNAPSHOT_KEY, F.explode(F.array("pokemon_name", "teammate_name")).alias("node")
    ).distinct()
    components = materialize(
        connected_components(
            links.union(nodes.withColumn("neighbour", F.col("node"))), SNAPSHOT_KEY
        )
    )
    component_keys = [*SNAPSHOT_KEY, "component"]
    groups = components.groupBy(component_keys).agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup(components, groups, component_keys, "inner").select(
        *SNAPSHOT_KEY, F.col("node").alias("pokemon_name"), "group_name", "group_size"
    )


def teammate_centrality(edges: DataFrame, damping: float) -> DataFrame:
    """Compute PageRank across all snapshots, weighting each edge by the number of snapshots it appears in."""
    links = (
        filter_partner_edges(edges)
        .groupBy("pokemon_name", "teammate_name")
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(links, damping).withColumnRenamed("node", "pokemon_name")
