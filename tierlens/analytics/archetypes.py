"""Team archetypes: communities of entities that co-occur more often than their usage predicts.

Community detection runs once per tier on a graph pooled across all months, which is less noisy than a single month
and gives each archetype a stable name. Label propagation on each monthly graph then reassigns entities that were more
strongly connected to another archetype that month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.analytics.network import group_by_pair, filter_partner_edges
from tierlens.analytics.teams import TEAM_SIZE
from tierlens.analytics.usage import filter_positive_usage
from tierlens.operators.gathering import UNPARTITIONED, ScopePartitioning
from tierlens.operators.graphs.grouping import (
    symmetrize_links,
    label_communities,
    propagate_labels,
)
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import top_per_group
from tierlens.scratch import materialize
from tierlens.sources.tables import ENTITY_KEY, SNAPSHOT_KEY


def compute_affinities(
    edges: DataFrame, usage: DataFrame, partitioning: ScopePartitioning = UNPARTITIONED
) -> DataFrame:
    """Return the pairs (``low`` < ``high``) whose usage-normalized co-occurrence is above average for their snapshot.

    ``weight`` is the log of the normalized co-occurrence minus the snapshot's mean log. This weighting prevents an
    entity that is on every team from merging all archetypes.
    """
    log_usage = filter_positive_usage(usage).select(*ENTITY_KEY, F.log("usage_pct"))
    pairs = filter_partner_edges(edges)
    for endpoint in ("pokemon_name", "teammate_name"):
        pairs = partitioning.lookup(
            pairs,
            log_usage.toDF(*SNAPSHOT_KEY, endpoint, f"{endpoint}_log"),
            [*SNAPSHOT_KEY, endpoint],
            "inner",
        )
    log_lift = (
        F.log("usage_rate") - F.col("pokemon_name_log") - F.col("teammate_name_log")
    )
    pairs = materialize(group_by_pair(pairs).agg(F.avg(log_lift).alias("excess")))
    baselines = pairs.groupBy(*SNAPSHOT_KEY).agg(F.avg("excess").alias("typical"))
    weight = F.round(F.col("excess") - F.col("typical"), 9).alias("weight")
    with_baseline = partitioning.lookup(
        partitioning.gather(pairs), materialize(baselines), SNAPSHOT_KEY, "inner"
    )
    return with_baseline.select(*SNAPSHOT_KEY, "low", "high", weight).filter(
        "weight > 0"
    )


def archetype_members(
    edges: DataFrame, usage: DataFrame, partitioning: ScopePartitioning = UNPARTITIONED
) -> DataFrame:
    """Assign an ``archetype``, named after its most used member, to each entity with positive usage in each snapshot.

    The archetype is null for an entity with no positive affinity in any month of the tier. If ``edges`` is already
    partitioned by snapshot, pass that scheme as ``partitioning``.
    """
    monthly_affinities = compute_affinities(edges, usage, partitioning)
    tier_affinities = monthly_affinities.groupBy("tier", "low", "high").agg(
        F.sum("weight").alias("weight")
    )
    communities = label_communities(symmetrize_links(tier_affinities), ["tier"])

    entities = filter_positive_usage(usage).select(
        *SNAPSHOT_KEY, F.col("pokemon_name").alias("node"), "usage_pct"
    )
    entities = materialize(lookup(entities, communities, ["tier", "node"]))
    archetype_names = (
        entities.groupBy("tier", "label", "node")
        .agg(F.round(F.sum("usage_pct"), 9).alias("usage"))
        .groupBy("tier", "label")
        .agg(F.min(F.struct(-F.col("usage"), "node"))["node"].alias("archetype"))
    )
    monthly_labels = propagate_labels(
        symmetrize_links(monthly_affinities), entities, SNAPSHOT_KEY, partitioning
    )
    monthly_labels = monthly_labels.withColumnRenamed("label", "monthly_label")
    members = partitioning.lookup(
        partitioning.gather(entities), monthly_labels, [*SNAPSHOT_KEY, "node"]
    )
    members = members.withColumn("label", F.coalesce("monthly_label", "label"))
    return lookup(members, archetype_names, ["tier", "label"]).select(
        *SNAPSHOT_KEY, F.col("node").alias("pokemon_name"), "archetype", "usage_pct"
    )


def archetype_timeline(members: DataFrame) -> DataFrame:
    """Return one row per archetype and active month, with changes since the tier's previous observed month.

    ``core`` lists its most used members and ``usage_share`` is its share of the snapshot's usage. ``joined`` and
    ``departed`` count members gained and lost; they and ``share_change`` are null in a tier's first month.
    """
    members = materialize(members)
    archetype_key = [*SNAPSHOT_KEY, "archetype"]
    snapshots = (
        members.groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("usage_pct").alias("total_usage"))
        .withColumn(
            "prev_month",
            F.lag("month").over(Window.partitionBy("tier").orderBy("month")),
        )
    )
    assigned_members = lookup(
        members.dropna(subset="archetype"), snapshots, SNAPSHOT_KEY, "inner"
    )
    last_seen = F.lag("month").over(
        Window.partitionBy("tier", "archetype", "pokemon_name").orderBy("month")
    )
    metrics = (
        assigned_members.withColumn("has_stayed", last_seen == F.col("prev_month"))
        .groupBy(*archetype_key, "prev_month")
        .agg(
            F.count("*").alias("members"),
            F.count_if("has_stayed").alias("stayed"),
            F.sum(F.col("usage_pct") / F.col("total_usage")).alias("usage_share"),
        )
    )
    core_members = (
        top_per_group(
            members, archetype_key, [F.desc("usage_pct"), "pokemon_name"], TEAM_SIZE
        )
        .groupBy(archetype_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "pokemon_name")))[
                "pokemon_name"
            ].alias("core")
        )
    )
    prev_row = F.lag(F.struct("month", "members", "usage_share")).over(
        Window.partitionBy("tier", "archetype").orderBy("month")
    )
    prev_metrics = {
        column: F.when(prev_row["month"] == F.col("prev_month"), prev_row[column]).when(
            F.isnotnull("prev_month"), 0
        )
        for column in ("members", "usage_share")
    }
    return metrics.join(core_members, archetype_key).select(
        *archetype_key,
        "core",
        "members",
        "usage_share",
        "prev_month",
        F.when(F.isnotnull("prev_month"), F.col("members") - F.col("stayed")).alias(
            "joined"
        ),
        (prev_metrics["members"] - F.col("stayed")).alias("departed"),
        (F.col("usage_share") - prev_metrics["usage_share"]).alias("share_change"),
    )
