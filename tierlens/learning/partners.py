"""Recommend partners that an entity has not been paired with yet.

Entities tend to adopt the partners of similar entities. The model first detects communities in each tier's history,
then estimates for each community the probability that one of its edges points to a given target:

    (the community's edges to the target + the target's share of the tier's edges) / (the community's edges + 1)

Every target in the tier's history is a candidate. Members of a community share one ranking, so each source scans only
enough of it to skip its existing partners. This yields the exact top-k candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.analytics.network import filter_partner_edges
from tierlens.analytics.usage import latest_months
from tierlens.learning.scoring import ModelResult
from tierlens.operators.gathering import ScopePartitioning
from tierlens.operators.graphs.grouping import (
    positive_modularity_links,
    label_communities,
)
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import number_in_blocks, top_per_group
from tierlens.scratch import materialize, materialize_with_metrics
from tierlens.session import run_concurrently
from tierlens.sources.tables import SERIES_KEY

PLACES_PER_PIECE = 10_000

_PAIR_KEYS = [*SERIES_KEY, "teammate_name"]
_COMMUNITY_KEYS = ["tier", "label"]


def recommend_partners(edges: DataFrame, k: int) -> ModelResult:
    """Return each entity's top ``k`` new partners, flagging pairs that appear in the tier's held-out latest month.

    The metrics are the hit counts of the model and of a popularity baseline.
    """
    history, holdout = _hold_out_latest_month(edges)
    sources, popularity = run_concurrently(
        edges.sparkSession,
        [lambda: _summarize_sources(history), lambda: _rank_by_popularity(history)],
    )
    partitioning = ScopePartitioning.fitted(history, ["tier"])
    baseline = materialize(
        _top_unseen_targets(sources, popularity, ["tier"], history, k, partitioning)
    )
    community_candidates = _top_unseen_targets(
        sources,
        _rank_by_community(history, sources, popularity, partitioning),
        _COMMUNITY_KEYS,
        history,
        k,
        partitioning,
    )

    # Fall back to popular targets when a small community yields too few candidates.
    all_candidates = partitioning.gather(community_candidates.union(baseline))
    candidates = all_candidates.groupBy(*_PAIR_KEYS, "label").agg(
        F.max("strength").alias("strength")
    )
    edge_counts = sources.groupBy(_COMMUNITY_KEYS).agg(F.sum("edges").alias("edges"))
    top_k = partitioning.lookup(
        _best(candidates, holdout, k, partitioning),
        edge_counts,
        _COMMUNITY_KEYS,
        "inner",
    ).selectExpr(
        *SERIES_KEY,
        "position",
        "teammate_name",
        "strength / (edges + 1) AS score",
        "hit",
    )
    top_k, metrics = materialize_with_metrics(top_k, model_hits=F.count_if("hit"))
    popularity_hits = (
        _best(partitioning.gather(baseline), holdout, k, partitioning)
        .filter("hit")
        .count()
    )
    return ModelResult(top_k, {**metrics, "popularity_hits": popularity_hits})


def fit_communities(history: DataFrame) -> DataFrame:
    """Assign a community ``label`` to each ``node`` in a tier, weighting pairs by the number of ``months`` observed."""
    weighted_edges = history.selectExpr(
        "tier", "pokemon_name AS low", "teammate_name AS high", "months AS weight"
    )
    return label_communities(
        positive_modularity_links(weighted_edges, ["tier"]), ["tier"]
    )


def _hold_out_latest_month(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pairs into a training history, with ``months`` counts, and a holdout set from each tier's latest month."""
    by_pair = filter_partner_edges(edges).groupBy(_PAIR_KEYS)
    pairs = materialize(
        by_pair.agg(F.count("*").alias("seen"), F.max("month").alias("month"))
    )
    latest = latest_months(pairs).withColumnRenamed("month", "latest")
    flagged_pairs = lookup(pairs, latest, ["tier"]).selectExpr(
        *_PAIR_KEYS, "seen", "month <=> latest AS hit"
    )
    history = flagged_pairs.selectExpr(*_PAIR_KEYS, "seen - int(hit) AS months").filter(
        "months > 0"
    )
    return materialize(history), flagged_pairs.filter("hit").drop("seen")


def _summarize_sources(history: DataFrame) -> DataFrame:
    """Return each source's ``partners`` and ``edges`` counts and its community, defaulting to a singleton."""
    sources = history.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("partners"), F.sum("months").alias("edges")
    )
    labelled = sources.join(
        fit_communities(history).withColumnRenamed("node", "pokemon_name"),
        list(SERIES_KEY),
        "left",
    )
    return materialize(
        labelled.withColumn("label", F.coalesce("label", "pokemon_name"))
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    in_degrees = history.groupBy("tier", "teammate_name").agg(
        F.sum("months").alias("incoming")
    )
    totals = history.groupBy("tier").agg(F.sum("months").alias("total"))
    return _rank_targets(
        lookup(in_degrees, totals, ["tier"]).withColumn(
            "strength", F.expr("incoming / total")
        ),
        ["tier"],
    )


def _rank_by_community(
    history: DataFrame,
    sources: DataFrame,
    popularity: DataFrame,
    together: ScopePartitioning,
) -> DataFrame:
    labelled = together.lookup(together.gather(history), sources, SERIES_KEY)
    in_degrees = labelled.groupBy(*_COMMUNITY_KEYS, "teammate_name").agg(
        F.sum("months").alias("edges")
    )
    smoothed = together.lookup(in_degrees, popularity, ["tier", "teammate_name"])
    return _rank_targets(
        smoothed.withColumn("strength", F.expr("edges + strength")), _COMMUNITY_KEYS
    )


def _rank_targets(targets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    block_key = F.expr(
        "struct(-strength AS weakness, left(teammate_name, 1) AS initial)"
    )
    targets = targets.select(*group_cols, "teammate_name", "strength")
    return materialize(
        number_in_blocks(targets, group_cols, block_key, ["teammate_name"], "place")
    )


def _top_unseen_targets(
    sources: DataFrame,
    ranking: DataFrame,
    group_cols: Sequence[str],
    history: DataFrame,
    k: int,
    together: ScopePartitioning,
) -> DataFrame:
    """Return at least the top ``k`` unseen targets in ``ranking`` for each source, where available.

    Only the source itself and its existing partners can be excluded. When tiers are too large to colocate in one
    partition, a high-degree source's rank range is split into chunks across tasks to limit skew.
    """
    max_rank = f"partners + 1 + {k}"
    rank_chunk = f"sequence(start, least(start + {PLACES_PER_PIECE} - 1, {max_rank}))"
    source_ranks = (
        sources.selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {PLACES_PER_PIECE})) AS start"
        )
        .repartition(*SERIES_KEY, "start")
        .transform(together.gather)
        .selectExpr(*SERIES_KEY, "label", f"explode({rank_chunk}) AS place")
    )
    candidates = together.lookup(
        source_ranks, ranking, [*group_cols, "place"], "inner"
    ).filter("NOT pokemon_name <=> teammate_name")
    return together.lookup(candidates, history, _PAIR_KEYS, "left_anti").select(
        *_PAIR_KEYS, "label", "strength"
    )


def _best(
    candidates: DataFrame, holdout: DataFrame, k: int, together: ScopePartitioning
) -> DataFrame:
    top_k = top_per_group(
        candidates, SERIES_KEY, [F.desc("strength"), "teammate_name"], k
    )
    return together.lookup(top_k, holdout, _PAIR_KEYS).fillna({"hit": False})
