"""Weighted PageRank by power iteration."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import explode_salts, lookup, hash_salt
from tierlens.scratch import materialize, materialize_with_metrics, release

LINKS_PER_PARTITION = 250_000
LINKS_PER_SLICE = 50_000
CHECKPOINT_INTERVAL = 4

_SLICE_KEYS = ["node", "slice"]


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and out-degree (``out_links``) of every ``node``.

    ``links`` has one row per ``source`` and ``target`` with a positive ``weight``. Restart mass and the scores of
    dangling nodes are distributed uniformly. Every score converges to within the relative ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank needs a damping from 0 to below 1 and a positive tolerance."
        )
    links = materialize(links.withColumnRenamed("source", "node"))
    endpoints = links.select("node", "weight").union(
        links.select("target", F.lit(None))
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("weight").alias("out_links"), F.sum("weight").alias("out_weight")
    )
    # Scores start at 1 and are normalised to sum to 1 only at the end. The restart term is each node's share of the
    # mass not propagated along links. It is recomputed at every checkpoint and held constant in between.
    score = F.col("score")
    mass_aggs = {
        "total": F.sum(score),
        "restart": F.avg(
            score * F.when(F.col("out_links") > 0, 1 - damping).otherwise(1.0)
        ),
    }
    scores, metrics = materialize_with_metrics(
        nodes.withColumn("score", F.lit(1.0)), links=F.sum("out_links"), **mass_aggs
    )
    if not metrics["total"]:
        return scores.select("node", "score", "out_links")
    # A node's residual error is bounded by the last iteration's largest change times the mean length of walks to it.
    convergence_threshold = tolerance * (1 - damping) / (1 + math.log(metrics["total"]))

    # Shuffle and sort the links once for all iterations. Cached partitions are never coalesced, so size them here.
    shares = _link_shares(links, scores).repartition(
        math.ceil(metrics["links"] / LINKS_PER_PARTITION), *_SLICE_KEYS
    )
    shares = shares.sortWithinPartitions(*_SLICE_KEYS).persist()
    initial_scores = scores
    try:
        while metrics.get("change", math.inf) > convergence_threshold:
            previous_scores = scores
            for _ in range(CHECKPOINT_INTERVAL):
                scores = _propagate_scores(shares, scores, damping, metrics["restart"])
            scores, metrics = materialize_with_metrics(
                scores, change=F.max(F.abs(1 - F.col("previous") / score)), **mass_aggs
            )
            # Keep the initial scores until the end: they are needed to recompute any lost partition of the shares.
            if previous_scores is not initial_scores:
                release(previous_scores)
    finally:
        shares.unpersist()
    release(links, initial_scores)
    return scores.select("node", (score / metrics["total"]).alias("score"), "out_links")


def _link_shares(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each node to each of its targets.

    Links of high-degree nodes are salted to avoid skew. Every node also gets a zero-weight self-loop carrying its
    out-degree as ``own_links``, so that nodes with no incoming links stay in the result.
    """
    shares = lookup(links, nodes.hint("merge"), ["node"], "inner").select(
        "node",
        "target",
        hash_salt("target", _num_slices()).alias("slice"),
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0 AS slice", "0 AS share", "out_links AS own_links"
    )
    return shares.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(
    shares: DataFrame, scores: DataFrame, damping: float, restart: float
) -> DataFrame:
    # Sort-merge join against the presorted links. A broadcast would collect all scores on the driver every iteration.
    salted_scores = scores.select(
        "node", "score", explode_salts(_num_slices()).alias("slice")
    ).hint("merge")
    return (
        shares.join(salted_scores, _SLICE_KEYS)
        .groupBy("target")
        .agg(
            restart + damping * F.expr("sum(score * share)"),
            F.expr("max(score) FILTER (WHERE own_links IS NOT NULL)"),
            F.max("own_links"),
        )
        .toDF("node", "score", "previous", "out_links")
    )


def _num_slices() -> Column:
    return F.expr(f"1 + out_links DIV {LINKS_PER_SLICE}")
