"""Reachability along chains in which every node has at most one successor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.scratch import materialize_with_metrics, release


def follow_chains(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``. ``links`` maps each ``node`` to at most one ``next``.

    Pointer jumping doubles the distance a link spans on each iteration, so a chain of n nodes takes about log2(n)
    iterations. Chains may merge or contain cycles.
    """
    reached = start_nodes.selectExpr("node", "NULL AS next", "true AS is_reached")
    jumps = links.filter("next IS NOT NULL")
    reached_count, to_release = 0, []
    while True:
        state, metrics = materialize_with_metrics(
            reached.union(jumps.selectExpr("node", "next", "false"))
            .groupBy("node")
            .agg(F.expr("max(next) AS next"), F.expr("max(is_reached) AS is_reached")),
            reached=F.count_if("is_reached"),
        )
        release(*to_release)
        if metrics["reached"] == reached_count:
            return state.filter("is_reached").select("node")
        reached_count = metrics["reached"]
        to_release = [state]
        reached = state.filter("is_reached").selectExpr(
            "explode(array_compact(array(node, next))) AS node",
            "NULL AS next",
            "is_reached",
        )
        successors = state.filter("next IS NOT NULL").drop("is_reached")
        jumps = lookup(
            successors.toDF("node", "via"),
            successors.toDF("via", "next"),
            ["via"],
            "inner",
        )
