"""Top-k triangle search in weighted, undirected graphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.graphs.grouping import symmetrize_links
from tierlens.operators.joins import lookup, salted_join
from tierlens.operators.ranking import top_per_group
from tierlens.scratch import materialize

# Number of highest-weight links per node used in the first pass. Affects performance only.
PROBED_LINKS = 4

# Links per salt bucket when generating wedges, so that a high-degree node's work is spread across tasks.
WEDGE_LINKS_PER_SLICE = 256


def strongest_triangles(links: DataFrame, scope: Sequence[str], k: int) -> DataFrame:
    """Return each graph's top ``k`` triangles by minimum link weight, as ``position``, ``members`` and ``strength``.

    ``links`` has each undirected link once, as ``low`` < ``high`` with a ``weight``. A first pass, linear in the number
    of nodes, finds triangles from each node's highest-weight links. If it finds ``k``, the k-th strength is a lower
    bound for pruning links, so the exact second pass processes only a small part of a dense graph. Otherwise the
    second pass processes the whole graph.
    """
    links = materialize(links)
    top_links = top_per_group(
        symmetrize_links(links),
        [*scope, "node"],
        [F.desc("weight"), "neighbour"],
        PROBED_LINKS,
    )
    probe_triangles = _top_k_triangles(
        _enumerate_triangles(
            top_links.withColumn("slices", F.lit(1)), links, scope
        ).distinct(),
        scope,
        k,
    )
    lower_bounds = materialize(
        probe_triangles.filter(F.col("position") == k).selectExpr(
            *scope, "strength AS floor"
        )
    )
    candidates = materialize(
        lookup(links, lower_bounds, scope)
        .filter("floor IS NULL OR weight >= floor")
        .drop("floor")
    )
    return _top_k_triangles(
        _enumerate_triangles(_orient_by_degree(candidates, scope), candidates, scope),
        scope,
        k,
    )


def _orient_by_degree(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Orient each link from its lower-degree endpoint to its higher-degree endpoint.

    Each triangle is then enumerated from exactly one node, and no wedges are generated around hubs.
    """
    degrees = symmetrize_links(links).groupBy(*scope, "node").count()
    for endpoint in ("low", "high"):
        links = lookup(
            links,
            degrees.toDF(*scope, endpoint, f"{endpoint}_degree"),
            [*scope, endpoint],
        )
    return links.selectExpr(
        *scope,
        "if(low_degree <= high_degree, low, high) AS node",
        "if(low_degree <= high_degree, high, low) AS neighbour",
        "weight",
        f"ceil(least(low_degree, high_degree) / {WEDGE_LINKS_PER_SLICE}) AS slices",
    )


def _enumerate_triangles(
    directed_links: DataFrame, links: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Self-join ``directed_links`` on ``node`` to form wedges, then join with ``links`` to close them as triangles."""
    low, high = (
        directed_links.selectExpr(
            *scope,
            "node",
            "slices",
            f"neighbour AS {endpoint}",
            f"weight AS {endpoint}_weight",
        )
        for endpoint in ("low", "high")
    )
    return (
        salted_join(low, high, [*scope, "node", "slices"], F.col("slices"), "low")
        .filter("low < high")
        .join(links, [*scope, "low", "high"])
        .selectExpr(
            *scope,
            "sort_array(array(node, low, high)) AS members",
            "least(low_weight, high_weight, weight) AS strength",
        )
    )


def _top_k_triangles(triangles: DataFrame, scope: Sequence[str], k: int) -> DataFrame:
    return top_per_group(triangles, scope, [F.desc("strength"), "members"], k)
