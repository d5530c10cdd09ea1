"""Connected components and community detection for undirected graphs."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.gathering import UNPARTITIONED, ScopePartitioning
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import first_per_key
from tierlens.scratch import materialize, materialize_with_metrics, release


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Expand each undirected (``low``, ``high``) link into two directed (``node``, ``neighbour``) rows."""
    directions = F.expr(
        "array(struct(low AS node, high AS neighbour), struct(high AS node, low AS neighbour))"
    )
    return links.select("*", F.inline(directions)).drop("low", "high")


def positive_modularity_links(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the links with a positive modularity contribution, in both directions.

    The output ``weight`` is the observed weight minus the weight expected from the endpoints' weighted degrees.
    Without this adjustment, a hub would merge all nodes into one community.
    """
    link_keys = [*scope, "node", "neighbour"]
    partitioning = ScopePartitioning.fitted(links, scope)
    links = materialize(
        symmetrize_links(partitioning.gather(links))
        .groupBy(link_keys)
        .agg(F.sum("weight").alias("weight"))
    )
    joined = partitioning.lookup(
        partitioning.gather(links),
        links.groupBy(*scope).agg(F.sum("weight").alias("total")),
        scope,
    )
    for endpoint in ("node", "neighbour"):
        weighted_degrees = (
            links.groupBy(*scope, "node")
            .sum("weight")
            .toDF(*scope, endpoint, f"{endpoint}_total")
        )
        joined = partitioning.lookup(joined, weighted_degrees, [*scope, endpoint])
    return joined.selectExpr(
        *link_keys, "weight - node_total / total * neighbour_total AS weight"
    ).filter("weight > 0")


def connected_components(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by a representative node.

    ``links`` has ``node`` and ``neighbour``, with every link in both directions and a self-loop for each isolated node.
    Each iteration contracts every node into its minimum neighbour. Odd iterations order nodes by a reseeded hash, which
    shrinks any graph, including long paths, by a constant factor in expectation (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Even iterations order nodes by name, which contracts a star
    centred on its minimum node in one step.
    """
    mappings = []
    links, metrics = materialize_with_metrics(
        links.select(*scope, "node", "neighbour"), links=F.count("*")
    )
    while metrics["links"] or not mappings:
        step = len(mappings)
        sort_keys = (
            f"struct(xxhash64({endpoint}, {step}) * {step % 2} AS turn, {endpoint} AS name)"
            for endpoint in ("node", "neighbour")
        )
        representative = F.expr(f"min(least({', '.join(sort_keys)})).name AS component")
        mappings.append(materialize(links.groupBy(*scope, "node").agg(representative)))
        contracted = _relabel(
            _relabel(links, mappings[-1], scope, "node"),
            mappings[-1],
            scope,
            "neighbour",
        )
        previous_links = links
        links, metrics = materialize_with_metrics(
            contracted.filter("node != neighbour").distinct(), links=F.count("*")
        )
        release(previous_links)
    release(links)
    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), labels, scope, "component")
    return labels


def label_communities(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign each linked ``node`` a community ``label`` by running weighted label propagation to convergence.

    ``links`` has ``node``, ``neighbour`` and a positive ``weight``, with every link in both directions. Updates are
    synchronous at first, which always reaches a fixed point or a period-2 oscillation (Poljak and Sůra, "On periodical
    behaviour in societies with symmetric influences", 1983). Oscillating graphs then switch to priority-based updates,
    where adjacent nodes never change together. Each such update increases intra-community weight, so this phase
    terminates too.
    """
    votes = materialize(_with_self_votes(links, scope))
    initial_labels = votes.filter("node = neighbour").selectExpr(
        *scope, "node", "node AS label", "node AS previous"
    )
    labels = _iterate_until_converged(votes, initial_labels, scope, _update_labels_sync)
    oscillating_scopes = labels.filter("label != previous").select(*scope).distinct()
    if not oscillating_scopes.isEmpty():
        active_labels, stable_labels = (
            lookup(labels, oscillating_scopes, scope, how)
            for how in ("left_semi", "left_anti")
        )
        active_votes = materialize(
            lookup(votes, oscillating_scopes, scope, "left_semi")
        )
        labels = stable_labels.unionByName(
            _iterate_until_converged(
                active_votes, active_labels, scope, _update_labels_by_priority
            )
        )
        release(active_votes)
    release(votes)
    return labels.drop("previous")


def propagate_labels(
    links: DataFrame,
    labels: DataFrame,
    scope: Sequence[str],
    together: ScopePartitioning = UNPARTITIONED,
) -> DataFrame:
    """Run one label propagation step, giving each linked node the label with the most weight among its neighbours.

    Links already partitioned according to ``together`` are not reshuffled.
    """
    proposed_labels = _count_votes(
        _with_self_votes(links, scope, together), labels, scope, together
    )
    return proposed_labels.withColumnRenamed("wanted", "label")


def _iterate_until_converged(
    votes: DataFrame, labels: DataFrame, scope: Sequence[str], update_fn: Callable
) -> DataFrame:
    """Apply ``update_fn`` repeatedly until no node is flagged as unconverged (``is_restless``)."""
    converged_labels = []
    to_release = []
    active_votes = votes
    partitioning = ScopePartitioning.fitted(votes, scope)
    while True:
        updated_labels = materialize(
            update_fn(partitioning.gather(active_votes), labels, scope, partitioning)
        )
        release(*to_release)
        graph_stats = updated_labels.groupBy(*scope).agg(
            F.count("*").alias("nodes"), F.max("is_restless").alias("is_restless")
        )
        node_counts = dict(graph_stats.groupBy("is_restless").sum("nodes").collect())
        labels = updated_labels.drop("is_restless")
        to_release = [updated_labels]
        if True not in node_counts:
            break
        # Iterating on converged graphs is harmless, so filter them out only when that at least halves the work.
        if node_counts[True] <= node_counts.get(False, 0):
            active_scopes = graph_stats.filter("is_restless").select(*scope)
            converged_labels.append(
                materialize(lookup(labels, active_scopes, scope, "left_anti"))
            )
            to_release += [] if active_votes is votes else [active_votes]
            labels = lookup(labels, active_scopes, scope, "left_semi")
            active_votes = materialize(
                lookup(active_votes, active_scopes, scope, "left_semi")
            )
    if active_votes is not votes:
        release(active_votes)
    return reduce(DataFrame.unionByName, converged_labels, labels)


def _update_labels_sync(
    votes: DataFrame,
    labels: DataFrame,
    scope: Sequence[str],
    together: ScopePartitioning,
) -> DataFrame:
    """Update all labels synchronously, flagging nodes whose new label differs from that of two iterations ago."""
    proposed_labels = labels.join(
        _count_votes(votes, labels, scope, together), [*scope, "node"]
    )
    update_exprs = (
        "wanted AS label",
        "label AS previous",
        "wanted != previous AS is_restless",
    )
    return proposed_labels.selectExpr(*scope, "node", *update_exprs)


def _update_labels_by_priority(
    votes: DataFrame,
    labels: DataFrame,
    scope: Sequence[str],
    together: ScopePartitioning,
) -> DataFrame:
    """Update each node's label unless a higher-priority neighbour also has a pending update."""
    proposed_labels = labels.join(
        _count_votes(votes, labels, scope, together), [*scope, "node"]
    )
    pending_nodes = proposed_labels.filter("wanted != label").selectExpr(
        *scope, "node AS neighbour"
    )
    neighbour_has_priority = "(xxhash64(neighbour), neighbour) < (xxhash64(node), node)"
    conflicts = together.lookup(
        votes.filter(neighbour_has_priority),
        pending_nodes,
        [*scope, "neighbour"],
        "left_semi",
    )
    conflicts_by_node = conflicts.groupBy(*scope, "node")
    update_exprs = (
        "if(count IS NULL, wanted, label) AS label",
        "label AS previous",
        "wanted != label AS is_restless",
    )
    return proposed_labels.join(
        conflicts_by_node.count(), [*scope, "node"], "left"
    ).selectExpr(*scope, "node", *update_exprs)


def _relabel(
    df: DataFrame, labels: DataFrame, scope: Sequence[str], col_name: str
) -> DataFrame:
    """Replace each node in ``col_name`` with its component, leaving nodes missing from ``labels`` unchanged."""
    mapping = labels.selectExpr(*scope, f"node AS {col_name}", "component AS _label")
    return (
        lookup(df, mapping, [*scope, col_name])
        .withColumn(col_name, F.coalesce("_label", col_name))
        .drop("_label")
    )


def _with_self_votes(
    links: DataFrame, scope: Sequence[str], together: ScopePartitioning = UNPARTITIONED
) -> DataFrame:
    """Add a self-loop with each node's maximum link weight, so that two nodes converge instead of swapping labels.

    Weights are scaled by 1e6 and rounded to integers, so their sums do not depend on the order of addition.
    """
    links = links.selectExpr(
        *scope,
        "node",
        "neighbour",
        "greatest(bigint(round(weight * 1e6)), 1) AS weight",
    )
    if together.scope:
        is_heaviest = (
            F.row_number().over(
                Window.partitionBy(*scope, "node").orderBy(F.desc("weight"))
            )
            == 1
        )
        voters = F.expr(
            "explode(if(is_heaviest, array(neighbour, node), array(neighbour)))"
        )
        return (
            links.withColumn("is_heaviest", is_heaviest)
            .withColumn("neighbour", voters)
            .drop("is_heaviest")
        )
    max_weights = links.groupBy(*scope, "node").agg(F.max("weight").alias("weight"))
    return links.unionByName(max_weights.withColumn("neighbour", F.col("node")))


def _count_votes(
    votes: DataFrame,
    labels: DataFrame,
    scope: Sequence[str],
    together: ScopePartitioning,
) -> DataFrame:
    """Return each node's highest-weighted neighbour label as ``wanted``, breaking ties by smallest label."""
    neighbour_labels = labels.selectExpr(*scope, "node AS neighbour", "label AS wanted")
    label_weights = together.lookup(
        votes, neighbour_labels, [*scope, "neighbour"], "inner"
    ).groupBy(*scope, "node", "wanted")
    label_weights = label_weights.agg(F.expr("-sum(weight) AS lightness"))
    return first_per_key(label_weights, [*scope, "node"], ["lightness", "wanted"]).drop(
        "lightness"
    )
