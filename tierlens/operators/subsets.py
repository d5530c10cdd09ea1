"""Branch-and-bound search for the highest-scoring subset of a given size in each of many small graphs."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tierlens.operators.gathering import UNPARTITIONED, ScopePartitioning

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores within this tolerance count as tied, so that rounding errors do not make the search explore every tie.
TOLERANCE = 1e-12


def find_best_subsets(
    nodes: DataFrame,
    edges: DataFrame,
    scope: Sequence[str],
    size: int,
    cover_weight: float,
    partitioning: ScopePartitioning = UNPARTITIONED,
) -> DataFrame:
    """Find the ``members`` of each graph that maximize the sum of ``node_value``, ``link_value`` and ``cover_value``.

    ``nodes`` has a string ``node``, its ``value`` and a ``covers`` bitmask; each bit covered by any member scores
    ``cover_weight``. ``edges`` has a non-negative ``gain`` for each ``node`` and ``neighbour``, in both directions.
    A task holds one graph's nodes and the edges among them in memory. Edges already partitioned by ``partitioning``
    are not shuffled again.
    """

    def solve_graph(graph_nodes: pa.Table, graph_edges: pa.Table) -> pa.Table:
        graph_nodes = graph_nodes.sort_by("node")
        gains = np.zeros((len(graph_nodes), len(graph_nodes)))
        edge_indices = (
            pc.index_in(graph_edges[endpoint], graph_nodes["node"]).to_numpy()
            for endpoint in ("node", "neighbour")
        )
        gains[tuple(edge_indices)] = graph_edges["gain"].to_numpy()
        values = graph_nodes["value"].to_numpy()
        cover_masks = graph_nodes["covers"].to_numpy()
        selected = sorted(
            BranchAndBoundSearch(gains, cover_masks, cover_weight).run(
                values, min(size, len(graph_nodes))
            )
        )
        result = {
            "members": graph_nodes["node"].take(selected).to_pylist(),
            "node_value": values[selected].sum(),
            "link_value": gains[np.ix_(selected, selected)].sum() / 2,
            "cover_value": cover_weight
            * int(np.bitwise_or.reduce(cover_masks[selected])).bit_count(),
        }
        return pa.table(
            {name: graph_nodes[name][:1] for name in scope}
            | {name: [value] for name, value in result.items()}
        )

    for endpoint in ("node", "neighbour"):
        edges = partitioning.lookup(
            edges,
            nodes.selectExpr(*scope, f"node AS {endpoint}"),
            [*scope, endpoint],
            "left_semi",
        )
    schema = f"{nodes.select(*scope).schema.toDDL()}, members array<string>"
    graphs = partitioning.gather(nodes).groupBy(*scope).cogroup(edges.groupBy(*scope))
    return graphs.applyInArrow(
        solve_graph,
        f"{schema}, node_value double, link_value double, cover_value double",
    )


class BranchAndBoundSearch:
    """Depth-first search that prunes a branch only when its upper bound cannot beat the best subset found so far."""

    def __init__(
        self, gains: np.ndarray, cover_masks: np.ndarray, cover_weight: float
    ) -> None:
        self._gains = gains
        self._covers = cover_masks
        self._per_bit = cover_weight
        # Half the sum of a node's largest edge gains bounds its share of the gain among members not yet selected.
        self._link_shares = np.cumsum(-np.sort(-gains), axis=1) / 2
        self._best_total, self._best = -np.inf, []
        self.branches = 0

    def run(self, values: np.ndarray, size: int) -> list[int]:
        """Return the indices of the best subset of ``size`` nodes."""
        self._grow([], 0.0, 0, np.arange(len(values)), values, size)
        return self._best

    def _grow(
        self,
        selected: list,
        score: float,
        covered: int,
        candidates: np.ndarray,
        base_gains: np.ndarray,
        slots: int,
    ) -> None:
        """Fill ``slots`` from ``candidates``. ``base_gains`` is each one's value plus edge gains to ``selected``."""
        self.branches += 1
        new_bits = self._covers[candidates] & ~covered
        marginal_gains = base_gains + self._per_bit * np.bitwise_count(new_bits)
        if slots == 1:
            if score + marginal_gains.max() > self._best_total + TOLERANCE:
                self._best_total, self._best = score + marginal_gains.max(), [
                    *selected,
                    candidates[marginal_gains.argmax()],
                ]
            return
        edge_bounds = self._link_shares[candidates, slots - 2]
        # Two upper bounds: one counts each node's new bits independently; the other counts every coverable bit once.
        full_cover_score = (
            score + self._per_bit * int(np.bitwise_or.reduce(new_bits)).bit_count()
        )
        viable = np.flatnonzero(
            self._may_win(score, marginal_gains + edge_bounds, slots)
            & self._may_win(full_cover_score, base_gains + edge_bounds, slots)
        )
        order = viable[
            np.argsort(-(marginal_gains + edge_bounds)[viable], kind="stable")
        ]
        candidates, base_gains, marginal_gains, upper_bounds = (
            candidates[order],
            base_gains[order],
            marginal_gains[order],
            (marginal_gains + edge_bounds)[order].tolist(),
        )
        for i in range(len(candidates) - slots + 1):
            if score + sum(upper_bounds[i : i + slots]) <= self._best_total + TOLERANCE:
                return
            node = candidates[i]
            remaining = candidates[i + 1 :]
            next_gains = base_gains[i + 1 :] + self._gains[node, remaining]
            self._grow(
                [*selected, node],
                score + marginal_gains[i],
                covered | self._covers[node],
                remaining,
                next_gains,
                slots - 1,
            )

    def _may_win(
        self, score: float, upper_bounds: np.ndarray, slots: int
    ) -> np.ndarray:
        top_bounds = np.sort(upper_bounds)[-slots:]
        return (
            score + top_bounds[1:].sum() + np.minimum(upper_bounds, top_bounds[0])
            > self._best_total + TOLERANCE
        )
