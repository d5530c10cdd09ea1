"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.samples import make_df
from tierlens.operators import similarity
from tierlens.operators.graphs import centrality, chains, grouping, triangles
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import first_per_key, latest_per_key, number_in_blocks
from tierlens.operators.subsets import BranchAndBoundSearch


def test_first_and_latest_per_key_keep_full_rows_and_break_ties_on_other_columns(spark):
    versions = [("z", "a", 1), ("b", "a", 2), ("c", "a", 2), (None, None, 1)]
    df = make_df(spark, "v string, k string, t int", versions * 2)
    assert rows(latest_per_key(df, ["k"], ["t"])) == [(None, None, 1), ("c", "a", 2)]
    assert rows(first_per_key(df, ["k"], ["t"])) == [(None, None, 1), ("z", "a", 1)]


def test_number_in_blocks_matches_full_sort_per_group(spark):
    values = random.Random(1).sample(range(500), 80)
    numbered_df = number_in_blocks(
        make_df(spark, "k int, v int", [(value % 2, value) for value in values]),
        ["k"],
        F.expr("v DIV 37"),
        ["v"],
    )
    groups = [sorted(value for value in values if value % 2 == key) for key in (0, 1)]
    assert rows(numbered_df) == [
        (v % 2, v, rank) for group in groups for rank, v in enumerate(group, start=1)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_matches_int_and_bigint_join_keys(spark, how):
    int_df = spark.range(5).selectExpr("int(id) AS id")
    bigint_df = spark.range(9).withColumn("found", F.lit(True))
    assert lookup(int_df, bigint_df, ["id"], how).dropna().count() == 5


def test_follow_chains_handles_long_paths_merges_cycles_and_dangling_edges(spark):
    long_chain = [(node, node + 1) for node in range(100)]
    other_edges = [
        (200, 50),
        (300, 301),
        (301, 302),
        (302, 301),
        (400, 401),
        (500, None),
        (600, 600),
    ]
    start_df = make_df(spark, "node int", [(0,), (0,), (200,), (300,), (500,), (600,)])
    reachable_df = chains.follow_chains(
        start_df, make_df(spark, "node int, next int", long_chain + other_edges)
    )
    assert [node for (node,) in rows(reachable_df)] == [
        *range(101),
        200,
        300,
        301,
        302,
        500,
        600,
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [("path", node, node + 1) for node in range(150)] + [
        ("star", 0, node) for node in range(1, 60)
    ]
    edges += [("random", rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [
        ("lone", 1, 1)
    ]
    expected = {
        (scope, node): frozenset([(scope, node)])
        for scope, *endpoints in edges
        for node in endpoints
    }
    for scope, low, high in edges:
        merged = expected[scope, low] | expected[scope, high]
        expected.update(dict.fromkeys(merged, merged))

    symmetric_df = grouping.symmetrize_links(
        make_df(spark, "scope string, low int, high int", edges)
    )
    actual = defaultdict(set)
    for row in grouping.connected_components(symmetric_df, ["scope"]).collect():
        actual[row.scope, row.component].add((row.scope, row.node))
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_label_propagation_converges(spark):
    """The path graph needs one iteration per edge, and the bipartite graph oscillates under synchronous updates."""
    edges = [("ramp", node, node + 1, 20.0 - node) for node in range(13)]
    edges += [("swing", left, right, 1.0) for left in range(3) for right in range(3, 6)]
    symmetric_df = grouping.symmetrize_links(
        make_df(spark, "scope string, low int, high int, weight double", edges)
    )
    sizes_df = (
        grouping.label_communities(symmetric_df, ["scope"])
        .groupBy("scope", "label")
        .count()
    )
    assert rows(sizes_df, "scope", "count") == [("ramp", 14), ("swing", 6)]


def random_graph(seed, num_nodes):
    rng = np.random.default_rng(seed)
    gains = (
        np.triu(
            rng.random((num_nodes, num_nodes))
            * (rng.random((num_nodes, num_nodes)) < 8 / num_nodes),
            1,
        )
        / 15
    )
    coverage_masks = np.bitwise_or.reduce(1 << rng.integers(18, size=(3, num_nodes)))
    return rng.random(num_nodes) ** 4 / 6, gains + gains.T, coverage_masks


@pytest.mark.parametrize("seed", range(20))
def test_branch_and_bound_matches_exhaustive_search(seed):
    values, gains, coverage_masks = random_graph(seed, 12)

    def score_subset(members):
        edge_gain = gains[np.ix_(members, members)].sum() / 2
        return (
            values[members].sum()
            + edge_gain
            + int(np.bitwise_or.reduce(coverage_masks[members])).bit_count() / 18
        )

    optimum = max(
        score_subset(list(members)) for members in itertools.combinations(range(12), 6)
    )
    assert score_subset(
        BranchAndBoundSearch(gains, coverage_masks, 1 / 18).run(values, 6)
    ) == pytest.approx(optimum)


def test_branch_and_bound_prunes_large_search_space():
    values, gains, coverage_masks = random_graph(0, 200)
    search = BranchAndBoundSearch(gains, coverage_masks, 1 / 18)
    assert len(set(search.run(values, 6))) == 6
    assert search.branches < 200_000


def test_pagerank_matches_exact_solution_with_sliced_hubs(spark, monkeypatch):
    monkeypatch.setattr(centrality, "LINKS_PER_SLICE", 4)
    rng = random.Random(3)
    weights = {
        (rng.randrange(20), rng.randrange(25)): rng.randint(1, 9) for _ in range(60)
    }
    weights |= {(0, node): 1 for node in range(1, 25)} | {
        (25, 26): 1,
        (26, 25): 1,
        (27, 25): 2,
    }
    adjacency = np.zeros((28, 28))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(28) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(28, 0.15 / 28)
    )

    df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*pair, weight) for pair, weight in weights.items()],
    )
    nodes, scores, out_degrees = zip(*rows(centrality.pagerank(df)), strict=True)
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores) == pytest.approx(1)
    assert list(out_degrees) == [
        sum(source == node for source, _ in weights) for node in nodes
    ]


def test_strongest_triangles_in_dense_tied_and_sparse_graphs(spark):
    rng = random.Random(4)
    pairs = list(itertools.combinations(range(14), 2))
    weights = {
        "dense": {pair: rng.random() for pair in pairs},
        "tied": {pair: float(rng.randint(1, 2)) for pair in pairs},
        "hub": {(0, node): 9.0 for node in range(1, 30)} | {(1, 2): 1.0, (28, 29): 2.0},
    }
    expected = []
    for scope, graph in sorted(weights.items()):
        triples = (
            (a, b, c)
            for a, b in graph
            for c in range(b, 30)
            if (a, c) in graph and (b, c) in graph
        )
        ranked = sorted(
            (-min(graph[pair] for pair in itertools.combinations(nodes, 2)), nodes)
            for nodes in triples
        )
        expected += [
            (scope, rank, list(nodes), -neg_min)
            for rank, (neg_min, nodes) in enumerate(ranked[:3], start=1)
        ]

    edges = [
        (scope, *pair, weight)
        for scope, graph in weights.items()
        for pair, weight in graph.items()
    ]
    edges_df = make_df(spark, "scope string, low int, high int, weight double", edges)
    result_df = triangles.strongest_triangles(edges_df, ["scope"], 3)
    assert rows(result_df, "scope", "position", "members", "strength") == expected


def test_within_one_edit_finds_all_pairs_and_excludes_transpositions(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in itertools.product("ab", repeat=size)
    ]
    left_df, right_df = (
        make_df(spark, f"{name} string", [(word,) for word in words * 2])
        for name in ("x", "y")
    )

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", "a", "b")
            for skip in (0, 1)
        }

    expected = sorted(
        (x, y, int(x != y)) for x in words for y in words if y in generate_edits(x)
    )
    assert rows(similarity.within_one_edit(left_df, right_df)) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "ROWS_PER_SLICE", 3)
    rng = random.Random(5)
    sets = [rng.choices("abcdefghijkl", k=rng.randint(0, 25)) for _ in range(90)] + [
        ["a", "b"]
    ] * 8
    expected = []
    for (left_id, a), (right_id, b) in itertools.combinations(
        enumerate(map(set, sets)), 2
    ):
        if a and len(a & b) / len(a | b) >= threshold:
            expected.append((left_id, right_id, len(a & b), len(a & b) / len(a | b)))
    result_df = similarity.similar_sets(
        make_df(spark, "id bigint, items array<string>", enumerate(sets)), threshold
    )
    assert rows(result_df) == expected
