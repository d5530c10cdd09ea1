"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tierlens.llm.parentheses import BalancedParentheses
from tierlens.llm.prefix_trie import build_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Yield the expected trie rows for a mapping of conversation IDs to lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = ids_by_prefix[node], node[:-1] if node else None
        leaf_counts[node] = leaf_counts[node] or 1
        if node:
            saved_bytes[node] += (len(conv_ids) - 1) * len(node[-1][1].encode())
            child_counts[parent] += 1
            leaf_counts[parent] += leaf_counts[node]
            saved_bytes[parent] += saved_bytes[node]
        ended_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_bytes[node],
            hashlib.sha256(ended_ids.encode()).hexdigest(),
        )
        yield conv_ids[0], len(node), ids_by_prefix[parent][0] if node else None, *stats


def build_test_trie(spark, conversations, **trie_kwargs):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_trie(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        ids_df,
        **trie_kwargs,
    )


def make_branching_conversations(count, seed=0):
    """Generate conversations that each extend a prefix of an earlier one by zero or more turns."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        prefix = rng.choice(conversations)[: rng.randrange(14)]
        conversations.append(
            prefix
            + [
                (rng.choice("ab"), "é" * rng.randrange(3))
                for _ in range(rng.randrange(5))
            ]
        )
    return dict(
        zip(
            rng.sample(range(-500, 10_000), len(conversations)),
            conversations,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "nodes, deepening",
    [(1, 0.5), (32, 1), (64, 0), (3000, 0.5), (3000, 0.7), (4096, 1)],
)
def test_find_close_and_leaf_ranks_match_stack_traversal(nodes, deepening):
    rng = random.Random(nodes)
    bits = []
    stack = []
    close_positions = {}
    parents = {}
    while len(parents) < nodes or stack:
        if len(parents) < nodes and (not stack or rng.random() < deepening):
            parents[len(bits)] = stack[-1] if stack else None
            stack.append(len(bits))
        else:
            close_positions[stack.pop()] = len(bits)
        bits.append(len(bits) in parents)
    tree = BalancedParentheses(np.array(bits))
    open_positions = np.array(list(parents))
    assert tree.find_close(open_positions).tolist() == [
        close_positions[node] for node in parents
    ]
    non_roots = [node for node, parent in parents.items() if parent is not None]
    assert tree.find_close(np.array(non_roots, int), levels_up=1).tolist() == [
        close_positions[parents[node]] for node in non_roots
    ]
    leaves = [node for node in parents if close_positions[node] == node + 1]
    assert (
        tree.leaves.rank(open_positions).tolist()
        == np.searchsorted(leaves, open_positions).tolist()
    )


def test_trie_matches_hand_computed_example(spark):
    greeting = ("user", "héllo")
    short_reply = ("assistant", "hi")
    long_reply = ("assistant", "hi there")
    trie = build_test_trie(
        spark,
        {
            7: [greeting, short_reply],
            3: [greeting, long_reply],
            10: [greeting, short_reply],
            9: [greeting],
            20: [],
        },
    )
    expected_nodes = [
        (3, 0, None, 5, 1, 2, 20),
        (3, 1, 3, 4, 2, 2, 20),
        (3, 2, 3, 1, 0, 1, 0),
        (7, 2, 3, 2, 0, 1, 2),
    ]
    assert_same_rows(trie.nodes, expected_nodes)
    endings_df = trie.endings.selectExpr("conv_id", "depth", "explode(ended)")
    assert_same_rows(
        endings_df, [(3, 0, 20), (3, 1, 9), (3, 2, 3), (7, 2, 7), (7, 2, 10)]
    )


@pytest.mark.parametrize(
    "band_turns, shard_bytes", [(256, 8 << 20), (256, 1), (3, 5_000), (1, 20_000)]
)
def test_trie_is_independent_of_shard_and_band_sizes(spark, band_turns, shard_bytes):
    conversations = make_branching_conversations(400)
    trie = build_test_trie(
        spark, conversations, band_turns=band_turns, shard_bytes=shard_bytes
    )
    assert_same_rows(trie.with_ends_digest(), list(brute_force(conversations)))


def test_splits_heavily_duplicated_and_very_long_conversations(spark):
    turns = [("user", f"turn {turn}") for turn in range(1024)]
    conversations = dict.fromkeys(range(3000), turns[:2]) | {
        -1: turns[:700] + turns[:5],
        -2: turns[:512],
        5000: turns,
    }
    trie = build_test_trie(spark, conversations, shard_bytes=100_000)
    assert_same_rows(trie.with_ends_digest(), list(brute_force(conversations)))
    assert trie.endings.selectExpr("max(size(ended))").first()[0] < 200


def test_edge_cases(spark):
    rows = [
        *(
            (conv_id, turn, "user", text)
            for conv_id in (1, 2)
            for turn, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *((3, None, "user", ""), (3, -5, None, None)),
        *[(4, 0, "a", "b:c")] * 2,
        *(
            (5, 0, "a:b", "c"),
            (6, 0, "user", random_text(1, 100_000)),
            (None, 0, "user", "of no conversation"),
        ),
    ]
    edge_case_turns = [("user", text or "") for text in EDGE_CASE_TEXTS]
    expected = {
        1: edge_case_turns,
        2: edge_case_turns,
        3: [("user", ""), ("", "")],
        4: [("a", "b:c")] * 2,
        5: [("a:b", "c")],
    }
    expected[6] = [("user", random_text(1, 100_000))]
    assert_same_rows(
        build_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).with_ends_digest(),
        list(brute_force(expected)),
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "user", text) for text in "abc"] + [
        (2, 0, "user", text) for text in "cab"
    ]
    assert_same_rows(
        build_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes.select("n_convs"),
        [(2,)] * 4,
    )


def test_empty_table(spark):
    assert build_test_trie(spark, {}).with_ends_digest().collect() == []
