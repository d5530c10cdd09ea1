from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    perturb_text,
    make_documents_df,
    generated,
    place,
    random_text,
    assert_same_rows,
)
from tierlens.llm import near_duplicates, queries, setsketch
from tierlens.llm.arrays import RaggedArray, mix64
from tierlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tierlens.llm.prefix_bounds import find_candidate_families


def brute_force(documents, threshold):
    shingle_sets = []
    for _, text in documents:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                b" ".join(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, min(len(words), 1)))
            }
        )
    groups = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and 0.5 < len(right) / len(left) < 2
                and (overlap := len(left & right))
            ):
                if Fraction(overlap, len(left | right)) >= Fraction(threshold):
                    groups = [
                        groups[j] if group == groups[i] else group for group in groups
                    ]
    min_ids = {}
    for (doc_id, _), group in zip(documents, groups, strict=True):
        min_ids[group] = min(min_ids.get(group), doc_id, key=place)
    rows = zip(documents, shingle_sets, groups, strict=True)
    return [
        (doc_id, len(shingles), min_ids[group], doc_id == min_ids[group])
        for (doc_id, _), shingles, group in rows
    ]


def sketch_ranges(*ranges, size=4096):
    sets = [mix64(np.arange(*bounds, dtype=np.uint64)) for bounds in ranges]
    return setsketch.compute_sketches(
        RaggedArray(np.concatenate(sets), np.cumsum([0, *map(len, sets)])), size
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketch_ranges((0, 3), (2, 5000), (0, 5000), (0, 0))
    assert (setsketch.merge(left, right) == union).all()
    assert not empty.any()


@pytest.mark.parametrize(
    "other, similarity",
    [((0, 1000), 1), ((0, 800), 0.8), ((500, 1500), 1 / 3), ((1000, 1100), 0)],
)
def test_joint_estimate_approximates_jaccard_similarity(other, similarity):
    sketches = sketch_ranges((0, 1000), other)
    estimate = setsketch.JointEstimate(
        sketches[:1], sketches[1:], np.array([1000]), np.diff(other)
    )
    assert estimate.similarity[0] == pytest.approx(similarity, abs=0.03)
    assert estimate.may_reach(0.8, 1e-6)[0] == (similarity >= 0.8)


def test_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = random_text(1, 400).split()
    documents = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        *(
            (100 + step, " ".join(words[10 * step : 10 * step + 200]))
            for step in range(15)
        ),
        *((200 + size, random_text(2, size + 4)) for size in (100, 85, 72)),
        (400, "Two Words"),
        (401, "two\n words"),
        (402, random_text(3, 50_000)),
        (-403, perturb_text(random_text(3, 50_000), 500)),
        *[(404, random_text(4, 50))] * 2,
        (404, random_text(5, 50)),
        (None, random_text(4, 50)),
        (None, random_text(6, 50)),
    ]
    expected = brute_force(documents, "0.85")
    assert {
        (300, 100, 285, False),
        (272, 72, 272, True),
        (114, 196, 100, False),
    } <= set(expected)
    assert_same_rows(
        near_duplicate_groups(
            make_documents_df(spark, documents), SimilarityConfig(0.85)
        ),
        expected,
    )


def test_tiling_skewed_buckets_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 20_000)
    documents = [
        (doc_id, perturb_text(random_text(7, 150), 40, doc_id)) for doc_id in range(300)
    ]
    expected = brute_force(documents, "0.8")
    assert 20 < sum(kept for *_, kept in expected) < 280
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, documents)), expected
    )


def test_finds_matches_between_non_pivot_documents(spark, monkeypatch):
    original_pivot_tiles = near_duplicates._pivot_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_pivot_tiles",
        lambda members: original_pivot_tiles(members).limit(0),
    )
    documents = [(doc_id, f"{random_text(8, 500)} end{doc_id}") for doc_id in range(30)]
    assert (
        near_duplicate_groups(make_documents_df(spark, documents))
        .filter("kept")
        .count()
        == 2
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    documents_df = make_documents_df(
        spark,
        [
            (2, random_text(1, 300)),
            (2, random_text(1, 300)),
            (3, random_text(1, 299)),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, random_text(1, 300)), (4, None), (5, "")],
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(data_dir)),
        brute_force(generated(data_dir), "0.85"),
    )


def make_template_pages(count, suffix_word_count=lambda doc_id: 30):
    return [
        (
            doc_id,
            f"{random_text(-1, 200)} {random_text(doc_id + 10, suffix_word_count(doc_id))}",
        )
        for doc_id in range(count)
    ]


def test_cost_scales_linearly_for_pages_sharing_a_template(spark, monkeypatch):
    original_links, costs = near_duplicates._links, []

    def instrumented_links(tiles, *args):
        tile_sizes_df = tiles.groupBy("tile").agg(
            F.count("*"), F.count_if("on_left") * F.count_if("on_right")
        )
        costs[-1] += (
            np.array([row[1:] for row in tile_sizes_df.collect()], int)
            .reshape(-1, 2)
            .sum(axis=0)
        )
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", instrumented_links)
    for count in (2_000, 8_000):
        costs.append(np.zeros(2, int))
        groups_df = near_duplicate_groups(
            make_documents_df(spark, make_template_pages(count)), SimilarityConfig(0.85)
        )
        assert groups_df.filter("kept").count() == count
    assert (
        costs[1] < 5 * costs[0]
    ).all(), f"tile rows and comparisons grew from {costs[0]} to {costs[1]}"


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_splitting_skewed_buckets_preserves_matches(spark, monkeypatch, threshold):
    monkeypatch.setattr(near_duplicates, "CROWD", 1)
    pages = make_template_pages(300, lambda doc_id: 10 + doc_id % 60)
    documents = pages + [
        (1000 + doc_id, perturb_text(text, 60, doc_id)) for doc_id, text in pages[::2]
    ]
    expected = brute_force(documents, threshold)
    assert 100 < sum(kept for *_, kept in expected) < 400
    assert_same_rows(
        near_duplicate_groups(
            make_documents_df(spark, documents), SimilarityConfig(float(threshold))
        ),
        expected,
    )


def test_prefix_bounds_keep_pairs_at_threshold_and_prune_pairs_below(spark):
    def make_shingles(template_id, page_id, n_unique):
        return np.array(
            [
                *range(1000 * template_id, 1000 * template_id + 80),
                *range(-100 * page_id - n_unique, -100 * page_id),
            ]
        )

    pages = [
        make_shingles(0, 0, 10),
        make_shingles(0, 1, 10),
        make_shingles(0, 2, 11),
        make_shingles(1, 3, 0),
        make_shingles(1, 4, 20),
        make_shingles(1, 5, 21),
    ]
    rows = [
        (page_id, page_id, len(shingles), shingles.tobytes())
        for page_id, shingles in enumerate(pages)
    ]
    shingle_sets_df = spark.createDataFrame(
        rows, "node long, component long, n_shingles long, shingles binary"
    )
    assert_same_rows(
        find_candidate_families(shingle_sets_df, Fraction("0.8")),
        [(0, 0), (1, 0), (3, 3), (4, 3)],
    )
