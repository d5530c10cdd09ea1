import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generated, random_text
from tierlens.llm import queries
from tierlens.llm.arrays import GOLDEN_GAMMA, HASH_MULTIPLIERS
from tierlens.llm.importance import (
    BUCKET_BITS,
    NUM_FEATURES,
    keep_resampled,
    kth_largest,
    resample,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def mix_hash(value):
    value = (value + int(GOLDEN_GAMMA)) % 2**64
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        value = (value ^ value >> shift) * int(multiplier) % 2**64
    return value ^ value >> 31


def reference_features(text):
    """Compute the four hashed feature buckets for each word, using plain Python integers without vectorization."""
    words = (text or "").encode().split()
    features = []
    prev_hashes = None
    for position, word in enumerate(words):
        head, *rest = (
            mix_hash(int.from_bytes(word[i : i + 8], "little"))
            for i in range(0, len(word), 8)
        )
        word_hash = (
            head
            + len(word)
            + sum(mix_hash(block + 8 * i) for i, block in enumerate(rest, start=1))
        )
        char_classes = re.sub(
            rb"[a-z\x80-\xff]",
            b"a",
            re.sub(b"[A-Z]", b"A", re.sub(b"[0-9]", b"0", word)),
        )
        shape = (
            char_classes[0] << 16
            | char_classes[-1] << 8
            | (not position or words[position - 1] != word)
        )
        unigram_hashes = mix_hash(word_hash), mix_hash(shape)
        for feature_type, unigram in enumerate(unigram_hashes):
            left = (
                prev_hashes[feature_type] * int(HASH_MULTIPLIERS[0]) % 2**64
                if position
                else None
            )
            bigram = (
                ((left ^ left >> 29) + unigram) % 2**64
                if position
                else mix_hash(unigram)
            )
            features += [
                (feature_type, ngram >> 64 - BUCKET_BITS) for ngram in (unigram, bigram)
            ]
        prev_hashes = unigram_hashes
    return features


@pytest.mark.parametrize("max_labels", [1_000, 7])
def test_counts_weights_and_top_k_match_brute_force(spark, max_labels):
    documents = [
        (i, random_text(i, 5 * i) + " BUY!! 4U" * (i % 3)) for i in range(1, 60)
    ]
    documents += enumerate(EDGE_CASE_TEXTS[3:], 100)
    hashes = make_documents_df(spark, documents).selectExpr(
        "xxhash64(doc_id)", "doc_id", "xxhash64(xxhash64(doc_id, text), 0)"
    )
    hashes = sorted(hashes.collect())
    labelled_ids = [doc_id for _, doc_id, _ in hashes if doc_id < 40]
    features = {doc_id: reference_features(text) for doc_id, text in documents}
    raw_counts = Counter(
        feature for doc_features in features.values() for feature in doc_features
    )
    target_counts = Counter(
        feature
        for doc_id in labelled_ids[:max_labels]
        if doc_id % 3 == 0
        for feature in features[doc_id]
    )
    raw_probs = {
        feature: (count + 1) / (sum(map(len, features.values())) + NUM_FEATURES)
        for feature, count in raw_counts.items()
    }
    target_total = target_counts.total() + NUM_FEATURES
    log_weights, priorities = {}, {}
    for _, doc_id, noise in hashes:
        ratios = [
            (target_counts[feature] / raw_probs[feature] + NUM_FEATURES) / target_total
            for feature in features[doc_id]
        ]
        log_weights[doc_id] = sum(map(math.log, ratios)) / max(len(ratios) / 4 / 128, 1)
        priorities[doc_id] = log_weights[doc_id] - math.log(
            -math.log(((noise % 2**64 >> 12) + 0.5) / 2**52)
        )

    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in labelled_ids]
    )
    results = resample(
        make_documents_df(spark, documents), labels_df, k=20, max_labels=max_labels
    ).collect()
    assert target_counts and {
        row.doc_id: row.log_weight for row in results
    } == pytest.approx(log_weights)
    assert {row.doc_id for row in results if row.kept} == set(
        sorted(priorities, key=priorities.get)[-20:]
    )


def test_keeps_all_duplicate_rows_tied_at_cutoff(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, "all alike") for doc_id in range(10)] * 3
    )
    sampled_counts = Counter(
        row.doc_id
        for row in keep_resampled(
            documents_df, make_labels_df(spark, []), k=4
        ).collect()
    )
    assert list(sampled_counts.values()) == [3, 3]


def test_classifies_held_out_documents_by_quality(spark, data_root):
    sf_dir = data_root / "sf0.1"
    labels = generated(sf_dir, "labels", ("doc_id", "quality"))
    documents_df = queries.read_table(spark, str(sf_dir), "documents")
    is_sampled = dict(
        resample(documents_df, make_labels_df(spark, labels[::2]))
        .select("doc_id", "kept")
        .collect()
    )
    assert (
        np.mean([is_sampled[doc_id] for doc_id, quality in labels[1::2] if quality])
        > 0.98
    )
    assert (
        np.mean([is_sampled[doc_id] for doc_id, quality in labels[1::2] if not quality])
        < 0.1
    )


def test_selects_high_quality_documents_with_few_labels(spark, data_root):
    sf_dir = data_root / "sf0.01"
    is_sampled = dict(
        queries.importance_sample(spark, str(sf_dir)).select("doc_id", "kept").collect()
    )
    labels = generated(sf_dir, "labels", ("doc_id", "quality"))
    assert np.mean([is_sampled[doc_id] == quality for doc_id, quality in labels]) > 0.95


def test_equal_weights_sample_exactly_k_rows_determined_by_seed(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, "all alike") for doc_id in range(400)]
    )
    labels_df = make_labels_df(spark, [(1, 1)])
    samples = (
        keep_resampled(documents_df, labels_df, 100, seed=seed) for seed in (0, 0, 1)
    )
    first_ids, same_seed_ids, other_seed_ids = (
        {row.doc_id for row in sample.collect()} for sample in samples
    )
    assert first_ids == same_seed_ids and len(first_ids) == len(other_seed_ids) == 100
    assert 10 < len(first_ids & other_seed_ids) < 45


@pytest.mark.parametrize("labels", [[], [(None, 1), (3, None), (999, 0)]])
def test_keeps_all_non_blank_texts_without_usable_labels(spark, labels):
    documents_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, random_text(1, 100_000)),
            (-1, "twice"),
            (-1, "twice"),
        ],
    )
    sampled_df = keep_resampled(documents_df, make_labels_df(spark, labels))
    assert sampled_df.columns == documents_df.columns
    assert sorted(
        row.doc_id for row in documents_df.exceptAll(sampled_df).collect()
    ) == [0, 1, 2]


def test_conflicting_labels_resolve_to_minimum(spark):
    documents_df = make_documents_df(
        spark, [(1, random_text(1, 5000)), (2, "SPAM!! " * 5000)]
    )
    results = resample(
        documents_df, make_labels_df(spark, [(1, 1), (2, 1), (2, 0)])
    ).collect()
    assert {(row.doc_id, row.log_weight > 0, row.kept) for row in results} == {
        (1, True, True),
        (2, False, False),
    }


@pytest.mark.parametrize("k, value", [(1, 499), (3, 498), (1000, 0), (1001, -np.inf)])
def test_kth_largest_with_ties(spark, k, value):
    assert kth_largest(spark.range(1000).selectExpr("double(id % 500)"), k) == value


def test_empty_table(spark):
    assert (
        resample(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
