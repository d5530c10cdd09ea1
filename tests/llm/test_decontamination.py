import hashlib
import re
from collections import defaultdict

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generated,
    make_overlapping_documents,
    random_text,
    assert_same_rows,
)
from tierlens.llm import queries
from tierlens.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(documents, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for start in range(max(len(words) - 9, 1)):
                ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_edge_case_documents_and_benchmark_items_match_brute_force(spark):
    items = [
        *make_overlapping_documents(3, seed=5),
        *[(10, random_text(1, 30))] * 2,
        (11, random_text(1, 12)),
        (12, "ONE"),
        (13, "padded, words!"),
        (14, "ab " * 15),
        (15, "?!"),
        (16, None),
        (None, "nameless item here"),
    ]
    documents = [
        *make_overlapping_documents(30),
        *enumerate(EDGE_CASE_TEXTS, 100),
        *(
            (200 + size, random_text(1, size).replace(" ", "_-\n"))
            for size in (9, 10, 11)
        ),
        (300, f"{random_text(2, 80_000)} {random_text(1, 20)}"),
        (301, "ends in nameless"),
        (302, "item here begins"),
        *[(303, "A Nameless Item here.")] * 2,
        (None, random_text(1, 15)),
    ]
    contamination_df = find_contamination(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )
    assert_same_rows(contamination_df, list(brute_force(documents, items)))


def test_lower_containment_threshold_detects_overlap_with_any_one_word_replaced(spark):
    words = random_text(1, 10).split()
    documents = [
        (i, " ".join(["start", *words[:i], "other", *words[i + 1 :]]))
        for i in range(10)
    ]
    documents = make_documents_df(
        spark, [*documents, (10, " ".join(words[:5] + ["other"] * 5)), (11, None)]
    )
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    assert drop_contaminated(documents, benchmark_df).count() == 12
    clean_df = drop_contaminated(
        documents, benchmark_df, OverlapConfig(containment=0.6)
    )
    assert clean_df.columns == documents.columns
    assert_same_rows(clean_df.select("doc_id"), [(10,), (11,)])


def test_empty_tables(spark):
    rows = [(1, "some text")]
    assert_same_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ),
        [(1, 2, [], [], False)],
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_generated_documents_match_brute_force(spark, data_root):
    sf_dir = data_root / "sf0.01"
    rows = brute_force(
        generated(sf_dir), generated(sf_dir, "benchmark", ("item_id", "text"))
    )
    expected = []
    for doc_id, num_words, matched_positions, item_ids, is_contaminated in rows:
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(matched_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert_same_rows(queries.benchmark_contamination(spark, str(sf_dir)), expected)
