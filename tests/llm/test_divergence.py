import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tierlens.llm import divergence
from tierlens.llm.divergence import TERM_OVERHEAD, audit_sources


def brute_force(documents, min_documents, top_terms=50):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in documents:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))
    for lang, sources in term_counts.items():
        vocab = [
            term
            for term, frequency in doc_frequencies[lang].items()
            if frequency >= min_documents
        ]
        overall = shares(sum(sources.values(), Counter()), vocab)
        for source, counts in sources.items():
            p = shares(counts, vocab)
            other_shares = (
                (other, shares(sources[other], vocab))
                for other in sources
                if other != source
            )
            pairs = sorted(
                (-sum(abs(p[term] - q[term]) for term in vocab), other.encode())
                for other, q in other_shares
            )
            terms = sorted(
                (overall[term] - p[term], term)
                for term in vocab
                if counts[term] and p[term] > overall[term]
            )
            for part, items in (("pair", pairs), ("term", terms[:top_terms])):
                for rank, (value, item) in enumerate(items, start=1):
                    yield lang, source, part, item.decode(), -value, rank


def shares(counts, vocab):
    total = sum(counts[term] + 5 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}


def table(spark, documents):
    df = spark.createDataFrame(documents, "lang string, source string, text string")
    return with_conflicting_columns(df).selectExpr(
        "*", "1 AS terms", "2 AS value", "3 AS rank", "4 AS folder"
    )


def test_two_sources_match_hand_computed_values(spark):
    documents = [
        ("en", "left", "a A a,a5a a a a b-b"),
        ("en", "right", "a b b b b b b b b b only"),
    ]
    expected = [
        ("left", "pair", "right", 700_000_000, 1),
        ("right", "pair", "left", 700_000_000, 1),
    ]
    expected += [
        ("left", "term", "a", 183_333_334, 1),
        ("right", "term", "b", 166_666_667, 1),
    ]
    assert_same_rows(
        audit_sources(table(spark, documents), min_documents=2).drop("lang"), expected
    )


@pytest.mark.parametrize("dense_cells", [divergence.DENSE_CELLS, 0])
def test_handles_edge_case_rows_ties_and_sources_without_terms(
    spark, monkeypatch, dense_cells
):
    monkeypatch.setattr(divergence, "DENSE_CELLS", dense_cells)
    monkeypatch.setattr(divergence, "SOURCES_PER_SLICE", 3)
    documents = [
        *(("en", f"source {i % 5}", random_text(i, 40)) for i in range(60)),
        *(
            (lang, source, text)
            for lang, source in ((None, None), ("", "é"), ("", "Z"))
            for text in EDGE_CASE_TEXTS
        ),
        *[("en", "twin a", random_text(1, 40)), ("en", "twin b", random_text(1, 40))]
        * 2,
        *(
            ("en", "long", random_text(99, 50_000)),
            ("en", "silent", None),
            ("en", None, "123 ..."),
        ),
        *(("rare/=", source, f"only{source}") for source in "abcd"),
        *(("few", source, "word") for source in "ab"),
        *[("alone", "a", "word")] * 3,
    ]
    assert_same_rows(
        audit_sources(table(spark, documents), 3, top_terms=7),
        list(brute_force(documents, 3, top_terms=7)),
    )


@pytest.mark.parametrize("limit, vectorizers", [(12_000, 3), (30_000, 1)])
def test_vectorizer_vocabularies_stay_within_byte_limit(
    spark, monkeypatch, limit, vectorizers
):
    vocab_byte_sizes = []
    original_fit = CountVectorizer.fit

    def fit_and_record_size(vectorizer, df):
        model = original_fit(vectorizer, df)
        vocab_byte_sizes.append(
            sum(len(term.encode()) + TERM_OVERHEAD for term in model.vocabulary)
        )
        return model

    monkeypatch.setattr(CountVectorizer, "fit", fit_and_record_size)
    documents = [("en", f"source {i % 3}", random_text(i, i)) for i in range(100)]
    assert_same_rows(
        audit_sources(table(spark, documents), 3, vocabulary_bytes=limit),
        list(brute_force(documents, 3)),
    )
    assert len(vocab_byte_sizes) == vectorizers and max(vocab_byte_sizes) <= limit


def test_smoothed_share_is_exact_across_long_overflow_boundary(spark):
    cases = [
        (count, 3 * count + 1, 7)
        for count in (0, 1, *range(9_223_372_029, 9_223_372_034), 10**18)
    ]
    share_expr = divergence.smoothed_share("count", "total", smoothing=5)
    result_df = spark.createDataFrame(
        cases, "count long, total long, kept long"
    ).selectExpr("count", share_expr)
    assert_same_rows(
        result_df,
        [
            (count, 1 + 10**9 * (count + 5) // (total + 5 * vocab_size))
            for count, total, vocab_size in cases
        ],
    )


@pytest.mark.parametrize("needed", [1, 5, 10_000])
@pytest.mark.parametrize("most_terms", [0, 20])
def test_term_is_selected_for_exactly_first_n_documents_containing_it(
    needed, most_terms
):
    rng, doc_frequencies = random.Random(0), Counter()
    documents = [
        [b"%d" % rng.paretovariate(0.7) for _ in range(rng.randint(0, most_terms))]
        for _ in range(500)
    ]
    texts = pa.array([b"".join(term + b" " for term in terms) for terms in documents])
    for terms, selected_terms in zip(
        documents,
        divergence.select_witness_terms(texts, needed).to_pylist(),
        strict=True,
    ):
        assert sorted(selected_terms.split()) == sorted(
            term for term in set(terms) if doc_frequencies[term] < needed
        )
        doc_frequencies.update(set(terms))


def test_blocks_contain_each_row_once_with_normalized_text(monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 40)
    texts = [b"", b"  A,b  ", b"123", "\u00c9t\u00e9 x".encode(), b"last"]
    batch = pa.record_batch({"lang": ["en"] * 5, "source": ["a"] * 5, "text": texts})
    blocks = [
        block["text"].to_pylist()
        for block in divergence._blocks(iter([batch, batch.slice(4)]))
    ]
    assert blocks == [
        [b"", b"a b ", b"", "\u00c9t\u00e9 x ".encode(), b"last "],
        [b"last "],
    ]


def test_top_k_candidates_are_pruned_but_include_top_items_and_ties(spark):
    rng = random.Random(0)
    values_by_source = {
        "spread": rng.sample(range(10**6), 3_000),
        "tied": [7] * 40 + [1] * 500,
        "few": [3, 2, 1],
    }
    items = [
        ("en", source, f"term{i}", value)
        for source, values in values_by_source.items()
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        items, "lang string, source string, item string, value long"
    )
    candidates = {
        tuple(row) for row in divergence.select_top_k_candidates(df, 10).collect()
    }
    assert candidates >= {
        item
        for item in items
        if item[3] >= min(sorted(values_by_source[item[1]])[-10:])
    }
    assert sum(source == "spread" for _, source, *_ in candidates) < 150


def test_tile_correction_sums_are_independent_of_batch_size(monkeypatch):
    def sum_corrections(cells_per_batch):
        monkeypatch.setattr(divergence, "CELLS_AT_ONCE", cells_per_batch)
        totals = Counter()
        for *key_columns, corrections in divergence._sum_tile_corrections(
            iter([batch])
        ):
            for lang, *pair, correction in zip(
                *(column.to_pylist() for column in key_columns),
                corrections,
                strict=True,
            ):
                totals[lang, *sorted(pair)] += correction
        return totals

    cells = [
        (lang, term, source, 0, 0, 1, 5)
        for lang in ("de", "en")
        for term in "xyz"
        for source in "abcde"
    ]
    batch = pa.record_batch(
        list(zip(*cells, strict=True)),
        ["lang", "term", "source", "tile", "side", "floor", "p"],
    )
    expected = {
        (lang, *pair): 3 * -8
        for lang in ("de", "en")
        for pair in combinations("abcde", 2)
    }
    assert sum_corrections(1) == sum_corrections(7) == sum_corrections(100) == expected


def test_empty_table(spark):
    assert audit_sources(table(spark, [])).collect() == []
