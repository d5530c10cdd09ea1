import math

import pytest
from pyspark.ml.feature import HashingTF

from tests.llm.texts import random_text, assert_same_rows, with_conflicting_columns
from tierlens.llm.urls import (
    ALLOW,
    BLOCK,
    NUM_FEATURES,
    UrlClassifier,
    UrlRule,
    classify_urls,
)

RULES = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]


def make_synthetic_urls(seeds):
    """Yield synthetic (url, blocked) pairs. Every third URL is blocked and has a spam keyword in its host or path."""
    for seed in seeds:
        site, page = random_text(seed, 2).split()
        blocked_url = (
            f"https://{site}-casino.example/{page}",
            f"http://{site}.example/buy-pills/{page}",
        )[seed % 2]
        yield (
            (blocked_url, True)
            if seed % 3 == 0
            else (f"https://{site}.example/{page}/{seed}", False)
        )


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "url string, blocked boolean")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return UrlClassifier(
        table(
            spark,
            [
                *make_synthetic_urls(range(150)),
                (None, True),
                ("https://a.example/", None),
            ],
        )
    )


def test_classifies_held_out_urls_accurately(spark, classifier):
    predictions = classify_urls(
        table(spark, make_synthetic_urls(range(1000, 1300))), classifier
    ).collect()
    assert sum(row.blocked == (row.verdict == BLOCK) for row in predictions) >= 295


def test_url_parsing_and_rule_matching(spark, classifier):
    long_path = "/é" * 50_000
    expected = [
        (
            "HTTPS://WWW.Example.NET/en/Casino?x=/de/#y",
            "www.example.net",
            "/en/Casino",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        *[("x://net/", "net", "/", "net/", BLOCK)] * 2,
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        ("http://É.net:80/a://b\nc#d", "É.net:80", "/a://b\nc", None, ALLOW),
        (f"http://a.net{long_path}", "a.net", long_path, "net/", BLOCK),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    result_df = classify_urls(
        table(spark, [(row[0], None) for row in expected]), classifier, RULES
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert all(0 <= row.block_probability <= 1 for row in result_df.collect())


def test_probabilities_match_sigmoid_of_hashed_ngram_weights(spark, classifier):
    urls_df = table(
        spark,
        [*make_synthetic_urls(range(2000, 2006)), ("x://É/Ü?q", None), (None, None)],
    )
    hashing_tf = HashingTF(numFeatures=NUM_FEATURES)
    weights = classifier._model.coefficients.toArray()
    for row in classify_urls(urls_df, classifier).collect():
        parts = {"h": f"^{row.host}$".lower(), "p": f"^{row.path}$".lower()}
        windows = (
            (tag, text, size) for tag, text in parts.items() for size in (3, 4, 5)
        )
        ngrams = {
            tag + text[pos : pos + size]
            for tag, text, size in windows
            for pos in range(len(text) - size + 1)
        }
        log_odds = classifier._model.intercept + sum(
            weights[index] for index in set(map(hashing_tf.indexOf, ngrams))
        )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize("step, verdict", [(1, ALLOW), (-1, BLOCK)])
def test_breaks_rule_length_ties_by_order_and_overwrites_verdict_column(
    spark, classifier, step, verdict
):
    rules = [UrlRule(ALLOW, "a.net", "/"), UrlRule(BLOCK, "net", "/ab")][::step]
    urls_df = table(spark, [("http://a.net/abc", None)]).selectExpr(
        "'mine' AS verdict", "*"
    )
    result_df = classify_urls(urls_df, classifier, rules)
    assert result_df.columns == [
        *urls_df.columns,
        "host",
        "path",
        "rule",
        "block_probability",
    ]
    assert_same_rows(result_df.select("verdict", "features"), [(verdict, "extra")])


@pytest.mark.parametrize(
    "labels, verdict",
    [([], ALLOW), ([("a://b", False)], ALLOW), ([("a://b", True)], BLOCK)],
)
def test_empty_or_single_class_labels(spark, labels, verdict):
    result_df = classify_urls(
        table(spark, [("http://c.example/", None)]), UrlClassifier(table(spark, labels))
    )
    assert result_df.first().verdict == verdict


def test_empty_table(spark, classifier):
    assert classify_urls(table(spark, []), classifier, RULES).collect() == []
