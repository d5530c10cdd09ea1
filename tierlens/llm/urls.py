"""URL filtering with explicit allow/block rules and a fallback logistic regression on hashed character n-grams.

Classification is a single pass in the JVM with no shuffle, so it is unaffected by host skew.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.corpus import store, unpack_row
from tierlens.scratch import release

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 16


class UrlRule(NamedTuple):
    """An allow/block rule that matches a lowercase host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = ""


class UrlClassifier:
    """Predicts the probability that a URL should be blocked, trained on ``url`` and a boolean ``blocked`` label.

    Training uses a hash-based sample of at most ``max_examples`` distinct rows per class, with balanced class weights.
    Rows with nulls are dropped. If only one class is present, it is always predicted. With no training data, the
    probability is zero.
    """

    def __init__(
        self, labelled_df: DataFrame, max_examples: int = 5_000, reg_param: float = 1e-3
    ) -> None:
        distinct_df = (
            labelled_df.select("url", F.col("blocked").cast("int").alias("label"))
            .dropna()
            .distinct()
        )
        allowed_df, blocked_df = (
            distinct_df.filter(F.col("label") == label)
            .orderBy(F.xxhash64("url"), "url")
            .limit(max_examples)
            for label in (0, 1)
        )
        sample_df = store(allowed_df.unionByName(blocked_df))
        class_counts = dict(sample_df.groupBy("label").count().collect())
        self._only_class = float(max(class_counts, default=0))
        self._model = None
        if len(class_counts) == 2:
            weight = 1 / F.when(F.col("label") == 1, class_counts[1]).otherwise(
                class_counts[0]
            )
            train_df = _with_features(
                _with_host_and_path(
                    sample_df.coalesce(1).sortWithinPartitions("url", "label")
                )
            )
            regression = LogisticRegression(
                weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
            )
            self._model = regression.fit(train_df.withColumn("weight", weight))
        release(sample_df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        if self._model is None:
            return df.withColumn("block_probability", F.lit(self._only_class))
        scored_df = self._model.transform(_with_features(df))
        return scored_df.select(
            *df.columns,
            vector_to_array(F.col("probability"))[1].alias("block_probability"),
        )


def classify_urls(
    pages_df: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule applies, with ties broken by input order. If none matches, ``rule`` is null and the URL
    is blocked when its probability exceeds ``threshold``. Rows are classified independently, and the five output
    columns overwrite existing columns of the same name. A task needs memory for a few hundred times a URL's size.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    probability = F.col("block_probability")
    decision = F.coalesce(
        *rule_matches,
        F.array(F.lit(None), F.when(probability > threshold, BLOCK).otherwise(ALLOW)),
    )
    scored_df = classifier.score(
        _with_host_and_path(pages_df.select("url", F.struct("*").alias("row")))
    )
    return unpack_row(
        scored_df,
        host=host,
        path=path,
        rule=decision[0],
        verdict=decision[1],
        block_probability=probability,
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def _with_features(df: DataFrame) -> DataFrame:
    ngrams = F.concat(
        *(
            _char_ngrams(col_name, size)
            for col_name in ("host", "path")
            for size in NGRAM_SIZES
        )
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("grams", ngrams))


def _char_ngrams(col_name: str, size: int) -> Column:
    """Extract overlapping n-grams with boundary markers, each prefixed with the first letter of the column name."""
    padded = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name[0]), ngram))
