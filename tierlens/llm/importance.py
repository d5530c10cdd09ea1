"""Select documents that resemble a target using importance resampling (Xie et al., "Data selection for language
models via importance resampling", 2023).

Two generative models assign a probability to each hashed n-gram: one for the target text and one for the whole corpus.
A document's log weight is its log-likelihood ratio. Adding Gumbel noise and taking the top ``k`` samples documents
without replacement in proportion to their weights. The method assumes examples of equal length, so a longer document's
log weight is normalized to ``EXAMPLE_WORDS`` words. Otherwise length would outweigh quality.

The features are unigrams and bigrams of both words and *word shapes*. Shapes capture all-caps text, symbol noise and
repeated words regardless of how many distinct words collide in a hash bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    changes,
    flatten,
    mix64,
    make_translation_table,
    sum_per_row,
    window_hashes,
)
from tierlens.llm.corpus import (
    DOCUMENT_KEYS,
    doc_id,
    to_keyed_texts,
    map_batches,
    map_texts,
    slices,
    store,
    join_document_results,
)
from tierlens.scratch import release

CASE_PRESERVING_TABLE = make_translation_table()
BUCKET_BITS = 13
FEATURE_TYPES = ("word", "shape")
NUM_FEATURES = len(FEATURE_TYPES) << BUCKET_BITS
EXAMPLE_WORDS = 128
MAX_LABELS = 200_000

# Spark stores the row number within a partition in the low 33 bits of a monotonically increasing id.
ROW_NUMBER_BITS = 33


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_weight``, the Gumbel-perturbed ``priority`` and a ``kept`` flag per row.

    ``labels`` has ``doc_id`` and ``quality``, which is 1 for target text. Conflicting labels resolve to the minimum and
    nulls are ignored. At most ``max_labels`` labels are used, sampled by hash. The corpus model is fitted on all texts.

    ``k`` defaults to the estimated number of target-quality documents: the larger of the count extrapolated from the
    labels and the count with a non-negative log weight. Without labels, all eligible documents are kept.
    Null texts and texts without words are never kept. Duplicate rows tie and are kept or dropped together, so the
    selection can exceed ``k``. A task needs about 20x a text's size in memory.
    """
    scores = _score_and_select(documents, labels, k, max_labels, seed)
    return scores.select(
        doc_id().alias("doc_id"), "n_words", "log_weight", "priority", "kept"
    )


def keep_resampled(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by ``resample``, with all their columns."""
    rejected = (
        _score_and_select(documents, labels, k, max_labels, seed)
        .filter("NOT kept")
        .select(DOCUMENT_KEYS)
    )
    return join_document_results(documents, rejected, "left_anti").select("row.*")


def kth_largest(df: DataFrame, k: int) -> float:
    """Return the exact ``k``-th largest value of a single column, collecting only partition sizes and that one row."""
    sorted_df = df.toDF("value").orderBy(F.desc("value"))
    sorted_df = store(sorted_df.withColumn("place", F.monotonically_increasing_id()))
    try:
        for partition, size in sorted(
            sorted_df.groupBy(F.shiftright("place", ROW_NUMBER_BITS)).count().collect()
        ):
            if k <= size:
                return (
                    sorted_df.filter(
                        F.col("place") == (partition << ROW_NUMBER_BITS) + k - 1
                    )
                    .collect()[0]
                    .value
                )
            k -= size
        return -np.inf
    finally:
        release(sorted_df)


def _score_and_select(
    documents: DataFrame, labels: DataFrame, k: int | None, max_labels: int, seed: int
) -> DataFrame:
    texts = to_keyed_texts(documents)
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy(
        F.col("doc_id").cast("long").alias("doc")
    )
    doc_labels = doc_labels.agg((F.min("quality") == 1).alias("is_target"))
    label_sample = store(doc_labels.orderBy(F.xxhash64("doc"), "doc").limit(max_labels))
    labelled = texts.join(F.broadcast(label_sample), "doc", "left")

    schema = "doc long, key long, is_target boolean, n_words long, log_weight double"
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 12) + 0.5) / 2**52
    priority = F.when(
        F.col("n_words") > 0, F.col("log_weight") - F.log(-F.log(uniform))
    )
    scores = store(
        map_texts(
            labelled,
            partial(_compute_log_weights, _compute_log_ratios(labelled)),
            schema,
        ).withColumn("priority", priority)
    )
    release(label_sample)

    eligible = scores.filter("n_words > 0")
    if k is None:
        label_estimate_sql = "round(count(*) * avg(int(is_target)))"
        k = int(
            eligible.selectExpr(
                f"greatest({label_estimate_sql}, count_if(log_weight >= 0))"
            ).first()[0]
        )
    threshold = kth_largest(eligible.select("priority"), k) if k > 0 else np.inf
    return scores.withColumn(
        "kept", F.coalesce(F.col("priority") >= threshold, F.lit(False))
    )


def _compute_log_ratios(labelled: DataFrame) -> np.ndarray:
    """Compute each feature's log ratio of target probability to corpus probability."""
    partial_counts = map_batches(
        labelled.select("text", "is_target"),
        _count_features,
        "feature int, raw long, target long",
    )
    counts = np.zeros((NUM_FEATURES, 2))
    for feature, *totals in (
        partial_counts.groupBy("feature").sum("raw", "target").collect()
    ):
        counts[feature] = totals
    corpus_counts, target_counts = counts.T
    corpus_probs = (corpus_counts + 1) / (corpus_counts.sum() + NUM_FEATURES)
    # Smooth the target model towards the corpus model so that ratios stay near one when counts are low.
    return np.log(
        (target_counts / corpus_probs + NUM_FEATURES)
        / (target_counts.sum() + NUM_FEATURES)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in slices(batches):
        features, offsets = _extract_features(batch["text"])
        is_target = np.repeat(
            batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False),
            np.diff(offsets),
        )
        counts += np.bincount(
            (features + NUM_FEATURES * is_target).ravel(), minlength=2 * NUM_FEATURES
        )
    other_counts, target_counts = counts.reshape(2, NUM_FEATURES)
    observed = np.flatnonzero(other_counts + target_counts)
    yield [observed, (other_counts + target_counts)[observed], target_counts[observed]]


def _compute_log_weights(log_ratios: np.ndarray, batch: pa.RecordBatch) -> list:
    features, offsets = _extract_features(batch["text"])
    n_words = np.diff(offsets)
    log_weights = sum_per_row(log_ratios[features].sum(axis=0), offsets) / np.maximum(
        n_words / EXAMPLE_WORDS, 1
    )
    return [batch["doc"], batch["key"], batch["is_target"], n_words, log_weights]


def _extract_features(texts: pa.Array) -> RaggedArray:
    """Return hashed features with one column per word and four rows: word unigram and bigram, then the same for shape."""
    words = TokenizedTexts(flatten(texts), CASE_PRESERVING_TABLE)
    hashes, offsets = words.hashes
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    byte_classes = np.frombuffer(
        words.data.translate(_build_byte_class_table()), np.uint8
    )
    is_run_start = changes(hashes)
    is_run_start[text_starts] = True
    shapes = (
        byte_classes[words.starts].astype(np.uint64) << 16
        | byte_classes[words.ends - 1].astype(np.uint64) << 8
        | is_run_start
    )
    features = []
    for feature_type, unigrams in enumerate((hashes, mix64(shapes))):
        bigrams = window_hashes(np.append(np.uint64(0), unigrams), 2)
        bigrams[text_starts] = mix64(unigrams[text_starts])
        features += [
            (ngrams >> 64 - BUCKET_BITS).view(np.int64) + (feature_type << BUCKET_BITS)
            for ngrams in (unigrams, bigrams)
        ]
    return RaggedArray(np.array(features), offsets)


def _build_byte_class_table() -> bytes:
    """Build a translation table mapping digits to ``0``, A-Z to ``A``, and a-z and non-ASCII bytes to ``a``."""
    table = bytearray(range(128)) + b"a" * 128
    for first, last in (b"09", b"AZ", b"az"):
        table[first : last + 1] = [first] * (last + 1 - first)
    return bytes(table)
