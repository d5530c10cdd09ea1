"""Queries that run the text operators on whole tables. Long outputs are SHA-256 hashed to make runs easy to compare."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm import (
    bpe,
    decontamination,
    divergence,
    importance,
    near_duplicates,
    quality_rules,
    token_counts,
)
from tierlens.llm.substring_dedup import remove_repeated_passages
from tierlens.llm.suffix_dedup import RemovalConfig, compare_removals
from tierlens.llm.toxicity import fit_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {name}, as an argument or in the variable TOKENIZER_DIR."
        )
    return Path(tokenizer_dir, name)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        documents, near_duplicates.SimilarityConfig(threshold)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path, with_decoded=True
    )
    digest_exprs = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", "n_tokens", *digest_exprs)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, a flag for short or repetitive text, and the result of all quality rules."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_rules(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        "counts.n_words < 50 OR 2 * counts.n_repeat_words > counts.n_words AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting text labelled as good, and whether resampling selects it."""
    return importance.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 2,048-token context window."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of every duplicated 400-byte substring.

    This measures duplication, but also drops the first occurrence and misses 50-word passages (about 300 bytes). The
    last two columns cover the text to train on, which removes only later occurrences, with a 200-byte minimum length.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remove_all = RemovalConfig(400, keep_first=False)
    keep_first = RemovalConfig(200, keep_first=True, as_text=True)
    removed_bytes_expr = (
        "aggregate({}.spans, 0L, (total, span) -> total + span.end - span.start)".format
    )
    return compare_removals(documents, every=remove_all, later=keep_first).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{removed_bytes_expr('every')} AS n_removed",
        "bigint(size(every.spans)) AS n_spans",
        "sha2(every.kept, 256) AS kept_sha256",
        f"{removed_bytes_expr('later')} AS n_removed_later",
        "string(later.kept) AS deduplicated_text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which benchmark items match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the word 13-grams that appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability. A quarter of the labels are held out to evaluate accuracy."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    scored = fit_toxicity(documents, labels.filter(~is_held_out)).classifier.score(
        documents
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary divergence between same-language sources, and each source's 50 most overrepresented terms."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents"))
