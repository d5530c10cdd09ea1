"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet to the cluster's shared storage
and read back, so losing an executor only requires recomputing part of one stage.

Every stage loads whole texts, so a task needs enough memory for several copies of a text. Empty input produces empty
output. All stages except the last pass extra columns through, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm import bpe
from tierlens.llm.corpus import store
from tierlens.llm.decontamination import drop_contaminated
from tierlens.llm.importance import keep_resampled
from tierlens.llm.near_duplicates import drop_near_duplicates
from tierlens.llm.queries import BYTE_TOKENIZER, read_table, resolve_tokenizer_path
from tierlens.llm.substring_dedup import drop_repeated_passages
from tierlens.scratch import release, tracked_tables
from tierlens.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution.

    Null texts and texts without words are dropped. Duplicate rows are kept or dropped together.
    """
    return keep_resampled(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (five-word shingle similarity of at least 0.8).

    Duplicate rows are reduced to one. Null texts and texts without words never match other documents, so they are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents that become empty, and update ``n_chars``.

    Null texts and texts without words are unchanged. Duplicate rows are not deduplicated against each other.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text.

    Null text is treated as empty, and duplicate rows are preserved.
    """
    encoded_df = bpe.encode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, releasing each stage's input and intermediates after its write."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with tracked_tables() as intermediate_tables:
            output_df = stage(spark, docs, sf_dir)
        input_df, docs = docs, store(output_df)
        release(input_df, *intermediate_tables)
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
