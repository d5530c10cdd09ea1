"""Late materialization: select rows using a few narrow columns before reading the wide ones."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.operators.ranking import latest_per_key
from tierlens.scratch import materialize, materialize_with_metrics

ADDRESS_COLUMNS = ["_file", "_word"]

# Each bitmap word covers 64 consecutive rows of a file and takes 24 bytes, including its address.
MAX_WORDS = 1_000_000


def latest_by_address(
    scan: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the latest row per key from a Parquet scan, like ``latest_per_key`` but with late materialization.

    ``keys`` and the first ``order_by`` column must be non-null. The latest rows are identified from those columns alone
    and recorded in bitmaps by file and row index. A second scan fetches them without a shuffle. Only rows that tie on
    the first ``order_by`` column are shuffled in full, to compare the remaining columns.

    The bitmap words are counted before they are broadcast. If they exceed ``max_words``, the files are read in batches,
    each broadcasting only its own bitmaps.
    """
    version_col = order_by[0]
    file_hash = F.xxhash64("_metadata.file_path").alias("_file")
    word_index = F.expr("_metadata.row_index div 64")
    bit_mask = F.expr("shiftleft(1L, int(_metadata.row_index % 64))")
    indexed_df = scan.select(
        "*", file_hash, word_index.alias("_word"), bit_mask.alias("_bit")
    )
    versions_df = scan.groupBy(*keys, version_col).agg(
        (F.count("*") > 1).alias("_is_tied")
    )
    latest_df = (
        versions_df.groupBy(*keys)
        .agg(F.max(F.struct(version_col, "_is_tied")).alias("load"))
        .select(*keys, "load.*")
    )
    selected_df = lookup(
        indexed_df.select(*keys, version_col, *ADDRESS_COLUMNS, "_bit"),
        latest_df,
        [*keys, version_col],
        "inner",
    )
    bitmaps_df, metrics = materialize_with_metrics(
        selected_df.groupBy(*ADDRESS_COLUMNS, "_is_tied").agg(
            F.bit_or("_bit").alias("_chosen")
        ),
        words=F.count("*"),
        files_with_ties=F.expr("collect_set(_file) FILTER (WHERE _is_tied)"),
    )
    num_batches = max(1, math.ceil(metrics["words"] / max_words))

    def fetch_rows(df: DataFrame, is_tied: bool) -> DataFrame:
        masks_df = bitmaps_df.filter(F.col("_is_tied") == is_tied).drop("_is_tied")
        batch_dfs = []
        for batch_index in range(num_batches):
            in_batch = F.pmod("_file", F.lit(num_batches)) == batch_index
            matched_df = (
                df.filter(in_batch)
                .join(F.broadcast(masks_df.filter(in_batch)), ADDRESS_COLUMNS)
                .filter("_chosen & _bit != 0")
            )
            batch_dfs.append(
                materialize(matched_df.select(scan.columns))
                if num_batches > 1
                else matched_df.select(scan.columns)
            )
        return reduce(DataFrame.union, batch_dfs)

    unique_df = fetch_rows(indexed_df, is_tied=False)
    if not metrics["files_with_ties"]:
        return unique_df
    tied_df = fetch_rows(
        indexed_df.filter(F.col("_file").isin(metrics["files_with_ties"])), is_tied=True
    )
    return unique_df.union(latest_per_key(tied_df, keys, order_by))
