"""The four check types, each returning its violations. Use them to investigate failures in a quality report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, with the sorted null column names in ``null_columns``."""
    null_cols = [F.when(F.isnull(column), column) for column in sorted(columns)]
    return df.filter(F.coalesce(*null_cols).isNotNull()).withColumn(
        "null_columns", F.array_compact(F.array(*null_cols))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its ``occurrences``."""
    return _value_counts(df, column).filter("occurrences > 1")


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str | float]
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted_values``, with its ``occurrences``."""
    return _value_counts(df.filter(~F.col(column).isin(*accepted_values)), column)


def check_relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null ``value`` with no parent row, and its ``orphan_rows``. Only distinct values are joined."""
    parent_keys_df = parent_df.select(
        F.col(parent_column).alias("value"), F.lit(True).alias("is_known")
    ).distinct()
    orphans_df = (
        _value_counts(df, column)
        .join(parent_keys_df, "value", "left")
        .filter(F.isnull("is_known"))
    )
    return orphans_df.select("value", F.col("occurrences").alias("orphan_rows"))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )
