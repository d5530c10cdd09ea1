"""Column helpers for expensive expressions, nested literals and small lookup tables."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a regular column's expression into every filter on it, which would reparse a document
    for each filter. Wrapping the expression in a generator acts as an optimizer barrier.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]


def constant(value: list | dict, sql_type: str) -> Column:
    """Convert a small nested Python value to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def collect_sorted_rows(small_df: DataFrame) -> Column:
    """Return a scalar subquery of all rows as a sorted array of structs. Use only for tables of bounded size."""
    return small_df.agg(
        F.sort_array(F.collect_list(F.struct(*small_df.columns)))
    ).scalar()
