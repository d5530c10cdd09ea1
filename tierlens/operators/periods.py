"""Period-over-period comparison of the members of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup


def compare_periods(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    member_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Pair each member's values in a period with its values in the group's previous observed period.

    ``df`` must have at most one row per group, period and member. The result has the group, the period,
    ``prev_<period_col>``, the member and two structs of ``value_cols``: ``before`` and ``after``, each null if the
    member is absent from that period. A group's first period produces no rows.
    """
    prev_col = f"prev_{period_col}"
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    periods = (
        df.select(*group_cols, period_col)
        .distinct()
        .withColumns(
            {
                "_previous": F.lag(period_col).over(window),
                "_next": F.lead(period_col).over(window),
            }
        )
    )
    as_later = F.struct(
        F.col("_previous").alias(prev_col),
        F.col(period_col),
        F.lit(True).alias("_is_later"),
    )
    as_earlier = F.struct(
        F.col(period_col).alias(prev_col),
        F.col("_next").alias(period_col),
        F.lit(False).alias("_is_later"),
    )
    return (
        lookup(df, periods, [*group_cols, period_col], "inner")
        .select(
            *group_cols,
            member_col,
            F.struct(*value_cols).alias("_values"),
            F.inline(F.array(as_later, as_earlier)),
        )
        .dropna(subset=[prev_col, period_col])
        .groupBy(*group_cols, period_col, prev_col, member_col)
        .agg(
            F.max(F.when(~F.col("_is_later"), F.col("_values"))).alias("before"),
            F.max(F.when(F.col("_is_later"), F.col("_values"))).alias("after"),
        )
    )
