"""Forecast each entity's usage for the next month.

Usage is noisy around a slowly moving level, so a last-value forecast overshoots. A linear model estimates the mean
reversion towards the series' earlier values.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.analytics.usage import latest_months
from tierlens.learning.scoring import ModelResult
from tierlens.operators.joins import lookup
from tierlens.scratch import materialize, materialize_with_metrics
from tierlens.sources.tables import SERIES_KEY, SNAPSHOT_KEY

FEATURES = ("constant", "last_usage_pct", "gap_to_mean", "gap_to_month_before")


def forecast_usage(usage: DataFrame) -> ModelResult:
    """Predict each tier's latest month from earlier months, and compare the RMSE with a last-value baseline."""
    holdout_months = latest_months(usage).withColumn("is_held_out", F.lit(True))
    examples = materialize(
        lookup(_build_training_examples(usage), holdout_months, SNAPSHOT_KEY).fillna(
            {"is_held_out": False}
        )
    )
    predicted_delta = _fit_usage_delta(examples.filter("NOT is_held_out"))
    predictions = examples.filter("is_held_out").select(
        "pokemon_name",
        *SNAPSHOT_KEY,
        "actual_usage_pct",
        "last_usage_pct",
        (F.col("last_usage_pct") + predicted_delta).alias("predicted_usage_pct"),
    )
    metric_exprs = {
        "model_rmse": _rmse("predicted_usage_pct"),
        "last_value_rmse": _rmse("last_usage_pct"),
    }
    return ModelResult(*materialize_with_metrics(predictions, **metric_exprs))


def _build_training_examples(usage: DataFrame) -> DataFrame:
    """Build an example for each observation after the first in its series, using features from earlier months only."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    prev_usage = F.lag("usage_pct").over(series_window)
    expanding_mean = F.avg("usage_pct").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return usage.select(
        "pokemon_name",
        *SNAPSHOT_KEY,
        F.col("usage_pct").alias("actual_usage_pct"),
        F.lit(1.0).alias("constant"),
        prev_usage.alias("last_usage_pct"),
        (expanding_mean - prev_usage).alias("gap_to_mean"),
        F.coalesce(
            F.lag("usage_pct", 2).over(series_window) - prev_usage, F.lit(0.0)
        ).alias("gap_to_month_before"),
    ).dropna(subset="last_usage_pct")


def _fit_usage_delta(examples: DataFrame) -> Column:
    """Fit a least-squares model and return the predicted monthly change, or zero if there are no nonzero labels.

    Weights are rounded to six significant digits so that floating-point summation order does not affect predictions.
    """
    label = F.col("actual_usage_pct") - F.col("last_usage_pct")
    train_df = examples.select(
        array_to_vector(F.array(*FEATURES)).alias("features"), label.alias("label")
    )
    if train_df.filter("label != 0").isEmpty():
        return F.lit(0.0)
    weights = (
        LinearRegression(solver="normal", fitIntercept=False).fit(train_df).coefficients
    )
    return sum(
        float(f"{weight:.6g}") * F.col(feature)
        for feature, weight in zip(FEATURES, weights, strict=True)
    )


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_usage_pct"), 2)))
