"""Predict whether an entity will reach the top ranks using only catalog attributes, before any usage data exists."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.analytics.type_chart import TypeChart
from tierlens.learning.scoring import ModelResult
from tierlens.plans.marts import STAT_COLUMNS, TYPE_COLUMNS
from tierlens.plans.matching import join_pokemon
from tierlens.scratch import materialize, materialize_with_metrics

# Hold out every fifth id as the test set.
TEST_SPLIT_MODULUS = 5


def classify_viability(
    dim_pokemon: DataFrame, usage: DataFrame, top_rank: int, chart: TypeChart
) -> ModelResult:
    """Return each entity's probability of ever ranking ``top_rank`` or better, along with the test ROC AUC.

    The label is null for entities with no usage data. If the training set does not contain both classes, every entity
    gets the smoothed positive rate.
    """
    entities = materialize(
        dim_pokemon.select("pokemon_id", "pokemon_name", *TYPE_COLUMNS, *STAT_COLUMNS)
    )
    best_ranks = usage.groupBy("pokemon_name").agg(F.min("rank").alias("rank"))
    labels = (
        join_pokemon(best_ranks, entities, ["pokemon_id"], "inner")
        .groupBy("pokemon_id")
        .agg((F.min("rank") <= top_rank).alias("label"))
    )
    label, is_test = F.col("label"), F.col("is_test")
    examples, counts = materialize_with_metrics(
        entities.join(labels, "pokemon_id", "left").withColumn(
            "is_test", F.col("pokemon_id") % TEST_SPLIT_MODULUS == 0
        ),
        viable=F.count_if(label & ~is_test),
        weak=F.count_if(~label & ~is_test),
        testable=F.least(F.count_if(label & is_test), F.count_if(~label & is_test)),
    )
    examples = examples.withColumn("target", label.cast("double"))

    if counts["viable"] and counts["weak"]:
        probability = _fit_logistic_regression(
            examples.filter(label.isNotNull() & ~is_test), features(chart)
        )
    else:
        probability = F.lit(
            (counts["viable"] + 1) / (counts["viable"] + counts["weak"] + 2)
        )
    predictions = examples.withColumn("probability", probability)

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="target"
    )
    auc = (
        evaluator.evaluate(predictions.filter(label.isNotNull() & is_test))
        if counts["testable"]
        else None
    )
    return ModelResult(
        predictions.select("pokemon_id", "label", "is_test", "probability"),
        {"test_auc": auc},
    )


def features(chart: TypeChart) -> Column:
    """Build the feature array: stats, stat total, null count, best attack stat and multi-hot types (plus "other")."""
    stats = [F.coalesce(stat, F.lit(0)).cast("double") for stat in STAT_COLUMNS]
    null_count = sum(F.isnull(stat).cast("double") for stat in STAT_COLUMNS)
    best_attack = F.coalesce(F.greatest("attack", "sp_attack"), F.lit(0))
    type_indices = [
        F.when(F.isnotnull(column), chart.place(column)).otherwise(-1)
        for column in TYPE_COLUMNS
    ]
    indicators = F.transform(
        F.lit(list(range(len(chart.names) + 1))),
        lambda i: i.isin(type_indices).cast("double"),
    )
    return F.concat(F.array(*stats, sum(stats), null_count, best_attack), indicators)


def _fit_logistic_regression(train_df: DataFrame, feature_array: Column) -> Column:
    """Fit a logistic regression and return the positive-class probability as a column expression."""
    estimator = LogisticRegression(labelCol="target", regParam=0.02, tol=1e-4)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(feature_array))
    )
    terms = F.zip_with(
        feature_array,
        F.lit(model.coefficients.toArray()),
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-log_odds))
