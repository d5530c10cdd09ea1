"""Identify roles such as wall or sweeper by clustering entities on their base stat distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.plans.marts import STAT_COLUMNS
from tierlens.scratch import materialize_with_metrics

# Each k-means iteration lowers the cost, so it converges without an iteration limit.
UNBOUNDED_MAX_ITER = 2**31 - 1


def cluster_stat_roles(
    dim_pokemon: DataFrame, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Return the k-means cluster (``role``) and ``distance`` to its centroid for each entity with complete stats.

    The six stats are normalised by their total, so entities with the same proportions share a role at any strength.
    """
    normalised_stats = (
        (F.col(stat) / F.col("base_stat_total")).alias(stat) for stat in STAT_COLUMNS
    )
    profiles = dim_pokemon.filter("base_stat_total > 0").select(
        "pokemon_id", "base_stat_total", *normalised_stats
    )
    profiles, metrics = materialize_with_metrics(profiles, entities=F.count("*"))
    if metrics["entities"]:
        features_df = profiles.withColumn(
            "features", array_to_vector(F.array(*STAT_COLUMNS))
        )
        # The default solver fails when there are fewer distinct profiles than clusters.
        estimator = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=UNBOUNDED_MAX_ITER,
            solver="row",
            predictionCol="role",
        )
        clustered_df = estimator.fit(features_df).transform(features_df)
    else:
        clustered_df = profiles.withColumn("role", F.lit(0))
    centroids = clustered_df.groupBy("role").agg(
        F.struct(*(F.avg(stat).alias(stat) for stat in STAT_COLUMNS)).alias("mean")
    )
    distance = F.sqrt(
        sum(F.pow(F.col(stat) - F.col("mean")[stat], 2) for stat in STAT_COLUMNS)
    )
    return lookup(clustered_df, centroids, ["role"], "inner").select(
        "pokemon_id",
        "base_stat_total",
        F.col("role").cast("long"),
        distance.alias("distance"),
    )
