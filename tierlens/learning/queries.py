"""Fit the models on the warehouse in ``data_dir`` and log their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tierlens.analytics.type_chart import TypeChart
from tierlens.learning.forecast import forecast_usage
from tierlens.learning.partners import recommend_partners
from tierlens.learning.roles import cluster_stat_roles
from tierlens.learning.viability import classify_viability
from tierlens.operators.gathering import copartitioned_session
from tierlens.plans.warehouse import Warehouse
from tierlens.sources.tables import SERIES_KEY


def usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's predicted usage for its tier's latest month, with the actual and previous values."""
    return forecast_usage(Warehouse.at(spark, data_dir).usage).logged("Usage forecast")


def stat_role_clusters(spark: SparkSession, data_dir: str, roles: int = 6) -> DataFrame:
    """Cluster entities into roles by their normalised base stats."""
    return cluster_stat_roles(Warehouse.at(spark, data_dir).dim_pokemon, roles)


def teammate_recommendations(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each entity's ``k`` most likely new partners, flagging pairs that appear in the latest month."""
    edges, _ = Warehouse.at(copartitioned_session(spark), data_dir).gathered_teammates(
        SERIES_KEY
    )
    return recommend_partners(edges, k).logged("Teammate recommendations")


def viability_classifier(
    spark: SparkSession, data_dir: str, top_rank: int = 6
) -> DataFrame:
    """Predict each entity's probability of reaching the top ranks from its stats and types."""
    warehouse = Warehouse.at(spark, data_dir)
    chart = TypeChart(warehouse.type_matchups)
    return classify_viability(
        warehouse.dim_pokemon, warehouse.usage, top_rank, chart
    ).logged("Viability classifier")
