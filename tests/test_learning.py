"""Test that the ML models outperform their baselines on held-out data without data leakage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import rows
from tests.samples import edge, make_df, usage
from tierlens import Warehouse
from tierlens.analytics.type_chart import TypeChart
from tierlens.learning import partners
from tierlens.learning.forecast import forecast_usage
from tierlens.learning.roles import cluster_stat_roles
from tierlens.learning.viability import classify_viability, features
from tierlens.plans.marts import STAT_COLUMNS
from tierlens.sources.tables import RAW_TEAMMATES, RAW_USAGE


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    return Warehouse.at(spark, str(data_root / "sf0.1"))


def test_forecast_beats_last_value_baseline_without_leakage(warehouse):
    forecast = forecast_usage(warehouse.stage_usage)
    assert forecast.metrics["model_rmse"] <= 0.97 * forecast.metrics["last_value_rmse"]

    is_held_out = F.col("month") == F.max("month").over(Window.partitionBy("tier"))
    perturbed_df = warehouse.stage_usage.withColumn(
        "usage_pct", F.when(is_held_out, 0.5).otherwise(F.col("usage_pct"))
    )
    columns = ("tier", "pokemon_name", "predicted_usage_pct")
    assert rows(forecast_usage(perturbed_df).rows, *columns) == rows(
        forecast.rows, *columns
    )


def test_forecast_falls_back_to_last_value_without_training_data(spark):
    history = [
        usage("A", "2026-01", 0.25),
        usage("A", "2026-03", 0.5),
        usage("New", "2026-03", 0.5),
    ]
    assert rows(forecast_usage(make_df(spark, RAW_USAGE, history)).rows) == [
        ("A", "gen9ou", "2026-03", 0.5, 0.25, 0.25)
    ]


def test_role_clusters_are_compact_and_stable(warehouse):
    pokemon_df = warehouse.dim_pokemon
    assignments = (
        cluster_stat_roles(pokemon_df, 6)
        .join(pokemon_df.select("pokemon_id", *STAT_COLUMNS), "pokemon_id")
        .toPandas()
    )
    profiles = assignments[list(STAT_COLUMNS)].div(
        assignments["base_stat_total"], axis=0
    )
    centroids = profiles.groupby(assignments["role"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert assignments["distance"].to_numpy() == pytest.approx(
        distances[assignments.index, assignments["role"]]
    )
    assert (distances.argmin(axis=1) == assignments["role"]).mean() >= 0.95
    assert (assignments["distance"] ** 2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_battle_types_are_one_hot_encoded(spark, warehouse):
    chart = TypeChart(warehouse.type_matchups)
    types_df = make_df(
        spark,
        "type_1 string, type_2 string",
        [(name, None) for name in ("other", *chart.names)],
    )
    feature_rows = (
        types_df.withColumns(dict.fromkeys(STAT_COLUMNS, F.lit(1)))
        .select(features(chart))
        .collect()
    )
    assert (np.array([row[0][-19:] for row in feature_rows]) == np.eye(19)).all()


def test_viability_classifier_generalizes_without_leakage(warehouse):
    chart = TypeChart(warehouse.type_matchups)
    result = classify_viability(warehouse.dim_pokemon, warehouse.stage_usage, 6, chart)
    predictions = result.rows.toPandas()
    assert len(predictions) == warehouse.dim_pokemon.count()
    assert predictions["probability"].between(0, 1).all()
    test_set = predictions[predictions["is_test"]]
    positive_scores, negative_scores = (
        test_set[test_set["label"] == label]["probability"].to_numpy()
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc >= 0.7
    assert result.metrics["test_auc"] == pytest.approx(auc, abs=0.01)

    perturbed_df = warehouse.dim_pokemon.withColumn(
        "speed", F.expr("if(pokemon_id % 5 = 0, 999, speed)")
    )
    refit_result = classify_viability(perturbed_df, warehouse.stage_usage, 6, chart)
    before, after = (
        rows(fit.rows.where("NOT is_test"), "pokemon_id", "probability")
        for fit in (result, refit_result)
    )
    assert dict(after) == pytest.approx(dict(before), abs=1e-6)


def test_recommendations_beat_popularity_baseline(warehouse):
    metrics = partners.recommend_partners(warehouse.stage_teammates, 5).metrics
    assert metrics["model_hits"] > metrics["popularity_hits"]


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(partners, "PLACES_PER_PIECE", 4)
    rng = random.Random(8)
    names = [f"{letter}{i}" for letter in "ab" for i in range(15)]
    history = {
        (*rng.sample(names, 2), rng.choice(["2026-01", "2026-02"])) for _ in range(90)
    }
    history |= {("hub", name, "2026-01") for name in names[2:]} | {
        ("loner", "hermit", "2026-02")
    }
    held_out = {tuple(rng.sample(names, 2)) for _ in range(150)}
    edges = [edge(a, b, 1, month) for a, b, month in history] + [
        edge(a, b, 1) for a, b in held_out
    ]
    edges += [edge("a0", "a0", 1, "2026-05"), edge("a0", "a1", 0, "2026-05")]

    months_by_pair = Counter((source, target) for source, target, _ in history)
    train_rows = [("gen9ou", *pair, count) for pair, count in months_by_pair.items()]
    train_df = make_df(
        spark,
        "tier string, pokemon_name string, teammate_name string, months bigint",
        train_rows,
    )
    labels = dict(rows(partners.fit_communities(train_df), "node", "label"))
    in_degree = Counter(target for _, target, _ in history)
    expected = []
    for source in sorted({source for source, _ in months_by_pair}):
        community_counts = Counter(
            b for a, b, _ in history if labels.get(a, a) == labels.get(source, source)
        )
        candidates = [
            name
            for name in in_degree
            if name != source and (source, name) not in months_by_pair
        ]
        ranked = sorted(
            (
                -(community_counts[name] + in_degree[name] / len(history))
                / (community_counts.total() + 1),
                name,
            )
            for name in candidates
        )
        for rank, (negated_score, name) in enumerate(ranked[:5], start=1):
            expected.append(
                (
                    "gen9ou",
                    source,
                    rank,
                    name,
                    -negated_score,
                    (source, name) in held_out,
                )
            )

    assert (
        rows(partners.recommend_partners(make_df(spark, RAW_TEAMMATES, edges), 5).rows)
        == expected
    )
