"""Invariants that hold for any input, checked on the generated tables."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import rows
from tierlens import Warehouse
from tierlens.analytics.coverage import roster_type_coverage
from tierlens.sources.tables import RAW_TABLES, TEAM_ROSTERS


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    return Warehouse.at(spark, str(data_root / "sf0.001"))


def test_models_are_invariant_to_duplicated_and_reordered_raw_rows(
    spark, warehouse, tmp_path
):
    for table in RAW_TABLES:
        original = pq.read_table(warehouse.raw.path(table))
        shuffled_indices = random.Random(11).sample(
            [*range(original.num_rows)] * 2, 2 * original.num_rows
        )
        pq.write_table(
            original.take(shuffled_indices), tmp_path / f"{table.name}.parquet"
        )
    reloaded = Warehouse.at(spark, str(tmp_path))
    for model in (
        "fct_usage",
        "fct_moveset",
        "teammate_pairs",
        "movepool",
        "type_matchups",
    ):
        assert rows(reloaded.model(model)) == rows(warehouse.model(model))


def test_usage_deltas_sum_to_net_change(warehouse):
    error_expr = "abs(sum(usage_pct_delta) - (max_by(usage_pct, month) - min_by(usage_pct, month))) AS gap"
    errors_df = warehouse.usage_trends.groupBy("tier", "pokemon_name").agg(
        F.expr(error_expr)
    )
    assert errors_df.agg(F.max("gap")).first()[0] < 1e-12


def test_adding_a_member_never_lowers_coverage(warehouse):
    def get_coverage_by_team(teams_df):
        coverage_df = roster_type_coverage(
            teams_df, warehouse.dim_pokemon, warehouse.type_matchups
        )
        return dict(rows(coverage_df, "team_id", "super_effective"))

    df = warehouse.raw.read(TEAM_ROSTERS)
    full = get_coverage_by_team(df)
    partial = get_coverage_by_team(df.withColumn("members", F.slice("members", 1, 2)))
    assert all(full[team_id] >= partial[team_id] for team_id in full)
    assert full != partial
