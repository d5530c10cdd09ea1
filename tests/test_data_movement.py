"""Test what queries shuffle, materialize and broadcast. All rows are synthetic."""

import re
from itertools import permutations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparison import rows
from tests.samples import (
    battle_type_row,
    load_timestamp,
    edge,
    entity,
    make_df,
    move,
    snapshot_row,
    usage,
    write_tables,
)
from tierlens.functions import keys
from tierlens.jobs import incremental
from tierlens.jobs.build import build_marts, mart_summary
from tierlens.operators import gathering
from tierlens.operators.graphs.centrality import pagerank
from tierlens.plans.marts import FCT_MOVESET
from tierlens.plans.warehouse import SHARED_STAGING, Warehouse
from tierlens.quality.report import quality_report
from tierlens.quality.rules import Expectations
from tierlens.registry import discover_queries
from tierlens.session import clone_session
from tierlens.sources.store import TableStore
from tierlens.sources.tables import RAW_TEAMMATES

QUERIES = discover_queries()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MONTHS = ("2026-02", "2026-03")
EDGES = [
    edge(
        source,
        target,
        9 if (source in "ABC") == (target in "ABC") else 1,
        month,
        loaded=loaded,
    )
    for loaded, month in enumerate(MONTHS)
    for source, target in (*permutations("ABC", 2), *permutations("DEF", 2), "AD", "EB")
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows_by_table = {
        "raw_teammates": EDGES,
        "raw_usage": [usage(name, month, 0.5) for name in "ABCDEF" for month in MONTHS],
        "raw_movesets": [snapshot_row({"A": {"Moves": {"Tackle": 1, "Leaf Cut": 2}}})],
        "raw_pokemon": [entity(1, "a", moves=["tackle"])],
        "raw_moves": [move(1, "tackle"), move(2, "leaf-cut")],
        "raw_types": [battle_type_row(1, "ember")],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)


def plan_of(result: DataFrame) -> str:
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(*dfs: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plans."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", "\n".join(map(plan_of, dfs)), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet during the test."""
    written_dfs = []

    def record_write(writer, *args, original_write=DataFrameWriter.parquet):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def test_move_legality_does_not_broadcast_exploded_documents(spark, folder):
    flagged_df = QUERIES["move_legality"](spark, folder)
    assert "Broadcast" not in plan_of(flagged_df)
    assert rows(flagged_df, "pokemon_name", "move_name", "fact_rows") == [
        ("a", "leaf-cut", 1)
    ]


def test_large_deltas_merge_in_one_shuffle_and_compact_in_two(spark, store, written):
    table = incremental.CURRENT_TEAMMATES
    for rate, targets in enumerate(("BCD", "CD", "DE")):
        batch = [edge("A", target, rate, loaded=rate) for target in targets]
        incremental.merge_teammates(
            store, make_df(spark, RAW_TEAMMATES, batch), str(rate)
        )
    expected = [("B", 0), ("C", 1), ("D", 2), ("E", 2)]
    assert len(get_shuffle_columns(store.read(table))) == 1
    assert rows(store.read(table), "teammate_name", "usage_rate") == expected

    store.compact(table)
    assert len(get_shuffle_columns(written[-1])) == 2
    assert rows(store.read(table), "teammate_name", "usage_rate") == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_copartitioned_lookup_matches_join_and_shuffles_each_side_once(spark, how):
    spark = gathering.copartitioned_session(spark)
    join_keys = [("a", 1), ("a", 2), ("b", 1), ("a", None), (None, 1)]
    facts_df = make_df(
        spark, "scope string, key int", [*join_keys, *join_keys, ("c", 1)]
    )
    lookup_df = make_df(
        spark, "scope string, key bigint", [*join_keys, ("d", 1)]
    ).selectExpr("*", "nullif(key, 2) AS value")
    partitioning = gathering.ScopePartitioning.fitted(facts_df, ["scope"])
    joined_df = partitioning.lookup(
        partitioning.gather(facts_df), lookup_df, ["scope", "key"], how
    )
    assert len(get_shuffle_columns(joined_df.groupBy("scope", "key").count())) == 2
    assert rows(joined_df) == rows(facts_df.join(lookup_df, ["scope", "key"], how))


def test_scope_partitioning_is_skipped_for_oversized_scope(spark, monkeypatch):
    monkeypatch.setattr(gathering, "MAX_ROWS_PER_SCOPE", 9)
    skewed_df = spark.range(20).selectExpr("least(id, 10) AS scope")
    assert (
        gathering.ScopePartitioning.fitted(skewed_df, ["scope"])
        == gathering.UNPARTITIONED
    )


def test_archetypes_shuffle_edges_once(spark, folder, written):
    archetypes_df = QUERIES["team_archetypes"](spark, folder)
    assert (
        sum(
            {"pokemon_name", "teammate_name"} <= columns
            for columns in get_shuffle_columns(*written)
        )
        == 1
    )
    assert rows(archetypes_df, "month", "core") == [
        (month, list(core)) for month in MONTHS for core in ("ABC", "DEF")
    ]


def test_monthly_archetype_votes_are_aggregated_within_edge_partitions(spark, folder):
    members_df = QUERIES["archetype_members"](spark, folder)
    assert not any(
        {"node", "neighbour"} <= columns or {"node", "wanted"} <= columns
        for columns in get_shuffle_columns(members_df)
    )
    assert rows(members_df, "pokemon_name", "archetype") == sorted(
        [*zip("ABCDEF", "AAADDD", strict=True)] * 2
    )


def test_entity_changes_archetype_in_month_its_edge_weights_shift(spark, tmp_path):
    teams = {
        "2026-01": ("ABC", "DEF"),
        "2026-02": ("ABC", "DEF"),
        "2026-03": ("ABC", "DEF"),
        "2026-04": ("AB", "CDEF"),
    }
    edges = [
        edge(
            source,
            target,
            9 if (source in first_team) == (target in first_team) else 1,
            month,
        )
        for month, (first_team, _) in teams.items()
        for source, target in permutations("ABCDEF", 2)
    ]
    usage_rows = [usage(name, month, 0.5) for name in "ABCDEF" for month in teams]
    archetypes_df = QUERIES["team_archetypes"](
        spark, write_tables(tmp_path, {"raw_teammates": edges, "raw_usage": usage_rows})
    )
    assert rows(archetypes_df, "month", "core") == [
        (month, list(core)) for month, cores in teams.items() for core in cores
    ]


def test_fact_surrogate_keys_are_added_after_last_shuffle(
    spark, folder, store, written
):
    marts = build_marts(TableStore(spark, folder), store)
    assert not any(
        name.endswith("_key")
        for columns in get_shuffle_columns(*written)
        for name in columns
    )
    assert rows(marts.fct_moveset, "move_key") == rows(marts.dim_moves, "move_key")
    assert set(rows(marts.fct_usage, "pokemon_key")) == {
        (None,),
        *rows(marts.dim_pokemon, "pokemon_key"),
    }


def test_streamed_pair_aggregation_scales_partitions_with_row_count(
    spark, folder, written, monkeypatch
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 1)
    pairs_df = QUERIES["stream_teammate_pairs"](spark, folder)
    input_count = len(EDGES) + 12
    edges_loaded_with_usage = len(EDGES) // 2
    for df, expected_partitions in (
        (written[-1], input_count),
        (pairs_df, edges_loaded_with_usage),
    ):
        plan_details = plan_of(df).partition("\n\n")[2]
        match = re.search(r"(\d+)\), REPARTITION_BY_NUM", plan_details)
        assert (
            match
            and int(match[1]) == expected_partitions
            and match.start() < plan_details.index("partial_max")
        )
    assert pairs_df.count() == edges_loaded_with_usage


def test_rollback_semi_joins_edges_on_snapshot_keys(spark, folder, written):
    changes_df = QUERIES["load_rollback"](spark, folder, [load_timestamp(1)])
    semi_join_keys = re.findall(
        r"Right keys (.*)\nJoin type: LeftSemi", "".join(map(plan_of, written))
    )
    assert semi_join_keys and all(
        join_keys.startswith("[3]") for join_keys in semi_join_keys
    ), "tier, month and their hash"
    assert rows(changes_df, "model", "action") == [("stage_teammates", "deleted")] * (
        len(EDGES) // 2
    )


def test_shared_staging_is_stored_without_ids_and_pair_checks_need_no_shuffle(
    spark, folder, written
):
    baseline = Warehouse.at(spark, folder)
    materialized = Warehouse.at(spark, folder).store_staged(*SHARED_STAGING)
    assert len(written) == 2 and not any(
        name.endswith("_id") for df in written for name in df.columns
    )
    assert not get_shuffle_columns(
        materialized.teammate_pairs.select("teammate_id", "co_occurrence_rate")
    )
    for name in (*SHARED_STAGING, "teammate_pairs"):
        assert rows(materialized.model(name)) == rows(baseline.model(name))


def test_published_views_reuse_one_edge_shuffle_by_snapshot(spark, folder, monkeypatch):
    executed_plans = []

    def record_plan(result, original_collect=type(spark.range(0)).collect):
        collected_rows = original_collect(result)
        executed_plans.append(
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        return collected_rows

    monkeypatch.setattr(type(spark.range(0)), "collect", record_plan)
    counts_df = QUERIES["publish_models"](spark, folder, load_timestamp(1))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*teammate_name", "".join(executed_plans)
            )
        )
        == 3
    )
    teammate_counts = rows(
        counts_df.filter("model LIKE '%teammate%'"),
        "rows_published",
        "rows_after_append",
    )
    assert teammate_counts == [(len(EDGES) // 2, len(EDGES))] * 2


def test_pairs_shuffle_edges_once_when_usage_is_not_broadcast(spark, folder):
    pairs_df = QUERIES["teammate_pairs"](clone_session(spark, NO_BROADCASTS), folder)
    assert (
        sum(
            {"pokemon_name", "teammate_name"} <= columns
            for columns in get_shuffle_columns(pairs_df)
        )
        == 1
    )
    assert rows(pairs_df, "pokemon_usage_pct", "teammate_usage_pct") == [
        (0.5, 0.5)
    ] * len(EDGES)


def test_recommendations_do_not_shuffle_candidates_and_match_oversized_tier_fallback(
    spark, folder, written, monkeypatch
):
    copartitioned_rows = rows(
        QUERIES["teammate_recommendations"](clone_session(spark, NO_BROADCASTS), folder)
    )
    assert not any(
        {"pokemon_name", "place"} <= columns
        for columns in get_shuffle_columns(*written)
    )
    assert len(copartitioned_rows) == 16

    monkeypatch.setattr(gathering, "MAX_ROWS_PER_SCOPE", 1)
    assert (
        rows(QUERIES["teammate_recommendations"](spark, folder)) == copartitioned_rows
    )


def test_keys_are_validated_as_binary_without_collisions(spark):
    key = "0123456789abcdef" * 2
    key_values = [
        key,
        key,
        key.upper(),
        key + "\n",
        key[1:],
        "0" + key,
        "",
        "x",
        "x",
        None,
    ]
    model_df = make_df(spark, "id string", zip(key_values))
    assert (
        rows(model_df.select(*keys.pack_key("id")).filter("digest IS NOT NULL"))
        == [(None, bytes.fromhex(key))] * 2
    )
    report = quality_report(
        spark, lambda _: model_df, [Expectations("model", keys=["id"])]
    )
    assert [result[2:] for result in report.results] == [
        ("not_null", 1, 10),
        ("unique", 2, 10),
    ]


def test_pagerank_does_not_broadcast_scores(spark, written):
    ring_df = spark.range(5).selectExpr(
        "id AS source", "(id + 1) % 5 AS target", "1 AS weight"
    )
    assert [score for (score,) in rows(pagerank(ring_df), "score")] == pytest.approx(
        [0.2] * 5
    )
    assert not any("Broadcast" in plan_of(df) for df in written)


def test_team_search_does_not_shuffle_bidirectional_edges(spark, folder, written):
    teams_df = QUERIES["balanced_team_search"](spark, folder)
    assert not any(
        "gain" in columns for columns in get_shuffle_columns(teams_df, *written)
    )
    assert rows(teams_df, "month", "members") == [
        (month, list("ABCDEF")) for month in MONTHS
    ]


def test_mart_summary_counts_keys_as_binary_and_reports_them_as_strings(spark, folder):
    warehouse = Warehouse.at(spark, folder)
    summary_df = mart_summary(warehouse).filter("mart = 'fct_usage'")
    usage_keys = [key for (key,) in rows(warehouse.fct_usage, "usage_key")]
    assert "unhex" in plan_of(summary_df)
    assert rows(summary_df, "distinct_keys", "min_key", "max_key") == [
        (12, min(usage_keys), max(usage_keys))
    ]


def test_stored_fact_table_is_much_smaller_than_its_uncompressed_keys(spark, store):
    keys_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS moveset_key", "'2026-03' AS month"
    )
    store.replace(
        FCT_MOVESET,
        make_df(spark, FCT_MOVESET, []).unionByName(keys_df, allowMissingColumns=True),
    )
    assert store.size(FCT_MOVESET) < 20 * store.read(FCT_MOVESET).count() == 400_000
