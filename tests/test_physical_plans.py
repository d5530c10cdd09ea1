"""Test the physical plan properties that determine whether the queries scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import CATALOG_URL, edge, make_df, usage
from tierlens.analytics import moves
from tierlens.operators.joins import lookup
from tierlens.plans.warehouse import MODELS, SHARED_STAGING, Warehouse
from tierlens.registry import discover_queries
from tierlens.sources import catalog
from tierlens.sources.store import TableStore
from tierlens.sources.tables import CATALOG_RESPONSES, RAW_TEAMMATES, RAW_USAGE

QUERIES = discover_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, data_root, explain):
    return lambda name, session=spark: explain(
        QUERIES[name](session, str(data_root / "sf0.001"))
    )


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled and very low AQE skew join thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.mark.parametrize(
    "name",
    [
        *MODELS,
        "snapshot_manifest",
        "roster_threats",
        "similar_movepools",
        "evolution_tree",
    ],
)
def test_no_python_udf_cross_join_or_forced_broadcast(plan, without_broadcasts, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast", plan(name, without_broadcasts)
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(
    without_broadcasts, explain
):
    ids_df = without_broadcasts.range(0, 60_000, numPartitions=8)
    fact_df = ids_df.selectExpr("if(id % 3 = 0, id, 0) AS key", "md5(string(id))")
    dimension_df = (
        without_broadcasts.range(100).groupBy(F.expr("id % 50 AS key")).count()
    )
    joined_df = lookup(fact_df, dimension_df, ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain(joined_df)


def test_deduplication_and_top_n_reduce_rows_before_shuffle(plan):
    assert "partial_max" in plan("stage_teammates")
    assert re.search(r"row_number\(\), 20, Partial", plan("meta_shifts_all_tiers"))


def test_scans_use_predicate_pushdown_and_column_pruning(plan, monkeypatch):
    monkeypatch.setattr(moves, "materialize", lambda df: df)
    assert "EqualTo(tier,gen9ou)" in plan("meta_shifts")
    assert "EqualTo(month,2026-03)" in plan("top_moves")
    assert "ReadSchema: struct<tier:string>" in plan("dim_tiers")
    assert "payload" not in plan("snapshot_manifest")


@pytest.mark.parametrize("name", ["top_moves", "type_coverage"])
def test_catalog_documents_are_filtered_before_deduplication(plan, name):
    plan_details = plan(name).partition("\n\n")[2]
    assert plan_details.index("LeftSemi") < plan_details.index(
        "partial_max(struct(ingested_at"
    )


def test_catalog_load_shuffles_only_required_response_bodies(spark, data_root, explain):
    responses_df = TableStore(spark, str(data_root / "sf0.001")).read(CATALOG_RESPONSES)
    crawl_plan = explain(
        catalog.classify_responses(catalog.prune_resource_bodies(responses_df))
    ).partition("\n\n")[2]
    assert crawl_plan.index("END AS body") < crawl_plan.index("Exchange")

    stubs_df = make_df(
        spark,
        "endpoint string, source_url string",
        [("move", f"{CATALOG_URL}/move/1/")],
    )
    load_plan = explain(
        catalog.classify_resource_stubs(stubs_df, responses_df)
    ).partition("\n\n")[2]
    assert (
        load_plan.index("LeftSemi")
        < load_plan.index("partial_max(struct(fetched_at")
        < load_plan.index("from_json")
    )


def test_models_reuse_materialized_staging_tables(spark, data_root):
    warehouse = Warehouse.at(spark, str(data_root / "sf0.001")).store_staged(
        *SHARED_STAGING
    )
    for name in (*SHARED_STAGING, "usage_trends", "teammate_pairs", "fct_usage"):
        assert not any(
            re.search("raw_usage|raw_teammates", path)
            for path in warehouse.model(name).inputFiles()
        )


def test_month_partitions_are_pruned(spark, store, explain):
    store.append(RAW_USAGE, make_df(spark, RAW_USAGE, [usage("A", "2026-03", 1)]))
    store.append(RAW_TEAMMATES, make_df(spark, RAW_TEAMMATES, [edge("A", "B", 1)]))
    query_plan = explain(QUERIES["top_team"](spark, store.root))
    assert (
        len(re.findall(r"PartitionFilters: .*2026-03", query_plan))
        == query_plan.count("Location:")
        == 3
    )


def test_documents_are_parsed_once_and_shredded_without_extra_shuffle(plan):
    assert plan("stage_pokemon").count("from_json") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan("shred_usage"), re.MULTILINE)) == 1
