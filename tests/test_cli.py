import pytest

from tests import awkward
from tests.comparison import rows
from tests.samples import write_tables
from tierlens.cli import main


@pytest.fixture
def landing(tmp_path):
    return write_tables(tmp_path / "landing", awkward.TABLES)


def test_builds_warehouse_and_queries_marts_end_to_end(
    spark, landing, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = [
        "--landing",
        landing,
        *warehouse_args,
        "--run-time",
        "2026-05-07T06:00",
    ]
    assert main(["load-catalog", *load_args, "--endpoint", "pokemon"], spark) == 0
    assert main(["refresh", *load_args], spark) == 1
    assert "FAILED unique on stage_pokemon.pokemon_id: 1" in capsys.readouterr().out

    statement = "SELECT generation, count(*) AS entities FROM fct_usage JOIN dim_tiers USING (tier_key) GROUP BY ALL"
    assert (
        main(
            ["sql", statement, *warehouse_args, "--output", str(tmp_path / "answer")],
            spark,
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(8, 4), (9, 4)]


def test_query_parameters_are_converted_to_their_types(spark, landing, tmp_path):
    main(
        [
            "query",
            "top_moves",
            "name=Alpha",
            "k=1",
            "--warehouse",
            landing,
            "--output",
            str(tmp_path / "best"),
        ],
        spark,
    )
    assert rows(spark.read.parquet(str(tmp_path / "best")), "move_name") == [
        ("Cinder Jab",)
    ]


def test_unknown_parameter_error_lists_valid_parameters(spark, landing):
    with pytest.raises(SystemExit, match="It takes: tier, k"):
        main(["query", "meta_shifts", "month=2026-03", "--warehouse", landing], spark)


def test_stream_can_consume_output_of_another_stream(spark, landing, tmp_path):
    raw_dir = str(tmp_path / "raw")
    live_dir = str(tmp_path / "live")
    assert (
        main(["stream", "snapshots", "--source", landing, "--output", raw_dir], spark)
        == 0
    )
    assert (
        main(
            ["stream", "usage-movers", "--source", raw_dir, "--output", live_dir], spark
        )
        == 0
    )
    assert spark.read.parquet(f"{live_dir}/mover_revisions.parquet").count() == 16
