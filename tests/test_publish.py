import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import awkward
from tests.comparison import rows
from tests.samples import make_df, usage, write_tables
from tierlens import TableStore, Warehouse
from tierlens.cli import main
from tierlens.filesystem import NewFolder
from tierlens.jobs import maintenance, publish
from tierlens.plans.warehouse import MODELS
from tierlens.session import run_concurrently
from tierlens.sources.tables import RAW_USAGE, Table
from tierlens.sources.versions import VersionedStore, VersionUnavailable

LEFT, RIGHT = (Table(name, {"id": "bigint"}) for name in ("left", "right"))


@pytest.fixture
def versions(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path / "published"))


def write_version_tables(version, *tables):
    for table in tables:
        version.store.replace(
            table,
            version.store.spark.range(
                version.number, version.number + 1, numPartitions=1
            ),
        )


def publish_next(versions, keep=2):
    with versions.next_version(keep) as version:
        write_version_tables(version, LEFT, RIGHT)
    return Path(version.store.root)


def read_version_ids(version):
    return [version.store.read(table).first().id for table in (LEFT, RIGHT)]


def test_publish_is_atomic_and_active_readers_keep_their_version(versions):
    first_path = publish_next(versions)
    first_df = versions.open().store.read(LEFT)
    with versions.next_version() as second_version:
        write_version_tables(second_version, LEFT)
        assert read_version_ids(versions.open()) == [1, 1]
        write_version_tables(second_version, RIGHT)
    assert read_version_ids(versions.open()) == [2, 2] and rows(first_df) == [(1,)]

    publish_next(versions)
    assert read_version_ids(versions.open()) == [3, 3] and read_version_ids(
        versions.open(2)
    ) == [2, 2]
    assert not first_path.exists() and versions.expired_folders() == []
    with pytest.raises(VersionUnavailable, match=r"no version 1. It keeps: \[2, 3\]"):
        versions.open(1)


def test_failed_or_conflicting_writer_publishes_nothing(versions):
    with pytest.raises(InterruptedError), versions.next_version() as failed_version:
        write_version_tables(failed_version, LEFT)
        raise InterruptedError
    with pytest.raises(VersionUnavailable):
        versions.open()
    with pytest.raises(FileExistsError), versions.next_version():
        committed_path = publish_next(versions)
    assert list(committed_path.parent.iterdir()) == [
        committed_path
    ] and read_version_ids(versions.open()) == [1, 1]


def test_expired_versions_from_previous_application_are_reported_not_deleted(
    versions, monkeypatch
):
    first_path = publish_next(versions)
    monkeypatch.setattr(NewFolder, "_made_here", {})
    publish_next(versions, keep=1)
    assert list(versions.kept()) == [2] and versions.expired_folders() == [
        str(first_path)
    ]


def test_published_models_match_warehouse_models(spark, tmp_path, store):
    maintenance.copy_tables(
        TableStore(spark, write_tables(tmp_path / "raw", awkward.TABLES)), store
    )
    publish.publish_models(store)
    reader_session = spark.newSession()
    warehouse = Warehouse(store)
    with pytest.raises(AnalysisException):
        reader_session.table("awkward_staging.stage_usage").count()
    definitions = publish.register_published_models(
        reader_session, store.root, "awkward_"
    )
    assert tuple(definition.model for definition in definitions) == MODELS

    def assert_model_matches(model, layer, materialization, _):
        name = f"awkward_{layer}.{model}"
        expected_df = warehouse.model(model)
        assert (
            reader_session.catalog.getTable(name).tableType
            == {"view": "VIEW", "table": "EXTERNAL"}[materialization]
        )
        assert sorted(reader_session.table(name).dtypes) == sorted(expected_df.dtypes)
        assert rows(reader_session.table(name), *expected_df.columns) == rows(
            expected_df
        ), name

    run_concurrently(
        spark, (lambda spec=spec: assert_model_matches(*spec) for spec in definitions)
    )


def test_views_are_live_marts_update_on_publish_and_both_are_visible_across_processes(
    spark, store, tmp_path
):
    statement = "SELECT month FROM staging.stage_usage UNION ALL SELECT 'fact ' || month FROM marts.fct_usage"
    assert main(["publish", "--warehouse", store.root], spark) == 0
    assert rows(spark.sql(statement)) == []
    store.append(
        RAW_USAGE, make_df(spark, RAW_USAGE, [usage("A", "007", 1), usage("A", "", 1)])
    )
    assert rows(spark.sql(statement)) == [("",), ("007",)]
    assert main(["publish", "--warehouse", store.root], spark) == 0
    assert ("fact 007",) in rows(spark.sql(statement))

    cli_args = [
        "sql",
        statement,
        "--published",
        "--warehouse",
        store.root,
        "--output",
        str(tmp_path / "answer"),
    ]
    script = f"import sys; sys.path[:0] = {sys.path!r}; from tierlens.cli import main; main({cli_args!r})"
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == rows(
        spark.sql(statement)
    )
