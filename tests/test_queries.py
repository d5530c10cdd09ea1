"""Run every registered query on generated, edge-case and empty tables, comparing with reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.comparison import assert_matches_sql, connect
from tests.samples import write_tables
from tierlens import crosscheck
from tierlens.registry import discover_queries

QUERIES = discover_queries()


def run_and_compare(spark: SparkSession, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    if name in crosscheck.definitions():
        assert_matches_sql(result_df, connect(Path(folder)), crosscheck.statement(name))
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, because planning dominates the runtime of small queries."""
    data_dirs = {
        "generated": str(data_root / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(10)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_and_compare, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
