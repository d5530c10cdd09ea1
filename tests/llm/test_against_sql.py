"""Compare queries that have a plain SQL equivalent against DuckDB."""

import pytest

from tests.comparison import assert_matches_sql, connect
from tierlens import crosscheck
from tierlens.llm import queries


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_groups", "benchmark_contamination", "repeated_passage_removal"],
)
def test_query_matches_reference_sql(spark, data_root, name):
    sf_dir = data_root / "sf0.001"
    assert_matches_sql(
        getattr(queries, name)(spark, str(sf_dir)),
        connect(sf_dir),
        crosscheck.statement(name),
    )


def test_source_divergence_matches_dense_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    audit_df = queries.source_divergence(spark, str(sf_dir))
    assert_matches_sql(
        audit_df, connect(sf_dir), crosscheck.statement("source_divergence")
    )
