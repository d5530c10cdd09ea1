"""Evaluate all of a model's checks in a single pass.

Each row is exploded into (check index, value) pairs for the checks that apply to it. All not-null checks share one
bitmask value, with a bit per column. A single aggregation counts the pairs, and each check's failures are derived from
those counts alone. Models are checked concurrently.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.keys import pack_key
from tierlens.quality.rules import Expectations
from tierlens.session import run_concurrently

logger = logging.getLogger(__name__)

ModelResolver = Callable[[str], DataFrame]

# The aggregate column that holds the failure count for each check type.
_FAILURE_METRICS = {
    "unique": "repeated_values",
    "accepted_values": "values",
    "relationships": "rows",
}


class CheckResult(NamedTuple):
    """The failure count of one check and the row count of the checked model."""

    model: str
    column_name: str
    check_name: str
    failures: int
    model_rows: int


@dataclass(frozen=True)
class QualityReport:
    """The results of all checks, including those that passed."""

    results: Sequence[CheckResult]

    @property
    def failed(self) -> list[CheckResult]:
        """The checks with at least one failure."""
        return [result for result in self.results if result.failures]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        return spark.createDataFrame(
            pa.Table.from_pylist([result._asdict() for result in self.results])
        )


class _Check(NamedTuple):
    column: str
    kind: str
    evidence: Column
    parent: tuple[str, str] | None = None


def quality_report(
    spark: SparkSession, model: ModelResolver, expectations: Iterable[Expectations]
) -> QualityReport:
    """Run every check on the models that ``model`` resolves by name, and log a summary.

    Not-null and relationship checks count rows; unique and accepted-values checks count distinct values.
    """
    model_results = run_concurrently(
        spark, (partial(_check_model, model, expected) for expected in expectations)
    )
    report = QualityReport([result for results in model_results for result in results])
    level = logging.INFO if report.passed else logging.WARNING
    logger.log(
        level, "%d of %d quality checks failed", len(report.failed), len(report.results)
    )
    return report


def _check_model(model: ModelResolver, expected: Expectations) -> list[CheckResult]:
    required_cols = (*expected.keys, *expected.not_null)
    checks = list(_build_value_checks(expected))
    metrics = {
        row.check: row.asDict()
        for row in _aggregate_check_counts(
            model, expected.model, required_cols, checks
        ).collect()
    }
    null_counts = metrics.get(len(checks), {})
    failures = [
        (column, "not_null", null_counts.get(f"null_{bit}", 0))
        for bit, column in enumerate(required_cols)
    ]
    for index, check in enumerate(checks):
        failures.append(
            (
                check.column,
                check.kind,
                metrics.get(index, {}).get(_FAILURE_METRICS[check.kind], 0),
            )
        )
    return [
        CheckResult(expected.model, *failure, null_counts.get("rows", 0))
        for failure in failures
    ]


def _build_value_checks(expected: Expectations) -> Iterator[_Check]:
    """Yield each check that needs distinct values, with its value expression (null for rows the check ignores)."""
    for column in expected.keys:
        yield _Check(column, "unique", _cast_to_string(column))
    for column, accepted_values in expected.accepted_values.items():
        yield _Check(
            column,
            "accepted_values",
            F.when(~F.col(column).isin(*accepted_values), _cast_to_string(column)),
        )
    for column, parent in expected.relationships.items():
        yield _Check(column, "relationships", _cast_to_string(column), parent)


def _aggregate_check_counts(
    model: ModelResolver,
    name: str,
    required_cols: Sequence[str],
    checks: Sequence[_Check],
) -> DataFrame:
    """Return at most one row of counts per check, plus one with the model's row count and per-column null counts."""
    null_mask = " + ".join(
        [
            "0",
            *(
                f"if(`{column}` IS NULL, {1 << bit}, 0)"
                for bit, column in enumerate(required_cols)
            ),
        ]
    )
    values = F.array(
        *(check.evidence for check in checks), F.expr(f"string({null_mask})")
    )
    values_df = model(name).select(
        F.posexplode(values).alias("check", "value"), F.lit(False).alias("is_parent")
    )
    for index, check in enumerate(checks):
        if check.parent:
            parent, column = check.parent
            values_df = values_df.union(
                model(parent).select(F.lit(index), _cast_to_string(column), F.lit(True))
            )
    agg_exprs = [
        "sum(rows) AS rows",
        "count(*) AS values",
        "count_if(rows > 1) AS repeated_values",
    ]
    for bit in range(len(required_cols)):
        agg_exprs.append(
            f"sum(if(check = {len(checks)}, rows * getbit(bigint(value), {bit}), 0)) AS null_{bit}"
        )
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy("check", *pack_key("value"))
        .agg(F.expr("count(*) AS rows"), F.expr("max(is_parent) AS has_parent"))
        .filter("NOT has_parent")
        .groupBy("check")
        .agg(*map(F.expr, agg_exprs))
    )


def _cast_to_string(column: str) -> Column:
    return F.expr(f"cast(`{column}` AS string)")
