"""Repartition once by scope, such as snapshot or tier, so that later per-scope steps need no further shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators.joins import lookup
from tierlens.session import clone_session

MIN_ROWS_PER_TASK = 50_000
ROWS_PER_TASK = 500_000
MAX_ROWS_PER_SCOPE = 2_000_000

# Approximate lower bound on the Parquet size of a row with a few string and numeric columns.
STORED_BYTES_PER_ROW = 4


@dataclass(frozen=True)
class ScopePartitioning:
    """Hash partitioning by the ``scope`` columns into ``tasks`` partitions.

    After repartitioning, aggregations and windows whose keys include the scope need no further shuffle. The same holds
    for lookups in a ``copartitioned_session``. An empty scope disables repartitioning, so each step shuffles by its
    own keys.

    Do not union two DataFrames partitioned this way: Spark 4.1 assumes their partitions are aligned when planning, but
    does not always align them at execution.
    """

    scope: Sequence[str] = ()
    tasks: int = 0

    @classmethod
    def fitted(cls, rows: DataFrame, scope: Sequence[str]) -> Self:
        """Count ``rows`` to size the partitions. Disable repartitioning if any scope is too large for one task."""
        total_rows, max_scope_rows = (
            rows.groupBy(*scope).count().agg(F.sum("count"), F.max("count")).first()
        )
        if not total_rows or max_scope_rows > MAX_ROWS_PER_SCOPE:
            return cls()
        return cls(scope, tasks_for_rows(rows.sparkSession, total_rows))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by the scope columns, if any."""
        return rows.repartition(self.tasks, *self.scope) if self.scope else rows

    def lookup(
        self,
        partitioned_df: DataFrame,
        table: DataFrame,
        on: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Run ``lookup`` on join keys that include the scope, shuffling only ``table`` and preserving partitioning."""
        return lookup(
            partitioned_df,
            self.gather(table).hint("merge") if self.scope else table,
            on,
            how,
        )


UNPARTITIONED = ScopePartitioning()


def copartitioned_session(spark: SparkSession) -> SparkSession:
    """Clone the session, allowing shuffle-free joins of inputs co-partitioned on a subset of the join keys."""
    return clone_session(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses the available cores and keeps per-task memory bounded as the row count grows."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, 2 + rows // MIN_ROWS_PER_TASK
    )
    return max(min_tasks, math.ceil(rows / ROWS_PER_TASK))


def tasks_for_bytes(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate ``tasks_for_rows`` from the stored size of a narrow table whose row count is unknown."""
    return tasks_for_rows(spark, stored_bytes // STORED_BYTES_PER_ROW)
