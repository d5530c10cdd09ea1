"""Scratch storage that is shared by all executors and survives executor failure."""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tierlens.filesystem import NewFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, NewFolder] = WeakKeyDictionary()
_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar("trackers", default=())


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared checkpoint directory. It is removed when the application exits."""
    return _allocate_scratch_dir(spark).path


def materialize(df: DataFrame, partition_columns: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Parquet is used instead of a checkpoint because it gives the join planner size statistics and supports column
    pruning. ``partition_columns`` come last in the result, and filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    scratch_dir = _allocate_scratch_dir(spark)
    df.write.partitionBy(*partition_columns).parquet(f"{scratch_dir.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows")
    _scratch_dir_by_df[materialized_df] = scratch_dir
    for tables in _trackers.get():
        tables.append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics on it, e.g. for a loop's convergence check."""
    materialized_df = materialize(df)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).first(), strict=True)
    )


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if scratch_dir := _scratch_dir_by_df.pop(table, None):
            scratch_dir.remove()


@contextmanager
def tracked_tables() -> Iterator[list[DataFrame]]:
    """Track the tables that the current thread materializes inside the ``with`` block.

    An operator cannot release tables that its lazy result depends on. The caller can, after writing that result.
    """
    tables: list[DataFrame] = []
    token = _trackers.set((*_trackers.get(), tables))
    try:
        yield tables
    finally:
        _trackers.reset(token)


def _allocate_scratch_dir(spark: SparkSession) -> NewFolder:
    scratch_dir = NewFolder(spark, _resolve_checkpoint_dir(spark))
    scratch_dir.remove_at_exit()
    return scratch_dir


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        temp_dir = NewFolder(spark, f"file://{tempfile.gettempdir()}")
        temp_dir.remove_at_exit()
        sc.setCheckpointDir(temp_dir.path)
        return sc.getCheckpointDir()
