"""Run streaming queries as restartable micro-batches using ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens import scratch
from tierlens.sources.store import TableStore
from tierlens.sources.tables import Table

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its target store.

    ``may_be_replay`` marks the first batch of a run, the only one that may already have been fully or partly processed.
    """

    arrived: DataFrame
    number: int
    may_be_replay: bool
    target: TableStore
    scratch_folder: str

    @cached_property
    def rows(self) -> DataFrame:
        """The batch's rows, materialized on first access."""
        return self.keep("rows", self.arrived)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse and to give the planner size statistics. The next batch overwrites the files."""
        path = f"{self.scratch_folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.target.spark.read.schema(df.schema).parquet(path)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table exactly once, tagging them with this batch's ID in a ``batch_id`` column."""
        table = with_batch_id(table)
        df = df.withColumn("batch_id", F.lit(self.number).cast("long"))
        if self.may_be_replay:
            self.target.append_once(
                table, df, this_load=F.col("batch_id") == self.number
            )
        else:
            self.target.append(table, df)


def with_batch_id(table: Table) -> Table:
    """Return the table definition with a ``batch_id`` column added. Readers whose schema omits it are unaffected."""
    return replace(table, columns={**table.columns, "batch_id": "bigint"})


def start(
    name: str,
    stream_df: DataFrame,
    target: TableStore,
    on_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, checkpointing under ``target``.

    With an ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes available data and stops.
    Late rows are always accepted, so state is never evicted. Uses RocksDB unless the session configures a state store.
    """
    conf = stream_df.sparkSession.conf
    conf.set(
        STATE_STORE_SETTING, conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    )
    scratch_dir = scratch.create_scratch_dir(target.spark)
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        on_batch(MicroBatch(batch_df, batch_id, is_first_batch, target, scratch_dir))
        is_first_batch = False

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target.root}/{name}.checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
