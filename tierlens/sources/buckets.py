"""Bucketed tables that can be aggregated and joined without a shuffle."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlens.filesystem import Location
from tierlens.session import clone_session
from tierlens.sources.tables import Table

# By default, Spark uses bucketing only when the join keys match the bucket columns exactly, not for a superset.
BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class BucketedStore:
    """A directory of tables that share the same bucket count and bucket columns, ``by``.

    The bucket count is persisted in the directory on first use, after which ``buckets`` is ignored. Spark stores
    bucketing metadata only in its catalog, so each table is registered as an external table on first use.
    """

    def __init__(
        self, spark: SparkSession, root: str, by: Sequence[str], buckets: int
    ) -> None:
        self.spark = clone_session(spark, BUCKETED_JOIN_SETTINGS)
        self.root = Location(spark, root).uri()
        self.by = by
        bucket_count_file = Location(spark, f"{root}/buckets.txt")
        if not bucket_count_file.exists():
            bucket_count_file.create_with(f"{buckets:d}")
        self.buckets = int(bucket_count_file.text())

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, writing one file per bucket. Only the new rows are shuffled."""
        df.select(*table.columns).repartition(self.buckets, *self.by).write.insertInto(
            self._entered(table)
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table with one partition per bucket."""
        table_name = self._entered(table)
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def file_count(self, table: Table) -> int:
        """Count the table's data files. Each append adds at most one file per bucket."""
        return sum(
            not name.startswith(("_", ".")) for name in self._folder(table).names()
        )

    def _folder(self, table: Table) -> Location:
        return Location(self.spark, f"{self.root}/{table.name}.parquet")

    def _entered(self, table: Table) -> str:
        table_dir = self._folder(table)
        table_dir.make_folder()
        layout_ddl = f"CLUSTERED BY ({', '.join(self.by)}) INTO {self.buckets} BUCKETS LOCATION {table_dir.sql()}"
        table_name = f"default.{table.name}_{hashlib.sha256(layout_ddl.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema}) USING parquet {layout_ddl}"
        )
        return table_name
