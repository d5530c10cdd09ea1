"""Read and write Parquet tables under a common root directory."""

import json
import random
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tierlens import scratch
from tierlens.filesystem import Location, NewFolder
from tierlens.operators.gathering import tasks_for_bytes
from tierlens.operators.joins import lookup
from tierlens.sources.deltas import (
    SEQUENCE_COLUMN,
    DeltaLog,
    find_compaction_start,
    get_latest_delta_rows,
)
from tierlens.sources.tables import SNAPSHOT_KEY, Table

TIER_BUCKET = "tier_bucket"
COMMIT_MARKER = "_COMPLETE"
MONTH_PARTITION_PREFIX = "month="
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Deltas are compacted into the base table once they reach this fraction of the table's size in bytes.
COMPACTION_RATIO = 0.2


@dataclass(frozen=True)
class TableStore:
    """A directory of Parquet tables. Assumes a single writer per table at a time.

    ``tier_buckets`` is the number of buckets per month for new tier-partitioned tables. An existing table keeps its
    bucket count until ``rebucket`` changes it. Merge-on-read tables are compacted when they exceed ``max_deltas``.
    """

    spark: SparkSession
    root: str
    tier_buckets: int = 4
    max_deltas: int = 16

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in the cluster's shared scratch directory, scoped to the application's lifetime."""
        return cls(spark, scratch.create_scratch_dir(spark))

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self._readable_path(table)).exists()

    def is_complete(self, table: Table) -> bool:
        """Return whether the table has the commit marker written by ``replace``."""
        return Location(
            self.spark, f"{self._readable_path(table)}/{COMMIT_MARKER}"
        ).exists()

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.append(table, self._no_rows(table))

    def size(self, table: Table) -> int:
        """Return the table's size in bytes."""
        return Location(self.spark, self._readable_path(table)).size()

    def describe_in_files(self, table: Table) -> None:
        """Ensure the table's schema can be inferred from its files, regardless of current or future contents.

        An empty file in a non-numeric month partition supplies the columns and makes ``month`` infer as a string.
        """
        self.create(table)
        if table.by_month and self._has_only_month_folders(table):
            self._no_rows(table).drop("month").write.mode("ignore").parquet(
                f"{self.path(table)}/{MONTH_PARTITION_PREFIX}none"
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self._rows(table)

    def read_months(self, table: Table, months: Collection[str]) -> DataFrame:
        """Read the given months via ``read_for_update``, pruning all other month partitions."""
        return self.read_for_update(table).filter(F.col("month").isin(list(months)))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        # Spark puts partition columns last. A stream started before the first partition exists must use that order.
        reordered_columns = dict(
            sorted(table.columns.items(), key=lambda column: column[0] == "month")
        )
        reader = self.spark.readStream.schema(
            Table(table.name, reordered_columns).schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(table)
        if Location(self.spark, path).is_file():
            # The streaming file source accepts a directory or a glob, but not the path of a single file.
            path = f"{self.root}/{{{table.name}}}.parquet"
        return _restore_declared_schema(reader.parquet(path), table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Nothing is appended if a required value is null."""
        # With the default attempt ID, the commit would also include task output left by a killed application.
        attempt_id = random.randrange(1, 2**31)
        writer = self._writer(table, rows).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.path(table))

    def append_once(self, table: Table, rows: DataFrame, this_load: Column) -> None:
        """Append idempotently, skipping rows already written by a previous attempt at the same load.

        ``this_load`` is a predicate matching the rows that a previous attempt would have written.
        """
        if self.exists(table):
            existing_df = self.read(table).filter(this_load)
            if not existing_df.isEmpty():
                rows = rows.select(*table.columns).exceptAll(existing_df)
        self.append(table, rows)

    def replace(self, table: Table, rows: DataFrame, is_arranged: bool = False) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        The rows are staged and swapped in by renaming, so the table is unchanged until the write completes. The
        previous contents are retained under ``<name>.versions`` for rollback until cleaned up externally. Set
        ``is_arranged`` to skip the shuffle and sort when ``arranged`` has already been applied.
        """
        self._replace(
            table, rows, self._buckets(table) if table.by_tier else None, is_arranged
        )

    def rebucket(self, table: Table, buckets: int) -> None:
        """Rewrite a tier-partitioned table, including its deltas, with a new number of buckets per month."""
        self._replace(table, self.read_for_update(table), buckets)

    def replace_months(
        self, table: Table, rows: DataFrame, months: Collection[str]
    ) -> None:
        """Overwrite the given months with ``rows``, which may be derived from the table itself.

        Any of these months with no new rows is cleared. The rows are staged in a single write and swapped in one
        partition at a time. If the application crashes, the next update completes the swap. Replaced partitions are
        retained under ``<name>.swaps`` until cleaned up externally.
        """
        if not months:
            return
        self._finish_interrupted_update(table)
        if not self._has_only_month_folders(table):
            other_months_df = self.read(table).filter(
                ~F.col("month").isin(list(months))
            )
            self.replace(
                table, other_months_df.unionByName(rows.select(*table.columns))
            )
            return
        with NewFolder(self.spark, self._beside(table, "swaps")) as swap_dir:
            self._writer(table, rows).parquet(f"{swap_dir.path}/new")
        target_partitions = {
            MONTH_PARTITION_PREFIX + (month or HIVE_DEFAULT_PARTITION)
            for month in months
        }
        old_paths = [
            name
            for name in self._data_names(self.path(table))
            if unquote(name) in target_partitions
        ]
        self._start_swap(table, swap_dir.path, old_paths, depth=1)

    def merge(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` by writing them as a delta that supersedes all rows with the same ``merge_key``."""
        self._finish_interrupted_update(table)
        if not self._data_names(self.path(table)):
            self.append(table, rows)
            return
        log = self._deltas(table)
        log.add(_cluster_rows(table, _to_storage_schema(table, rows)))
        if len(deltas := log.live()) > self.max_deltas:
            if self._has_large_deltas(table):
                self.compact(table)
            else:
                deltas_to_compact = deltas[
                    find_compaction_start([log.size(delta) for delta in deltas]) :
                ]
                log.add(
                    _cluster_rows(
                        table,
                        get_latest_delta_rows(
                            log.read(deltas_to_compact), table.merge_key
                        ),
                    )
                )
                log.retire(deltas_to_compact)

    def compact(self, table: Table) -> None:
        """Compact deltas into the affected partitions. The logical contents are unchanged, even if interrupted."""
        log = self._deltas(table)
        if deltas := log.live():
            self.replace_folders(
                table, self.read_for_update(table, touched_by=log.read(deltas))
            )
            log.retire(deltas)

    def read_for_update(
        self, table: Table, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Complete any interrupted update and read the table. Return an empty DataFrame if it does not exist.

        With ``touched_by``, read only the partitions those rows map to, across all months if they lack a month column.
        """
        if not self.exists(table):
            return self._no_rows(table)
        self._finish_interrupted_update(table)
        if touched_by is None:
            return self.read(table)
        touched_by = self._with_bucket(table, touched_by)
        partition_cols = (
            F.col(name).cast("string")
            for name in _get_partition_columns(table)
            if name in touched_by.columns
        )
        partition_key = F.concat_ws(
            "/", *(F.coalesce(column, F.lit("")) for column in partition_cols)
        )
        affected_partitions = [
            name for (name,) in touched_by.select(partition_key).distinct().collect()
        ]
        return self._rows(table, in_folders=partition_key.isin(affected_partitions))

    def replace_folders(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, which may be derived from the table itself.

        The rows are staged and swapped in as in ``replace_months``. An unpartitioned table counts as one partition.
        """
        if not self.exists(table):
            self.append(table, rows)
            return
        self._finish_interrupted_update(table)
        with NewFolder(self.spark, self._beside(table, "swaps")) as swap_dir:
            self._writer(table, rows).parquet(f"{swap_dir.path}/new")
        if depth := len(_get_partition_columns(table)):
            new_paths = self._data_names(f"{swap_dir.path}/new", depth)
            old_paths = [
                name
                for name in new_paths
                if Location(self.spark, f"{self.path(table)}/{name}").exists()
            ]
        else:
            old_paths = self._data_names(self.path(table))
        self._start_swap(table, swap_dir.path, old_paths, depth or 1)

    def upsert(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, replacing all rows with the same ``keys``. The keys must determine a row's partition."""
        unchanged_df = lookup(
            self.read_for_update(table, rows),
            rows.select(*keys).distinct(),
            keys,
            "left_anti",
        )
        self.replace_folders(
            table, unchanged_df.unionByName(rows.select(*table.columns))
        )

    def _no_rows(self, table: Table) -> DataFrame:
        return self.spark.createDataFrame([], table.schema).limit(0)

    def _rows(self, table: Table, in_folders: Column | None = None) -> DataFrame:
        """Read the base rows and merge in deltas: by key anti-join if they are small, in a single shuffle if large."""
        base_df = _restore_declared_schema(
            (
                self._scan(table)
                if in_folders is None
                else self._scan(table).filter(in_folders)
            ),
            table,
        )
        if not table.merge_key or not (deltas := self._deltas(table).live()):
            return base_df
        delta_df = self._deltas(table).read(deltas)
        if in_folders is not None:
            delta_df = (
                self._with_bucket(table, delta_df).filter(in_folders).drop(TIER_BUCKET)
            )
        if self._has_large_deltas(table):
            combined_df = delta_df.unionByName(
                base_df.withColumn(SEQUENCE_COLUMN, F.lit(0))
            )
            num_partitions = tasks_for_bytes(self.spark, self.size(table))
            return get_latest_delta_rows(
                combined_df.repartition(
                    num_partitions, *_get_merge_shuffle_keys(table)
                ),
                table.merge_key,
            )
        unchanged_df = lookup(
            base_df,
            delta_df.select(*table.merge_key).distinct(),
            table.merge_key,
            "left_anti",
        )
        return get_latest_delta_rows(delta_df, table.merge_key).unionByName(
            unchanged_df
        )

    def _has_large_deltas(self, table: Table) -> bool:
        log = self._deltas(table)
        return sum(map(log.size, log.live())) >= COMPACTION_RATIO * self.size(table)

    def _deltas(self, table: Table) -> DeltaLog:
        """Return the delta log, stored in the table directory so that ``replace`` swaps it out with the base data."""
        return DeltaLog(
            self.spark, f"{self._readable_path(table)}/_deltas", table.schema
        )

    def _data_names(self, directory: str, depth: int = 1) -> list[str]:
        """List the relative paths ``depth`` levels below a directory, excluding hidden and metadata entries."""
        names = [
            name
            for name in Location(self.spark, directory).names()
            if not name.startswith(("_", "."))
        ]
        if depth == 1:
            return names
        return [
            f"{name}/{child}"
            for name in names
            for child in self._data_names(f"{directory}/{name}", depth - 1)
        ]

    def _has_only_month_folders(self, table: Table) -> bool:
        return all(
            name.startswith(MONTH_PARTITION_PREFIX)
            for name in self._data_names(self.path(table))
        )

    def _replace(
        self,
        table: Table,
        rows: DataFrame,
        buckets: int | None,
        is_arranged: bool = False,
    ) -> None:
        self._finish_interrupted_update(table)
        with NewFolder(self.spark, self._beside(table, "versions")) as version_dir:
            self._writer(table, rows, buckets, is_arranged).parquet(
                f"{version_dir.path}/new"
            )
        if buckets:
            Location(self.spark, f"{version_dir.path}/new/_buckets/{buckets:d}").touch()
        Location(self.spark, f"{version_dir.path}/new/{COMMIT_MARKER}").touch()
        if self.exists(table):
            Location(self.spark, self.path(table)).move_to(
                f"{version_dir.path}/replaced"
            )
        Location(self.spark, f"{version_dir.path}/new").move_to(self.path(table))

    def _start_swap(
        self, table: Table, swap_path: str, old_paths: Sequence[str], depth: int
    ) -> None:
        """Persist the swap plan and apply it. Once the plan is written, the next update can resume a failed swap."""
        Location(self.spark, f"{swap_path}/replaced/_PLAN").create_with(
            json.dumps({"outgoing": old_paths, "depth": depth})
        )
        self._finish_swap(table, swap_path)

    def _finish_swap(self, table: Table, swap_path: str) -> None:
        plan = json.loads(Location(self.spark, f"{swap_path}/replaced/_PLAN").text())
        old_paths = set(plan["outgoing"]).difference(
            self._data_names(f"{swap_path}/replaced", plan["depth"])
        )
        new_paths = set(self._data_names(f"{swap_path}/new", plan["depth"]))
        for target, names in (
            (f"{swap_path}/replaced", old_paths),
            (self.path(table), new_paths),
        ):
            for parent in {name.rpartition("/")[0] for name in names}:
                Location(self.spark, f"{target}/{parent}").make_folder()
        for name in sorted(old_paths | new_paths):
            if name in old_paths:
                Location(self.spark, f"{self.path(table)}/{name}").move_to(
                    f"{swap_path}/replaced/{name}"
                )
            if name in new_paths:
                Location(self.spark, f"{swap_path}/new/{name}").move_to(
                    f"{self.path(table)}/{name}"
                )
        Location(self.spark, f"{swap_path}/replaced/_PLAN").move_to(
            f"{swap_path}/replaced/_DONE"
        )

    def _scan(self, table: Table) -> DataFrame:
        schema = f"{table.schema}, {TIER_BUCKET} int" if table.by_tier else table.schema
        return self.spark.read.schema(schema).parquet(self._readable_path(table))

    def _beside(self, table: Table, suffix: str) -> str:
        return f"{self.root}/{table.name}.{suffix}"

    def _readable_path(self, table: Table) -> str:
        """Return the table's path, or the staged version's path if ``replace`` is between its two renames."""
        if not Location(self.spark, self.path(table)).exists():
            for version_path in Location(
                self.spark, self._beside(table, "versions")
            ).children():
                if all(
                    Location(self.spark, f"{version_path}/{name}").exists()
                    for name in ("replaced", "new")
                ):
                    return f"{version_path}/new"
        return self.path(table)

    def _buckets(self, table: Table) -> int:
        """Read the bucket count from a marker file's name: the table's own, or a sidecar created on first use."""
        marker_dir = Location(self.spark, f"{self._readable_path(table)}/_buckets")
        if not marker_dir.exists():
            marker_dir = Location(self.spark, self._beside(table, "buckets"))
        if not marker_dir.names():
            Location(self.spark, f"{marker_dir.path}/{self.tier_buckets:d}").touch()
        return int(marker_dir.names()[0])

    def _with_bucket(
        self, table: Table, rows: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        if not table.by_tier:
            return rows
        return rows.withColumn(
            TIER_BUCKET, F.pmod(F.hash("tier"), F.lit(buckets or self._buckets(table)))
        )

    def _writer(
        self,
        table: Table,
        rows: DataFrame,
        buckets: int | None = None,
        is_arranged: bool = False,
    ) -> DataFrameWriter:
        rows = self._with_bucket(table, _to_storage_schema(table, rows), buckets)
        partition_cols = _get_partition_columns(table)
        options = {"compression": table.compression} if table.compression else {}
        if not partition_cols:
            return rows.write.options(**options)
        return (
            (rows if is_arranged else arranged(table, rows))
            .write.options(**options)
            .partitionBy(*partition_cols)
        )

    def _finish_interrupted_update(self, table: Table) -> None:
        if (readable_path := self._readable_path(table)) != self.path(table):
            Location(self.spark, readable_path).move_to(self.path(table))
        for swap_path in Location(self.spark, self._beside(table, "swaps")).children():
            if Location(self.spark, f"{swap_path}/replaced/_PLAN").exists():
                self._finish_swap(table, swap_path)


def arranged(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows for a partitioned write. Add wide columns afterwards to keep the shuffle small.

    Rebalancing coalesces small partitions and splits large ones. Sorting by tier lets tier filters skip row groups.
    """
    partition_cols = _get_partition_columns(table)
    return rows.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, "tier"
    )


def _cluster_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance a delta so its file count depends on size rather than partitions, and sort it for data skipping."""
    return rows.hint("rebalance", *_get_merge_shuffle_keys(table)).sortWithinPartitions(
        *table.merge_key
    )


def _get_merge_shuffle_keys(table: Table) -> Sequence[str]:
    """Return the shuffle keys of a merge-on-read table. A snapshot's rows compress much better when co-located."""
    return (
        SNAPSHOT_KEY if set(SNAPSHOT_KEY) <= set(table.merge_key) else table.merge_key
    )


def _get_partition_columns(table: Table) -> list[str]:
    return [
        name
        for name, is_used in (("month", table.by_month), (TIER_BUCKET, table.by_tier))
        if is_used
    ]


def _restore_declared_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Restore the declared columns. Partitioning moves its columns last and turns their empty strings into nulls."""
    if rows.columns == list(table.columns):
        return rows
    return (
        rows.fillna({"month": ""}) if "month" in table.columns else rows
    ).selectExpr(*table.columns)


def _to_storage_schema(table: Table, rows: DataFrame) -> DataFrame:
    select_exprs = []
    for column, sql_type in table.columns.items():
        expr = f"cast(`{column}` AS {sql_type})"
        if table.required:
            # The last fallback is unreachable. It makes the column non-nullable, so Parquet marks it as required.
            expr = f"coalesce({expr}, raise_error('{table.name}.{column} is required'), cast(0 AS {sql_type}))"
        select_exprs.append(f"{expr} AS `{column}`")
    return rows.selectExpr(*select_exprs)
