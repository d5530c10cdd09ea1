"""Co-located edge and usage tables, so that ``teammate_pairs`` can be queried repeatedly without a shuffle.

On unbucketed tables the model shuffles the edges three times: once to deduplicate and once to join each endpoint. Here
both tables are bucketed by snapshot, and none of those steps crosses snapshots. A high-degree node is spread across
buckets by snapshot. To limit skew, a snapshot with very many edges is salted into *slices* by the hash of both names,
and its usage rows are replicated to every slice.

Appends degrade a *layout* over time: they add files and superseded rows, and a snapshot can outgrow its slices.
Compaction writes the latest rows to a new layout alongside the old one and switches both tables atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators.joins import explode_salts, lookup, hash_salt
from tierlens.operators.ranking import latest_per_key
from tierlens.plans import intermediate, staging
from tierlens.scratch import materialize, release
from tierlens.session import run_concurrently
from tierlens.sources.buckets import BucketedStore
from tierlens.sources.store import TableStore
from tierlens.sources.tables import (
    EDGE,
    ENTITY_KEY,
    RAW_TEAMMATES,
    RAW_USAGE,
    SNAPSHOT_KEY,
    Table,
)
from tierlens.sources.versions import VersionedStore

SLICE_KEYS = (*SNAPSHOT_KEY, "slice")
SLICED_EDGES = Table("sliced_edges", {**RAW_TEAMMATES.columns, "slice": "bigint"})
SLICED_USAGE = Table("sliced_usage", {**RAW_USAGE.columns, "slice": "bigint"})
SNAPSHOT_SLICES = Table(
    "snapshot_slices", {"tier": "string", "month": "string", "slices": "bigint"}
)

EDGES_PER_SLICE = 1_000_000
MAX_FILES_PER_BUCKET = 32

# A slice may grow to this multiple of its target size, so steady growth causes a logarithmic number of compactions.
MAX_SLICE_GROWTH_FACTOR = 2


class PairStore:
    """Bucketed edge and usage tables under ``root``. Supports a single writer and any number of readers.

    Choose ``buckets`` so that each bucket holds about one task's worth of data. The bucket count of an existing store
    is fixed until ``compact`` changes it.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8) -> None:
        self._spark = spark
        self._root = root
        self._buckets = buckets
        self._compacted = VersionedStore(spark, f"{root}/compacted")

    def append(
        self,
        raw_edges: DataFrame,
        raw_usage: DataFrame,
        edges_per_slice: int = EDGES_PER_SLICE,
    ) -> None:
        """Deduplicate and append a batch of raw rows. Batches may arrive out of order or be replayed.

        The first batch containing edges for a snapshot fixes its slice count until the next compaction.
        """
        edges = latest_per_key(raw_edges, EDGE, staging.EDGE_PRECEDENCE)
        self._layout().add(
            edges,
            latest_per_key(raw_usage, ENTITY_KEY, staging.USAGE_PRECEDENCE),
            edges_per_slice,
        )

    def teammate_pairs(self) -> DataFrame:
        """Return the ``teammate_pairs`` model over all appended batches."""
        store = self._layout().bucketed
        edges = staging.stage_teammates(store.read(SLICED_EDGES), within=["slice"])
        usage = staging.stage_usage(store.read(SLICED_USAGE), within=["slice"])
        return intermediate.teammate_pairs(
            edges,
            usage,
            SLICE_KEYS,
            join=lambda left, right, on: left.join(right, on, "left"),
        )

    def is_worn(
        self,
        edges_per_slice: int = EDGES_PER_SLICE,
        files_per_bucket: int = MAX_FILES_PER_BUCKET,
    ) -> bool:
        """Return whether compaction is needed due to too many files per bucket or an oversized slice.

        Only the bucketing columns are read.
        """
        store = self._layout().bucketed
        if (
            max(map(store.file_count, (SLICED_EDGES, SLICED_USAGE)))
            > files_per_bucket * store.buckets
        ):
            return True
        slice_sizes = store.read(SLICED_EDGES).groupBy(*SLICE_KEYS).count()
        return not slice_sizes.filter(
            F.col("count") > MAX_SLICE_GROWTH_FACTOR * edges_per_slice
        ).isEmpty()

    def compact(
        self,
        buckets: int | None = None,
        edges_per_slice: int = EDGES_PER_SLICE,
        versions_to_keep: int = 2,
    ) -> None:
        """Rewrite the latest rows with one file per bucket, re-slicing each snapshot based on its current size.

        Rows are deduplicated within their existing buckets, so they are shuffled only once. The pairs are unchanged,
        even if compaction fails. An active reader keeps using its layout as long as that layout is among the latest
        ``versions_to_keep``.
        """
        old_store = self._layout().bucketed
        edges = latest_per_key(
            old_store.read(SLICED_EDGES), (*EDGE, "slice"), staging.EDGE_PRECEDENCE
        )
        usage = latest_per_key(
            old_store.read(SLICED_USAGE).filter("slice = 0"),
            (*ENTITY_KEY, "slice"),
            staging.USAGE_PRECEDENCE,
        )
        with self._compacted.next_version(versions_to_keep) as version:
            new_layout = _Layout(
                self._spark, version.store.root, buckets or old_store.buckets
            )
            new_layout.add(edges.drop("slice"), usage.drop("slice"), edges_per_slice)

    def _layout(self) -> "_Layout":
        """Resolve the current layout on every call, to avoid writing to one that another application has replaced."""
        root = (
            self._compacted.open().store.root if self._compacted.kept() else self._root
        )
        return _Layout(self._spark, root, self._buckets)


class _Layout:
    """A directory containing the two bucketed tables and the slice count of each snapshot."""

    def __init__(self, spark: SparkSession, root: str, buckets: int) -> None:
        self.bucketed = BucketedStore(spark, root, SLICE_KEYS, buckets)
        self._plain = TableStore(spark, root)

    def add(self, edges: DataFrame, usage: DataFrame, edges_per_slice: int) -> None:
        """Write each edge to one slice of its snapshot and replicate each usage row to all of them."""
        self._slice_new_snapshots(edges, edges_per_slice)
        salted_snapshots = self._plain.read(SNAPSHOT_SLICES).filter("slices > 1")
        num_slices = F.coalesce("slices", F.lit(1))
        edge_salt = hash_salt(F.struct("pokemon_name", "teammate_name"), num_slices)
        edges = lookup(edges, salted_snapshots, SNAPSHOT_KEY).withColumn(
            "slice", edge_salt
        )
        usage = lookup(usage, salted_snapshots, SNAPSHOT_KEY).withColumn(
            "slice", explode_salts(num_slices)
        )
        append = self.bucketed.append
        run_concurrently(
            self._plain.spark,
            [lambda: append(SLICED_EDGES, edges), lambda: append(SLICED_USAGE, usage)],
        )

    def _slice_new_snapshots(self, raw_edges: DataFrame, edges_per_slice: int) -> None:
        """Record the slice count of each new snapshot and backfill its existing usage rows.

        Usage that arrived before its edges exists only in slice 0. It is replicated to the other slices before the
        slice count is recorded, so a failure leaves only harmless duplicates.
        """
        slice_counts = raw_edges.groupBy(*SNAPSHOT_KEY).agg(
            F.ceil(F.count("*") / edges_per_slice).alias("slices")
        )
        new_snapshots = materialize(
            slice_counts.join(
                self._plain.read_for_update(SNAPSHOT_SLICES),
                list(SNAPSHOT_KEY),
                "left_anti",
            )
        )
        salted_snapshots = new_snapshots.filter("slices > 1")
        if not salted_snapshots.isEmpty():
            existing_usage = lookup(
                self.bucketed.read(SLICED_USAGE).filter("slice = 0"),
                salted_snapshots,
                SNAPSHOT_KEY,
                "inner",
            )
            replicated_usage = existing_usage.withColumn(
                "slice", explode_salts(F.col("slices"))
            )
            self.bucketed.append(SLICED_USAGE, replicated_usage.filter("slice > 0"))
        self._plain.append(SNAPSHOT_SLICES, new_snapshots)
        release(new_snapshots)
