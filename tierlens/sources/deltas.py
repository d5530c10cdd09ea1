"""Incremental deltas for a large table, each written once as Parquet and then committed with a marker file."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlens.filesystem import Location, NewFolder

SEQUENCE_COLUMN = "_delta"


class Delta(NamedTuple):
    """A committed delta directory. Later commits have higher sequence numbers."""

    number: int
    folder: str


@dataclass(frozen=True)
class DeltaLog:
    """The log of deltas under ``root``. Writes without a commit marker are never read."""

    spark: SparkSession
    root: str
    schema: str

    def live(self) -> list[Delta]:
        """List the deltas that have not been retired, oldest first."""
        markers = (
            name.split(".")
            for name in Location(self.spark, f"{self.root}/live").names()
        )
        return sorted(
            Delta(int(sequence_number), dir_name)
            for sequence_number, dir_name in markers
        )

    def add(self, df: DataFrame) -> None:
        """Commit ``df`` as the latest delta."""
        sequence_number = max((delta.number for delta in self.live()), default=0) + 1
        with NewFolder(self.spark, self.root) as delta_dir:
            df.withColumn(
                SEQUENCE_COLUMN, F.lit(sequence_number).cast("long")
            ).write.mode("append").parquet(delta_dir.path)
        Location(
            self.spark, f"{self.root}/live/{sequence_number}.{delta_dir.name}"
        ).touch()

    def read(self, deltas: Sequence[Delta]) -> DataFrame:
        """Read one or more deltas. Each row has its delta's sequence number in ``SEQUENCE_COLUMN``."""
        reader = self.spark.read.schema(f"{self.schema}, {SEQUENCE_COLUMN} bigint")
        return reader.parquet(*(f"{self.root}/{delta.folder}" for delta in deltas))

    def size(self, delta: Delta) -> int:
        """Return the size of a delta in bytes."""
        return Location(self.spark, f"{self.root}/{delta.folder}").size()

    def retire(self, deltas: Iterable[Delta]) -> None:
        """Remove deltas from the live set, oldest first. Data files are deleted only if this application wrote them."""
        Location(self.spark, f"{self.root}/retired").make_folder()
        for sequence_number, dir_name in sorted(deltas):
            Location(
                self.spark, f"{self.root}/live/{sequence_number}.{dir_name}"
            ).move_to(f"{self.root}/retired/{dir_name}")
            NewFolder.remove_if_made_here(dir_name)


def get_latest_delta_rows(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows for each key from the latest delta that contains that key."""
    is_latest = F.col(SEQUENCE_COLUMN) == F.max(SEQUENCE_COLUMN).over(
        Window.partitionBy(*keys)
    )
    return (
        deltas.withColumn("_is_newest", is_latest)
        .filter("_is_newest")
        .drop(SEQUENCE_COLUMN, "_is_newest")
    )


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index to compact from: the first delta no larger than all later deltas combined.

    Falls back to the last two deltas. A large delta is rewritten only after an equal amount of new data has arrived,
    which keeps write amplification logarithmic.
    """
    return next(
        (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        ),
        len(sizes) - 2,
    )
