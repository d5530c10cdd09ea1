"""Versioned sets of tables, published atomically without affecting concurrent readers.

Each version is an immutable directory. A small manifest lists the retained versions, and creating the next manifest is
the atomic commit. No data is renamed, so publishing is as fast on an object store as on HDFS.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from tierlens.filesystem import Location, NewFolder
from tierlens.sources.store import TableStore

logger = logging.getLogger(__name__)


class VersionUnavailable(LookupError):
    """Raised when a version was never published or has expired."""


class Version(NamedTuple):
    """A published version. Its ``store`` remains readable until the version expires."""

    number: int
    store: TableStore


@dataclass(frozen=True)
class VersionedStore:
    """A versioned table store under ``root``. Versions are numbered from 1."""

    spark: SparkSession
    root: str

    def kept(self) -> dict[int, str]:
        """Map each retained version number to its directory name. The highest number is the current version."""
        manifests = self._manifests()
        return self._listed_in(manifests[-1]) if manifests else {}

    def open(self, number: int | None = None) -> Version:
        """Open the given version, defaulting to the current one."""
        retained = self.kept()
        requested = max(retained, default=1) if number is None else number
        if requested not in retained:
            raise VersionUnavailable(
                f"{self.root} has no version {requested}. It keeps: {sorted(retained) or 'none'}."
            )
        return Version(
            requested,
            TableStore(self.spark, f"{self.root}/versions/{retained[requested]}"),
        )

    @contextmanager
    def next_version(self, keep: int = 2) -> Iterator[Version]:
        """Yield an empty version to write to. Publish it if the block succeeds, and discard it otherwise.

        After publishing, only the latest ``keep`` versions are retained. If two writers conflict, the slower one fails.
        """
        if keep < 1:
            raise ValueError("At least the current version must be kept.")
        existing = self.kept()
        number = max(existing, default=0) + 1
        with NewFolder(self.spark, f"{self.root}/versions") as version_dir:
            yield Version(number, TableStore(self.spark, version_dir.path))
            if self.kept() != existing:
                raise FileExistsError(
                    f"Another writer has published version {number} of {self.root}."
                )
        retained = dict(sorted({**existing, number: version_dir.name}.items())[-keep:])
        Location(self.spark, f"{self.root}/manifests/{number:012}.json").create_with(
            json.dumps(retained)
        )
        for expired in existing.keys() - retained.keys():
            if not NewFolder.remove_if_made_here(existing[expired]):
                logger.warning(
                    "Version %d has expired. Delete %s/versions/%s.",
                    expired,
                    self.root,
                    existing[expired],
                )

    def expired_folders(self) -> list[str]:
        """Return the directories of expired versions that have not been deleted.

        An application deletes only versions it wrote, so those from earlier applications need external cleanup.
        """
        published = {
            name
            for manifest in self._manifests()
            for name in self._listed_in(manifest).values()
        }
        expired = published.intersection(
            Location(self.spark, f"{self.root}/versions").names()
        ) - {*self.kept().values()}
        return [f"{self.root}/versions/{name}" for name in sorted(expired)]

    def _manifests(self) -> list[str]:
        files = Location(self.spark, f"{self.root}/manifests").children()
        return sorted(path for path in files if path.endswith(".json"))

    def _listed_in(self, manifest: str) -> dict[int, str]:
        return {
            int(number): name
            for number, name in json.loads(
                Location(self.spark, manifest).text()
            ).items()
        }
