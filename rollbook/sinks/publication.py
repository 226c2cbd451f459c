"""Publish reports to fixed paths for consumers that do not use this library.

Each path is a folder with a ``manifest`` text file listing the current data folders, one per line. A run writes new
folders and then updates the manifests, so readers never see a partial report and no report data is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.sinks.files import write_files
from rollbook.storage import Folder

MANIFEST = "manifest"


class Publication:
    """Manages a report's published locations: ``dated/<day>``, ``latest`` and ``running/<column>=<value>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def publish(self, df: DataFrame, day: date) -> None:
        """Write ``df`` as JSON and publish it as both the report for ``day`` and the latest report."""
        version_path = self._new_edition(day)
        write_files(df, version_path, "json")
        for location in (f"dated/{day}", "latest"):
            self.point(location, [version_path])

    def extend_running(
        self, df: DataFrame, day: date, partition_column: str = "slug"
    ) -> None:
        """Write ``df`` as CSV and add or replace the data for ``day`` in each partition's cumulative report."""
        version_path = self._new_edition(day)
        write_files(df, version_path, "csv", [partition_column])
        self.point_running(version_path, instead_of=version_path.rpartition("/")[0])

    def point_running(self, version_path: str, instead_of: str) -> None:
        """Replace entries under ``instead_of`` in the cumulative manifests with the partitions of ``version_path``."""
        written = Folder(self.folder.spark, version_path).glob("*=*")
        for partition in {
            *written,
            *(name.split("/")[1] for name in self.folder.glob(f"running/*/{MANIFEST}")),
        }:
            retained = [
                path
                for path in self.listed(f"running/{partition}")
                if not path.startswith(f"{instead_of}/")
            ]
            self.point(
                f"running/{partition}",
                sorted(
                    retained + [f"{version_path}/{partition}"] * (partition in written)
                ),
            )

    def listed(self, pattern: str) -> list[str]:
        """Return the data folders listed in the manifests of all locations matching the glob ``pattern``."""
        manifests = self.folder.glob(f"{pattern}/{MANIFEST}")
        return [
            line
            for name in manifests
            for line in self.folder.read_text(name).splitlines()
        ]

    def point(self, location: str, folders: Iterable[str]) -> None:
        self.folder.write_text(
            f"{location}/{MANIFEST}", "".join(f"{folder}\n" for folder in folders)
        )

    def _new_edition(self, day: date) -> str:
        return f"{self.folder.path}/editions/{day}/{uuid4().hex}"
