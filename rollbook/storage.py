"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._temporary = []
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, even if ``path`` is relative or has no scheme."""
        return (
            self._system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._system.globStatus(self._path_class(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def publish(self, staging_dir: str, name: str) -> bool:
        """Rename ``staging_dir`` to ``name`` unless it already exists. Only one concurrent caller succeeds."""
        renamed = self._system.rename(self._resolve(staging_dir), self._resolve(name))
        # If the destination exists, Hadoop moves the staging directory inside it.
        return renamed and not self._system.delete(
            self._resolve(f"{name}/{staging_dir}"), True
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._resolve(name))
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subdirectory, and delete that directory on exit."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._resolve(name), True)

    def temporary(self) -> str:
        """Create a subdirectory that is deleted when the Spark application exits, and return its path."""
        name = f"intermediate-{uuid4().hex}"
        self.make_folder(name)
        self._system.deleteOnExit(self._resolve(name))
        self._temporary.append(name)
        return f"{self.path}/{name}"

    def release_earlier(self) -> None:
        """Delete all but the latest subdirectory created by :meth:`temporary` on this instance."""
        while len(self._temporary) > 1:
            self._system.delete(self._resolve(self._temporary.pop(0)), True)

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
