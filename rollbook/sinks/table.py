"""Versioned, file-backed tables that jobs can modify safely."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rollbook.functions.json import record
from rollbook.operators.keyed import aggregate, apply_updates, null_safe_join_condition
from rollbook.sinks.files import write_files
from rollbook.sources.formats import READ_OPTIONS
from rollbook.storage import Folder

# Spark writes empty strings and nulls to the same partition directory; this sentinel distinguishes them.
_EMPTY_PARTITION_VALUE = "__EMPTY__"
_FOLDED = "_FOLDED"


class TableVersion(NamedTuple):
    """One write: snapshot (``full``), append (``add``), upsert/delete (``put``, ``drop``) or column update (``set``)."""

    number: str
    kind: str
    label: str

    @classmethod
    def of(cls, path: str) -> TableVersion:
        return cls(*path.split("/")[1].removeprefix("version=").split(".", 2))

    @property
    def folder(self) -> str:
        return "version=" + ".".join(self)

    @property
    def rows(self) -> str:
        return f"rows/{self.folder}"

    @property
    def replaces(self) -> bool:
        return self.kind in ("put", "drop")


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a directory of numbered versions.

    Each write goes to a new subdirectory and is committed by Spark's ``_SUCCESS`` marker. Files are never overwritten
    or deleted, so a failed write leaves the table unchanged, a job can read the table it modifies, and only the
    affected rows are written. Changes are compacted once ``max_writes`` of them have accumulated.

    ``keys`` identify the rows a write replaces. They need not be unique: a table keyed and partitioned by day is
    overwritten one partition at a time. ``origin`` is the base data that versions apply to, and may change. Writes
    with a ``label`` are idempotent, so replaying a micro-batch is safe. If ``sink`` gives the format and options of a
    connector that upserts by key, updates and appends go there instead; deletes, which it does not support, stay here.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    origin: DataFrame | None = None
    sink: Mapping[str, str] | None = None
    max_writes: int = 50

    def read(self, where: Column | None = None, **projections: Column) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in it.

        ``where`` is pushed down to every scan, so a row is only superseded by one that also matches. ``projections``
        shrink wide non-key columns before rows are shuffled to apply upserts and deletes.
        """
        predicate = F.lit(True) if where is None else where
        versions = self._current_versions()
        row_versions = [version for version in versions if version.kind != "set"]
        if updates := [version for version in versions if version.kind == "set"]:
            df = self._updated(
                self._whole_rows(row_versions, predicate, {}), updates
            ).withColumns(projections)
        else:
            df = self._whole_rows(row_versions, predicate, projections)
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame) -> str:
        """Replace the table's contents with ``df`` and return the directory containing the new data files."""
        return self._write("full", df)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write("add", df, label=label)

    def put(
        self, df: DataFrame, drop: DataFrame | None = None, label: str | None = None
    ) -> None:
        """Atomically upsert full rows by key and delete the keys in ``drop``."""
        self._write("put" if drop is None else "drop", df, drop, label)
        if self.origin is None and not self.partition_by:
            self.compact(self.max_writes)

    def update(self, changes: DataFrame) -> None:
        """Update the columns in ``changes`` for rows with matching keys. Only these columns are written."""
        self._write("set", changes)
        updates = [
            version for version in self._current_versions() if version.kind == "set"
        ]
        if len(updates) >= self.max_writes:
            write_files(
                self._latest_cells(updates),
                f"{self.path}/{self._next_version('set').rows}",
                "parquet",
            )
            for version in updates:
                self._folder.write_text(f"{version.rows}/{_FOLDED}", "")

    def upsert(self, changes: DataFrame, keep_on_null: bool = False) -> None:
        """Merge ``changes`` into the table by key, writing only new or changed rows."""
        self.put(
            apply_updates(self.read(), changes, self.keys, keep_on_null=keep_on_null)
        )

    def delete(self, keys: DataFrame) -> None:
        self.put(self._no_rows(), drop=keys)

    def compact(self, min_writes: int = 0) -> None:
        """Rewrite the table after ``min_writes`` upserts or deletes. Later changes to ``origin`` are then ignored."""
        if sum(version.replaces for version in self._current_versions()) >= min_writes:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for cleanup by the storage retention process."""
        current = self._current_versions()
        compacted = self._versions(f"rows/version=*/{_FOLDED}")
        names = self._folder.glob("*/version=*") if current else []
        obsolete = [
            name
            for name in names
            if TableVersion.of(name) < current[0] or TableVersion.of(name) in compacted
        ]
        obsolete += [
            name for name, is_current in self._slices(current).items() if not is_current
        ]
        return [f"{self.path}/{name}" for name in obsolete]

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _is_sliced(self) -> bool:
        return (
            bool(self.keys)
            and list(self.keys) == list(self.partition_by)
            and self.origin is None
        )

    def _versions(self, pattern: str = "rows/version=*/_SUCCESS") -> list[TableVersion]:
        return [TableVersion.of(name) for name in self._folder.glob(pattern)]

    def _current_versions(self) -> list[TableVersion]:
        # List compaction markers first, so a concurrent compaction's output is visible whenever its markers are.
        compacted = self._versions(f"rows/version=*/{_FOLDED}")
        versions = sorted(set(self._versions()) - set(compacted))
        start = max(
            (index for index, version in enumerate(versions) if version.kind == "full"),
            default=0,
        )
        return versions[start:]

    def _next_version(self, kind: str, label: str | None = None) -> TableVersion:
        number = 1 + max(
            (int(version.number) for version in self._versions("*/version=*")),
            default=0,
        )
        return TableVersion(f"{number:09d}", kind, label or uuid4().hex[:8])

    def _write(
        self,
        kind: str,
        df: DataFrame,
        drop: DataFrame | None = None,
        label: str | None = None,
    ) -> str | None:
        columns = [
            column
            for column in self.schema.toNullable()
            if kind != "set" or column.name in df.columns
        ]
        df = df.select(*(column.name for column in columns))
        if self.sink is not None and kind in ("set", "add"):
            df.write.save(mode="append", **self.sink)
            return None
        committed = self._versions()
        if any(version.label == label for version in committed):
            return None
        if not committed and self.origin is None and kind != "set":
            kind, drop = "add", None
        version = self._next_version(kind, label)
        version_path = f"{self.path}/{version.rows}"
        if kind == "set":
            version_id = F.lit(".".join(version))
            value_fields = (
                column for column in columns if column.name not in self.keys
            )
            cells = {
                f.name: record(version=version_id, value=F.col(f.name).cast(f.dataType))
                for f in value_fields
            }
            write_files(df.withColumns(cells), version_path, "parquet")
            return version_path
        if drop is not None:
            tombstones = drop.select(*self.keys, F.lit(True).alias("dropped"))
            partition_cols = self.keys if self._is_sliced else ()
            tombstones = (
                self._swap_folder_values(tombstones, "", _EMPTY_PARTITION_VALUE)
                if partition_cols
                else tombstones
            )
            write_files(
                tombstones,
                f"{self.path}/dropped/{version.folder}",
                "parquet",
                partition_cols,
            )
        df = self._swap_folder_values(df, "", _EMPTY_PARTITION_VALUE)
        write_files(
            df, version_path, self.file_format, self.partition_by, **self.write_options
        )
        return version_path

    def _whole_rows(
        self,
        versions: Sequence[TableVersion],
        predicate: Column,
        projections: dict[str, Column],
    ) -> DataFrame:
        """Return the rows matching ``predicate`` that no later write has superseded, each with its ``version``."""
        if partitions := self._slices(versions):
            df = self._load(
                [name for name, is_current in partitions.items() if is_current]
            )
            return df.where(predicate).withColumns(projections)
        df = (
            self._load([version.rows for version in versions])
            if versions or self.origin is None
            else None
        )
        if self.origin is not None and not (versions and versions[0].kind == "full"):
            base = self.origin.withColumn("version", F.lit(""))
            df = base if df is None else df.unionByName(base)
        df = df.where(predicate).withColumns(projections)
        if replacing_versions := [version for version in versions if version.replaces]:
            old = df.alias("old")
            new = self._last_writes(replacing_versions, predicate).alias("new")
            is_stale = null_safe_join_condition("old", "new", self.keys) & (
                F.col("old.version") < F.col("new.version")
            )
            if projections:
                # Spark would push an anti join below the projections, which would shuffle the wide columns anyway.
                return (
                    old.join(new, is_stale, "left")
                    .where(F.isnull("new.version"))
                    .select("old.*")
                )
            return old.join(new, is_stale, "left_anti")
        return df

    def _slices(self, versions: Sequence[TableVersion]) -> dict[str, bool]:
        """Map each partition directory to whether it is still current, for tables overwritten by partition."""
        if not self._is_sliced or not any(version.replaces for version in versions):
            return {}
        names = self._folder.glob("*/version=*" + "/*=*" * len(self.keys))
        writes = sorted(
            (TableVersion.of(name), name.split("/", 2)[2], name)
            for name in names
            if TableVersion.of(name) in versions
        )
        latest = {
            partition: version for version, partition, _ in writes if version.replaces
        }
        return {
            name: version >= latest.get(partition, version)
            for version, partition, name in writes
            if name.startswith("rows/")
        }

    def _last_writes(
        self, versions: Sequence[TableVersion], predicate: Column
    ) -> DataFrame:
        """Return the latest version for each key upserted or deleted in ``versions``."""
        changed_keys = (
            self._load([version.rows for version in versions])
            .where(predicate)
            .select(*self.keys, "version")
        )
        if tombstone_dirs := [
            f"dropped/{version.folder}"
            for version in versions
            if version.kind == "drop"
        ]:
            key_schema = StructType([self.schema[key] for key in self.keys])
            changed_keys = changed_keys.unionByName(
                self._scan("dropped", tombstone_dirs, key_schema, "parquet")
            )
        return aggregate(changed_keys, self.keys, version=F.max("version"))

    def _updated(self, df: DataFrame, updates: Sequence[TableVersion]) -> DataFrame:
        """Apply the column updates that are newer than each row's version."""

        def resolve_value(name: str) -> Column:
            cell = F.col("_cells")[name]
            return F.when(cell.version > F.col("version"), cell.value).otherwise(
                F.col(name)
            )

        cells = self._latest_cells(updates)
        updated_cols = cells.drop(*self.keys).columns
        joined = df.join(
            cells.select(*self.keys, F.struct(*updated_cols).alias("_cells")),
            list(self.keys),
            "left",
        )
        return joined.withColumns({name: resolve_value(name) for name in updated_cols})

    def _latest_cells(self, updates: Sequence[TableVersion]) -> DataFrame:
        """Return the latest ``version`` and ``value`` of each updated column, per key."""
        cells = self.spark.read.parquet(
            *(f"{self.path}/{version.rows}" for version in updates), mergeSchema=True
        )
        latest = {
            name: F.max_by(name, F.col(name).version)
            for name in cells.drop(*self.keys).columns
        }
        return aggregate(cells, self.keys, **latest)

    def _load(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return self._no_rows().withColumn("version", F.lit(""))
        df = self._scan("rows", directories, self.schema, self.file_format)
        return self._swap_folder_values(df, _EMPTY_PARTITION_VALUE, "")

    def _scan(
        self,
        base_dir: str,
        directories: Sequence[str],
        schema: StructType,
        file_format: str,
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("version", StringType())
        )
        paths = [f"{self.path}/{directory}" for directory in directories]
        return reader.load(
            paths,
            file_format,
            basePath=f"{self.path}/{base_dir}",
            **READ_OPTIONS[file_format],
        )

    def _swap_folder_values(self, df: DataFrame, old: str, new: str) -> DataFrame:
        string_cols = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]
        return df.replace(old, new, string_cols) if string_cols else df

    def _no_rows(self) -> DataFrame:
        nulls = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.schema
        ]
        return self.spark.range(1).select(*nulls).limit(0)
