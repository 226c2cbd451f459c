"""The execution context of a job: its input tables, settings and output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.scratch import get_scratch_folder
from rollbook.session import PLAN_SETTINGS, get_utc_session, set_defaults
from rollbook.settings import Settings
from rollbook.sinks.publication import Publication
from rollbook.sinks.table import VersionedTable
from rollbook.sources.schemas import PRIMARY_KEYS, SCHEMAS
from rollbook.sources.tables import read_table, get_table_config
from rollbook.storage import Folder

logger = logging.getLogger(__name__)


class Workspace:
    """Provides a single run with access to platform tables, settings and output paths.

    The tables in ``data_dir`` are read-only. Changes to them, job-managed tables, report files and run records
    are all written under ``output``. Runs that share an ``output`` see each other's changes; without one, a run
    starts from the source tables and writes to a scratch folder that is removed when the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        **settings: object,
    ):
        # Stored dates are in UTC, and Spark converts timestamps to dates in the session time zone.
        self.spark = get_utc_session(spark)
        set_defaults(self.spark, PLAN_SETTINGS)
        self.data_dir = str(data_dir)
        self.settings = Settings.load(spark, **settings)
        self.run_id = _generate_sortable_id()
        self.output = str(
            output or Folder(spark, get_scratch_folder(spark)).temporary()
        ).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a platform table with this workspace's changes applied."""
        return self.working_copy(name).read()

    def working_copy(self, name: str) -> VersionedTable:
        """Return a writable copy of a platform table that stores only the changes.

        Changes stay in this workspace, unless ``spark.rollbook.sink.<name>`` names a connector that writes them back
        to the source. ``spark.rollbook.store.<name>`` may instead give the ``path`` and ``keys`` of a complete
        file-based table shared by several workspaces.
        """
        if store_config := get_table_config(self.spark, "store", name):
            return VersionedTable(
                self.spark,
                schema=StructType.fromDDL(SCHEMAS[name]),
                **{"keys": PRIMARY_KEYS[name]} | store_config,
            )
        source_df = read_table(self.spark, self.data_dir, name)
        return self.table(
            name,
            source_df.schema,
            PRIMARY_KEYS[name],
            origin=source_df,
            sink=get_table_config(self.spark, "sink", name),
        )

    def trial_copy(self, name: str) -> VersionedTable:
        """Return a dry-run copy of a platform table that writes its changes to a run-specific folder."""
        table = self.working_copy(name)
        return self.table(
            f"dry_runs/{name}/{self.run_id}",
            table.schema,
            table.keys,
            origin=table.read(),
        )

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str] = (), **options
    ) -> VersionedTable:
        """Return a table that persists across runs."""
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return VersionedTable(
            self.spark, f"{self.output}/tables/{name}", parsed_schema, keys, **options
        )

    def publication(self, name: str) -> Publication:
        """Return the publication that exposes the report ``name`` to consumers at stable paths."""
        return Publication(self.spark, f"{self.output}/published/{name}")

    def run_folder(self, name: str) -> str:
        """Return this run's output path for ``name``."""
        return f"{self.output}/{name}/{self.run_id}"

    def record(self, job: str, **metrics: object) -> None:
        """Log a job's metrics and save them as a JSON run record."""
        payload = json.dumps(
            {"job": job, "run": self.run_id, "run_date": self.settings.run_date}
            | metrics,
            default=str,
        )
        logger.info(payload)
        Folder(self.spark, f"{self.output}/runs/{job}").write_text(
            f"{_generate_sortable_id()}.json", payload + "\n"
        )


def _generate_sortable_id() -> str:
    """Generate a unique id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:6]}"
