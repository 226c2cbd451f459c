"""Event backups: JSON Lines files partitioned by arrival date, e.g. ``sync_day=2024-03-05``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import parse_object
from rollbook.sources.schemas import SCHEMAS
from rollbook.storage import Folder


def read_backups(
    spark: SparkSession,
    backup_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return one row per line in the inclusive date range, with ``sync_day``, the raw ``line`` and telemetry columns.

    Only partitions in the range are listed. Malformed lines have null in all telemetry columns; ``edata`` may be a
    nested object in the input and is returned as a JSON string.
    """
    backups = Folder(spark, backup_dir)
    if not backups.glob("*"):
        raise FileNotFoundError(f"There are no backups in {backup_dir}")
    first, last = (
        f"sync_day={day}" for day in (start_date or date.min, end_date or date.max)
    )
    partition_paths = [
        f"{backup_dir}/{name}"
        for name in backups.glob("sync_day=*")
        if first <= name <= last
    ]
    schema = "line string, sync_day date"
    if partition_paths:
        lines = (
            spark.read.schema(schema)
            .option("basePath", backup_dir)
            .text(partition_paths)
        )
    else:
        lines = spark.createDataFrame([], schema)
    return lines.select(
        "*", F.inline(F.array(parse_object("line", SCHEMAS["telemetry"])))
    )
