"""Assessment attempt archive: compressed CSV files partitioned by batch, course and ISO week."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import to_lossless_json, collect_aggregates
from rollbook.sources.schemas import PRIMARY_KEYS, QUESTIONS_SCHEMA
from rollbook.workspace import Workspace

PARTITION_COLUMNS = ["batch_id", "course_id", "iso_year", "iso_week"]

# Timestamps are stored as epoch milliseconds, including those in the JSON-encoded question column.
_STORED = """
    user_id string, content_id string, attempt_id string, last_attempted_on bigint, updated_on bigint,
    total_score double, total_max_score double, grand_total string, question string,
    batch_id string, course_id string, iso_year int, iso_week int"""
_ARCHIVED_QUESTIONS_SCHEMA = QUESTIONS_SCHEMA.replace("timestamp", "bigint")


class AttemptArchive:
    """An archive that upserts attempts by primary key, so re-archiving a week causes no duplicates or data loss."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table(
            "attempt_archive",
            _STORED,
            PRIMARY_KEYS["assessment_aggregator"],
            partition_by=PARTITION_COLUMNS,
            file_format="csv",
            write_options={
                "compression": "gzip",
                "maxRecordsPerFile": str(workspace.settings.rows_per_file),
            },
        )

    def store(self, attempts: DataFrame) -> None:
        """Archive attempts with a non-null ``last_attempted_on``, skipping identical rows already in their week."""
        dated = attempts.where(F.col("last_attempted_on").isNotNull()).withColumns(
            {
                "iso_year": F.extract(F.lit("YEAROFWEEK"), "last_attempted_on"),
                "iso_week": F.weekofyear("last_attempted_on"),
            }
        )
        serialized = _convert_timestamps(dated, F.unix_millis).withColumn(
            "question", F.to_json("question")
        )
        year_week = F.col("iso_year") * 100 + F.col("iso_week")
        archived = self.table.read(
            year_week.isin(
                collect_aggregates(dated, weeks=F.collect_set(year_week))["weeks"]
            )
        )
        row_hash = F.md5(to_lossless_json(*self.table.schema.names)).alias("digest")
        self.table.put(
            serialized.select("*", row_hash).join(
                archived.select(row_hash), "digest", "left_anti"
            )
        )

    def read(
        self,
        batch_id: str | list[str] | None = None,
        course_id: str | list[str] | None = None,
        iso_year: int | None = None,
        iso_week: int | None = None,
    ) -> DataFrame:
        """Read archived attempts and restore their original types.

        Only the selected partitions are scanned, so a week still includes attempts that have since moved to another.
        """
        partition_filters = zip(
            PARTITION_COLUMNS, (batch_id, course_id, iso_year, iso_week), strict=True
        )
        predicates = (
            F.col(name).isin(values)
            for name, values in partition_filters
            if values is not None
        )
        archived = self.table.read(reduce(and_, predicates, F.lit(True)))
        parsed = archived.withColumn(
            "question", F.from_json("question", _ARCHIVED_QUESTIONS_SCHEMA)
        )
        return _convert_timestamps(parsed, F.timestamp_millis)


def _convert_timestamps(
    attempts: DataFrame, convert: Callable[[Column], Column]
) -> DataFrame:
    return attempts.withColumns(
        {
            "last_attempted_on": convert(F.col("last_attempted_on")),
            "updated_on": convert(F.col("updated_on")),
            "question": F.transform(
                "question",
                lambda entry: entry.withField("assess_ts", convert(entry.assess_ts)),
            ),
        }
    )
