"""Archive old assessment attempts, then delete them from the live table in a separate run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import in_date_range
from rollbook.functions.nested import entry_count
from rollbook.operators.keyed import aggregate
from rollbook.scratch import materialize
from rollbook.sources.archive import PARTITION_COLUMNS, AttemptArchive
from rollbook.workspace import Workspace


def assessment_archival(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Archive the attempts in a date range, then read the archive back and return a summary per weekly partition."""
    workspace = Workspace(spark, data_dir, output)
    archive = AttemptArchive(workspace)
    in_range = in_date_range(F.col("last_attempted_on"), first_day, last_day)
    archive.store(workspace.read("assessment_aggregator").where(in_range))
    return aggregate(
        archive.read(),
        PARTITION_COLUMNS,
        attempts=F.count("*"),
        users=F.count_distinct("user_id"),
        question_entries=F.sum(entry_count("question")),
        title_chars=F.sum(F.length(F.concat_ws("", "question.title"))),
        score_sum=F.zeroifnull(F.sum("total_score")),
    )


def assessment_archive_removal(
    spark: SparkSession, data_dir: str, *, output: str, due_before: date
) -> DataFrame:
    """Delete attempts from the live table if their keys exist in the archive under ``output``.

    Deletion is by key rather than by date, so unarchived attempts are never lost. Remaining attempts made
    before ``due_before`` are counted as overdue.
    """
    workspace = Workspace(spark, data_dir, output)
    live_table = workspace.working_copy("assessment_aggregator")
    batch_keys = ["course_id", "batch_id"]
    keys_before = live_table.read().select(*live_table.keys)
    archived_keys = materialize(
        keys_before.join(
            AttemptArchive(workspace).read(), list(live_table.keys), "left_semi"
        )
    )
    live_table.delete(archived_keys)

    overdue_count = F.count_if(F.col("last_attempted_on") < F.lit(due_before))
    return (
        aggregate(keys_before, batch_keys, attempts_before=F.count("*"))
        .join(
            aggregate(archived_keys, batch_keys, removed=F.count("*")),
            batch_keys,
            "left",
        )
        .join(
            aggregate(
                live_table.read(),
                batch_keys,
                remaining=F.count("*"),
                overdue=overdue_count,
            ),
            batch_keys,
            "left",
        )
        .fillna(0)
    )
