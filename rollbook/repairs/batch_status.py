"""Transition course batches from upcoming to ongoing to expired based on their start and end dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import local_date_or_legacy
from rollbook.functions.json import KEEP_NULLS, record
from rollbook.functions.nested import collect_sorted_list
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.plans.batches import (
    BATCH_KEYS,
    EXPIRED,
    ONGOING,
    STATUS_NAMES,
    end_day,
    start_day,
)
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.sinks.files import write_files
from rollbook.workspace import Workspace


def with_expected_status(batches: DataFrame, settings: Settings) -> DataFrame:
    """Add each batch's local dates, its expected status on the run date (``due_status``) and a ``changed`` flag.

    A batch with a null stored status is never flagged as changed.
    """
    timezone = settings.local_zone
    run_date = F.lit(settings.run_date)
    enrolment_end_date = local_date_or_legacy(
        "enrollment_enddate", "enrollmentenddate", timezone
    )
    expected_status = (
        F.when(run_date > end_day(timezone), EXPIRED)
        .when(run_date >= start_day(timezone), ONGOING)
        .otherwise(F.col("status"))
    )
    return batches.withColumns(
        {
            "start_day": start_day(timezone),
            "end_day": end_day(timezone),
            "enrolment_end_day": F.coalesce(
                enrolment_end_date, F.date_sub(end_day(timezone), 1)
            ),
            "due_status": expected_status,
            "changed": (expected_status != F.col("status")).eqNullSafe(True),
        }
    )


def batch_status_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Update batch statuses as of the run date and export the changes for the search index."""
    workspace = Workspace(spark, data_dir, output, run_date=run_date)
    table = workspace.working_copy("course_batch")
    batches = materialize(
        with_expected_status(table.read(), workspace.settings).select(
            *BATCH_KEYS,
            "start_day",
            "end_day",
            F.col("status").alias("old_status"),
            F.when(F.col("changed"), F.col("due_status"))
            .otherwise(F.col("status"))
            .alias("status"),
            "changed",
        )
    )
    changes = batches.where("changed").select(*BATCH_KEYS, "status")
    # Export the changes first: once the table is updated, a rerun would no longer detect them.
    write_files(changes, workspace.run_folder("batch-status-changes"), "json")
    table.update(changes)

    count_exprs = {}
    for code, name in STATUS_NAMES.items():
        count_exprs[f"{name.lower()}_before"] = F.count_if(F.col("old_status") == code)
        count_exprs[f"changed_to_{name.lower()}"] = F.count_if(
            F.col("changed") & (F.col("status") == code)
        )
    workspace.record(
        "batch_status_update", **collect_aggregates(batches, **count_exprs)
    )
    return batches


def course_open_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the open batches of each course that has a batch status change.

    Run this job before :func:`batch_status_update` writes those changes.
    """
    workspace = Workspace(spark, data_dir, output, run_date=run_date)
    stored_batches = workspace.read("course_batch")
    batches = with_expected_status(stored_batches, workspace.settings).withColumn(
        "status", F.col("due_status")
    )
    affected_courses = batches.where("changed").select("courseid").distinct()
    output_cols = [
        "courseid",
        "batchid",
        "name",
        "status",
        "start_day",
        "end_day",
        "enrolment_end_day",
        "enrollmenttype",
    ]
    open_batches = batches.where(F.col("status") < EXPIRED).select(
        *output_cols, "createdfor"
    )
    course_batches = materialize(
        affected_courses.join(open_batches, "courseid", "left")
    )

    entry = record(
        batchId=F.col("batchid"),
        name=F.col("name"),
        status=F.col("status"),
        startDate=F.col("start_day"),
        endDate=F.col("end_day"),
        enrollmentEndDate=F.col("enrolment_end_day"),
        enrollmentType=F.col("enrollmenttype"),
        createdFor=F.col("createdfor"),
    )
    entries = collect_sorted_list(
        F.when(F.col("batchid").isNotNull(), entry), "batchid"
    )
    documents = aggregate(
        course_batches, ["courseid"], batches=F.when(F.count("batchid") > 0, entries)
    )
    write_files(
        documents, workspace.run_folder("course-open-batches"), "json", **KEEP_NULLS
    )
    return course_batches.select(*output_cols).fillna({"batchid": ""})
