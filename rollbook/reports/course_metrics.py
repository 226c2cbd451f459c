"""Daily metrics for each tenant's live courses: minutes played, enrolments and completions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import in_date_range
from rollbook.functions.nested import first_where
from rollbook.functions.text import or_empty
from rollbook.operators.keyed import aggregate
from rollbook.plans.batches import BATCH_KEYS, status_name
from rollbook.plans.enrolments import active, is_completed
from rollbook.plans.events import plays
from rollbook.scratch import materialize
from rollbook.sinks.files import write_files
from rollbook.sinks.reports import Layout, apply_layout
from rollbook.workspace import Workspace

LEARNER_APPS = ("lms.app", "lms.portal")
UNKNOWN = "unknown"

# Maps each report's columns to CSV headers.
CONSUMPTION_LAYOUT = {
    "day": "Date",
    "course_name": "Course Name",
    "batch_name": "Batch Name",
    "batch_status": "Batch Status",
    "minutes": "Timespent in mins",
}
ENROLMENT_LAYOUT = {
    "report_date": "Date",
    "course_name": "Course Name",
    "batch_name": "Batch Name",
    "batch_status": "Status",
    "enrolments": "Enrollment Count",
    "completions": "Completion Count",
}


def get_tenant_batches(workspace: Workspace) -> DataFrame:
    """Return the batches of live courses with course and batch names, status and the owning tenant's ``slug``."""
    live_courses = workspace.read("content_catalog").where(
        (F.col("status") == "Live") & (F.col("contenttype") == "Course")
    )
    courses = live_courses.select(
        F.col("identifier").alias("courseid"),
        F.col("name").alias("course_name"),
        "channel",
    )
    tenants = workspace.read("organisation").select(
        F.col("id").alias("channel"), "slug"
    )
    batches = workspace.read("course_batch").select(
        *BATCH_KEYS,
        F.col("name").alias("batch_name"),
        status_name(F.col("status")).alias("batch_status"),
    )
    enriched = batches.join(courses, "courseid").join(tenants, "channel")
    return enriched.select(
        *BATCH_KEYS, "course_name", "batch_name", "batch_status", "slug"
    ).fillna(UNKNOWN)


def daily_play_minutes(events: DataFrame) -> DataFrame:
    """Sum the minutes played per day, course, learner and batch, ignoring events without a batch reference."""
    batch = first_where("cdata", lambda entry: entry["type"] == "batch")
    group_keys = [
        F.to_date("ets").alias("day"),
        or_empty("object_rollup_l1").alias("courseid"),
        or_empty("actor_id").alias("userid"),
        or_empty(batch["id"]).alias("batchid"),
    ]
    return aggregate(
        plays(events.where(batch.isNotNull())),
        group_keys,
        minutes=F.zeroifnull(F.sum("time_spent")) / 60,
    )


def course_consumption_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    apps: Sequence[str] = LEARNER_APPS,
    layout: Layout = CONSUMPTION_LAYOUT,
) -> DataFrame:
    """Write each tenant's daily minutes played per course, batch and learner.

    Plays that do not match a batch of a live course are reported under the slug ``unknown``.
    """
    workspace = Workspace(spark, data_dir, output)
    event_filter = F.col("pdata_id").isin(list(apps)) & in_date_range(
        F.col("ets"), first_day, last_day
    )
    minutes = daily_play_minutes(workspace.read("telemetry").where(event_filter))
    enriched = minutes.join(
        materialize(get_tenant_batches(workspace)), BATCH_KEYS, "left"
    )
    columns = [*minutes.columns, "course_name", "batch_name", "batch_status", "slug"]
    report = materialize(enriched.select(*columns).fillna({"slug": UNKNOWN}).fillna(""))
    _write_per_tenant(workspace, report, layout, "course_usage")
    return report


def course_enrolment_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
    layout: Layout = ENROLMENT_LAYOUT,
) -> DataFrame:
    """Write each tenant's enrolment and completion counts per batch, and add them to its cumulative report.

    The cumulative report keeps earlier dates; rerunning a date overwrites that date's rows.
    """
    workspace = Workspace(spark, data_dir, output, run_date=run_date)
    enrolments = active(workspace.read("user_enrolments"))
    counts = aggregate(
        enrolments,
        BATCH_KEYS,
        enrolments=F.count("*"),
        completions=F.count_if(is_completed()),
    )
    metrics = get_tenant_batches(workspace).join(counts, BATCH_KEYS, "left").fillna(0)
    report_date = F.lit(f"{workspace.settings.run_date:%d-%m-%Y}")
    report = materialize(
        metrics.select(
            *BATCH_KEYS,
            report_date.alias("report_date"),
            *metrics.drop(*BATCH_KEYS).columns,
        )
    )

    dated_layout = {"report_date": "Date"} | dict(layout)
    formatted = _write_per_tenant(workspace, report, dated_layout, "course_enrollments")
    workspace.publication("course_enrollments").extend_running(
        formatted, workspace.settings.run_date
    )
    return report


def _write_per_tenant(
    workspace: Workspace, report: DataFrame, layout: Layout, report_name: str
) -> DataFrame:
    formatted = apply_layout(report, {**layout, "slug": "slug"})
    output_dir = workspace.run_folder("course-metrics")
    write_files(
        formatted.withColumn("report", F.lit(report_name)),
        output_dir,
        "csv",
        ["slug", "report"],
    )
    return formatted
