"""Enrolment, completion and certificate counts per batch and district, and their daily snapshot table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.nested import entry_count, array_or_empty
from rollbook.functions.text import has_text, add_prefix
from rollbook.operators.keyed import aggregate
from rollbook.plans.batches import BATCH_KEYS, end_day, start_day
from rollbook.plans.courses import PUBLISHED_STATUSES
from rollbook.plans.enrolments import (
    ENROLMENT_KEYS,
    active,
    outcome_counts,
    outcome_flags,
)
from rollbook.plans.places import user_places
from rollbook.plans.profiles import with_org_name, with_user_types
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.sinks.reports import apply_layout
from rollbook.sources.formats import READ_OPTIONS
from rollbook.workspace import Workspace

# Maps summary columns to field names in the JSON report.
REPORT_FIELDS = {
    "courseid": "courseid",
    "collection_name": "collectionname",
    "channel": "channel",
    "content_status": "contentstatus",
    "keywords": "keywords",
    "organisation": "contentorg",
    "createdfor": "createdfor",
    "medium": "medium",
    "subject": "subject",
    "batchid": "batchid",
    "batch_name": "batchname",
    "start_day": "startdate",
    "end_day": "enddate",
    "has_certificate": "hascertified",
    "state": "state",
    "district": "district",
    "enrolled": "enrolleduserscount",
    "completed": "completionuserscount",
    "certified": "certificateissuedcount",
    "orgname": "orgname",
    "usertype": "usertype",
    "usersubtype": "usersubtype",
    "run_millis": "timestamp",
}

# Maps report fields to snapshot table columns where the names differ.
SNAPSHOT_FIELDS = {
    "courseid": "collection_id",
    "collectionname": "collection_name",
    "channel": "content_channel",
    "contentstatus": "content_status",
    "contentorg": "content_org",
    "createdfor": "created_for",
    "batchid": "batch_id",
    "batchname": "batch_name",
    "startdate": "batch_start_date",
    "enddate": "batch_end_date",
    "hascertified": "has_certificate",
    "state": "user_state",
    "district": "user_district",
    "enrolleduserscount": "total_enrolment",
    "completionuserscount": "total_completion",
    "certificateissuedcount": "total_certificates_issued",
    "orgname": "user_org",
    "usertype": "user_type",
    "usersubtype": "user_subtype",
}


def get_batch_details(
    workspace: Workspace, course_filter: Column | str | None = None
) -> DataFrame:
    """Return the batches of published or retired courses, with the metadata used in the summary."""
    courses = workspace.read("content_catalog").where(
        F.col("status").isin(*PUBLISHED_STATUSES, "Retired")
    )
    if course_filter is not None:
        courses = courses.where(course_filter)
    course_details = courses.select(
        F.col("identifier").alias("courseid"),
        F.col("name").alias("collection_name"),
        F.col("status").alias("content_status"),
        array_or_empty("keywords").alias("keywords"),
        *("channel", "organisation", "createdfor", "medium", "subject"),
    )
    batches = workspace.read("course_batch").select(
        *BATCH_KEYS,
        F.col("name").alias("batch_name"),
        start_day().alias("start_day"),
        end_day().alias("end_day"),
        F.when(entry_count("cert_templates") > 0, "Y")
        .otherwise("N")
        .alias("has_certificate"),
    )
    return batches.join(course_details, "courseid")


def is_unexpired_on(as_of_date: date) -> Column:
    """Check whether a batch is unexpired, with a one-day grace period so that its last day is counted."""
    return F.col("end_day").isNull() | (
        F.col("end_day") >= as_of_date - timedelta(days=1)
    )


def summarise_enrolments(workspace: Workspace, batches: DataFrame) -> DataFrame:
    """Count the active enrolments of ``batches`` by user state and district.

    Users without a state are excluded. Organisation and user types come from the learner with the smallest ID in
    each batch. These attributes and the batch details are joined after aggregation, not to individual enrolments.
    """
    users = workspace.read("user_account")
    locations = user_places(
        users, workspace.read("geo_location"), ["state", "district"]
    )
    enrolments = active(workspace.read("user_enrolments")).select(
        *ENROLMENT_KEYS, *outcome_flags()
    )
    located = enrolments.join(batches, BATCH_KEYS, "left_semi").join(
        locations.where(has_text("state")).fillna(""), "userid"
    )
    counts = aggregate(
        located,
        [*BATCH_KEYS, "state", "district"],
        **outcome_counts(),
        userid=F.min("userid"),
    )

    # Window partitions are small: each batch has at most one row per district.
    counts_with_user = counts.withColumn(
        "userid", F.min("userid").over(Window.partitionBy(*BATCH_KEYS))
    ).join(users.select("userid", "rootorgid", "profileusertypes"), "userid")
    enriched = with_user_types(
        with_org_name(
            counts_with_user, workspace.read("organisation"), "rootorgid", "orgname"
        )
    )
    summary = enriched.join(batches, BATCH_KEYS).withColumn(
        "batchid", add_prefix("batch-", "batchid")
    )
    return summary.drop("userid", "rootorgid", "profileusertypes")


def collection_summary_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    only_unexpired: bool = False,
    started_since: date | None = None,
    course_filter: Column | str | None = None,
) -> DataFrame:
    """Count enrolments, completions and certificates per batch, state and district, and publish them as JSON.

    All batches are included unless a filter is given. The report is published as ``collection_summary``, under both
    the run date and ``latest``.
    """
    workspace = Workspace(spark, data_dir, output)
    settings = workspace.settings
    batches = get_batch_details(workspace, course_filter)
    if only_unexpired:
        batches = batches.where(is_unexpired_on(settings.run_date))
    if started_since is not None:
        batches = batches.where(F.col("start_day") >= started_since)

    summary = materialize(summarise_enrolments(workspace, materialize(batches)))
    workspace.publication("collection_summary").publish(
        _format_report(summary, settings), settings.run_date
    )
    workspace.record("collection_summary_report", records=summary.count())
    return summary.select(
        *BATCH_KEYS,
        *("state", "district", "enrolled", "completed", "certified"),
        *("collection_name", "channel", "content_status", "keywords"),
        *("batch_name", "start_day", "end_day", "has_certificate", "orgname"),
    )


def collection_summary_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
    fields: Mapping[str, str] = SNAPSHOT_FIELDS,
) -> DataFrame:
    """Load the summary of unexpired batches into the snapshot table, which is partitioned by day.

    Publishes the summary as the latest report, then overwrites the run date's partition with it. Other partitions
    are unchanged. Returns the rows of all partitions.
    """
    workspace = Workspace(spark, data_dir, output, run_date=run_date)
    snapshot_day = workspace.settings.run_date
    publication = workspace.publication("collection_summary")
    batches = materialize(
        get_batch_details(workspace).where(is_unexpired_on(snapshot_day))
    )
    report = _format_report(
        summarise_enrolments(workspace, batches), workspace.settings
    )
    publication.publish(report, snapshot_day)

    latest_report = workspace.spark.read.json(
        publication.listed("latest"), report.schema, **READ_OPTIONS["json"]
    )
    daily_df = latest_report.withColumnsRenamed(dict(fields)).withColumn(
        "snapshot_day", F.lit(snapshot_day)
    )
    snapshot = workspace.table(
        "collection_snapshot",
        daily_df.schema,
        ["snapshot_day"],
        partition_by=["snapshot_day"],
    )
    snapshot.put(
        daily_df,
        drop=workspace.spark.range(1).select(F.lit(snapshot_day).alias("snapshot_day")),
    )

    output_columns = (
        "courseid",
        "batchid",
        "state",
        "district",
        "enrolled",
        "completed",
        "certified",
        "channel",
        "end_day",
    )
    report_fields = [REPORT_FIELDS[name] for name in output_columns]
    return snapshot.read().select(
        "snapshot_day", *(fields.get(name, name) for name in report_fields)
    )


def _format_report(summary: DataFrame, settings: Settings) -> DataFrame:
    return apply_layout(
        summary.withColumn("run_millis", F.lit(settings.run_millis)), REPORT_FIELDS
    )
