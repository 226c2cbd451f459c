"""Find and remove attempts whose question count does not match their self-assessment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import record
from rollbook.functions.nested import entry_count
from rollbook.functions.text import file_name, has_text
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.plans.attempts import ATTEMPT_CONTENT_KEYS, rename_enrolment_keys
from rollbook.plans.batches import BATCH_KEYS, BatchIds, filter_by_batch_ids
from rollbook.plans.courses import is_self_assessment
from rollbook.plans.enrolments import ENROLMENT_KEYS
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.sinks.events import publish_events
from rollbook.sinks.files import write_files
from rollbook.sinks.reports import RenderedReports
from rollbook.workspace import Workspace


def validate_attempts(
    attempts: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return each attempt's key, its content's ``total_questions`` (null if unknown) and an ``invalid`` flag."""
    contents = catalog.select(
        F.col("identifier").alias("content_id"),
        "contenttype",
        F.zeroifnull("totalquestions").alias("total_questions"),
    )
    question_count = entry_count(F.array_compact("question.id"))
    is_invalid = is_self_assessment(settings) & (
        F.col("asked") != F.col("total_questions")
    )
    with_counts = attempts.select(
        *ATTEMPT_CONTENT_KEYS, "attempt_id", question_count.alias("asked")
    )
    return (
        with_counts.join(contents, "content_id", "left")
        .withColumn("invalid", is_invalid)
        .drop("asked", "contenttype")
    )


def find_affected_certificates(
    validated_attempts: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Return the certificates of enrolments with an invalid attempt, one row per certificate and affected content."""
    counts = aggregate(
        rename_enrolment_keys(validated_attempts),
        [*ENROLMENT_KEYS, "content_id"],
        invalid_attempts=F.count_if("invalid"),
        valid_attempts=F.count_if(~F.col("invalid")),
    )
    certificate_ids = F.array_distinct(
        F.transform(
            "issued_certificates", lambda certificate: certificate["identifier"]
        )
    )
    issued = enrolments.select(
        *ENROLMENT_KEYS, F.explode(certificate_ids).alias("certificate_id")
    )
    affected = counts.where(F.col("invalid_attempts") > 0).join(
        issued.where(has_text("certificate_id")), ENROLMENT_KEYS
    )
    return affected.select(
        *BATCH_KEYS,
        "userid",
        "content_id",
        "certificate_id",
        "invalid_attempts",
        "valid_attempts",
    )


def assessment_score_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    dry_run: bool = True,
) -> DataFrame:
    """Delete invalid attempts, request rescoring, and return the counts per batch and content.

    Before deleting, the job writes the attempt keys, the rescoring instructions, the affected certificates
    and the content IDs missing from the catalog. A dry run, the default, skips only the deletion.
    """
    workspace = Workspace(spark, data_dir, output)
    table = workspace.working_copy("assessment_aggregator")
    output_dir = workspace.run_folder("score-correction")
    attempts = filter_by_batch_ids(table.read(), batch_ids, "batch_id")
    validated_attempts = validate_attempts(
        attempts, workspace.read("content_catalog"), workspace.settings
    )
    invalid = materialize(
        validated_attempts.where("invalid").select(*table.keys, "invalid")
    )
    content_keys = ["batch_id", "content_id"]
    contents = materialize(
        validated_attempts.select(*content_keys, "total_questions").distinct()
    )

    write_files(invalid.select(*table.keys), f"{output_dir}/invalid-attempts", "csv")
    instruction = record(
        assessmentTs=workspace.settings.run_millis,
        batchId=F.col("batch_id"),
        courseId=F.col("course_id"),
        userId=F.col("user_id"),
        contentId=F.col("content_id"),
    )
    publish_events(
        invalid.select(*ATTEMPT_CONTENT_KEYS).distinct().select(F.to_json(instruction)),
        f"{output_dir}/instructions",
    )
    certificates = find_affected_certificates(
        invalid, workspace.read("user_enrolments")
    )
    write_files(
        certificates.drop("valid_attempts"), f"{output_dir}/certificates", "csv"
    )
    unknown_contents = contents.where(F.col("total_questions").isNull()).select(
        *content_keys
    )
    write_files(unknown_contents, f"{output_dir}/unknown-contents", "csv")
    if not dry_run:
        table.delete(invalid)

    metrics = {
        "invalid_attempts": F.count("*"),
        "affected_users": F.count_distinct("user_id"),
    }
    workspace.record(
        "assessment_score_correction",
        dry_run=dry_run,
        **collect_aggregates(invalid, **metrics),
    )
    invalid_counts = aggregate(invalid, content_keys, **metrics)
    remaining_counts = aggregate(
        filter_by_batch_ids(table.read(), batch_ids, "batch_id"),
        content_keys,
        remaining=F.count("*"),
    )
    return (
        contents.join(invalid_counts, content_keys, "left")
        .join(remaining_counts, content_keys, "left")
        .fillna(0, [*metrics, "remaining"])
    )


def certificates_to_revoke(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
) -> DataFrame:
    """Write a CSV report per batch and content of the certificates issued to enrolments with an invalid attempt."""
    workspace = Workspace(spark, data_dir, output)
    attempts = filter_by_batch_ids(
        workspace.read("assessment_aggregator"), batch_ids, "batch_id"
    )
    validated_attempts = validate_attempts(
        attempts, workspace.read("content_catalog"), workspace.settings
    )
    certificates = materialize(
        find_affected_certificates(
            validated_attempts, workspace.read("user_enrolments")
        )
    )
    path = F.concat_ws("-", file_name("batchid"), file_name("content_id", ".csv"))
    files = RenderedReports.csv(
        certificates.withColumn("path", path),
        {name: name for name in certificates.columns},
    )
    files.write(
        workspace.run_folder("certificates-to-revoke"), workspace.settings.rows_per_file
    )
    return certificates
