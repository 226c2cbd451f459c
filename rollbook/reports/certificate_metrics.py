"""Certificate counts per course, broken down by number of assessment attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.plans.attempts import rename_enrolment_keys
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.enrolments import ENROLMENT_KEYS, active, is_certified
from rollbook.scratch import materialize
from rollbook.sinks.files import write_files
from rollbook.sinks.reports import apply_layout
from rollbook.sources.formats import READ_OPTIONS
from rollbook.workspace import Workspace

# Maps report columns to CSV headers.
CERTIFICATE_METRICS_LAYOUT = {
    "courseid": "Course Id",
    "enrolments": "Total no. of enrolments",
    "certified": "No. of users who earned a certificate",
    "not_certified": "No. of users who did not get certificates",
    "one_attempt": "No. of users who got the certificate in a single attempt",
    "two_attempts": "No. of users who got the certificate in two attempts",
    "three_attempts": "No. of users who got the certificate in three attempts",
    "more_attempts": "No. of users who got the certificate in more than three attempts",
}


def certificate_metrics(enrolments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count enrolments and certificates per course, bucketing certificates by attempt count.

    An enrolment's attempt count is its maximum number of attempts on any one content item.
    """
    content_attempts = (
        rename_enrolment_keys(attempts).groupBy(*ENROLMENT_KEYS, "content_id").count()
    )
    max_attempts = aggregate(content_attempts, ENROLMENT_KEYS, attempts=F.max("count"))
    outcomes = enrolments.select(*ENROLMENT_KEYS, is_certified().alias("earned")).join(
        max_attempts, ENROLMENT_KEYS, "left"
    )
    attempts_to_certify = F.when(F.col("earned"), F.col("attempts"))
    return aggregate(
        outcomes,
        ["courseid"],
        enrolments=F.count("*"),
        certified=F.count_if("earned"),
        not_certified=F.count_if(~F.col("earned")),
        one_attempt=F.count_if(attempts_to_certify == 1),
        two_attempts=F.count_if(attempts_to_certify == 2),
        three_attempts=F.count_if(attempts_to_certify == 3),
        more_attempts=F.count_if(attempts_to_certify > 3),
    )


def course_certificate_metrics(
    spark: SparkSession, data_dir: str, *, course_list: str, output: str | None = None
) -> DataFrame:
    """Write certificate and attempt counts for the courses in ``course_list``, a CSV file with a courseid column."""
    workspace = Workspace(spark, data_dir, output)
    course_ids = (
        spark.read.options(**READ_OPTIONS["csv"]).csv(course_list).select("courseid")
    )
    batches = workspace.read("course_batch").join(course_ids, "courseid", "left_semi")
    enrolments = active(workspace.read("user_enrolments")).join(
        batches, BATCH_KEYS, "left_semi"
    )
    metrics = materialize(
        certificate_metrics(enrolments, workspace.read("assessment_aggregator"))
    )

    # The report has one row per course, so it is small enough to coalesce into a single file.
    report = apply_layout(metrics, CERTIFICATE_METRICS_LAYOUT).coalesce(1)
    write_files(report, workspace.run_folder("certificate-metrics"), "csv")
    totals = collect_aggregates(metrics, enrolments=F.zeroifnull(F.sum("enrolments")))
    workspace.record("course_certificate_metrics", batches=batches.count(), **totals)
    return metrics
