"""Learner progress per module, where a module is a course nested directly inside another course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.percent import truncated_progress
from rollbook.functions.text import or_empty
from rollbook.operators.ranking import first_per_group
from rollbook.plans.attempts import get_course_activity
from rollbook.plans.batches import BATCH_KEYS, BatchIds, filter_by_batch_ids
from rollbook.plans.courses import get_course_roots
from rollbook.plans.enrolments import ENROLMENT_KEYS
from rollbook.workspace import Workspace

COLLECTION_MIME_TYPE = "application/vnd.content-collection"

_NODE_SCHEMA = "identifier string, contentType string, visibility string, mimeType string, leafNodesCount int"


def get_course_modules(catalog: DataFrame) -> DataFrame:
    """Return one row per course and module with both leaf counts; ``module_id`` is null if a course has no modules."""
    courses = get_course_roots(
        catalog, f"{_NODE_SCHEMA}, children array<struct<{_NODE_SCHEMA}>>"
    ).where(_is_course(F.col("root")))
    child_courses = F.filter(
        "root.children",
        lambda child: _is_course(child) & child["identifier"].isNotNull(),
    )
    modules = courses.select(
        "courseid",
        "root",
        F.posexplode_outer(child_courses).alias("position", "module"),
    ).select(
        "courseid",
        "position",
        F.zeroifnull("root.leafNodesCount").alias("course_leaves"),
        F.col("module.identifier").alias("module_id"),
        F.zeroifnull("module.leafNodesCount").alias("module_leaves"),
    )
    return first_per_group(modules, ["courseid", "module_id"], ["position"]).drop(
        "position"
    )


def module_progress_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
) -> DataFrame:
    """Report each learner's progress in a course and in each of its modules, based on the activity aggregates."""
    workspace = Workspace(spark, data_dir, output)
    activity = filter_by_batch_ids(
        get_course_activity(workspace.read("user_activity_agg")), batch_ids
    )
    completed_count = F.col("agg")["completedCount"]
    course_counts = activity.select(
        *ENROLMENT_KEYS, completed_count.alias("course_done")
    )
    module_counts = activity.select(
        "userid",
        "batchid",
        F.col("courseid").alias("module_id"),
        completed_count.alias("module_done"),
    )
    return (
        course_counts.join(workspace.read("course_batch"), BATCH_KEYS, "left_semi")
        .join(get_course_modules(workspace.read("content_catalog")), "courseid")
        .join(module_counts, ["userid", "batchid", "module_id"], "left")
        .select(
            *ENROLMENT_KEYS,
            or_empty("module_id").alias("module_id"),
            truncated_progress(F.col("course_done"), F.col("course_leaves")).alias(
                "course_progress"
            ),
            truncated_progress(F.col("module_done"), F.col("module_leaves")).alias(
                "module_progress"
            ),
        )
    )


def _is_course(node: Column) -> Column:
    return (
        (F.lower(node["contentType"]) == "course")
        & (F.lower(node["visibility"]) == "default")
        & (F.lower(node["mimeType"]) == COLLECTION_MIME_TYPE)
    )
