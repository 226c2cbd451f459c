"""Flatten course hierarchies and detect stale summary fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import is_object, parse_object
from rollbook.functions.nested import array_or_empty
from rollbook.operators.keyed import aggregate
from rollbook.plans.courses import get_course_nodes
from rollbook.plans.enrolments import active, is_completed
from rollbook.sinks.files import write_files
from rollbook.workspace import Workspace


def hierarchy_nodes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten course hierarchies to one row per node, and write a CSV of courses with a missing or malformed one."""
    workspace = Workspace(spark, data_dir, output)
    catalog = workspace.read("content_catalog")
    expects_hierarchy = (F.col("contenttype") == "Course") | F.col(
        "hierarchy"
    ).isNotNull()
    invalid_courses = catalog.where(expects_hierarchy & ~is_object("hierarchy")).select(
        F.col("identifier").alias("courseid"),
        F.when(F.col("hierarchy").isNull(), "missing")
        .otherwise("broken")
        .alias("reason"),
    )
    write_files(invalid_courses, workspace.run_folder("unreadable-hierarchies"), "csv")
    return get_course_nodes(catalog, workspace.settings).select(
        "courseid",
        "path",
        "depth",
        "node_id",
        "parent_id",
        "content_type",
        "is_assessment",
        "descendants",
    )


def hierarchy_leaf_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compare each course's declared and actual leaf nodes, and count its active, incomplete enrolments.

    Progress is measured against the declared leaves, so a mismatch can make a course impossible to complete.
    """
    workspace = Workspace(spark, data_dir, output)
    courses = workspace.read("content_catalog").where(F.col("contenttype") == "Course")
    root = parse_object("hierarchy", "leafNodes array<string>, leafNodesCount int")
    declared = courses.select(F.col("identifier").alias("courseid"), root.alias("root"))
    actual = aggregate(
        get_course_nodes(courses, workspace.settings),
        ["courseid"],
        leaves=_node_ids(F.col("is_leaf") & (F.col("depth") > 0)),
        assessments=_node_ids(F.col("is_assessment")),
    )
    open_enrolment_counts = (
        active(workspace.read("user_enrolments"))
        .where(~is_completed())
        .groupBy("courseid")
        .count()
    )

    actual_leaves = array_or_empty("leaves")
    declared_leaves = array_or_empty(F.array_compact("root.leafNodes"))
    return (
        declared.join(actual, "courseid", "left")
        .join(open_enrolment_counts, "courseid", "left")
        .select(
            "courseid",
            F.col("root").isNotNull().alias("readable"),
            F.col("root.leafNodesCount").alias("declared_count"),
            F.size(actual_leaves).alias("actual_count"),
            F.sort_array(F.array_except(actual_leaves, declared_leaves)).alias(
                "unlisted"
            ),
            F.sort_array(F.array_except(declared_leaves, actual_leaves)).alias(
                "absent"
            ),
            F.sort_array(array_or_empty("assessments")).alias("assessments"),
            F.zeroifnull("count").alias("open_enrolments"),
        )
    )


def _node_ids(condition: Column) -> Column:
    """Collect the distinct ids of matching nodes. The set is bounded by the size of a single ``hierarchy`` value."""
    return F.collect_set(F.when(condition, F.col("node_id")))
