"""Transformations for courses and course hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import STRICT_JSON_OPTIONS, is_object
from rollbook.functions.nested import array_or_empty
from rollbook.operators.trees import flatten_tree
from rollbook.settings import Settings

PUBLISHED_STATUSES = ("Live", "Unlisted")


def is_published() -> Column:
    return F.col("status").isin(*PUBLISHED_STATUSES)


def is_self_assessment(settings: Settings) -> Column:
    """Return whether the content is a self-assessment. The result is never null."""
    return F.col("contenttype").isNotNull() & F.col("contenttype").isin(
        settings.assessment_content_types
    )


def get_course_roots(catalog: DataFrame, schema: str) -> DataFrame:
    """Return ``courseid`` and the ``root`` node, parsed with ``schema``, for each parseable hierarchy."""
    return catalog.where(
        F.col("hierarchy").isNotNull() & is_object("hierarchy")
    ).select(
        F.col("identifier").alias("courseid"),
        F.from_json("hierarchy", schema, STRICT_JSON_OPTIONS).alias("root"),
    )


def get_course_leaves(catalog: DataFrame) -> DataFrame:
    """Return the ``leaves`` and ``leaf_count`` declared on the root of each parseable hierarchy."""
    return get_course_roots(
        catalog, "leafNodes array<string>, leafNodesCount int"
    ).select(
        "courseid",
        array_or_empty("root.leafNodes").alias("leaves"),
        F.zeroifnull("root.leafNodesCount").alias("leaf_count"),
    )


def get_course_nodes(catalog: DataFrame, settings: Settings) -> DataFrame:
    """Flatten each parseable hierarchy to one row per node, with ``content_type`` and an ``is_assessment`` flag."""
    hierarchies = catalog.select(F.col("identifier").alias("courseid"), "hierarchy")
    nodes = flatten_tree(
        hierarchies,
        "courseid",
        "hierarchy",
        ["contentType", "objectType", "primaryCategory"],
    )
    has_assessment_type = F.col("objectType").isin(settings.assessment_object_types)
    is_question_set = has_assessment_type & F.col("primaryCategory").isin(
        settings.assessment_categories
    )
    is_assessment = is_self_assessment(settings) | is_question_set.eqNullSafe(True)
    return nodes.withColumn("is_assessment", is_assessment).withColumnRenamed(
        "contentType", "content_type"
    )


def get_course_assessments(catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return distinct (``courseid``, ``content_id``) pairs for assessments at any depth of a course hierarchy."""
    nodes = get_course_nodes(catalog, settings).where(
        F.col("is_assessment") & F.col("node_id").isNotNull()
    )
    return nodes.select("courseid", F.col("node_id").alias("content_id")).distinct()


def get_self_assessments(catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``content_id`` of each self-assessment in the catalog."""
    return catalog.where(is_self_assessment(settings)).select(
        F.col("identifier").alias("content_id")
    )
