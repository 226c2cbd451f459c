"""Assessment attempts and the related activity counters maintained by another service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import newest_first, oldest_first
from rollbook.functions.text import after_prefix

# The attempts table uses different column names for the enrolment key.
ENROLMENT_KEY_MAPPING = {
    "user_id": "userid",
    "course_id": "courseid",
    "batch_id": "batchid",
}
ATTEMPT_CONTENT_KEYS = [*ENROLMENT_KEY_MAPPING, "content_id"]

# Activity table prefixes, for the batch id in context_id and for the content id in counter keys.
CONTEXT_PREFIX = "cb:"
SCORE_PREFIX = "score:"
MAX_SCORE_PREFIX = "max_score:"
ATTEMPTS_PREFIX = "attempts_count:"


def rename_enrolment_keys(attempts: DataFrame) -> DataFrame:
    """Rename the key columns to match the enrolment join keys."""
    return attempts.withColumnsRenamed(ENROLMENT_KEY_MAPPING)


def best_attempt_order() -> list[Column]:
    return [F.isnull("total_score"), -F.col("total_score"), F.col("attempt_id")]


def latest_attempt_order() -> list[Column]:
    return [*newest_first("last_attempted_on"), F.col("attempt_id")]


def earliest_attempt_order() -> list[Column]:
    return [*oldest_first("last_attempted_on"), F.col("attempt_id")]


def select_question_fields(*field_names: str) -> Column:
    """Prune the question array to the given fields, so that the scan skips unused long text fields."""
    return F.arrays_zip(*(F.col("question")[name].alias(name) for name in field_names))


def is_graded(entry: Column) -> Column:
    """Return whether a question entry has an id, a score and a positive maximum score."""
    return (
        entry["id"].isNotNull() & entry["score"].isNotNull() & (entry["max_score"] > 0)
    )


def is_correct(entry: Column) -> Column:
    return entry["score"] >= entry["max_score"]


def get_course_activity(activity: DataFrame) -> DataFrame:
    """Return course and module counters with enrolment key columns; ``courseid`` may be a module id."""
    is_batch_activity = (F.col("activity_type") == "Course") & F.col(
        "context_id"
    ).startswith(CONTEXT_PREFIX)
    return activity.where(is_batch_activity).select(
        F.col("user_id").alias("userid"),
        F.col("activity_id").alias("courseid"),
        after_prefix(CONTEXT_PREFIX, "context_id").alias("batchid"),
        "agg",
        "aggregates",
    )
