"""Detect drift between metrics that the platform stores in two places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.nested import entry_count, array_sum
from rollbook.functions.percent import fraction_percent, score_percent
from rollbook.functions.text import after_prefix
from rollbook.operators.keyed import aggregate
from rollbook.plans.attempts import (
    ATTEMPT_CONTENT_KEYS,
    SCORE_PREFIX,
    rename_enrolment_keys,
    get_course_activity,
)
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.courses import get_course_leaves
from rollbook.plans.enrolments import ENROLMENT_KEYS, active, completed_content_ids
from rollbook.plans.events import (
    ANSWER_ATTEMPT_KEYS,
    aggregate_attempt_scores,
    get_graded_answers,
    get_latest_answers,
)
from rollbook.workspace import Workspace

# Score differences within this tolerance are treated as rounding error.
SCORE_TOLERANCE = 1e-6


def score_source_drift(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find mismatches between activity counters and best attempt scores, which make the two progress reports differ."""
    workspace = Workspace(spark, data_dir, output)
    scored_attempts = workspace.read("assessment_aggregator").where(
        F.col("total_score").isNotNull()
    )
    best_scores = aggregate(
        scored_attempts, ATTEMPT_CONTENT_KEYS, attempt_score=F.max("total_score")
    )
    entries = get_course_activity(workspace.read("user_activity_agg")).select(
        *ENROLMENT_KEYS, F.explode("aggregates")
    )
    scores = entries.select(*ENROLMENT_KEYS, after_prefix(SCORE_PREFIX, "key"), "value")
    counters = scores.toDF(*ATTEMPT_CONTENT_KEYS, "counter_score").dropna()

    attempt_score = F.col("attempt_score")
    counter_score = F.col("counter_score")
    finding = (
        F.when(counter_score.isNull(), "no_counter")
        .when(attempt_score.isNull(), "no_attempt")
        .when(counter_score < attempt_score, "counter_lower")
        .when(counter_score > attempt_score, "counter_higher")
    )
    return (
        best_scores.join(counters, ATTEMPT_CONTENT_KEYS, "full")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def completed_count_drift(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count active enrolments per batch whose activity counter differs from their completed content count.

    The module report reads the counter and the progress report reads the status map, so they differ for these learners.
    """
    workspace = Workspace(spark, data_dir, output)
    course_leaves = get_course_leaves(workspace.read("content_catalog"))
    completed_count = entry_count(
        F.array_intersect(completed_content_ids(), "leaves")
    ).alias("done")
    enrolments = (
        active(workspace.read("user_enrolments"))
        .join(course_leaves, "courseid")
        .select(*ENROLMENT_KEYS, completed_count)
    )
    activity = get_course_activity(workspace.read("user_activity_agg"))
    counters = activity.select(
        *ENROLMENT_KEYS, F.col("agg")["completedCount"].alias("counter")
    )
    counter = F.col("counter")
    return aggregate(
        enrolments.join(counters, ENROLMENT_KEYS, "left"),
        BATCH_KEYS,
        enrolments=F.count("*"),
        no_counter=F.count_if(counter.isNull() & (F.col("done") > 0)),
        counter_lower=F.count_if(counter < F.col("done")),
        counter_higher=F.count_if(counter > F.col("done")),
    )


def attempt_total_drift(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count attempts per content item whose totals differ from their question sums or their formatted result.

    The progress report takes a learner's total from the numeric columns and per-content scores from ``grand_total``.
    """
    score = F.col("total_score")
    max_score = F.col("total_max_score")
    return aggregate(
        Workspace(spark, data_dir, output).read("assessment_aggregator"),
        ["content_id"],
        attempts=F.count("*"),
        unscored=F.count_if(score.isNull()),
        score_differs=F.count_if(_scores_differ(score, array_sum("question.score"))),
        maximum_differs=F.count_if(
            _scores_differ(max_score, array_sum("question.max_score"))
        ),
        printed_differs=F.count_if(
            fraction_percent("grand_total") != score_percent(score, max_score)
        ),
    )


def attempt_event_drift(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List replay candidates: attempts whose stored score differs from the score recomputed from raw answer events.

    An attempt is ``not_stored`` if it appears only in events, ``unscored`` if its stored total is null, and otherwise
    ``stored_lower`` or ``stored_higher``. Answers without an attempt id cannot be matched and are excluded.
    """
    workspace = Workspace(spark, data_dir, output)
    graded_answers = get_graded_answers(
        workspace.read("telemetry"),
        workspace.read("content_catalog"),
        workspace.settings,
    )
    latest_answers = get_latest_answers(graded_answers)
    recomputed = aggregate_attempt_scores(
        latest_answers.where(F.col("attempt_id") != "")
    ).select(
        *ANSWER_ATTEMPT_KEYS, "questions", F.col("total_score").alias("event_score")
    )
    stored = rename_enrolment_keys(workspace.read("assessment_aggregator")).select(
        *ANSWER_ATTEMPT_KEYS, "batchid", F.col("total_score").alias("stored_score")
    )
    event_score = F.col("event_score")
    stored_score = F.col("stored_score")
    direction = F.when(stored_score < event_score, "stored_lower").otherwise(
        "stored_higher"
    )
    finding = (
        F.when(F.col("batchid").isNull(), "not_stored")
        .when(stored_score.isNull(), "unscored")
        .when(_scores_differ(stored_score, event_score), direction)
    )
    return (
        recomputed.join(stored, ANSWER_ATTEMPT_KEYS, "left")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def _scores_differ(left: Column, right: Column) -> Column:
    return F.abs(left - right) > SCORE_TOLERANCE
