"""Assessment outcome metrics per course batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import exact_median, first_by
from rollbook.plans.attempts import (
    best_attempt_order,
    rename_enrolment_keys,
    earliest_attempt_order,
)
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.courses import get_course_assessments
from rollbook.plans.enrolments import ENROLMENT_KEYS, active
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

BATCH_ASSESSMENT_KEY = [*BATCH_KEYS, "content_id"]


def assessment_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Compute participation, improvement, and first and best score percentages per batch and assessment.

    Assessments with no attempts are included. The settings define which content counts as an assessment;
    ``categories`` overrides the configured primary categories, for example to include exams.
    """
    workspace = Workspace(
        spark, data_dir, output, assessment_categories=categories and list(categories)
    )
    assessments = get_course_assessments(
        workspace.read("content_catalog"), workspace.settings
    )
    enrolments = active(workspace.read("user_enrolments")).select(*ENROLMENT_KEYS)
    score = F.col("total_score")
    max_score = F.col("total_max_score")
    attempts = rename_enrolment_keys(workspace.read("assessment_aggregator")).where(
        score.isNotNull() & (max_score > 0)
    )
    learner_stats = aggregate(
        attempts,
        [*ENROLMENT_KEYS, "content_id"],
        attempts=F.count("*"),
        improved=F.max(score) > first_by(score, earliest_attempt_order()),
        first=first_by(100 * score / max_score, earliest_attempt_order()),
        best=first_by(100 * score / max_score, best_attempt_order()),
    )
    active_learners = materialize(
        learner_stats.join(enrolments, ENROLMENT_KEYS, "left_semi")
    )
    count_exprs = {
        "attempts": F.sum("attempts"),
        "attempted": F.count("*"),
        "improved": F.count_if("improved"),
    }
    metrics = aggregate(
        active_learners,
        BATCH_ASSESSMENT_KEY,
        **count_exprs,
        mean_first=F.avg("first"),
        mean_best=F.avg("best"),
    )
    return (
        workspace.read("course_batch")
        .select(*BATCH_KEYS)
        .join(assessments, "courseid")
        .join(
            aggregate(enrolments, BATCH_KEYS, enrolled=F.count("*")), BATCH_KEYS, "left"
        )
        .join(metrics, BATCH_ASSESSMENT_KEY, "left")
        .join(
            exact_median(active_learners, BATCH_ASSESSMENT_KEY, "best", "median_best"),
            BATCH_ASSESSMENT_KEY,
            "left",
        )
        .fillna(0, ["enrolled", *count_exprs])
    )
