"""Learner scores aggregated per enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.percent import score_percent
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import first_by, top_n_per_group
from rollbook.plans.attempts import (
    ATTEMPT_CONTENT_KEYS,
    ENROLMENT_KEY_MAPPING,
    rename_enrolment_keys,
    latest_attempt_order,
)
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.enrolments import ENROLMENT_KEYS, active
from rollbook.workspace import Workspace


def latest_attempt_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the latest attempt's score per enrolment and content item, with the best score and enrolment totals."""
    attempts = Workspace(spark, data_dir, output).read("assessment_aggregator")
    latest_attempts = aggregate(
        attempts,
        ATTEMPT_CONTENT_KEYS,
        shown=first_by(
            F.struct("attempt_id", "total_score", "total_max_score"),
            latest_attempt_order(),
        ),
        attempts=F.count("*"),
        best_score=F.max("total_score"),
    )
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY_MAPPING)
    with_totals = latest_attempts.select(
        *ATTEMPT_CONTENT_KEYS,
        "shown.attempt_id",
        "shown.total_score",
        "attempts",
        "best_score",
        F.sum("shown.total_score").over(enrolment_window).alias("enrolment_score"),
        F.sum("shown.total_max_score").over(enrolment_window).alias("enrolment_max"),
    )
    return with_totals.withColumn(
        "enrolment_percent",
        score_percent(F.col("enrolment_score"), F.col("enrolment_max")),
    )


def batch_leaderboard(
    spark: SparkSession, data_dir: str, *, output: str | None = None, places: int = 10
) -> DataFrame:
    """Rank the top active learners in each batch by the sum of their best scores, breaking ties by fewest attempts."""
    workspace = Workspace(spark, data_dir, output)
    scored_attempts = rename_enrolment_keys(
        workspace.read("assessment_aggregator")
    ).where(F.col("total_score").isNotNull())
    best_scores = aggregate(
        scored_attempts,
        [*ENROLMENT_KEYS, "content_id"],
        best=F.max("total_score"),
        attempts=F.count("*"),
    )
    totals = aggregate(
        best_scores,
        ENROLMENT_KEYS,
        score=F.sum("best"),
        contents=F.count("*"),
        attempts=F.sum("attempts"),
    )
    active_totals = totals.join(
        active(workspace.read("user_enrolments")), ENROLMENT_KEYS, "left_semi"
    )
    top_learners = top_n_per_group(
        active_totals, BATCH_KEYS, [F.desc("score"), "attempts", "userid"], places
    )
    return top_learners.select(
        *BATCH_KEYS, "place", "userid", "score", "contents", "attempts"
    )
