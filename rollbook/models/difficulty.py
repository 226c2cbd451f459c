"""Estimate question difficulties on a common scale, adjusted for learner ability (a Rasch model).

A learner of ability a answers a question of difficulty d correctly with probability 1 / (1 + exp(d - a)). Standard
normal priors on both keep the solution unique and finite. Abilities and difficulties are DataFrames, so neither has
to fit on one machine.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.operators.ranking import first_by
from rollbook.plans.attempts import (
    ATTEMPT_CONTENT_KEYS,
    earliest_attempt_order,
    is_correct,
    is_graded,
    select_question_fields,
)
from rollbook.scratch import IterationCheckpointer, materialize
from rollbook.workspace import Workspace

# Shifting abilities and difficulties together barely changes the fit, so exact alternating updates converge
# slowly. Scaling each step by this factor (successive over-relaxation) takes far fewer iterations.
OVER_RELAXATION = 1.4

# A Newton step can overshoot badly far from the minimum. Clipping to this size ensures every step improves the fit.
MAX_STEP_SIZE = 0.9


def get_first_graded_answers(attempts: DataFrame) -> DataFrame:
    """Return each user's first graded answer to each question, with ``correct`` as 1 or 0."""
    entries = attempts.select(
        *ATTEMPT_CONTENT_KEYS,
        "attempt_id",
        "last_attempted_on",
        F.posexplode(select_question_fields("id", "score", "max_score")).alias(
            "position", "entry"
        ),
    )
    entry = F.col("entry")
    order = [
        *earliest_attempt_order(),
        "course_id",
        "batch_id",
        "content_id",
        "position",
    ]
    correct = first_by(is_correct(entry).cast("int"), order)
    return aggregate(
        entries.where(is_graded(entry)),
        ["user_id", entry["id"].alias("question_id")],
        correct=correct,
    )


def fit_difficulties(
    answers: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    """Alternate Newton steps on abilities and difficulties until the difficulties converge within ``tolerance``."""
    correct_count = F.sum("correct")
    log_odds = F.log((F.count("*") - correct_count + 2) / (correct_count + 2))
    user_checkpointer = IterationCheckpointer(answers.sparkSession)
    question_checkpointer = IterationCheckpointer(answers.sparkSession)
    questions = question_checkpointer.materialize(
        aggregate(answers, ["question_id"], difficulty=log_odds)
    )
    with_ability = answers.withColumn("ability", F.lit(0.0))
    step_sizes = []
    for _ in range(max_passes):
        users = _newton_step(
            with_ability.join(questions, "question_id", "left"),
            "user_id",
            "ability",
            sign=1,
        )
        with_ability = answers.join(
            user_checkpointer.materialize(users.drop("move")), "user_id", "left"
        )
        updated = _newton_step(
            with_ability.join(questions, "question_id", "left"),
            "question_id",
            "difficulty",
            sign=-1,
        )
        updated = question_checkpointer.materialize(updated)
        step_sizes.append(
            collect_aggregates(updated, move=F.zeroifnull(F.max(F.abs("move"))))["move"]
        )
        questions = updated.drop("move")
        if _has_converged(step_sizes, tolerance):
            return questions
    raise RuntimeError(f"The difficulties had not settled after {max_passes} passes")


def question_difficulty_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tolerance: float = 0.03,
    max_passes: int = 200,
) -> DataFrame:
    """Estimate question difficulties from first answers; at 0, an average learner is correct half the time."""
    answers = materialize(
        get_first_graded_answers(
            Workspace(spark, data_dir, output).read("assessment_aggregator")
        )
    )
    counts = aggregate(
        answers, ["question_id"], answers=F.count("*"), correct=F.sum("correct")
    )
    return counts.join(fit_difficulties(answers, tolerance, max_passes), "question_id")


def _newton_step(answers: DataFrame, key: str, parameter: str, sign: int) -> DataFrame:
    """Apply one Newton step to ``parameter``, holding the other fixed; ``sign`` is its coefficient in the logit."""
    predictions = answers.withColumn(
        "chance", 1 / (1 + F.exp(F.col("difficulty") - F.col("ability")))
    )
    prob = F.col("chance")
    step = (sign * F.sum(F.col("correct") - prob) - F.col(parameter)) / (
        F.sum(prob * (1 - prob)) + 1
    )
    clipped_step = F.greatest(
        F.least(OVER_RELAXATION * step, F.lit(MAX_STEP_SIZE)), F.lit(-MAX_STEP_SIZE)
    )
    return aggregate(predictions, [key, parameter], move=clipped_step).withColumn(
        parameter, F.col(parameter) + F.col("move")
    )


def _has_converged(step_sizes: list[float], tolerance: float) -> bool:
    """Return whether each of the last two steps, summed as a geometric series, is within ``tolerance``."""
    if len(step_sizes) < 3:
        return False
    return all(
        step * previous <= tolerance * (previous - step) or step < 1e-6
        for previous, step in pairwise(step_sizes[-3:])
    )
