"""Question-level metrics: item analysis and response distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.nested import array_sum
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import exact_median, first_per_group
from rollbook.plans.attempts import (
    ATTEMPT_CONTENT_KEYS,
    earliest_attempt_order,
    is_correct,
    is_graded,
    select_question_fields,
)
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

QUESTION_KEY = ["content_id", "question_id"]


def get_first_attempt_answers(attempts: DataFrame) -> DataFrame:
    """Return graded answers from the first attempt per enrolment and content item, deduplicated by question.

    ``rest_score`` is the attempt's total score on all other questions.
    """
    graded = F.filter(
        select_question_fields("id", "score", "max_score", "duration"), is_graded
    )
    projected = attempts.select(
        *ATTEMPT_CONTENT_KEYS, "attempt_id", "last_attempted_on", graded.alias("graded")
    )
    deduplicated = F.filter(
        "graded",
        lambda entry, index: F.array_position("graded.id", entry["id"]) == index + 1,
    )
    first_attempts = first_per_group(
        projected, ATTEMPT_CONTENT_KEYS, earliest_attempt_order()
    ).select("content_id", deduplicated.alias("answers"))
    with_totals = first_attempts.withColumn("total", array_sum("answers.score"))
    answer = F.col("answer")
    return with_totals.withColumn("answer", F.explode("answers")).select(
        "content_id",
        answer["id"].alias("question_id"),
        is_correct(answer).alias("correct"),
        (F.col("total") - answer["score"]).alias("rest_score"),
        answer["duration"].alias("duration"),
    )


def question_item_analysis(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute difficulty and discrimination metrics for each question from first attempts."""
    answers = materialize(
        get_first_attempt_answers(
            Workspace(spark, data_dir, output).read("assessment_aggregator")
        )
    )
    correct = F.col("correct")
    metrics = aggregate(
        answers,
        QUESTION_KEY,
        answers=F.count("*"),
        correct_share=F.avg(correct.cast("int")),
        rest_if_correct=F.avg(F.when(correct, F.col("rest_score"))),
        rest_if_wrong=F.avg(F.when(~correct, F.col("rest_score"))),
    )
    return metrics.join(
        exact_median(answers, QUESTION_KEY, "duration", "median_seconds"),
        QUESTION_KEY,
        "left",
    )


def response_option_shares(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the selection rate of each multiple-choice option; an empty choice means the question was skipped."""
    attempts = Workspace(spark, data_dir, output).read("assessment_aggregator")
    responses = attempts.select(
        "user_id",
        "content_id",
        F.inline(select_question_fields("id", "type", "score", "resvalues")),
    )
    mcq_responses = responses.where(
        (F.col("type") == "mcq") & F.col("id").isNotNull()
    ).withColumnRenamed("id", "question_id")
    selected_options = F.array_distinct(
        F.flatten(F.transform(F.array_compact("resvalues"), F.map_keys))
    )
    choices = mcq_responses.select(
        "*", F.posexplode_outer(selected_options).alias("position", "choice")
    )
    counts = aggregate(
        choices.fillna({"position": 0, "choice": ""}),
        [*QUESTION_KEY, "choice"],
        chosen=F.count("*"),
        users=F.count_distinct("user_id"),
        entries=F.count_if(F.col("position") == 0),
        mean_score=F.avg("score"),
    )
    # Each response has exactly one choice at position 0, so "entries" sums to the question's response count.
    share = F.col("chosen") / F.sum("entries").over(Window.partitionBy(*QUESTION_KEY))
    return counts.select(
        *QUESTION_KEY, "choice", "chosen", "users", share.alias("share"), "mean_score"
    )
