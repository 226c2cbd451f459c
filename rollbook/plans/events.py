"""Filter and parse telemetry events by type. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import parse_object
from rollbook.functions.nested import id_of_type
from rollbook.functions.text import has_text, or_empty
from rollbook.operators.keyed import aggregate
from rollbook.operators.membership import skew_safe_semi_join
from rollbook.plans.courses import get_self_assessments
from rollbook.settings import Settings

WORKFLOW_SUMMARY_EID = "ME_WORKFLOW_SUMMARY"

# Events have no reliable batch ID, so only these columns identify the attempt an answer belongs to.
ANSWER_ATTEMPT_KEYS = ["userid", "courseid", "content_id", "attempt_id"]


def with_payload(events: DataFrame, schema: str) -> DataFrame:
    """Parse ``edata`` with ``schema`` and add its fields as columns, which are null if parsing fails."""
    # Filters are not pushed below the generator, so the JSON is parsed once rather than once per predicate.
    return events.select("*", F.inline(F.array(parse_object("edata", schema))))


def has_required_fields() -> Column:
    """Return whether an event has the message ID, event type and timestamp required to store it."""
    return has_text("mid") & has_text("eid") & F.col("ets").isNotNull()


def get_learner_events(events: DataFrame) -> DataFrame:
    """Return course events from signed-in users, with ``userid`` and ``courseid`` added."""
    course_events = events.where(
        (F.col("actor_type") == "User") & has_text("object_rollup_l1")
    )
    keyed_events = course_events.withColumns(
        {"userid": F.col("actor_id"), "courseid": F.col("object_rollup_l1")}
    )
    return keyed_events.where(F.col("userid").isNotNull())


def plays(events: DataFrame) -> DataFrame:
    """Return workflow summaries for content plays, with ``time_spent`` in seconds."""
    summaries = with_payload(
        events.where(F.col("eid") == WORKFLOW_SUMMARY_EID),
        "type string, mode string, time_spent double",
    )
    return summaries.where(
        (F.col("type") == "content") & (F.col("mode") == "play")
    ).drop("type", "mode")


def play_dedup_keys() -> list[Column]:
    """Return the deduplication keys for play events. ``edata`` is hashed because it can be very large."""
    return [F.col("mid"), F.col("ets"), F.unhex(F.md5("edata")).alias("edata_digest")]


def extract_ratings(events: DataFrame) -> DataFrame:
    """Return content feedback events with a ``rating`` above 0."""
    feedback = events.where(
        (F.col("eid") == "FEEDBACK") & F.col("object_id").isNotNull()
    )
    return with_payload(feedback, "rating double").where(F.col("rating") > 0)


def answers(events: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Return learners' self-assessment answers, with ``content_id`` and ``attempt_id`` (empty if missing)."""
    assess_events = get_learner_events(
        events.where(F.col("eid") == "ASSESS")
    ).withColumns(
        {
            "content_id": F.col("object_id"),
            "attempt_id": or_empty(id_of_type("cdata", "AttemptId")),
        }
    )
    return skew_safe_semi_join(
        assess_events,
        get_self_assessments(catalog, settings),
        ["content_id"],
        ["actor_id", "ets"],
    )


def get_graded_answers(
    events: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Return answers that have a ``question_id`` and ``ets``, with their attempt keys, ``score`` and ``max_score``."""
    schema = "item struct<id: string, maxscore: double>, score double"
    score_cols = [
        F.zeroifnull("score").alias("score"),
        F.zeroifnull("item.maxscore").alias("max_score"),
    ]
    parsed = with_payload(answers(events, catalog, settings), schema)
    graded_answers = parsed.select(
        *ANSWER_ATTEMPT_KEYS, F.col("item.id").alias("question_id"), "ets", *score_cols
    )
    return graded_answers.dropna(subset=["question_id", "ets"])


def get_latest_answers(graded_answers: DataFrame) -> DataFrame:
    """Return the latest :func:`get_graded_answers` row per attempt and question, breaking ties by highest score."""
    question_keys = [*ANSWER_ATTEMPT_KEYS, "question_id"]
    latest_answer = F.max(F.struct("ets", "score", "max_score"))
    return aggregate(graded_answers, question_keys, answer=latest_answer).select(
        *question_keys, "answer.*"
    )


def aggregate_attempt_scores(latest_answers: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_latest_answers` into totals per attempt."""
    return aggregate(
        latest_answers,
        ANSWER_ATTEMPT_KEYS,
        questions=F.count("*"),
        total_score=F.sum("score"),
        total_max_score=F.sum("max_score"),
        last_attempted_on=F.max("ets"),
    )
