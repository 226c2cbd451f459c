"""Streaming jobs that maintain assessment scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, union_all
from rollbook.operators.ranking import first_by
from rollbook.plans.attempts import ATTEMPT_CONTENT_KEYS, best_attempt_order
from rollbook.plans.events import (
    ANSWER_ATTEMPT_KEYS,
    aggregate_attempt_scores,
    get_graded_answers,
    get_latest_answers,
)
from rollbook.scratch import materialize
from rollbook.streaming.runner import (
    run_available_now,
    min_time_literal,
    upsert_stream_aggregates,
    read_inbox_stream,
)
from rollbook.workspace import Workspace


def track_attempt_scores(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Update and return ``attempt_scores``: totals per attempt, computed from incoming answer events.

    The latest answer to each question is used, however late it arrives. Answers are logged and the state store tracks
    each attempt's start time, so a micro-batch reads the log only as far back as the oldest attempt it affects.
    """
    workspace = Workspace(spark, data_dir, output)
    # Stateful streams do not use adaptive query execution, so materialize the small static side for accurate size stats.
    catalog = materialize(
        workspace.read("content_catalog").select("identifier", "contenttype")
    )
    graded_answers = get_graded_answers(
        read_inbox_stream(workspace, inbox, "telemetry"), catalog, workspace.settings
    )
    answer_log = workspace.table("attempt_answers", graded_answers.schema)
    table = workspace.table(
        "attempt_scores",
        aggregate_attempt_scores(answer_log.read()).schema,
        ANSWER_ATTEMPT_KEYS,
    )

    def process_batch(micro_batch: DataFrame, label: str) -> None:
        materialized = materialize(micro_batch)
        answer_log.append(materialized.where(F.col("began").isNull()), label)
        affected_attempts = materialized.where(F.col("began").isNotNull())
        recent = answer_log.read().where(
            F.col("ets") >= min_time_literal(affected_attempts, "began")
        )
        table.put(
            aggregate_attempt_scores(
                get_latest_answers(
                    recent.join(affected_attempts, ANSWER_ATTEMPT_KEYS, "left_semi")
                )
            ),
            label=label,
        )

    start_times = aggregate(graded_answers, ANSWER_ATTEMPT_KEYS, began=F.min("ets"))
    run_available_now(
        workspace,
        "attempt_scores",
        union_all(graded_answers, start_times),
        process_batch,
    )
    return table.read()


def track_best_scores(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Update and return ``best_scores``: each learner's best attempt and attempt count per content item."""
    workspace = Workspace(spark, data_dir, output)
    best_scores = aggregate(
        read_inbox_stream(workspace, inbox, "assessment_aggregator"),
        ATTEMPT_CONTENT_KEYS,
        attempts=F.count("*"),
        best_attempt_id=first_by("attempt_id", best_attempt_order()),
        best_score=F.max("total_score"),
        last_attempted_on=F.max("last_attempted_on"),
    )
    return upsert_stream_aggregates(
        workspace, "best_scores", best_scores, ATTEMPT_CONTENT_KEYS
    )
