"""Streaming jobs over raw telemetry: exactly-once delivery and hourly play metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import has_text
from rollbook.operators.keyed import aggregate, union_all
from rollbook.operators.ranking import first_per_group
from rollbook.plans.events import has_required_fields, play_dedup_keys, plays
from rollbook.scratch import materialize
from rollbook.sources.schemas import SCHEMAS
from rollbook.streaming.runner import (
    run_available_now,
    min_time_literal,
    is_within_arrival_window,
    read_inbox_stream,
)
from rollbook.telemetry.ingest import ARRIVAL_ORDER
from rollbook.workspace import Workspace

COURSE_HOUR_KEYS = ["courseid", "hour_start"]


def deliver_events_once(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Deduplicate events by message ID into ``delivered_events``, and append incomplete rows to ``rejected_events``.

    Duplicates can arrive months later, so the state store retains every ID; each micro-batch looks up only its own.
    If files are out of order, a row with an earlier ``syncts`` replaces the delivered one. Returns the delivered rows.
    """
    workspace = Workspace(spark, data_dir, output)
    delivered = workspace.table("delivered_events", SCHEMAS["telemetry"], ["mid"])
    rejected = workspace.table("rejected_events", SCHEMAS["telemetry"])

    def process_batch(micro_batch: DataFrame, label: str) -> None:
        materialized = materialize(micro_batch)
        events = materialized.where(F.col("is_new").isNull())
        new_ids = materialized.where("is_new")
        rejected.append(events.where(~has_required_fields()), label)
        deduplicated = first_per_group(
            events.where(has_required_fields()), ["mid"], ARRIVAL_ORDER
        )
        # This scan is empty when files arrive in order.
        later_arrivals = delivered.read().where(
            F.col("syncts") > min_time_literal(events, "syncts")
        )
        if not later_arrivals.isEmpty():
            conflicts = deduplicated.join(
                later_arrivals.select("mid", F.col("syncts").alias("delivered_at")),
                "mid",
            )
            delivered.put(
                conflicts.where(F.col("syncts") < F.col("delivered_at")),
                label=f"{label}-earlier",
            )
        delivered.append(deduplicated.join(new_ids, "mid", "left_semi"), label)

    stream = read_inbox_stream(workspace, inbox, "telemetry")
    unseen_ids = (
        stream.where(has_required_fields())
        .select("mid")
        .dropDuplicates()
        .withColumn("is_new", F.lit(True))
    )
    run_available_now(
        workspace, "delivered_events", union_all(stream, unseen_ids), process_batch
    )
    return delivered.read()


def track_course_play_hours(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Update and return ``course_play_hours``: distinct plays and minutes played per course and hour.

    Plays outside the arrival window go to ``untimely_plays``. The rest are logged, and each micro-batch recomputes
    the hours it affects, so results do not depend on file order or on how rows are split across files.
    """
    workspace = Workspace(spark, data_dir, output)
    events = (
        read_inbox_stream(workspace, inbox, "telemetry")
        .dropna(subset=["mid", "ets"])
        .where(has_text("object_rollup_l1"))
    )
    group_cols = [
        F.col("object_rollup_l1").alias("courseid"),
        F.date_trunc("hour", "ets").alias("hour_start"),
    ]
    log_cols = [*group_cols, *play_dedup_keys(), "time_spent"]
    rejected = workspace.table("untimely_plays", SCHEMAS["telemetry"])
    play_log = workspace.table("timely_plays", plays(events).select(*log_cols).schema)
    table = workspace.table(
        "course_play_hours",
        _aggregate_hourly_metrics(play_log.read()).schema,
        COURSE_HOUR_KEYS,
    )

    def process_batch(micro_batch: DataFrame, label: str) -> None:
        materialized = materialize(micro_batch)
        rejected.append(materialized.where(~is_within_arrival_window()), label)
        valid_plays = materialized.where(is_within_arrival_window()).select(*log_cols)
        play_log.append(valid_plays, label)
        recent = play_log.read().where(
            F.col("hour_start") >= min_time_literal(valid_plays, "hour_start")
        )
        affected_hours = valid_plays.select(*COURSE_HOUR_KEYS).distinct()
        table.put(
            _aggregate_hourly_metrics(
                recent.join(affected_hours, COURSE_HOUR_KEYS, "left_semi")
            ),
            label=label,
        )

    run_available_now(workspace, "course_play_hours", plays(events), process_batch)
    return table.read()


def _aggregate_hourly_metrics(logged_plays: DataFrame) -> DataFrame:
    minutes = F.sum(F.greatest("time_spent", F.lit(0.0))) / 60
    return aggregate(
        logged_plays.distinct(), COURSE_HOUR_KEYS, plays=F.count("*"), minutes=minutes
    )
