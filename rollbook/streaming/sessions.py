"""Sessionize each learner's events.

Spark's session windows would shuffle all events of an actor to one task, keep their ids in one state row, and
withhold open sessions. The first two do not scale when an actor id is shared. Instead, events are bucketed into
time slots as long as the session gap. Events in the same slot always share a session, so sessions can be derived
from one row per actor and slot.

A session's events are never reread. The stream deduplicates messages per slot, and each session sums the per-slot
counts (``sightings``). The few messages that appear in several slots are tracked to correct the double counting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import time_bucket
from rollbook.operators.keyed import aggregate, union_all
from rollbook.scratch import materialize
from rollbook.streaming.runner import (
    run_available_now,
    min_time_literal,
    is_within_arrival_window,
    read_inbox_stream,
)
from rollbook.workspace import Workspace

SESSION_GAP = timedelta(minutes=30)
SESSION_KEYS = ["actor_id", "session_start"]
SLOT_KEYS = ["actor_id", "slot"]


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each actor's intervals at most ``SESSION_GAP`` apart; return the sessions with an ``is_new`` interval."""
    actor_window = Window.partitionBy("actor_id").orderBy(
        "session_start", "session_end", "is_new"
    )
    previous_max_end = F.max("session_end").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.col("session_start") > previous_max_end + F.lit(SESSION_GAP)
    )
    sessions = aggregate(
        flagged.withColumn("number", F.count_if("opens").over(actor_window)),
        ["actor_id", "number"],
        session_start=F.min("session_start"),
        session_end=F.max("session_end"),
        sightings=F.sum("sightings"),
        course_ids=F.array_distinct(F.flatten(F.collect_set("course_ids"))),
        is_new=F.bool_or("is_new"),
    )
    return sessions.where("is_new").drop("number", "is_new")


def explode_session_slots(sessions: DataFrame) -> DataFrame:
    """Return one row per session and ``slot`` it overlaps. Sessions of the same actor never share a slot."""
    slots = F.sequence(
        time_bucket("session_start", SESSION_GAP),
        time_bucket("session_end", SESSION_GAP),
    )
    return sessions.withColumn("slot", F.explode(slots))


def track_learner_sessions(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Maintain all study sessions, including open ones, in ``learner_sessions``, and return that table.

    A late event may extend a session or merge two. Each micro-batch rewrites only the sessions it affects.
    """
    workspace = Workspace(spark, data_dir, output)
    duplicates_table = workspace.table(
        "session_repeats",
        "actor_id string, mid string, slots array<bigint>",
        ["actor_id", "mid"],
    )
    schema = """actor_id string, session_start timestamp, session_end timestamp, events bigint, sightings bigint,
        course_ids array<string>"""
    sessions_table = workspace.table("learner_sessions", schema, SESSION_KEYS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        incoming = materialize(batch_df)
        duplicates_table.put(incoming.where(F.col("slots").isNotNull()), label=label)
        events = incoming.where(F.col("slots").isNull())
        new_intervals = aggregate(
            events,
            SLOT_KEYS,
            session_start=F.min("ets"),
            session_end=F.max("ets"),
            sightings=F.count("mid"),
            course_ids=F.sort_array(F.collect_set("courseid")),
        )
        candidates = sessions_table.read(
            F.col("session_end") >= min_time_literal(events, "ets") - F.lit(SESSION_GAP)
        )
        existing = materialize(
            candidates.join(events.select("actor_id").distinct(), "actor_id")
        )
        intervals = union_all(
            new_intervals.withColumn("is_new", F.lit(True)),
            existing.withColumn("is_new", F.lit(False)),
        )
        sessions = materialize(merge_intervals(intervals))

        affected_slots = explode_session_slots(
            sessions.select(*SESSION_KEYS, "session_end")
        )
        duplicates = (
            duplicates_table.read()
            .withColumn("slot", F.explode("slots"))
            .join(affected_slots, SLOT_KEYS)
        )
        duplicate_counts = aggregate(
            duplicates, SESSION_KEYS, surplus=F.count("*") - F.count_distinct("mid")
        )
        distinct_count = F.col("sightings") - F.zeroifnull("surplus")
        updates = sessions.join(duplicate_counts, SESSION_KEYS, "left").withColumn(
            "events", distinct_count
        )
        superseded = existing.withColumn(
            "slot", time_bucket("session_start", SESSION_GAP)
        ).join(affected_slots, SLOT_KEYS, "left_semi")
        sessions_table.put(
            updates,
            drop=superseded.join(sessions, SESSION_KEYS, "left_anti"),
            label=label,
        )

    stream = read_inbox_stream(workspace, inbox, "telemetry").where(
        (F.col("actor_type") == "User") & is_within_arrival_window()
    )
    slotted = stream.dropna(subset=["actor_id", "mid"]).withColumn(
        "slot", time_bucket("ets", SESSION_GAP)
    )
    event_times = slotted.select(
        *SLOT_KEYS, "ets", F.nullif("object_rollup_l1", F.lit("")).alias("courseid")
    )
    deduplicated_ids = slotted.select(*SLOT_KEYS, "mid").dropDuplicates()
    cross_slot_duplicates = aggregate(
        slotted, ["actor_id", "mid"], slots=F.collect_set("slot")
    ).where(F.size("slots") > 1)
    run_available_now(
        workspace,
        "learner_sessions",
        union_all(event_times, deduplicated_ids, cross_slot_duplicates),
        process_batch,
    )
    return sessions_table.read().select(
        *SESSION_KEYS,
        "session_end",
        "events",
        F.size("course_ids").cast("long").alias("courses"),
    )
