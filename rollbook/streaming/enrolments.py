"""Streaming job that maintains the course batch summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate
from rollbook.operators.membership import skew_safe_semi_join
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.enrolments import (
    ENROLMENT_KEYS,
    active,
    enrolment_time,
    outcome_counts,
    outcome_flags,
)
from rollbook.plans.places import user_places
from rollbook.scratch import materialize
from rollbook.streaming.runner import upsert_stream_aggregates, read_inbox_stream
from rollbook.workspace import Workspace


def track_batch_summary(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Update and return ``batch_summary``: enrolment, completion and certificate counts per batch and state.

    The state store has one row per batch and geographic state, so it needs no watermark and never drops late data.
    """
    workspace = Workspace(spark, data_dir, output)
    # Materialize once per run to avoid re-parsing the users' location lists in every micro-batch.
    users = workspace.read("user_account")
    locations = workspace.read("geo_location")
    user_states = materialize(user_places(users, locations, ["state"]).dropna())
    stream = active(read_inbox_stream(workspace, inbox, "user_enrolments"))
    enrolments = stream.select(
        *ENROLMENT_KEYS, *outcome_flags(), enrolment_time().alias("enrolled_at")
    )
    enriched = skew_safe_semi_join(
        enrolments, workspace.read("course_batch"), BATCH_KEYS, ["userid"]
    ).join(user_states, "userid", "left")
    counts = aggregate(
        enriched.fillna(""),
        [*BATCH_KEYS, "state"],
        **outcome_counts(),
        last_enrolled=F.max("enrolled_at"),
    )
    return upsert_stream_aggregates(
        workspace, "batch_summary", counts, [*BATCH_KEYS, "state"]
    )
