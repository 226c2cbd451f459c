"""Match each rating to the plays just before it, to identify ratings given after playing the content.

A stream-stream join would pair every rating with every nearby play, causing a row explosion for shared actor IDs,
and would delay unmatched ratings until the watermark passes. Instead, plays are counted with a running sum
within time buckets, and a rating's row is updated when a play arrives late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import time_bucket
from rollbook.functions.json import record
from rollbook.operators.keyed import aggregate, union_all
from rollbook.plans.events import plays, extract_ratings
from rollbook.scratch import materialize
from rollbook.streaming.runner import (
    run_available_now,
    min_time_literal,
    is_within_arrival_window,
    read_inbox_stream,
)
from rollbook.workspace import Workspace

LOOKBACK = timedelta(minutes=30)
RATING_KEYS = ["mid", "actor_id", "content_id", "rated_at"]
BUCKET_KEYS = ["actor_id", "content_id", "slot"]


def assign_time_buckets(events: DataFrame) -> DataFrame:
    """Assign each event a time bucket (``slot``), copying plays into the next bucket to cover its ratings' lookback."""
    bucket = time_bucket("ets", LOOKBACK)
    return events.withColumn(
        "slot",
        F.explode(F.sequence(bucket, bucket + F.col("rating").isNull().cast("int"))),
    )


def match_ratings_to_plays(events: DataFrame) -> DataFrame:
    """Return each rating with the number of distinct ``plays`` and the ``last_play`` time in its lookback window.

    ``events`` must contain complete buckets. A play counts from its event time until it expires or is superseded by
    a row with the same ID. Deltas are pre-aggregated per timestamp, so timestamp resolution bounds the rows per
    bucket, however active the actor is.
    """
    deduplicated = aggregate(
        events,
        [*BUCKET_KEYS, "mid", "ets", F.col("rating").isNull().alias("is_play")],
        rating=F.max("rating"),
    )
    expires_at = F.col("ets") + F.lit(LOOKBACK + timedelta.resolution)
    superseded_at = F.lead("ets").over(
        Window.partitionBy(*BUCKET_KEYS, "mid", "is_play").orderBy("ets")
    )
    play_deltas = F.array(
        record(at=F.col("ets"), change=1), record(at=F.col("until"), change=-1)
    )
    event_deltas = F.when(F.col("is_play"), play_deltas).otherwise(
        F.array(record(at=F.col("ets"), change=0))
    )
    deltas = deduplicated.withColumn(
        "until", F.least(expires_at, superseded_at)
    ).select(*BUCKET_KEYS, F.inline(event_deltas))
    play_start = F.max(F.when(F.col("change") == 1, F.col("at")))
    timeline = aggregate(
        deltas,
        [*BUCKET_KEYS, F.col("at").alias("ets")],
        change=F.sum("change"),
        began=play_start,
    )

    window = Window.partitionBy(*BUCKET_KEYS).orderBy("ets")
    cumulative = timeline.withColumns(
        {"plays": F.sum("change").over(window), "latest": F.max("began").over(window)}
    )
    ratings = (
        deduplicated.where(~F.col("is_play"))
        .join(cumulative, [*BUCKET_KEYS, "ets"])
        .withColumnRenamed("ets", "rated_at")
    )
    return ratings.select(
        *RATING_KEYS,
        "rating",
        "plays",
        F.when(F.col("plays") > 0, F.col("latest")).alias("last_play"),
    )


def track_rating_plays(
    spark: SparkSession, data_dir: str, *, inbox: str, output: str
) -> DataFrame:
    """Update and return ``rating_plays``: every rating, with or without matching plays."""
    workspace = Workspace(spark, data_dir, output)
    schema = (
        "mid string, actor_id string, content_id string, ets timestamp, rating double"
    )
    event_log = workspace.table("rating_signals", schema)
    table = workspace.table(
        "rating_plays",
        match_ratings_to_plays(assign_time_buckets(event_log.read())).schema,
        RATING_KEYS,
    )

    def process_batch(micro_batch: DataFrame, label: str) -> None:
        events = materialize(micro_batch)
        event_log.append(events, label)
        # Events in a bucket are less than two bucket widths apart, so older log files can be skipped.
        recent = assign_time_buckets(
            event_log.read().where(
                F.col("ets") >= min_time_literal(events, "ets") - F.lit(2 * LOOKBACK)
            )
        )
        table.put(
            match_ratings_to_plays(
                recent.join(assign_time_buckets(events), BUCKET_KEYS, "left_semi")
            ),
            label=label,
        )

    on_time_events = read_inbox_stream(workspace, inbox, "telemetry").where(
        is_within_arrival_window()
    )
    stream = on_time_events.dropna(subset=["mid", "actor_id", "object_id"])
    plays_and_ratings = union_all(
        plays(stream), extract_ratings(stream)
    ).withColumnRenamed("object_id", "content_id")
    run_available_now(
        workspace,
        "rating_plays",
        plays_and_ratings.select(*event_log.schema.names),
        process_batch,
    )
    return table.read()
