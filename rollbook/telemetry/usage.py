"""Usage metrics that the platform publishes for each content item."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import in_range
from rollbook.functions.text import or_empty
from rollbook.operators.keyed import aggregate
from rollbook.plans.events import WORKFLOW_SUMMARY_EID, plays, extract_ratings
from rollbook.workspace import Workspace

AUTHORING_TOOL = "creation-portal"
DEFAULT_PERIOD = timedelta(days=30)


def content_ratings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the count, sum and average of ratings per content item."""
    return aggregate(
        extract_ratings(Workspace(spark, data_dir, output).read("telemetry")),
        [F.col("object_id").alias("content_id")],
        ratings=F.count("*"),
        rating_sum=F.sum("rating"),
        average_rating=F.avg("rating"),
    )


def content_play_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    excluded_component: str = AUTHORING_TOOL,
) -> DataFrame:
    """Aggregate play sessions and seconds spent per content item and app, excluding author previews."""
    workspace = Workspace(spark, data_dir, output)
    events = workspace.read("telemetry").where(
        ~F.col("pdata_pid").eqNullSafe(excluded_component)
    )
    return aggregate(
        plays(events),
        [
            or_empty("object_id").alias("content_id"),
            or_empty("pdata_id").alias("pdata_id"),
        ],
        play_sessions=F.count("*"),
        total_time_spent=F.zeroifnull(F.sum("time_spent")),
    )


def contents_used_between(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the content items used from ``start`` to ``end`` inclusive, whose published metrics need refreshing.

    The period defaults to the 30 days before the run.
    """
    workspace = Workspace(spark, data_dir, output)
    end = end or workspace.settings.run_time
    in_period = in_range(F.col("ets"), start or end - DEFAULT_PERIOD, end)
    summaries = (
        workspace.read("telemetry")
        .where((F.col("eid") == WORKFLOW_SUMMARY_EID) & in_period)
        .dropna(subset="object_id")
    )
    usage = aggregate(
        summaries, [F.col("object_id").alias("content_id")], last_used=F.max("ets")
    )
    enriched = usage.join(
        workspace.read("content_catalog"),
        F.col("content_id") == F.col("identifier"),
        "left",
    )
    return enriched.select(
        *usage.columns, F.col("identifier").isNotNull().alias("known"), "name"
    )
