"""Approximate aggregates over all events, using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import in_date_range
from rollbook.functions.text import or_empty
from rollbook.operators.keyed import aggregate
from rollbook.plans.events import get_learner_events, plays
from rollbook.sinks.table import VersionedTable
from rollbook.workspace import Workspace

# 2^13 HyperLogLog registers: about 4 kB per sketch and a standard error near 1%.
REGISTER_BITS = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def learner_sketches(workspace: Workspace) -> VersionedTable:
    """Return the table of exact event counts and distinct-learner sketches per course and day."""
    return workspace.table(
        "learner_sketches",
        "courseid string, day date, events bigint, sketch binary",
        ["day"],
    )


def active_learners(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated distinct learners per course, monthly and for ``all``."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.date_format("day", "yyyy-MM"), F.lit("all")))
    )
    learners = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return aggregate(
        periods, ["courseid", "period"], events=F.sum("events"), learners=learners
    )


def approx_active_learners(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Store the daily sketches for a date range, and estimate active learners from all stored sketches.

    A daily run only has to read that day's events.
    """
    workspace = Workspace(spark, data_dir, output)
    events = get_learner_events(
        workspace.read("telemetry").where(
            in_date_range(F.col("ets"), first_day, last_day)
        )
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("userid"), REGISTER_BITS)
    table = learner_sketches(workspace)
    table.put(
        aggregate(
            events,
            ["courseid", F.to_date("ets").alias("day")],
            events=F.count("*"),
            sketch=sketch,
        )
    )
    return active_learners(table.read())


def approx_play_time_quantiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of play time, in seconds, per course and app."""
    valid_plays = plays(Workspace(spark, data_dir, output).read("telemetry")).where(
        F.col("time_spent") >= 0
    )
    summary = aggregate(
        valid_plays,
        [
            or_empty("object_rollup_l1").alias("courseid"),
            or_empty("pdata_id").alias("pdata_id"),
        ],
        plays=F.count("*"),
        longest=F.max("time_spent"),
        quantiles=F.percentile_approx(
            "time_spent", list(QUANTILES.values()), QUANTILE_ACCURACY
        ),
    )
    estimates = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return summary.withColumns(estimates).drop("quantiles")


def approx_busiest_contents(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    min_share: float = 0.004,
) -> DataFrame:
    """Find the content items whose estimated share of their tenant's events is at least ``min_share``.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the events, here under a tenth of
    ``min_share``, regardless of content cardinality.
    """
    top_k = int(1 / min_share) + 1
    events = (
        Workspace(spark, data_dir, output)
        .read("telemetry")
        .where(F.col("object_id").isNotNull())
    )
    frequent_items = F.call_function(
        "approx_top_k", F.col("object_id"), F.lit(top_k), F.lit(40 * top_k)
    )
    channels = aggregate(
        events,
        [or_empty("channel").alias("channel")],
        channel_events=F.count("*"),
        frequent=frequent_items,
    )
    content_counts = channels.select(
        "channel", "channel_events", F.inline("frequent").alias("content_id", "events")
    )
    heavy_hitters = content_counts.where(
        F.col("events") >= min_share * F.col("channel_events")
    )
    return heavy_hitters.select("channel", "content_id", "channel_events", "events")
