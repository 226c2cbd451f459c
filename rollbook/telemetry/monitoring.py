"""Daily health metrics for the event pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import to_local_date, in_range
from rollbook.functions.json import record
from rollbook.functions.nested import collect_sorted_list
from rollbook.functions.text import or_empty
from rollbook.operators.keyed import aggregate
from rollbook.plans.events import WORKFLOW_SUMMARY_EID, with_payload
from rollbook.scratch import materialize
from rollbook.sinks.events import publish_events
from rollbook.workspace import Workspace

# The lookups that enrich an event. Each sets the flag <lookup>_retrieved.
LOOKUPS = (
    "user_data",
    "content_data",
    "device_data",
    "dialcode_data",
    "collection_data",
    "derived_location",
)

# The back-end jobs that process events, and the counters that they report.
BACKEND_JOBS = ("extractor", "validator", "deduplicator", "router")
JOB_COUNTERS = (
    "success-message-count",
    "failed-message-count",
    "duplicate-event-count",
    "batch-success-count",
    "batch-error-count",
    "primary-route-success-count",
    "secondary-route-success-count",
)


def telemetry_flag_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Count the events enriched by each lookup, per arrival date and event type.

    Each day's counts are also published as one JSON audit event to ``target`` or to a file.
    """
    workspace = Workspace(spark, data_dir, output)
    enriched_counts = {
        lookup: F.count_if(F.col("flags")[f"{lookup}_retrieved"]) for lookup in LOOKUPS
    }
    keys = [F.to_date("syncts").alias("sync_day"), or_empty("eid").alias("eid")]
    counts = materialize(
        aggregate(
            workspace.read("telemetry"), keys, events=F.count("*"), **enriched_counts
        )
    )

    daily_metrics = aggregate(
        counts,
        ["sync_day"],
        kinds=collect_sorted_list(F.struct("eid", "events", *LOOKUPS), "eid"),
    )
    edata = record(day=F.col("sync_day"), metrics=F.col("kinds"))
    event = record(eid="METRIC", ets=workspace.settings.run_millis, edata=edata)
    publish_events(
        daily_metrics.select(F.to_json(event)),
        target or workspace.run_folder("flag-audit"),
    )
    return counts


def job_counter_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    job_names: Sequence[str] = BACKEND_JOBS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Sum, per day, the message counters that the named back-end jobs reported from ``start`` to ``end``."""
    events = Workspace(spark, data_dir, output).read("telemetry")
    metrics = events.where(
        (F.col("eid") == "METRIC") & in_range(F.col("ets"), start, end)
    )
    payload_schema = ", ".join(
        ["`job-name` string", *(f"`{counter}` bigint" for counter in JOB_COUNTERS)]
    )
    job_metrics = with_payload(metrics, payload_schema).where(
        F.col("job-name").isin(list(job_names))
    )
    sums = {
        counter.replace("-", "_"): F.zeroifnull(F.sum(counter))
        for counter in JOB_COUNTERS
    }
    return aggregate(
        job_metrics,
        [F.to_date("ets").alias("day"), F.col("job-name").alias("job_name")],
        **sums,
    )


def telemetry_arrival_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count events per local arrival date and source, broken down by arrival lag in days."""
    workspace = Workspace(spark, data_dir, output)
    time_zone = workspace.settings.local_zone
    arrivals = workspace.read("telemetry").select(
        to_local_date(time_zone, "syncts").alias("sync_day"),
        F.when(F.col("eid") == WORKFLOW_SUMMARY_EID, "summary")
        .otherwise("telemetry")
        .alias("source"),
        F.datediff(
            to_local_date(time_zone, "syncts"), to_local_date(time_zone, "ets")
        ).alias("days_late"),
        "mid",
    )
    days_late = F.col("days_late")
    return aggregate(
        arrivals,
        ["sync_day", "source"],
        total=F.count("*"),
        same_day=F.count_if(days_late == 0),
        day_before=F.count_if(days_late == 1),
        older=F.count_if(days_late > 1),
        ahead=F.count_if(days_late < 0),
        undated=F.count_if(days_late.isNull()),
        distinct_mids=F.count_distinct("mid"),
    )
