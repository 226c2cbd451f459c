"""Backfill activity counters and attempt details from assessment attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import KEEP_NULLS, parse_object, record
from rollbook.functions.nested import (
    entry_count,
    array_or_empty,
    collect_sorted_list,
    overlay_maps,
)
from rollbook.functions.text import or_empty, add_prefix
from rollbook.operators.keyed import aggregate
from rollbook.plans.attempts import (
    ATTEMPTS_PREFIX,
    CONTEXT_PREFIX,
    MAX_SCORE_PREFIX,
    SCORE_PREFIX,
)
from rollbook.plans.batches import BatchIds, filter_by_batch_ids
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.workspace import Workspace

# The activity table's key columns that identify an enrolment.
ACTIVITY_KEYS = ["user_id", "activity_id", "context_id"]


def read_activity_attempts(workspace: Workspace, batch_ids: BatchIds) -> DataFrame:
    attempts = filter_by_batch_ids(
        workspace.read("assessment_aggregator"), batch_ids, "batch_id"
    )
    return attempts.withColumns(
        {
            "activity_id": F.col("course_id"),
            "context_id": add_prefix(CONTEXT_PREFIX, "batch_id"),
        }
    )


def collect_attempt_details(settings: Settings) -> Column:
    """Collect attempts into ``agg_details`` entries, which the table stores as a single array per row."""
    detail = record(
        max_score=F.col("total_max_score"),
        score=F.col("total_score"),
        type=settings.attempt_detail_type,
        attempt_id=F.col("attempt_id"),
        content_id=F.col("content_id"),
        attempted_on=F.unix_seconds("last_attempted_on"),
    )
    return collect_sorted_list(detail, "content_id", "attempt_id")


def compute_activity_counters(attempts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate attempts into a counter map (``fresh``) and a ``details`` array per activity row."""
    agg_exprs = {
        SCORE_PREFIX: F.max("total_score"),
        MAX_SCORE_PREFIX: F.min("total_max_score"),
        ATTEMPTS_PREFIX: F.count("*").cast("double"),
    }
    counters = F.array(
        *(
            record(key=add_prefix(prefix, "content_id"), value=value)
            for prefix, value in agg_exprs.items()
        )
    )
    per_content = aggregate(
        attempts,
        [*ACTIVITY_KEYS, "content_id"],
        counters=counters,
        details=collect_attempt_details(settings),
    )

    def collect_flattened(array_col: str) -> Column:
        return F.flatten(collect_sorted_list(F.col(array_col), "content_id"))

    non_null_counters = F.filter(
        collect_flattened("counters"), lambda counter: counter["value"].isNotNull()
    )
    return aggregate(
        per_content,
        ACTIVITY_KEYS,
        fresh=F.map_from_entries(non_null_counters),
        details=collect_flattened("details"),
    )


def score_metric_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
) -> DataFrame:
    """Merge best scores, maximum scores and attempt counts into existing activity rows, and rebuild their details.

    Existing counter keys and their update timestamps are preserved. Returns one row per counter of each
    updated activity row.
    """
    workspace = Workspace(spark, data_dir, output)
    table = workspace.working_copy("user_activity_agg")
    new_counters = compute_activity_counters(
        read_activity_attempts(workspace, batch_ids), workspace.settings
    )

    old_timestamps = F.col("agg_last_updated")
    run_time = F.lit(workspace.settings.run_time)
    new_timestamps = F.transform_values(
        "fresh", lambda key, _: F.coalesce(old_timestamps[key], run_time)
    )
    old_counters = overlay_maps(
        F.col("agg").cast("map<string, double>"), F.col("aggregates")
    )
    merged_cols = {
        "aggregates": overlay_maps(old_counters, F.col("fresh")),
        "agg_last_updated": overlay_maps(old_timestamps, new_timestamps),
        "agg_details": _details_to_json("details"),
    }
    updated = materialize(
        table.read()
        .join(new_counters, ACTIVITY_KEYS)
        .withColumns(merged_cols)
        .select(*table.keys, *merged_cols)
    )
    table.update(updated)
    workspace.record("score_metric_migration", rows_updated=updated.count())
    exploded = updated.select("*", F.explode("aggregates").alias("metric", "value"))
    return exploded.select(
        *table.keys,
        "metric",
        "value",
        old_timestamps[F.col("metric")].alias("updated_on"),
    )


def attempt_details_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
) -> DataFrame:
    """Append missing attempts to each activity row's ``agg_details``, preserving existing entries and their order."""
    workspace = Workspace(spark, data_dir, output)
    table = workspace.working_copy("user_activity_agg")
    attempts = read_activity_attempts(workspace, batch_ids)
    keys = list(table.keys)
    activity = (
        table.read()
        .select(*keys, "agg_details")
        .join(attempts, ACTIVITY_KEYS, "left_semi")
    )
    existing_attempts = activity.select(
        *keys, F.explode(_attempt_ids()).alias("attempt_id")
    )
    missing_attempts = attempts.join(activity.select(*keys), ACTIVITY_KEYS).join(
        existing_attempts, [*keys, "attempt_id"], "left_anti"
    )
    missing_details = aggregate(
        missing_attempts, keys, missing=collect_attempt_details(workspace.settings)
    )

    merged = activity.join(missing_details, keys, "left").withColumns(
        {
            "agg_details": F.concat(
                array_or_empty("agg_details"),
                array_or_empty(_details_to_json("missing")),
            ),
            "kept": entry_count("agg_details"),
            "appended": entry_count("missing"),
        }
    )
    result = materialize(merged.select(*keys, "agg_details", "kept", "appended"))
    table.update(result.where(F.col("appended") > 0))
    return result.select(
        *table.keys,
        "kept",
        "appended",
        F.transform(_attempt_ids(), or_empty).alias("attempt_ids"),
    )


def _attempt_ids() -> Column:
    return F.transform(
        "agg_details",
        lambda entry: parse_object(entry, "attempt_id string")["attempt_id"],
    )


def _details_to_json(details_col: str) -> Column:
    return F.transform(details_col, lambda detail: F.to_json(detail, KEEP_NULLS))
