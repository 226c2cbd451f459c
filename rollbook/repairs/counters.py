"""Rebuild content completion counters from the enrolments' content status maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.nested import entry_count, overlay_maps
from rollbook.functions.text import add_prefix
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.plans.attempts import CONTEXT_PREFIX
from rollbook.plans.batches import BatchIds, filter_by_batch_ids
from rollbook.plans.courses import get_course_nodes
from rollbook.plans.enrolments import active, completed_content_ids
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

COMPLETED_COUNT_KEY = "completedCount"
COUNTER_ROW_KEYS = ["activity_id", "user_id", "context_id"]


def get_course_units(nodes: DataFrame) -> DataFrame:
    """Return each non-leaf node that has an ID, as ``activity_id``, with its distinct descendant ``leaves``."""
    nodes_with_id = nodes.where(F.col("node_id").isNotNull())
    levels = F.sequence(F.lit(1), F.col("depth"), F.lit(1))
    ancestor_paths = F.transform(
        levels,
        lambda level: F.call_function(
            "substring_index", F.col("path"), F.lit("."), level
        ),
    )
    leaves = nodes_with_id.where(
        (F.col("descendants") == 0) & (F.col("depth") > 0)
    ).withColumn("path", F.explode(ancestor_paths))
    leaves_by_ancestor = aggregate(
        leaves, ["courseid", "path"], leaves=F.collect_set("node_id")
    )
    units = nodes_with_id.where(F.col("descendants") > 0).join(
        leaves_by_ancestor, ["courseid", "path"], "left"
    )
    return units.select("courseid", F.col("node_id").alias("activity_id"), "leaves")


def activity_counter_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    dry_run: bool = False,
) -> DataFrame:
    """Recompute each learner's completed content count per course and unit, and upsert the counts that changed.

    Missing rows are inserted only for counts above 0. Other counters are preserved. A dry run writes to a separate table.
    """
    workspace = Workspace(spark, data_dir, output)
    table = (workspace.trial_copy if dry_run else workspace.working_copy)(
        "user_activity_agg"
    )
    units = materialize(
        get_course_units(
            materialize(
                get_course_nodes(workspace.read("content_catalog"), workspace.settings)
            )
        )
    )
    enrolments = filter_by_batch_ids(
        active(workspace.read("user_enrolments")), batch_ids
    ).select(
        "courseid",
        F.col("userid").alias("user_id"),
        add_prefix(CONTEXT_PREFIX, "batchid").alias("context_id"),
        completed_content_ids().alias("finished"),
    )
    completed_count = F.max(entry_count(F.array_intersect("finished", "leaves")))
    counts = aggregate(
        enrolments.join(units, "courseid"),
        COUNTER_ROW_KEYS,
        completed_count=completed_count,
    )

    new_count = F.col("completed_count")
    old_count = F.col("agg")[COMPLETED_COUNT_KEY]
    existing = table.read().select(
        *table.keys, "agg", "aggregates", F.lit(True).alias("exists")
    )
    joined = counts.withColumn("activity_type", F.lit("Course")).join(
        existing, list(table.keys), "left"
    )
    new_count_map = F.create_map(F.lit(COMPLETED_COUNT_KEY), new_count)
    result = materialize(
        joined.where(F.col("exists") | (new_count > 0)).withColumns(
            {
                "old_count": old_count,
                "action": F.when(F.col("exists").isNull(), "inserted")
                .when(old_count == new_count, "kept")
                .otherwise("updated"),
                "agg": overlay_maps(F.col("agg"), new_count_map),
                "aggregates": overlay_maps(
                    F.col("aggregates"), new_count_map.cast("map<string, double>")
                ),
            }
        )
    )
    table.update(result.where(F.col("action") == "updated"))
    null_timestamps = F.lit(None).cast(table.schema["agg_last_updated"].dataType)
    insert_defaults = {
        "agg_last_updated": null_timestamps,
        "agg_details": F.lit(None).cast("array<string>"),
    }
    table.append(
        result.where(F.col("action") == "inserted").withColumns(insert_defaults)
    )
    count_exprs = {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated", "kept")
    }
    workspace.record(
        "activity_counter_rebuild",
        dry_run=dry_run,
        **collect_aggregates(result, **count_exprs),
    )
    return result.select(*COUNTER_ROW_KEYS, "old_count", "completed_count", "action")
