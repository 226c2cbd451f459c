"""Cumulative report of daily event and actor counts per tenant, updated as late events arrive."""

from __future__ import annotations

from datetime import date
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import in_date_range
from rollbook.functions.text import or_empty
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.scratch import materialize
from rollbook.sinks.table import VersionedTable
from rollbook.workspace import Workspace

DAILY_REPORT_KEYS = ["day", "channel"]
MAX_SCAN_RANGES = 64


def daily_usage(events: DataFrame) -> DataFrame:
    """Count events and distinct actors per event date and channel."""
    return aggregate(
        _with_day_and_channel(events),
        DAILY_REPORT_KEYS,
        events=F.count("*"),
        actors=F.count_distinct("actor_id"),
    )


def usage_table(workspace: Workspace, name: str = "daily_usage") -> VersionedTable:
    """Return the table for the cumulative report or its delta, stored as CSV partitioned by channel."""
    schema = "day date, channel string, events bigint, actors bigint"
    return workspace.table(
        name, schema, DAILY_REPORT_KEYS, partition_by=["channel"], file_format="csv"
    )


def daily_report_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    arrived_since: date | None = None,
) -> DataFrame:
    """Recompute the days that received events since ``arrived_since``, and merge them into the cumulative report.

    Distinct counts are not additive, so each affected day is recomputed from all its events. Returns the
    report with an ``origin`` column that marks each row as kept, replaced or added.
    """
    workspace = Workspace(spark, data_dir, output)
    events = workspace.read("telemetry")
    affected_keys = (
        _with_day_and_channel(
            events.where(in_date_range(F.col("syncts"), arrived_since, None))
        )
        .select(*DAILY_REPORT_KEYS)
        .distinct()
    )
    affected_keys = materialize(affected_keys)
    days = collect_aggregates(
        affected_keys, days=F.sort_array(F.collect_set(F.unix_date("day")))
    )["days"]
    report = usage_table(workspace)
    delta_table = usage_table(workspace, "daily_usage_delta")
    delta_table.replace(
        daily_usage(
            _with_day_and_channel(events.where(_day_range_filter(days))).join(
                affected_keys, DAILY_REPORT_KEYS, "left_semi"
            )
        )
    )

    existing = report.read()
    delta = delta_table.read()
    merged = report.replace(
        existing.join(delta, DAILY_REPORT_KEYS, "left_anti").unionByName(delta)
    )
    workspace.publication("daily_usage").point_running(merged, instead_of=report.path)
    origin = (
        F.when(F.col("in_delta").isNull(), "kept")
        .when(F.col("known"), "replaced")
        .otherwise("added")
    )
    return (
        report.read()
        .join(
            existing.select(*DAILY_REPORT_KEYS, _flag("known")),
            DAILY_REPORT_KEYS,
            "left",
        )
        .join(
            delta.select(*DAILY_REPORT_KEYS, _flag("in_delta")),
            DAILY_REPORT_KEYS,
            "left",
        )
        .select(*existing.columns, origin.alias("origin"))
    )


def _day_range_filter(days: list[int]) -> Column:
    """Build an ``ets`` range predicate for file skipping that covers the sorted epoch days and omits the widest gaps."""
    gaps = sorted(pairwise(days), key=lambda pair: pair[0] - pair[1])[
        : MAX_SCAN_RANGES - 1
    ]
    bounds = [*days[:1], *(day for gap in sorted(gaps) for day in gap), *days[-1:]]
    predicate = F.lit(False)
    for first, last in batched(bounds, 2):
        start, end = (
            F.timestamp_seconds(F.lit(day * 86_400)) for day in (first, last + 1)
        )
        predicate |= (F.col("ets") >= start) & (F.col("ets") < end)
    return predicate


def _with_day_and_channel(events: DataFrame) -> DataFrame:
    return events.where(F.col("ets").isNotNull()).withColumns(
        {"day": F.to_date("ets"), "channel": or_empty("channel")}
    )


def _flag(name: str) -> Column:
    return F.lit(True).alias(name)
