"""Ingest event backups into the clean event table, deduplicated by message id."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import is_object
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import first_per_group
from rollbook.plans.events import has_required_fields
from rollbook.scratch import materialize
from rollbook.sinks.table import VersionedTable
from rollbook.sources.backups import read_backups
from rollbook.sources.schemas import SCHEMAS
from rollbook.workspace import Workspace

ARRIVAL_ORDER = ["syncts", "ets", "eid"]


def clean_events(workspace: Workspace) -> VersionedTable:
    return workspace.table(
        "clean_events",
        f"{SCHEMAS['telemetry']}, event_day date",
        partition_by=["event_day"],
    )


def quarantined_lines(workspace: Workspace) -> VersionedTable:
    return workspace.table(
        "quarantined_lines", "sync_day date, reason string, line string", ["sync_day"]
    )


def deduplicate_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest row for each message id that is not already in ``existing``."""
    # Filter the existing ids to the incoming ones to avoid shuffling the full history for a small load.
    existing_ids = existing.select("mid").join(
        events.select("mid").distinct(), "mid", "left_semi"
    )
    return first_per_group(events, ["mid"], ARRIVAL_ORDER).join(
        existing_ids, "mid", "left_anti"
    )


def telemetry_backup_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    backups: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Ingest the JSON lines in ``backups``, and return line counts per day and outcome.

    Malformed and incomplete lines are quarantined with their raw text. Among valid lines, the first for each
    message id is accepted and the rest count as duplicates, so reloading the same files is idempotent.
    """
    workspace = Workspace(spark, data_dir, output)
    clean_table = clean_events(workspace)
    reason = F.when(~is_object("edata"), "malformed").when(
        ~has_required_fields(), "incomplete"
    )
    validated = read_backups(workspace.spark, backups, first_day, last_day).withColumn(
        "reason", reason
    )
    is_rejected = F.col("reason").isNotNull()
    lines = materialize(
        validated.withColumn("line", F.when(is_rejected, F.col("line")))
    )

    quarantined_lines(workspace).put(lines.where(is_rejected))
    accepted = materialize(
        deduplicate_events(lines.where(~is_rejected), clean_table.read())
    )
    clean_table.append(accepted.withColumn("event_day", F.to_date("ets")))

    reason_counts = {
        name: F.count_if(F.col("reason") == name)
        for name in ("malformed", "incomplete")
    }
    daily_counts = aggregate(
        lines, ["sync_day"], usable=F.count_if(~is_rejected), **reason_counts
    )
    counts = daily_counts.join(
        aggregate(accepted, ["sync_day"], accepted=F.count("*")), "sync_day", "left"
    ).fillna(0)
    return (
        counts.withColumn("duplicate", F.col("usable") - F.col("accepted"))
        .unpivot(
            "sync_day", [*reason_counts, "duplicate", "accepted"], "outcome", "lines"
        )
        .where(F.col("lines") > 0)
    )
