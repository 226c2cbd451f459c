"""Purge data belonging to deleted user accounts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import parse_object
from rollbook.operators.keyed import (
    aggregate,
    join_groups,
    collect_aggregates,
    union_all,
)
from rollbook.scratch import materialize
from rollbook.workspace import Workspace


class PurgeTarget(NamedTuple):
    """A table to purge, its user ID expression and the column to set to null. If ``blank`` is unset, rows are deleted."""

    table: str
    user: Column
    blank: str | None = None


def get_purge_targets() -> list[PurgeTarget]:
    """Return the tables to purge. Those used to detect deleted users come last, so a restarted run misses none."""
    return [
        PurgeTarget("telemetry", F.col("actor_id"), "actor_id"),
        PurgeTarget(
            "cert_registry", parse_object("recipient", "id string")["id"], "recipient"
        ),
        PurgeTarget("user_enrolments", F.col("userid")),
        *(
            PurgeTarget(table, F.col("user_id"))
            for table in ("assessment_aggregator", "user_activity_agg", "user_consent")
        ),
    ]


def deleted_user_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = True,
) -> DataFrame:
    """Delete the rows of users who no longer have an account, and redact their IDs from events and certificates.

    Each affected table is rewritten and detached from its source, so no current file contains the purged data;
    retention can then remove the superseded files. Guests never had an account and are unaffected. A dry run (the
    default) only reports counts. Returns one summary row per table.
    """
    workspace = Workspace(spark, data_dir, output)
    user_id_dfs = (
        workspace.read(target.table).select(target.user.alias("person"))
        for target in get_purge_targets()
        if not target.blank
    )
    accounts = workspace.read("user_account").select(F.col("userid").alias("person"))
    orphaned_ids = (
        union_all(*user_id_dfs).distinct().join(accounts, "person", "left_anti")
    )
    deleted_users = materialize(orphaned_ids.withColumn("gone", F.lit(True)))
    count_exprs = {
        "rows_before": F.count("*"),
        "purged": F.count("gone"),
        "users": F.count_distinct("person", "gone"),
    }

    summaries = []
    for table_name, user_id, redact_col in get_purge_targets():
        table = workspace.working_copy(table_name)
        is_retained = F.col("gone").isNull()
        flagged = join_groups(
            table.read().withColumn("person", user_id),
            deleted_users,
            ["person"],
            "left",
        )
        metrics_before = collect_aggregates(flagged, **count_exprs)
        if metrics_before["purged"] and not dry_run:
            table.replace(
                flagged.withColumn(redact_col, F.when(is_retained, F.col(redact_col)))
                if redact_col
                else flagged.where(is_retained)
            )
        workspace.record(
            "deleted_user_purge", table=table_name, dry_run=dry_run, **metrics_before
        )
        summary = aggregate(
            table.read(),
            [],
            rows_after=F.count("*"),
            ids_left=F.count_distinct(user_id),
            table_name=F.lit(table_name),
        )
        summaries.append(
            summary.withColumns(
                {
                    metric: F.lit(value).cast("long")
                    for metric, value in metrics_before.items()
                }
            )
        )
    return union_all(*summaries).select(
        "table_name", "rows_before", "rows_after", "purged", "users", "ids_left"
    )
