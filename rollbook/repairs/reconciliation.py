"""Find and repair enrolments whose progress or dates are inconsistent with their course and batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import format_legacy_timestamp, truncate_to_second
from rollbook.functions.json import record
from rollbook.functions.nested import entry_count
from rollbook.operators.keyed import aggregate
from rollbook.plans.batches import BATCH_KEYS, get_batch_dates
from rollbook.plans.courses import get_course_leaves
from rollbook.plans.enrolments import (
    STATUS_COMPLETED,
    ENROLMENT_KEYS,
    completed_content_count,
    enrolment_time,
    is_completed,
    is_enrolment_date_missing,
    read_time,
)
from rollbook.repairs.certificates import build_issue_requests
from rollbook.scratch import materialize
from rollbook.sinks.events import publish_events, resolve_event_target
from rollbook.sinks.table import VersionedTable
from rollbook.workspace import Workspace


@dataclass(frozen=True)
class Repair:
    """A repair rule: the ``applies`` predicate selects enrolments, and ``values`` maps columns to their new values.

    Both are expressions over :func:`with_course_and_batch`, so multiple repairs can be evaluated in one pass.
    """

    name: str
    applies: Column
    values: dict[str, Column]


def with_course_and_batch(workspace: Workspace, enrolments: DataFrame) -> DataFrame:
    """Add the course's ``leaves`` and ``leaf_count``, the batch dates and a ``known_batch`` flag."""
    batches = get_batch_dates(workspace.read("course_batch")).withColumn(
        "known_batch", F.lit(True)
    )
    with_leaves = enrolments.join(
        get_course_leaves(workspace.read("content_catalog")), "courseid", "left"
    )
    return with_leaves.join(batches, BATCH_KEYS, "left").fillna({"known_batch": False})


def content_status_repair() -> Repair:
    """Build a repair that drops status entries for content that is no longer in the course."""
    has_stale_entries = entry_count(_removed_contents()) > 0
    return Repair(
        "content_status",
        ~is_completed() & has_stale_entries,
        {"contentstatus": _valid_content_statuses()},
    )


def completion_repair() -> Repair:
    """Build a repair that backfills the completion date from the last completed read, capped at the batch end."""
    applies = (
        F.col("known_batch")
        & _is_missing_completion_date()
        & (entry_count(_completed_reads()) > 0)
    )
    completed_at = F.when(
        _ended_before_last_read(), F.col("end_day").cast("timestamp")
    ).otherwise(_last_read_time())
    return Repair(
        "completion_dates",
        applies,
        {"status": F.lit(STATUS_COMPLETED), "completedon": completed_at},
    )


def enrolment_date_repair() -> Repair:
    """Build a repair that backfills the enrolment date with the later of the first read and the batch start."""
    first_read = truncate_to_second(F.array_min(F.transform("consumption", read_time)))
    enrolled_at = F.when(
        F.col("known_batch"),
        F.greatest(first_read, F.col("start_day").cast("timestamp")),
    )
    values = {
        "enrolleddate": format_legacy_timestamp(enrolled_at),
        "active": F.coalesce("active", F.lit(True)),
    }
    return Repair("enrolment_dates", is_enrolment_date_missing(), values)


def get_all_repairs() -> list[Repair]:
    return [content_status_repair(), completion_repair(), enrolment_date_repair()]


def plan_repairs(
    enrolments: DataFrame, repairs: Sequence[Repair]
) -> dict[str, DataFrame]:
    """Evaluate all repairs in one pass and return the affected keys and new values by repair name."""
    changes = {
        repair.name: F.when(repair.applies, record(**repair.values))
        for repair in repairs
    }
    planned = enrolments.withColumns(changes).select(*ENROLMENT_KEYS, *changes)
    planned = materialize(planned.dropna(how="all", subset=list(changes)))
    return {
        name: planned.dropna(subset=name).select(*ENROLMENT_KEYS, f"{name}.*")
        for name in changes
    }


def write_repairs(
    table: VersionedTable, changes: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Apply the updates from :func:`plan_repairs` to ``table`` and return the row count per repair."""
    for updates in changes.values():
        table.update(updates)
    return {name: updates.count() for name, updates in changes.items()}


def audit_enrolments(enrolments: DataFrame, count_column: str) -> DataFrame:
    """Count the violations of five data quality checks, returning the columns ``metric`` and ``count_column``.

    ``enrolments`` must be the output of :func:`with_course_and_batch`.
    """
    checks = {
        "missing_enrolment_date": is_enrolment_date_missing(),
        "missing_completion_date": ~is_completed(),
        "enrolled_before_start": enrolment_time() < F.col("start_day"),
        "completed_after_end": truncate_to_second("completedon")
        > F.date_add("end_day", 1),
        "finished_without_date": _is_missing_completion_date(),
    }
    counts = {metric: F.count_if(condition) for metric, condition in checks.items()}
    return aggregate(enrolments.where("known_batch"), [], **counts).unpivot(
        [], list(checks), "metric", count_column
    )


def reconcile_content_status(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Remove content that is no longer in the course from the status maps of incomplete enrolments."""
    details = {
        "removed": F.array_sort(_removed_contents()),
        "kept": F.size(_valid_content_statuses()),
        "done": completed_content_count(_valid_content_statuses()),
        "finished": _is_missing_completion_date(),
    }
    return _run_repair(
        Workspace(spark, data_dir, output), content_status_repair(), dry_run, details
    ).drop("contentstatus")


def reconcile_completion_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill missing completion dates of finished enrolments from their content reads."""
    details = {"capped": _ended_before_last_read().eqNullSafe(True)}
    return _run_repair(
        Workspace(spark, data_dir, output), completion_repair(), dry_run, details
    )


def reconcile_enrolment_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill missing enrolment dates from the first content read or the batch start date.

    Null ``active`` flags on the repaired rows are set to true.
    """
    return _run_repair(
        Workspace(spark, data_dir, output), enrolment_date_repair(), dry_run, {}
    )


def enrolment_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = True,
    target: str | None = None,
) -> DataFrame:
    """Audit the enrolments, apply all three repairs, request missing certificates, and audit again.

    A dry run repairs a separate table and writes the requests to a file instead of ``target``.
    """
    workspace = Workspace(spark, data_dir, output)
    destination = resolve_event_target(
        target, dry_run, workspace.run_folder("certificate-requests")
    )
    table = (workspace.trial_copy if dry_run else workspace.working_copy)(
        "user_enrolments"
    )
    enrolments = table.read()

    # Skip completions that have no read timestamp, so that the audit still reports them.
    completion = completion_repair()
    dated_completion = Repair(
        completion.name,
        completion.applies & _last_read_time().isNotNull(),
        completion.values,
    )
    before = with_course_and_batch(workspace, enrolments)
    counts_before = materialize(audit_enrolments(before, "count_before"))
    update_counts = write_repairs(
        table,
        plan_repairs(
            before, [content_status_repair(), dated_completion, enrolment_date_repair()]
        ),
    )

    after = table.read()
    requests = materialize(
        build_issue_requests(
            after, workspace.read("course_batch"), workspace.settings
        ).select("event")
    )
    publish_events(requests, destination)
    workspace.record(
        "enrolment_reconciliation",
        dry_run=dry_run,
        certificate_requests=requests.count(),
        **update_counts,
    )
    return counts_before.join(
        audit_enrolments(with_course_and_batch(workspace, after), "count_after"),
        "metric",
    )


def repair_write_back(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dry_run: bool = True,
) -> DataFrame:
    """Apply all three repairs to the enrolments table as partial updates and return its current contents.

    Concurrent changes to other columns are preserved. A dry run writes the changes to a separate table.
    """
    workspace = Workspace(spark, data_dir, output)
    table = workspace.working_copy("user_enrolments")
    changes = plan_repairs(
        with_course_and_batch(workspace, table.read()), get_all_repairs()
    )
    update_counts = write_repairs(
        workspace.trial_copy("user_enrolments") if dry_run else table, changes
    )
    workspace.record("repair_write_back", dry_run=dry_run, **update_counts)
    return table.read()


def _run_repair(
    workspace: Workspace, repair: Repair, dry_run: bool, details: dict[str, Column]
) -> DataFrame:
    """Apply one repair and return the changes with the ``details`` columns. A dry run writes to a separate table."""
    table = workspace.working_copy("user_enrolments")
    affected = with_course_and_batch(workspace, table.read()).where(repair.applies)
    repaired = materialize(
        affected.withColumns(repair.values | details).select(
            *ENROLMENT_KEYS, *repair.values, *details
        )
    )
    changes = repaired.select(*ENROLMENT_KEYS, *repair.values)
    if dry_run:
        workspace.table(f"dry_runs/{repair.name}", changes.schema).replace(changes)
    else:
        table.update(changes)
    return repaired.select(*changes.columns, *details)


def _valid_content_statuses() -> Column:
    return F.map_filter(
        "contentstatus",
        lambda content_id, _: F.array_contains("leaves", content_id).eqNullSafe(True),
    )


def _removed_contents() -> Column:
    """Return the content IDs no longer in the course, or null (unknown) if the hierarchy cannot be parsed."""
    return F.array_except(F.map_keys("contentstatus"), "leaves")


def _is_missing_completion_date() -> Column:
    statuses = _valid_content_statuses()
    return (
        ~is_completed()
        & (entry_count(statuses) > 0)
        & (completed_content_count(statuses) == F.col("leaf_count"))
    )


def _completed_reads() -> Column:
    return F.filter("consumption", lambda read: read["status"] == STATUS_COMPLETED)


def _last_read_time() -> Column:
    return truncate_to_second(F.array_max(F.transform(_completed_reads(), read_time)))


def _ended_before_last_read() -> Column:
    return F.col("end_day") < _last_read_time()
