"""Process queued batch report requests: read pending rows, write report files and store the results.

Requests are processed in bulk: validation, planning, computation, writing and rollup each run as a single query
plan over all requests.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import file_name
from rollbook.ondemand.claims import claimed
from rollbook.ondemand.planning import open_units, report_kind
from rollbook.ondemand.queue import (
    BATCH_JOBS,
    FAILED,
    PROCESSING,
    PROGRESS_JOB,
    RESPONSE_JOB,
    SUBMITTED,
    SUCCESS,
    USER_INFO_JOB,
    is_original,
    millis_since,
    processed_files,
    record_results,
    selects,
    share_results,
    store_results,
    with_originals,
)
from rollbook.ondemand.rollup import roll_up
from rollbook.ondemand.throttle import (
    CHANNEL_KEY,
    select_first_pass,
    with_queue_position,
    with_pass_number,
)
from rollbook.ondemand.validation import (
    reason_message,
    with_policy,
    with_validation_reason,
)
from rollbook.operators.keyed import (
    aggregate,
    join_groups,
    union_all,
    with_group_aggregates,
)
from rollbook.plans.batches import BATCH_KEYS
from rollbook.reports.batch_report import (
    REPORT_LEVELS,
    BatchReport,
    published_batches,
    report_path,
)
from rollbook.reports.progress import (
    ProgressReport,
    best_attempt_scores,
    counter_scores,
)
from rollbook.reports.responses import ResponseReport
from rollbook.reports.user_info import UserInfoReport
from rollbook.scratch import materialize
from rollbook.sinks.files import write_files
from rollbook.sinks.reports import RenderedReports, report_location
from rollbook.workspace import Workspace

UNPROTECTED_MESSAGE = (
    "The tenant's data policy does not protect the personal fields of this report"
)


def get_reports_by_job(
    job_ids: Sequence[str], from_activity: bool, with_archive: bool
) -> dict[str, BatchReport]:
    """Map each of ``job_ids`` to its report definition."""
    reports = {
        PROGRESS_JOB: ProgressReport(
            scores=counter_scores if from_activity else best_attempt_scores
        ),
        RESPONSE_JOB: ResponseReport(with_archive=with_archive),
        USER_INFO_JOB: UserInfoReport(),
    }
    if not job_ids or not set(job_ids) <= set(reports):
        raise ValueError(f"Name one or more of {', '.join(reports)}.")
    return {job_id: reports[job_id] for job_id in job_ids}


@dataclass(frozen=True)
class QueueRun:
    """A single run that reads the queue, processes pending requests and writes the results back.

    By default it makes one throttled pass. With ``drain`` it makes as many as needed, and requests from the same
    channel for the same batch share a report that is computed once. Platform requests share the course owner's report.
    """

    workspace: Workspace
    reports: Mapping[str, BatchReport]
    group_number: int | None = None
    byte_limit: int | None = None
    drain: bool = False

    def serve(self) -> DataFrame:
        """Process pending requests and return their result fields and delivery metrics.

        Only requests that change are claimed and stored. A report is committed once the queue references it. Reports
        from an interrupted run are never delivered, since consents may have changed; the next run regenerates them.
        """
        start_time = time.monotonic()
        workspace = self.workspace
        with claimed(workspace, self._plan) as (requests, due_units):
            originals = requests.where(is_original())
            delivered = self._deliver(due_units)
            metrics = aggregate(
                delivered,
                ["request_id"],
                batches_run=F.count("*").cast("int"),
                report_rows=F.sum("report_rows"),
                report_bytes=F.sum("file_size"),
                last_pass=F.max("pass_number"),
            )
            with_metrics = originals.join(metrics, "request_id", "left").fillna(
                0, metrics.columns[1:]
            )
            extra_columns = ["job_id", "level", *metrics.columns[1:]]
            rolled_up = roll_up(
                with_metrics,
                _build_batch_results(with_metrics, delivered),
                workspace.settings,
                extra_columns,
            )
            results = share_results(
                requests,
                rolled_up.withColumn("execution_time", millis_since(start_time)),
                "changes",
            )
            results = materialize(results)
            store_results(workspace, results.where("changes"))
        record_results(workspace, "request_queue", results)
        return results

    def _plan(
        self, pending: DataFrame
    ) -> tuple[DataFrame, tuple[DataFrame, DataFrame]]:
        """Return the requests to claim and a tuple of (all requests with ``open_units`` and ``changes``, due units)."""
        requests = materialize(
            self._checked(pending.where(selects(list(self.reports), self.group_number)))
        )
        originals = requests.where(is_original())
        rejection_reasons = [
            F.when(F.col("job_id") == job_id, report.refusal())
            for job_id, report in self.reports.items()
        ]
        batches = materialize(published_batches(self.workspace))
        units = open_units(originals.where(F.col("message").isNull()), batches)
        rejection_reason = F.coalesce(*rejection_reasons).alias("refusal")
        unit_keys = units.select(
            "request_id",
            *CHANNEL_KEY,
            *BATCH_KEYS,
            "dt_job_submitted",
            "requester",
            "sees_all",
            rejection_reason,
        )
        limit = None if self.drain else self.workspace.settings.batches_per_channel
        due_units = with_queue_position(
            unit_keys.where(F.col("refusal").isNull()), limit
        ).join(batches, BATCH_KEYS)
        due_units = materialize(
            due_units.join(originals.select("request_id", "level"), "request_id")
        )

        state_rows = union_all(
            unit_keys.select(
                "request_id", "refusal", F.col("refusal").isNull().alias("is_open")
            ),
            due_units.select("request_id", "place"),
            originals.select("request_id", "iteration"),
        )
        request_state = aggregate(
            state_rows,
            [F.col("request_id").alias("original_id")],
            open_units=F.count_if("is_open"),
            refusal=F.min("refusal"),
            waits=(F.count_if("is_open") > 0) & (F.count("place") == 0),
            failures_before=F.max("iteration"),
        )
        is_unchanged = (
            F.col("waits")
            & (F.col("status") == SUBMITTED)
            & (F.col("iteration") == F.col("failures_before"))
        )
        with_state = join_groups(
            requests.drop("request_data"), request_state, ["original_id"]
        )
        planned = materialize(with_state.withColumn("changes", ~is_unchanged))
        return planned.where("changes"), (planned, due_units)

    def _checked(self, requests: DataFrame) -> DataFrame:
        """Add each request's policy, its original request and an error ``message`` if it cannot be served."""
        workspace = self.workspace
        message = F.coalesce(
            reason_message(workspace.settings),
            F.when(~F.col("allowed"), UNPROTECTED_MESSAGE),
        )
        validated = with_policy(
            with_validation_reason(workspace, requests), workspace.read("organisation")
        )
        # Deduplication must not leak contact data: consent and policy are per channel, and a null key is not an empty key.
        access_scope = F.when(
            F.col("job_id") == USER_INFO_JOB,
            F.struct("requested_channel", F.isnull("encryption_key")),
        )
        return with_originals(
            validated.withColumn("message", message), [access_scope]
        ).drop("encryption_key")

    def _deliver(self, due_units: DataFrame) -> DataFrame:
        """Write reports for the units within their channel's limits, along with a delivery manifest."""
        workspace = self.workspace
        settings = self.workspace.settings
        due_units, level, owner_column = (
            (_with_output_channel(due_units), "channel", "holder")
            if self.drain
            else (due_units, "request", "request_id")
        )
        folder = workspace.run_folder("requested-reports")
        levels = ("job", level, *REPORT_LEVELS)
        due_units = due_units.withColumn(
            "path",
            F.concat_ws(
                "/",
                "job_id",
                file_name(owner_column),
                report_path(report_kind(), settings),
            ),
        )
        files = (
            materialize(due_units.dropDuplicates(["path"])) if self.drain else due_units
        )
        rendered = []
        for job_id, base_report in self.reports.items():
            report = replace(base_report, few_batches=not self.drain)
            job_files = files.where(F.col("job_id") == job_id)
            rendered.append(
                report.render(materialize(report.rows(workspace, job_files)), job_files)
            )
        reports = reduce(RenderedReports.union, rendered).measured()

        sizes = reports.headers.drop("header")
        sized_units = due_units.select(
            "request_id", *CHANNEL_KEY, *BATCH_KEYS, "level", "place", "path"
        ).join(sizes, "path")
        if self.drain:
            scheduled = with_pass_number(
                sized_units, settings.batches_per_channel, self.byte_limit
            )
        else:
            scheduled = select_first_pass(sized_units, self.byte_limit)
        delivered = materialize(
            scheduled.withColumn("file", report_location(folder, levels))
        )
        if self.byte_limit is not None and not self.drain:
            reports = reports.only(delivered)
        reports.write(folder, settings.rows_per_file, levels)
        write_files(
            delivered.drop("path", "place"), workspace.run_folder("deliveries"), "json"
        )
        return delivered


def _with_output_channel(due_units: DataFrame) -> DataFrame:
    """Add ``holder``, the channel whose folder each unit's report is written to.

    The platform acts on behalf of the course owner and gets an identical report, so it reuses the owner's file when
    that is also due. A report is never written to the folder of a channel that has not been granted access to it.
    """
    channel = F.col("requested_channel")
    report_keys = ["job_id", *BATCH_KEYS, "requester", "sees_all"]
    flagged = with_group_aggregates(
        due_units, report_keys, requester_asks=F.bool_or(channel == F.col("requester"))
    )
    output_channel = F.when(F.col("requester_asks"), F.col("requester")).otherwise(
        channel
    )
    return flagged.select(*due_units.columns, output_channel.alias("holder"))


def _build_batch_results(requests: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build the input for :func:`roll_up`. Rejected units fail a request only if it has no runnable units."""
    is_runnable = F.col("open_units") > 0
    message = F.coalesce("message", "refusal").alias("message")
    files = F.inline(F.array_compact(processed_files())).alias(
        "channel", "batchid", "file", "file_size"
    )
    previous_files = requests.where(is_runnable).select("request_id", files)
    results_by_status = {
        SUCCESS: union_all(
            previous_files,
            delivered.select("request_id", *BATCH_KEYS, "file", "file_size"),
        ),
        PROCESSING: requests.where(F.col("open_units") > F.col("batches_run")).select(
            "request_id"
        ),
        FAILED: requests.where(~is_runnable).select("request_id", message).dropna(),
    }
    return union_all(
        *(
            rows.withColumn("status", F.lit(status))
            for status, rows in results_by_status.items()
        )
    )


def on_demand_progress_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    job_id: str = PROGRESS_JOB,
    group_number: int | None = None,
    byte_limit: int | None = None,
    from_activity: bool = False,
    with_archive: bool = False,
) -> DataFrame:
    """Run a single pass over one job's pending requests (progress reports by default).

    Each channel's batches are processed in queue order, up to its limit. A request with remaining batches stays
    submitted and is resumed by the next run on the same ``output``. ``from_activity`` reads progress scores from
    the activity counters, and ``with_archive`` adds archived attempts to response reports.
    """
    reports = get_reports_by_job([job_id], from_activity, with_archive)
    run = QueueRun(
        Workspace(spark, data_dir, output), reports, group_number, byte_limit
    )
    return run.serve().select(
        "request_id",
        F.col("original_id").alias("served_by"),
        "status",
        "iteration",
        "batches_run",
        F.col("report_rows").alias("learners"),
    )


def on_demand_all_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    job_ids: Sequence[str] = BATCH_JOBS,
    group_number: int | None = None,
    from_activity: bool = False,
    with_archive: bool = False,
) -> DataFrame:
    """Process all pending progress, response and user-info requests until each has succeeded or failed.

    User-info requests need a policy that protects PII. Each distinct report is computed once and shared within its
    channel. The manifest splits each channel's reports into passes by its batch and byte limits, for downstream
    delivery. Failed requests are only retried in a later run, because they would fail again on the same input tables.
    """
    workspace = Workspace(spark, data_dir, output)
    reports = get_reports_by_job(job_ids, from_activity, with_archive)
    byte_limit = workspace.settings.bytes_per_channel
    return (
        QueueRun(workspace, reports, group_number, byte_limit, drain=True)
        .serve()
        .select(
            *(
                "request_id",
                "job_id",
                F.col("original_id").alias("served_by"),
                "level",
                "status",
                "iteration",
            ),
            *("err_message", "batches_run", "report_rows", "report_bytes", "last_pass"),
        )
    )
