"""Aggregate batch-level results into request-level results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import record
from rollbook.functions.nested import array_or_empty, collect_sorted_list
from rollbook.functions.text import or_empty
from rollbook.ondemand.queue import (
    BATCH_JOBS,
    FAILED,
    MESSAGE_LENGTH,
    PROCESSING,
    RESULT_FIELDS,
    SUBMITTED,
    SUCCESS,
    failure_fields,
    pending_requests,
    processed_files,
)
from rollbook.operators.keyed import aggregate
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.workspace import Workspace

NO_DATA_MESSAGE = "No data found"


def roll_up(
    requests: DataFrame,
    results: DataFrame,
    settings: Settings,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the updated result fields, ``batches_done`` count and ``extra_columns`` for each request.

    ``results`` has one row per request and batch: ``request_id``, ``courseid``, ``batchid``, ``status``,
    ``message``, ``file`` and ``file_size``. A request fails if it has no results or any batch failed, is requeued
    if any batch is still processing, and succeeds otherwise. Completed files are recorded regardless of status.
    """
    status = F.col("status")
    message = F.substring("message", 1, MESSAGE_LENGTH + 1)
    file = record(
        batchId=F.col("batchid"), filePath=or_empty("file"), fileSize=F.col("file_size")
    )
    outcomes = aggregate(
        results,
        ["request_id"],
        failures=F.count_if(status == FAILED),
        waiting=F.count_if(status == PROCESSING),
        messages=F.concat_ws(
            ",",
            collect_sorted_list(
                F.when(status == FAILED, message), "batchid", "courseid"
            ),
        ),
        files=collect_sorted_list(
            F.when(status == SUCCESS, file), "batchid", "courseid"
        ),
    )

    files = array_or_empty("files")
    previous_files = F.col("_earlier")
    new_files = F.transform(
        F.filter(
            files,
            lambda entry: ~F.array_contains(
                previous_files["batchId"], entry["batchId"]
            ).eqNullSafe(True),
        ),
        lambda entry: record(
            channel=F.col("requested_channel"),
            batchId=entry.batchId,
            filePath=entry.filePath,
            fileSize=entry.fileSize,
        ),
    )
    failed = F.col("failures").isNull() | (F.col("failures") > 0)
    succeeded = ~failed & (F.col("waiting") == 0)
    default_values = {
        "status": F.when(succeeded, SUCCESS).otherwise(SUBMITTED),
        "iteration": F.col("iteration"),
        "dt_job_completed": F.when(succeeded, F.lit(settings.run_time)),
        "err_message": F.lit(""),
    }
    failure_values = failure_fields(
        F.coalesce("messages", F.lit(NO_DATA_MESSAGE)), settings
    )
    fields = {
        name: F.when(failed, failure_values[name]).otherwise(value)
        for name, value in default_values.items()
    } | {
        "processed_batches": F.to_json(F.concat(previous_files, new_files)),
        "download_urls": array_or_empty(F.when(succeeded, F.col("files.filePath"))),
        "batches_done": F.size(files),
    }
    joined = requests.withColumn("_earlier", processed_files()).join(
        outcomes, "request_id", "left"
    )
    return joined.withColumns(fields).select(
        "request_id", *RESULT_FIELDS, "batches_done", *extra_columns
    )


def store_batch_results(workspace: Workspace, results: DataFrame) -> DataFrame:
    """Roll up ``results`` for all pending batch report requests, update the queue and return the new states."""
    request_results = materialize(
        roll_up(pending_requests(workspace, BATCH_JOBS), results, workspace.settings)
    )
    workspace.working_copy("job_request").update(request_results)
    return request_results.select(
        "request_id",
        "status",
        "iteration",
        "err_message",
        "download_urls",
        "batches_done",
    )
