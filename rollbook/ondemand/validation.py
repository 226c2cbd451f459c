"""Validate request payloads and tenant data policies before any report is computed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import is_object, parse_object
from rollbook.functions.nested import entry_count, lookup, array_or_empty
from rollbook.functions.text import or_empty
from rollbook.ondemand.planning import asked_batches, known_batches, with_selectors
from rollbook.ondemand.queue import (
    BATCH_JOBS,
    PROGRAM_JOB,
    USER_INFO_JOB,
    failure_fields,
    pending_requests,
)
from rollbook.operators.keyed import aggregate
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.workspace import Workspace

VALID = "ok"

# Policy levels that allow PII to be exported from the platform, and the fields classified as PII.
PASSWORD_LEVEL = "PASSWORD_PROTECTED_DATASET"
TEXT_KEY_LEVEL = "TEXT_KEY_ENCRYPTED_DATASET"
PUBLIC_KEY_LEVEL = "PUBLIC_KEY_ENCRYPTED_DATASET"
PROTECTED_LEVELS = (PASSWORD_LEVEL, TEXT_KEY_LEVEL, PUBLIC_KEY_LEVEL)
PERSONAL_FIELDS = ("email", "phone", "username")


def with_validation_reason(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each request's first validation failure, or ``ok`` if it is valid."""
    requested_batches = asked_batches(
        requests.select("request_id", "request_data"), known_batches(workspace)
    )
    batch_counts = aggregate(
        requested_batches, ["request_id"], published_batches=F.count_if("published")
    )

    no_single_batch = F.col("one_batch").isNull()
    exceeds_batch_limit = (
        entry_count("batch_list") > workspace.settings.batches_per_request
    )
    reason = (
        F.when(~is_object("request_data"), "no_data")
        .when(
            F.col("encryption_key").isNull()
            & F.col("job_id").isin(USER_INFO_JOB, PROGRAM_JOB),
            "no_key",
        )
        .when(~F.col("job_id").isin(*BATCH_JOBS), VALID)
        .when(
            no_single_batch
            & F.col("batch_list").isNull()
            & F.col("course_search").isNull(),
            "no_selector",
        )
        .when(no_single_batch & exceeds_batch_limit, "too_many_batches")
        .when(F.col("published_batches").isNull(), "no_batch")
        .when(F.col("published_batches") == 0, "retired")
        .otherwise(VALID)
    )
    return (
        with_selectors(requests)
        .join(batch_counts, "request_id", "left")
        .select(*requests.columns, reason.alias("reason"))
    )


def reason_message(settings: Settings) -> Column:
    """Return the user-facing error message for ``reason``, or null for a valid request."""
    messages = {
        "no_data": "The request data is not a JSON object",
        "no_key": "This report needs an encryption key",
        "no_selector": "The request needs a batchId, a batchFilter or a searchFilter",
        "too_many_batches": f"A request may name at most {settings.batches_per_request} batches",
        "no_batch": "The request names no known batch",
        "retired": "None of the requested courses is published",
    }
    return lookup(messages, F.col("reason"))


def with_policy(
    requests: DataFrame,
    organisations: DataFrame,
    pii_fields: Sequence[str] = PERSONAL_FIELDS,
) -> DataFrame:
    """Add the requesting tenant's protection ``level`` for the job, and whether the request is ``allowed``.

    A user-info report requires a protected level and a policy that declares all ``pii_fields`` as PII. Any
    undeclared fields are listed in ``missing_fields``.
    """
    policy_schema = (
        "level string, job map<string, struct<level: string>>, piiFields array<string>"
    )
    policies = organisations.where(F.col("preferences").isNotNull()).select(
        F.col("id").alias("requested_channel"),
        parse_object("preferences", policy_schema).alias("policy"),
    )
    job_level = F.col("policy.job")[F.col("job_id")]["level"]
    level = or_empty(F.coalesce(F.nullif(job_level, F.lit("")), "policy.level"))
    exposes_pii = F.col("job_id").eqNullSafe(USER_INFO_JOB)
    missing_fields = F.array_except(
        F.lit(list(pii_fields)), array_or_empty("policy.piiFields")
    )
    return requests.join(policies, "requested_channel", "left").select(
        *requests.columns,
        level.alias("level"),
        array_or_empty(F.when(exposes_pii, missing_fields)).alias("missing_fields"),
        (
            ~exposes_pii
            | ((F.size(missing_fields) == 0) & level.isin(*PROTECTED_LEVELS))
        ).alias("allowed"),
    )


def request_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate pending report requests and mark invalid ones as failed with an error message."""
    workspace = Workspace(spark, data_dir, output)
    queue = workspace.working_copy("job_request")
    requests = pending_requests(workspace, [*BATCH_JOBS, PROGRAM_JOB])
    validated = materialize(
        with_validation_reason(workspace, requests).select(
            "request_id", "reason", "iteration"
        )
    )
    failure_values = failure_fields(
        reason_message(workspace.settings), workspace.settings
    )
    queue.update(
        validated.where(F.col("reason") != VALID)
        .withColumns(failure_values)
        .select("request_id", *failure_values)
    )
    return validated.drop("iteration").join(
        queue.read().select("request_id", "status", "iteration"), "request_id"
    )


def request_security_policy(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Resolve each pending request's protection level, and disallow requests for PII the policy does not protect."""
    workspace = Workspace(spark, data_dir, output)
    resolved = with_policy(pending_requests(workspace), workspace.read("organisation"))
    return resolved.select("request_id", "level", "missing_fields", "allowed")
