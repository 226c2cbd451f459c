"""Generate program reports using each request's own consent filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import format_report_date
from rollbook.ondemand import program_users as programs
from rollbook.ondemand.program_users import (
    MEMBER_KEY,
    PROGRAM_LEVELS,
    PROGRAM_USER_LAYOUT,
    REPORT_ORDER,
)
from rollbook.ondemand.queue import PROGRAM_JOB, pending_requests
from rollbook.operators.ranking import with_row_number
from rollbook.scratch import materialize
from rollbook.sinks.files import write_files
from rollbook.sinks.reports import Layout
from rollbook.workspace import Workspace

CONSENT_FIELDS = ("user_id", "consumer_id", "object_id", "object_type", "status")
DECISION_KEY = ["request_id", "userid", "program_id"]


def program_consent_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    layout: Layout = PROGRAM_USER_LAYOUT,
) -> DataFrame:
    """Apply each pending program request's consent filter to decide whose PII it may see, and write its report.

    A member's latest matching consent record applies. Requests with a missing or invalid consent filter are written
    out with the reason. The queue is not modified. Returns every decision with the consent record it is based on.
    """
    workspace = Workspace(spark, data_dir, output)
    settings = workspace.settings
    valid_requests = programs.with_filters(
        pending_requests(workspace, [PROGRAM_JOB])
    ).where(F.col("message").isNull())
    request_filters = valid_requests.select(
        "request_id",
        "filters",
        programs.table_filters("user_consent").alias("consent_filters"),
    )
    error_message = programs.filter_error("consent_filters", CONSENT_FIELDS, "consents")
    requests = materialize(request_filters.withColumn("message", error_message))
    invalid_requests = requests.select("request_id", "message").dropna()
    write_files(
        invalid_requests, workspace.run_folder("program-consent-refusals"), "json"
    )

    members = programs.explode_program_memberships(workspace.read("user_account"))
    selected = programs.select_members(requests, members).join(members, MEMBER_KEY)
    requiring_consent = (
        selected.where("pii_consent_required").select(*DECISION_KEY).distinct()
    )
    consents = programs.read_program_consents(workspace)
    candidates = requiring_consent.join(consents, ["userid", "program_id"]).join(
        requests, "request_id"
    )
    matching_consents = candidates.where(
        programs.matches_all_filters(
            "consent_filters", programs.field_value_map(CONSENT_FIELDS)
        )
    )
    decisions = materialize(
        requiring_consent.join(
            programs.get_latest_consents(matching_consents, DECISION_KEY),
            DECISION_KEY,
            "left",
        )
    )

    report_rows = materialize(
        programs.format_members_for_report(
            selected.join(decisions, DECISION_KEY, "left"), settings, "request_id"
        )
    )
    reports = programs.render_program_reports(
        with_row_number(report_rows, ["request_id"], REPORT_ORDER, "line_number"),
        layout,
        settings,
    )
    reports.write(
        workspace.run_folder("program-consent-reports"),
        settings.rows_per_file,
        PROGRAM_LEVELS,
    )

    decision = (
        F.when(F.col("granted"), "granted")
        .when(~F.col("granted"), "withdrawn")
        .otherwise("none")
    )
    consent_date = format_report_date("last_updated_on").alias("consent_date")
    return decisions.select(
        *DECISION_KEY, decision.alias("decision"), "consumer_id", consent_date
    ).fillna("")
