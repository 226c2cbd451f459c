"""The user-info report: contact details of learners who consented to share them with the requester."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.contacts import decrypt_or_original
from rollbook.functions.dates import format_report_date
from rollbook.plans.batches import BATCH_KEYS, BatchIds
from rollbook.plans.places import LOCATION_LEVELS
from rollbook.plans.profiles import full_name, is_consent_granted
from rollbook.reports.batch_report import (
    LEADING_COLUMNS,
    BatchReport,
    unit_enrolments,
    visible,
)
from rollbook.sinks.reports import Layout
from rollbook.workspace import Workspace

# The report's columns and their headers.
USER_INFO_LAYOUT = LEADING_COLUMNS | {
    "username": "User Name",
    "usertype": "User Type",
    "usersubtype": "User Sub Type",
    "state": "State",
    "district": "District",
    "block": "Block",
    "cluster": "Cluster",
    "schoolcode": "School Id",
    "schoolname": "School Name",
    "orgname": "Org Name",
    "email": "Email ID",
    "phone": "Mobile Number",
    "consent": "Consent Provided",
    "consent_date": "Consent Provided Date",
}


@dataclass(frozen=True)
class UserInfoReport(BatchReport):
    kind = "userinfo"
    layout: Layout = field(default_factory=USER_INFO_LAYOUT.copy)

    def refusal(self) -> Column:
        return F.when(
            ~F.col("asks_consent"),
            "The course does not ask learners for consent to share their data",
        )

    def rows(self, workspace: Workspace, units: DataFrame) -> DataFrame:
        settings = workspace.settings
        # The custodian org only hosts self-registered accounts; user data is never shared with it.
        granted = workspace.read("user_consent").where(
            is_consent_granted() & (F.col("consumer_id") != settings.custodian_org)
        )
        consents = granted.select(
            F.col("user_id").alias("userid"),
            F.col("consumer_id").alias("requester"),
            F.col("object_id").alias("courseid"),
            format_report_date("last_updated_on").alias("consent_date"),
        )
        consented_enrolments = unit_enrolments(workspace, units).join(
            consents, ["userid", "courseid"]
        )
        learners = consented_enrolments.join(
            self.profiles(workspace, consented_enrolments), "userid"
        )
        visible_learners = visible(learners, units, "requester").withColumns(
            {
                "username": full_name(),
                "email": decrypt_or_original("email", settings),
                "phone": decrypt_or_original("phone", settings),
                "consent": F.lit(True),
            }
        )
        return visible_learners.select("path", "batchid", *USER_INFO_LAYOUT).fillna("")


def user_info_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    course_filter: Column | str | None = None,
    layout: Layout = USER_INFO_LAYOUT,
) -> DataFrame:
    """Write each batch's decrypted contact details for learners who consented to share them with the course owner.

    Batches of courses that do not ask for consent are reported as failed.
    """
    rows = UserInfoReport(layout).run(
        Workspace(spark, data_dir, output), batch_ids, course_filter
    )
    return rows.select(
        *BATCH_KEYS,
        "userid",
        "username",
        "email",
        "phone",
        *LOCATION_LEVELS,
        "consent_date",
    )
