"""Report on the self-declared details that users have consented to share with an organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.contacts import decrypt_or_original
from rollbook.functions.text import file_name
from rollbook.plans.places import LOCATION_LEVELS, with_locations
from rollbook.plans.profiles import full_name, with_org_name, with_user_types
from rollbook.scratch import materialize
from rollbook.sinks.reports import Layout, RenderedReports
from rollbook.workspace import Workspace

# Maps report columns to CSV headers.
DECLARED_USER_LAYOUT = {
    "name": "Name",
    "userid": "User UUID",
    "state": "State",
    "district": "District",
    "block": "Block",
    "cluster": "Cluster",
    "school_name": "School Name",
    "school_code": "School UDISE ID",
    "ext_id": "State provided ext. ID",
    "profile_email": "Profile Email",
    "profile_phone": "Profile Phone number",
    "org_phone": "Org Phone",
    "org_email": "Org Email ID",
    "user_type": "User Type",
    "user_sub_type": "User-Sub Type",
    "root_org": "Root Org of user",
}


def get_consented_declarations(users: DataFrame, consents: DataFrame) -> DataFrame:
    """Return one row per declaration whose user has an active consent for that organisation (``orgid``)."""
    org_consents = consents.where(
        (F.col("status") == "ACTIVE") & (F.lower("object_type") == "organisation")
    )
    consent_keys = org_consents.select(
        F.col("user_id").alias("userid"), F.col("consumer_id").alias("orgid")
    )
    return users.select("*", F.inline("declarations")).join(
        consent_keys, ["userid", "orgid"], "left_semi"
    )


def declared_user_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    layout: Layout = DECLARED_USER_LAYOUT,
) -> DataFrame:
    """Write one CSV report of user declarations per provider, with contact details decrypted."""
    workspace = Workspace(spark, data_dir, output)
    settings = workspace.settings
    organisations = workspace.read("organisation").where(F.col("channel").isNotNull())
    providers = organisations.select(
        F.col("id").alias("orgid"), F.col("channel").alias("provider")
    )

    declarations = get_consented_declarations(
        workspace.read("user_account"), workspace.read("user_consent")
    )
    located = with_locations(
        declarations.join(providers, "orgid"),
        workspace.read("geo_location"),
        "profilelocation",
    )
    user_info = F.col("userinfo")
    declared_users = with_org_name(
        with_user_types(located), organisations, "rootorgid", "root_org"
    ).select(
        "provider",
        "userid",
        "persona",
        full_name().alias("name"),
        *LOCATION_LEVELS,
        user_info["declared-school-name"].alias("school_name"),
        user_info["declared-school-udise-code"].alias("school_code"),
        user_info["declared-ext-id"].alias("ext_id"),
        decrypt_or_original(user_info["declared-email"], settings).alias("org_email"),
        decrypt_or_original(user_info["declared-phone"], settings).alias("org_phone"),
        decrypt_or_original("email", settings).alias("profile_email"),
        decrypt_or_original("phone", settings).alias("profile_phone"),
        F.col("usertype").alias("user_type"),
        F.col("usersubtype").alias("user_sub_type"),
        "root_org",
    )
    report = materialize(declared_users.fillna(""))
    files = RenderedReports.csv(
        report.withColumn("path", file_name("provider", ".csv")), layout
    )
    files.write(workspace.run_folder("declared-user-detail"), settings.rows_per_file)
    return report
