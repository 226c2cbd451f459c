"""Flattened views of the nested arrays in user accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.profiles import current_memberships, with_org_name
from rollbook.workspace import Workspace

# Maps each index column to its array field in the curriculum framework.
CURRICULUM_LIST_FIELDS = {
    "medium": "medium",
    "subject": "subject",
    "grade": "gradeLevel",
}


def framework_json(key: str) -> Column:
    """Serialize an array from the user's framework as a JSON string, for use in a key-value store."""
    return F.to_json(F.col("framework")[key])


def user_org_resolution(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each user's current sub-organisations, or the root organisation if it is their only membership."""
    workspace = Workspace(spark, data_dir, output)
    sub_org_ids = F.array_remove(current_memberships(), F.col("rootorgid"))
    org_ids = F.when(F.size(sub_org_ids) > 0, sub_org_ids).otherwise(
        current_memberships()
    )
    users_with_root_org = workspace.read("user_account").where(
        F.col("rootorgid").isNotNull()
    )
    memberships = users_with_root_org.select(
        "userid", "rootorgid", F.explode(org_ids).alias("organisationid")
    )

    organisations = workspace.read("organisation")
    enriched = with_org_name(memberships, organisations, "organisationid", "orgname")
    relation = F.when(
        F.col("organisationid") == F.col("rootorgid"), "root_only"
    ).otherwise("sub")
    return with_org_name(enriched, organisations, "rootorgid", "root_orgname").select(
        "userid",
        "organisationid",
        relation.alias("relation"),
        "orgname",
        "root_orgname",
    )


def user_framework_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return one row per user, board and framework, with the other curriculum fields as JSON strings."""
    users = Workspace(spark, data_dir, output).read("user_account")
    by_board = users.withColumn("board", F.explode_outer("framework.board"))
    json_columns = [
        framework_json(key).alias(name) for name, key in CURRICULUM_LIST_FIELDS.items()
    ]
    return by_board.select(
        "userid",
        "board",
        F.explode_outer("framework.id").alias("framework_id"),
        *json_columns,
    )
