"""Build denormalised profiles, one row per user, for reports and the user cache."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import parse_list
from rollbook.functions.nested import distinct_joined, array_or_empty
from rollbook.functions.text import or_empty
from rollbook.operators.ranking import first_per_group
from rollbook.plans.places import with_locations

SCHOOL_TYPE = "2"


def full_name() -> Column:
    return F.concat_ws(" ", "firstname", "lastname")


def current_memberships() -> Column:
    """Return the distinct IDs of the organisations a user currently belongs to."""
    active_memberships = F.filter(
        "memberships",
        lambda entry: ~entry["isdeleted"] & entry["organisationid"].isNotNull(),
    )
    return array_or_empty(F.array_distinct(active_memberships["organisationid"]))


def is_consent_granted() -> Column:
    """Return whether a consent record is active rather than revoked."""
    return F.lower("status") == "active"


def with_user_types(users: DataFrame) -> DataFrame:
    """Add ``usertype`` and ``usersubtype`` as comma-separated lists of the profile's role types and subtypes."""
    users_with_roles = users.withColumn(
        "_roles",
        parse_list("profileusertypes", "struct<type: string, subType: string>"),
    )
    role_cols = {
        "usertype": F.col("_roles.type"),
        "usersubtype": F.col("_roles.subType"),
    }
    return users_with_roles.withColumns(
        {name: distinct_joined(values) for name, values in role_cols.items()}
    ).drop("_roles")


def with_org_name(
    df: DataFrame, organisations: DataFrame, org_id_col: str, output_col: str
) -> DataFrame:
    """Look up the organisation name for ``org_id_col`` and add it as ``output_col``."""
    return df.join(
        organisations.select(
            F.col("id").alias(org_id_col), F.col("orgname").alias(output_col)
        ),
        org_id_col,
        "left",
    )


def get_user_schools(users: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return ``schoolname`` and ``schoolcode`` per school member, using the lowest school ID if there are several."""
    schools = organisations.where(F.col("organisationtype") == SCHOOL_TYPE).select(
        "id",
        F.col("orgname").alias("schoolname"),
        F.col("externalid").alias("schoolcode"),
    )
    memberships = users.select("userid", F.explode(current_memberships()).alias("id"))
    return first_per_group(memberships.join(schools, "id"), ["userid"], ["id"]).drop(
        "id"
    )


def build_user_profiles(
    users: DataFrame, organisations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich users with their locations, user types, first ``board``, school and ``orgname``.

    ``orgname`` is the root organisation's name and is set only for users with at least one current membership.
    """
    profiles = with_user_types(with_locations(users, locations, "profilelocation"))
    has_organisation = F.col("rootorgid").isNotNull() & (
        F.size(current_memberships()) > 0
    )
    return (
        with_org_name(profiles, organisations, "rootorgid", "orgname")
        .withColumns(
            {
                "orgname": F.when(has_organisation, or_empty("orgname")),
                "board": F.get(F.col("framework.board"), 0),
            }
        )
        .join(get_user_schools(users, organisations), "userid", "left")
    )
