"""The user cache: one denormalized row of strings per user, for lookups by id. Contact details stay encrypted.

Other services also write to the cache: they add anonymous users and set ``userlogintype``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import legacy_time
from rollbook.functions.json import parse_list
from rollbook.functions.text import escape_brackets
from rollbook.plans.places import LOCATION_LEVELS
from rollbook.plans.profiles import build_user_profiles
from rollbook.sinks.table import VersionedTable
from rollbook.users.accounts import CURRICULUM_LIST_FIELDS, framework_json
from rollbook.workspace import Workspace

PROFILE_COLUMNS = (
    *("userid", "firstname", "lastname", "email", "usersignintype", *LOCATION_LEVELS),
    *("usertype", "usersubtype", "board", "orgname", "schoolname", "schoolcode"),
)
FRAMEWORK_LIST_FIELDS = {"boards": "board", "frameworks": "id"} | CURRICULUM_LIST_FIELDS
INDEXED_COLUMNS = (*PROFILE_COLUMNS, "phone", "rootorgid", *FRAMEWORK_LIST_FIELDS)


def user_cache(
    workspace: Workspace, name: str = "user_cache", file_format: str = "parquet"
) -> VersionedTable:
    schema = ", ".join(
        f"{column} string" for column in (*INDEXED_COLUMNS, "userlogintype")
    )
    return workspace.table(name, schema, ["userid"], file_format=file_format)


def build_cache_rows(workspace: Workspace, users: DataFrame) -> DataFrame:
    """Build the cache rows for ``users``."""
    is_self_registered = F.col("rootorgid") == workspace.settings.custodian_org
    derived_columns = {
        name: framework_json(key) for name, key in FRAMEWORK_LIST_FIELDS.items()
    } | {
        "usersignintype": F.when(is_self_registered, "Self-Signed-In").otherwise(
            "Validated"
        ),
        "schoolname": escape_brackets("schoolname"),
    }
    profiles = build_user_profiles(
        users, workspace.read("organisation"), workspace.read("geo_location")
    )
    return profiles.withColumns(derived_columns).select(*INDEXED_COLUMNS)


def is_anonymous_user() -> Column:
    return F.col("usersignintype").isNull() | (F.col("usersignintype") == "Anonymous")


def read_cached_profiles(workspace: Workspace) -> DataFrame:
    """Read non-anonymous cached users. Other services store ``board`` as a JSON array; its first element is used."""
    board = F.coalesce(F.get(parse_list("board", "string"), 0), "board")
    return (
        user_cache(workspace)
        .read()
        .where(~is_anonymous_user())
        .withColumn("board", board)
    )


def user_cache_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert every user's profile, locations, user types, organisation and school into the cache, and return it."""
    workspace = Workspace(spark, data_dir, output)
    cache = user_cache(workspace)
    cache.upsert(build_cache_rows(workspace, workspace.read("user_account")))
    return cache.read().select(*PROFILE_COLUMNS)


def user_cache_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """Upsert the users updated ``since`` a date (or with no update timestamp), a single user, or all users.

    Nulls do not overwrite cached values. Returns the cache with the ``action`` applied to each row.
    """
    workspace = Workspace(spark, data_dir, output)
    users = workspace.read("user_account")
    if since is not None:
        users = users.where(
            F.col("updateddate").isNull() | (legacy_time("updateddate") >= F.lit(since))
        )
    if user_id is not None:
        users = users.where(F.col("userid") == user_id)

    cache = user_cache(workspace)
    existing = cache.read().select("userid", F.lit("updated").alias("action"))
    cache.upsert(build_cache_rows(workspace, users), keep_on_null=True)
    actions = users.select("userid").join(existing, "userid", "left").fillna("inserted")
    updated_cache = cache.read().select(
        "userid", "firstname", "lastname", "state", "userlogintype"
    )
    return updated_cache.join(actions, "userid", "left").fillna({"action": "kept"})


def user_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    copy_anonymous_to: str | None = None,
) -> DataFrame:
    """Rebuild the cache from the accounts while preserving its anonymous users, who have no account.

    They are added to a CSV backup first, which is truncated only after it has been restored, so an interrupted
    run is safe to retry. With ``copy_anonymous_to``, skip the rebuild and only copy the anonymous users into the
    cache of that name.
    """
    workspace = Workspace(spark, data_dir, output)
    cache = user_cache(workspace)
    anonymous_users = cache.read().where(is_anonymous_user())
    if copy_anonymous_to is not None:
        cache = user_cache(workspace, copy_anonymous_to)
        cache.upsert(anonymous_users, keep_on_null=True)
    else:
        backup = user_cache(workspace, "user_cache_backup", "csv")
        backup.put(anonymous_users)
        accounts = build_cache_rows(workspace, workspace.read("user_account"))
        cache.replace(accounts.withColumn("userlogintype", F.lit(None).cast("string")))
        cache.upsert(backup.read(), keep_on_null=True)
        backup.replace(anonymous_users.limit(0))
    return cache.read().select("userid", "firstname", "usersignintype", "userlogintype")
