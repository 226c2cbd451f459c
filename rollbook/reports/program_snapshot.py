"""Program memberships aggregated by start date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import in_range
from rollbook.operators.keyed import aggregate
from rollbook.workspace import Workspace


def program_day_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count new program members per day, program, tenant, user type and state, and return the snapshot table.

    Partitions within the date range are overwritten; all others are left unchanged.
    """
    workspace = Workspace(spark, data_dir, output)
    memberships = (
        workspace.read("user_account")
        .select("rootorgid", F.inline("programs"))
        .select(
            F.col("created_at").alias("day"),
            "program_id",
            "rootorgid",
            "user_type",
            F.col("user_locations.state_name").alias("state"),
        )
    )
    date_filter = in_range(F.col("day"), first_day, last_day)
    counts = aggregate(
        memberships.where(date_filter).fillna(""),
        memberships.columns,
        total_count=F.count("*"),
    )
    snapshot = workspace.table(
        "program_snapshot", counts.schema, ["day"], partition_by=["day"]
    )
    snapshot.put(
        counts, drop=snapshot.read().where(date_filter).select("day").distinct()
    )
    return snapshot.read()
