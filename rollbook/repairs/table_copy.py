"""Copy tables into reporting tables that are partitioned for a different access pattern."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import record
from rollbook.functions.nested import entry_count
from rollbook.operators.keyed import aggregate, union_all
from rollbook.plans.enrolments import certificate_count, is_completed
from rollbook.sources.schemas import PRIMARY_KEYS
from rollbook.sources.tables import read_source
from rollbook.workspace import Workspace


def read_copy_source(workspace: Workspace, source: str) -> DataFrame:
    """Read any table with its source schema. For platform tables, also apply the workspace's changes."""
    df = read_source(workspace.spark, workspace.data_dir, source)
    return (
        workspace.table(source, df.schema, PRIMARY_KEYS[source], origin=df).read()
        if source in PRIMARY_KEYS
        else df
    )


def copy_table(
    workspace: Workspace, source: str, target: str, organise_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``target`` with the rows of ``source``, partitioned by ``organise_by``.

    Returns the copy, which is published at ``published/<target>/latest``. If the run fails, the target keeps its
    previous contents and the failure is logged in the run record.
    """
    try:
        source_df = read_copy_source(workspace, source)
        table = workspace.table(
            target, source_df.schema, partition_by=list(organise_by)
        )
        workspace.publication(target).point("latest", [table.replace(source_df)])
        target_df = table.read()
        outcome = {"status": "SUCCESS", "rows_copied": target_df.count()}
    except Exception as error:
        workspace.record(
            "table_copy",
            source=source,
            target=target,
            status="FAILED",
            message=str(error),
        )
        raise
    workspace.record("table_copy", source=source, target=target, **outcome)
    return target_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count, total size and distinct count per ``column_name``.

    Size is measured in bytes for strings and in entries for arrays and maps. Distinct values are counted only for
    strings and timestamps.
    """

    def profile_value(name: str, dtype: str, value: Column) -> Column:
        size = F.zeroifnull(F.octet_length(value)) if dtype == "string" else F.lit(None)
        size = entry_count(value) if dtype.startswith(("array", "map")) else size
        track_distinct = dtype == "string" or dtype.startswith("timestamp")
        text = (value if track_distinct else F.lit(None)).cast("string")
        return record(
            column_name=name,
            counted=track_distinct,
            text=text,
            missing=value.isNull(),
            size=size.cast("long"),
        )

    def unpivot_columns(wide_df: DataFrame, weight: int) -> DataFrame:
        structs = F.array(
            *(
                profile_value(name, dtype, wide_df[f"`{name}`"])
                for name, dtype in df.dtypes
            )
        )
        return wide_df.select(F.inline(structs), F.lit(weight).alias("weight"))

    # Add an all-null row with zero weight so that every column is reported even if the table is empty.
    null_row = df.sparkSession.range(1).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
    )
    sums = {
        "row_count": F.sum("weight"),
        "nulls": F.sum(F.col("missing").cast("int") * F.col("weight")),
        "size": F.sum("size"),
    }
    value_stats = aggregate(
        unpivot_columns(df, 1).union(unpivot_columns(null_row, 0)),
        ["column_name", "counted", "text"],
        **sums,
    )
    distinct_count = F.when(F.bool_or("counted"), F.count("text"))
    return aggregate(
        value_stats,
        ["column_name"],
        **{name: F.sum(name) for name in sums},
        distinct_values=distinct_count,
    )


def store_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    copies: Sequence[Mapping[str, object]],
    output: str | None = None,
) -> DataFrame:
    """Copy the tables in ``copies``, each specified by ``source``, ``target`` and optionally ``organise_by``.

    Returns the column profiles of the targets, for comparison with :func:`profile_columns` of the sources.
    """
    workspace = Workspace(spark, data_dir, output)
    profiles = [
        (spec["source"], profile_columns(copy_table(workspace, **spec)))
        for spec in copies
    ]
    return union_all(
        *(
            profile.select(F.lit(source).alias("table_name"), "*")
            for source, profile in profiles
        )
    )


def enrolment_table_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: str = "user_enrolments",
    target: str = "report_user_enrolments",
    organise_by: Sequence[str] = ("batchid",),
) -> DataFrame:
    """Copy an enrolments table, partitioned by batch by default, and return validation metrics per batch."""
    workspace = Workspace(spark, data_dir, output)
    if not {*PRIMARY_KEYS["user_enrolments"], "contentstatus"} <= set(
        read_copy_source(workspace, source).columns
    ):
        raise ValueError(
            f"{source} holds no enrolments; store_migration copies any table."
        )
    return aggregate(
        copy_table(workspace, source, target, organise_by),
        ["batchid", "courseid"],
        row_count=F.count("*"),
        active_rows=F.count_if("active"),
        completed_rows=F.count_if(is_completed()),
        status_entries=F.sum(entry_count("contentstatus")),
        certificate_entries=F.sum(certificate_count()),
        consumption_entries=F.sum(entry_count("consumption")),
        first_userid=F.min("userid"),
        last_userid=F.max("userid"),
    )
