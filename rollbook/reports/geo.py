"""Reports on the geographic distribution of each tenant's schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.json import KEEP_NULLS, record
from rollbook.functions.nested import collect_sorted_list
from rollbook.functions.text import file_name
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import with_row_number
from rollbook.plans.places import with_locations
from rollbook.scratch import materialize
from rollbook.sinks.reports import Layout, RenderedReports
from rollbook.workspace import Workspace

# Maps school report columns to CSV headers.
SCHOOL_LAYOUT = {
    "row_index": "index",
    "school_id": "School id",
    "school_name": "School name",
    "channel": "Channels",
    "district_id": "District id",
    "district_name": "District name",
    "block_id": "Block id",
    "block_name": "Block name",
    "externalid": "externalid",
}


def get_schools_with_district(workspace: Workspace) -> DataFrame:
    """Return the active organisations that belong to a tenant and have a known district."""
    organisations = workspace.read("organisation").where(
        (F.col("status") == 1) & F.col("slug").isNotNull()
    )
    located = with_locations(
        organisations,
        workspace.read("geo_location"),
        "orglocation",
        ["district", "block"],
    )
    return located.where(F.col("district_id").isNotNull()).select(
        F.col("id").alias("school_id"),
        "slug",
        F.col("orgname").alias("school_name"),
        "channel",
        "externalid",
        "district_id",
        F.col("district").alias("district_name"),
        "block_id",
        F.col("block").alias("block_name"),
    )


def geo_school_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    layout: Layout = SCHOOL_LAYOUT,
) -> DataFrame:
    """Write each tenant's numbered list of active schools, ordered by district."""
    workspace = Workspace(spark, data_dir, output)
    schools = get_schools_with_district(workspace)
    indexed = with_row_number(
        schools, ["slug"], ["district_name", "school_id"], "row_index"
    )
    report = materialize(
        indexed.select(
            "school_id", "slug", "row_index", *schools.drop("school_id", "slug").columns
        )
    )
    files = RenderedReports.csv(
        report.withColumn("path", file_name("slug", ".csv")),
        layout,
        line_number="row_index",
    )
    files.write(workspace.run_folder("geo-detail"), workspace.settings.rows_per_file)
    return report


def geo_tenant_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each tenant's school, district and block counts as one JSON object."""
    workspace = Workspace(spark, data_dir, output)
    counts = {
        "schools": F.count("*"),
        "districts": F.count_distinct("district_id"),
        "blocks": F.count_distinct("block_id"),
    }
    summary = materialize(
        aggregate(get_schools_with_district(workspace), ["slug"], **counts)
    )
    _write_documents(
        workspace, "geo-summary", summary.withColumn("document", F.struct(*counts))
    )
    return summary


def geo_district_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each tenant's distinct block and school code counts per district name as one JSON array."""
    workspace = Workspace(spark, data_dir, output)
    districts = aggregate(
        get_schools_with_district(workspace),
        ["slug", "district_name"],
        blocks=F.count_distinct("block_id"),
        schools=F.count_distinct("externalid"),
    )
    # Window partitions and collected lists are small: each tenant has at most one row per district.
    row_index = F.row_number().over(Window.partitionBy("slug").orderBy("district_name"))
    summary = materialize(
        districts.select(
            "slug", row_index.alias("row_index"), "district_name", "blocks", "schools"
        )
    )
    entry = record(
        index=F.col("row_index"),
        districtName=F.col("district_name"),
        blocks=F.col("blocks"),
        schools=F.col("schools"),
    )
    documents = aggregate(
        summary, ["slug"], document=collect_sorted_list(entry, "row_index")
    )
    _write_documents(workspace, "geo-summary-district", documents)
    return summary


def _write_documents(
    workspace: Workspace, report_name: str, documents: DataFrame
) -> None:
    files = RenderedReports.text(
        documents.withColumn("path", file_name("slug", ".json")),
        F.to_json("document", KEEP_NULLS),
    )
    files.write(workspace.run_folder(report_name), workspace.settings.rows_per_file)
