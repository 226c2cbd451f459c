"""Publish any report to the library's fixed paths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.scratch import materialize
from rollbook.workspace import Workspace


def report_publication(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str,
    rows: DataFrame | str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish one day's ``rows`` to the dated, latest and cumulative versions of report ``name``.

    ``rows`` is a DataFrame or a Parquet path and must have a ``slug`` column, which partitions the cumulative report.
    Data already published for the run date is replaced; other dates are left unchanged.
    """
    workspace = Workspace(spark, data_dir, output, run_date=run_date)
    report = (
        workspace.spark.read.parquet(rows)
        if isinstance(rows, str)
        else materialize(rows)
    )
    publication = workspace.publication(name)
    publication.extend_running(report, workspace.settings.run_date)
    publication.publish(report, workspace.settings.run_date)
    return report
