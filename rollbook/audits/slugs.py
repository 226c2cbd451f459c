"""Detect slug collisions: names that would map to the same file name or URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import slug
from rollbook.operators.keyed import with_group_aggregates
from rollbook.workspace import Workspace


def name_slugs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate a filename-safe slug for each organisation and content name, and count the rows that share it."""
    workspace = Workspace(spark, data_dir, output)
    organisations = workspace.read("organisation").select(
        F.lit("organisation"), "id", slug("orgname")
    )
    contents = workspace.read("content_catalog").select(
        F.lit("content"), "identifier", slug("name")
    )
    slugs = organisations.union(contents).toDF("kind", "id", "slug")
    return with_group_aggregates(slugs, ["kind", "slug"], shared_by=F.count("slug"))
