"""Audit the location hierarchy for dangling parent references and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graph import ancestors
from rollbook.operators.keyed import aggregate
from rollbook.plans.places import parse_location_entries
from rollbook.workspace import Workspace


def rollup_users_by_location(users: DataFrame, ancestry: DataFrame) -> DataFrame:
    """For each location ``id``, count the distinct ``users`` whose profile references it or a descendant.

    Users are pre-aggregated by location list, so only distinct lists are joined to their ancestors.
    """
    user_counts = users.groupBy("profilelocation").count()
    exploded = user_counts.withColumn(
        "id", F.explode(parse_location_entries("profilelocation")["id"])
    )
    with_ancestors = (
        exploded.join(ancestry, "id")
        .select("profilelocation", "count", "ancestor")
        .distinct()
    )
    return aggregate(
        with_ancestors, [F.col("ancestor").alias("id")], users=F.sum("count")
    )


def location_ancestry(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Classify each location's ancestor chain and roll up user counts through the hierarchy.

    A chain is ``rooted`` if it ends at a location with no parent, an ``orphan`` if it ends at an unknown id, and a
    ``loop`` if it contains a cycle.
    """
    workspace = Workspace(spark, data_dir, output)
    locations = workspace.read("geo_location").select(
        "id", F.col("parentid").alias("parent")
    )
    ancestry = ancestors(locations)
    chain_ends = aggregate(
        ancestry,
        ["id"],
        chain_length=F.max("steps") + 1,
        last=F.max_by("ancestor", "steps"),
    )

    known_parents = locations.select(
        F.col("id").alias("parent"), F.lit(True).alias("known")
    )
    outcome = (
        F.when(F.col("parent").isNull(), "rooted")
        .when(F.col("known"), "loop")
        .otherwise("orphan")
    )
    outcomes = locations.join(known_parents, "parent", "left").select(
        F.col("id").alias("last"), outcome.alias("outcome")
    )
    classified = chain_ends.join(outcomes, "last").join(
        rollup_users_by_location(workspace.read("user_account"), ancestry), "id", "left"
    )
    return classified.select(
        "id",
        "outcome",
        "chain_length",
        F.when(F.col("outcome") != "loop", F.col("last")).alias("top_id"),
        F.zeroifnull("users").alias("users"),
    )
