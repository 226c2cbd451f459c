"""Resolve locations from JSON arrays such as ``[{"id": ..., "type": "district"}]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import parse_list
from rollbook.functions.nested import id_of_type

LOCATION_LEVELS = ("state", "district", "block", "cluster")


def parse_location_entries(json_col: Column | str) -> Column:
    return parse_list(json_col, "struct<id: string, type: string>")


def with_locations(
    df: DataFrame,
    locations: DataFrame,
    json_col: str,
    levels: Sequence[str] = LOCATION_LEVELS,
) -> DataFrame:
    """Add location name (``<level>``) and ID (``<level>_id``) columns for each level.

    Only the first entry for a level is used, and only if the referenced location's type matches that level. Every
    level joins the same unfiltered lookup table, so Spark can reuse a single exchange.
    """
    id_cols = {f"{level}_id": id_of_type("_entries", level) for level in levels}
    df = (
        df.withColumn("_entries", parse_location_entries(json_col))
        .withColumns(id_cols)
        .drop("_entries")
    )
    for level in levels:
        join_key = f"{level}_id"
        lookup = locations.select(
            F.col("id").alias(join_key), F.struct("name", "type").alias("_place")
        )
        matches_level = F.col("_place.type") == level
        resolved_cols = {
            level: F.when(matches_level, F.col("_place.name")),
            join_key: F.when(matches_level, F.col(join_key)),
        }
        df = df.join(lookup, join_key, "left").withColumns(resolved_cols).drop("_place")
    return df


def user_places(
    users: DataFrame, locations: DataFrame, levels: Sequence[str] = LOCATION_LEVELS
) -> DataFrame:
    """Return each ``userid`` with the user's location name at each level."""
    return with_locations(users, locations, "profilelocation", levels).select(
        "userid", *levels
    )
