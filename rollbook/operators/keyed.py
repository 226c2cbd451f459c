"""Combining DataFrames by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.sources.formats import WRITE_OPTIONS


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """A join condition between two aliases under which null keys are equal."""
    return reduce(
        and_,
        (
            F.col(f"{left}.`{key}`").eqNullSafe(F.col(f"{right}.`{key}`"))
            for key in keys
        ),
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add to each row the columns of its group; as in ``groupBy``, null keys are equal.

    The null-safe condition also gives ``groups`` a shuffle of its own. A plain join would reuse that of the
    aggregation, and adaptive execution could then not split a hot key of ``rows``.
    """
    added = [f"groups.{name}" for name in groups.columns if name not in keys]
    joined = rows.alias("rows").join(
        groups.alias("groups"), null_safe_join_condition("rows", "groups", keys), how
    )
    return joined.select("rows.*", *added)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates of each row's group, without moving the group to one task as a window would."""
    return join_groups(rows, aggregate(rows, keys, **aggregates), keys, "left")


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **aggregates: Column
) -> DataFrame:
    """Group by ``keys``, naming each aggregate by its keyword."""
    return rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict[str, object]:
    """Aggregates over all rows as plain values, for run records."""
    return aggregate(rows, [], **aggregates).first().asDict()


def apply_updates(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    keep_on_null: bool = False,
) -> DataFrame:
    """The rows that ``changes`` alters, with the columns that it holds replaced.

    Unknown keys give rows too, null in the other columns. With ``keep_on_null``, a null in ``changes`` leaves the old
    value.
    """

    def merged(name: str) -> Column:
        old = F.col(f"old.`{name}`")
        new = F.col(f"new.`{name}`")
        if name not in changes.columns:
            return old
        return F.coalesce(new, old).alias(name) if keep_on_null else new

    matching = [F.col(f"old.{key}") == F.col(f"new.{key}") for key in keys]
    joined = rows.alias("old").join(changes.alias("new"), matching, "right")
    before = [F.col(f"old.`{name}`") for name in rows.columns]
    after = list(map(merged, rows.columns))
    # Maps can only be compared as text.
    differs = F.col(f"old.{keys[0]}").isNull() | (
        to_lossless_json(*before) != to_lossless_json(*after)
    )
    return joined.where(differs).select(*after)


def to_lossless_json(*columns: Column | str) -> Column:
    return F.to_json(F.struct(*columns), WRITE_OPTIONS["json"])


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null in its rows."""
    return reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True), frames
    )
