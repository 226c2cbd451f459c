"""Per-group ranks, running totals and medians that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, join_groups
from rollbook.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the row number limit in each task before the shuffle, so this is safe for skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= limit)


def first_by(value: Column | str, order: SortOrder) -> Column:
    """Aggregate to the ``value`` of the group's first row. ``order`` takes plain expressions, all sorted ascending."""
    return F.min_by(value, F.struct(*order))


def first_per_group(
    rows: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. Partial aggregation means each task shuffles only one row per group."""
    non_key_columns = F.struct(
        *(name for name in rows.columns if name not in group_keys)
    )
    return aggregate(rows, group_keys, _first=first_by(non_key_columns, order)).select(
        *group_keys, "_first.*"
    )


def with_running_totals(
    rows: DataFrame, group_keys: Sequence[str], order: SortOrder, **measures: Column
) -> DataFrame:
    """Add a per-group running total for each measure, excluding the current row."""
    return _compute_running_totals(rows, group_keys, order, measures).drop(
        *(f"{name}_in_group" for name in measures)
    )


def with_row_number(
    rows: DataFrame, group_keys: Sequence[str], order: SortOrder, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(
        rows, group_keys, order, **{output_column: F.lit(1)}
    ).withColumn(output_column, F.col(output_column) + 1)


def with_rank(
    rows: DataFrame, group_keys: Sequence[str], score_column: str, output_column: str
) -> DataFrame:
    """Add a 1-based rank within each group by descending ``score_column``. Ties share a rank and leave gaps."""
    score_counts = aggregate(rows, [*group_keys, score_column], ties=F.count("*"))
    cumulative_counts = with_running_totals(
        score_counts, group_keys, [F.desc(score_column)], higher=F.col("ties")
    )
    return join_groups(
        rows,
        cumulative_counts.select(
            *group_keys, score_column, (F.col("higher") + 1).alias(output_column)
        ),
        [*group_keys, score_column],
    )


def exact_median(
    rows: DataFrame, group_keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return the median of each group that has non-null values, averaging the middle two for an even count.

    Spark's ``median`` holds all distinct values of a group in memory; this only counts them.
    """
    value_counts = aggregate(
        rows.where(F.col(value_column).isNotNull()),
        [*group_keys, value_column],
        ties=F.count("*"),
    )
    cumulative_counts = _compute_running_totals(
        value_counts, group_keys, [value_column], {"lower": F.col("ties")}
    )
    midpoint = F.col("lower_in_group") / 2
    middle_values = cumulative_counts.where(
        (F.col("lower") <= midpoint) & (F.col("lower") + F.col("ties") >= midpoint)
    )
    return aggregate(
        middle_values,
        group_keys,
        **{output_column: F.avg(F.col(value_column).cast("double"))},
    )


def _compute_running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    measures: dict[str, Column],
) -> DataFrame:
    """Add exclusive running totals, and each group's grand total as ``<name>_in_group``.

    Range partitioning splits the sorted rows evenly, regardless of group boundaries. Within a group, a row's total
    is the sum over preceding partitions plus the sum over preceding rows in its own partition. The partitioned
    rows are materialized so that both sums use the same partition boundaries.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    partition_keys = [*group_keys, "_block"]
    group_window = Window.partitionBy(*group_keys)
    preceding_partitions = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    offsets = aggregate(
        partitioned,
        partition_keys,
        **{name: F.sum(measure) for name, measure in measures.items()},
    ).select(
        *partition_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
            for name in measures
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_in_group")
            for name in measures
        ),
    )
    return (
        join_groups(partitioned, offsets, partition_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.sum(measure).over(preceding_rows))
                for name, measure in measures.items()
            }
        )
        .drop("_block")
    )
