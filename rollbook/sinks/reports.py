"""Write multiple named reports in a single Spark job.

Spark's CSV writer uses the same header for every file in a job. Reports can have different columns, or a header
with no rows, so their lines are rendered into a string column and written as text, one partition folder per report.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.scratch import materialize
from rollbook.sinks.blocks import packed, decompress_blocks
from rollbook.sinks.files import create_writer
from rollbook.sources.formats import CSV_DIALECT

Layout = Mapping[str, str]
"""An ordered mapping from a report's column names to their headers."""

# Approximate amount of text that one task can sort in memory.
BYTES_PER_TASK = 128 * 2**20


def report_location(folder: str, partition_by: Sequence[str]) -> Column:
    """Return the output folder that :meth:`RenderedReports.write` uses for each report ``path``."""
    segments = F.split(F.replace("path", F.lit("%"), F.lit("%25")), "/")
    return F.concat(
        F.lit(folder),
        *(
            F.concat(F.lit(f"/{key}="), segments[i])
            for i, key in enumerate(partition_by)
        ),
    )


def csv_line(*cells: Column | str) -> Column:
    """Format ``cells`` as one CSV record. Nulls and empty strings both produce an empty field."""
    options = CSV_DIALECT | {"emptyValue": "", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    return F.to_csv(F.struct(*cells), options)


def csv_header(layout: Layout) -> Column:
    return csv_line(*map(F.lit, layout.values()))


def apply_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    """Select, order and rename columns according to ``layout``."""
    return rows.select(*layout).toDF(*layout.values())


@dataclass(frozen=True)
class RenderedReports:
    """Reports rendered as text. ``lines`` is evaluated more than once, so derive it from a materialized DataFrame.

    ``headers`` has one row per report, with its ``header`` line (null if none) and its ``path``, whose segments come
    from ``file_name``. ``lines`` has ``path`` and ``line``, plus a 1-based ``line_number`` when order matters.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def csv(
        cls,
        rows: DataFrame,
        layout: Layout,
        line_number: str | None = None,
        paths: DataFrame | None = None,
    ) -> RenderedReports:
        """Render one CSV report per ``path`` in ``rows``, or in ``paths`` if given, which allows empty reports."""
        report_paths = (rows if paths is None else paths).select("path").distinct()
        sort_columns = [F.col(line_number).alias("line_number")] if line_number else []
        lines = rows.select("path", csv_line(*layout).alias("line"), *sort_columns)
        return cls(report_paths.withColumn("header", csv_header(layout)), lines)

    @classmethod
    def text(
        cls, rows: DataFrame, line: Column, line_number: str | None = None
    ) -> RenderedReports:
        """Render one headerless text report per ``path`` in ``rows``."""
        headers = (
            rows.select("path")
            .distinct()
            .withColumn("header", F.lit(None).cast("string"))
        )
        sort_columns = [F.col(line_number).alias("line_number")] if line_number else []
        return cls(headers, rows.select("path", line.alias("line"), *sort_columns))

    def union(self, other: RenderedReports) -> RenderedReports:
        return RenderedReports(
            self.headers.unionByName(other.headers), self.lines.unionByName(other.lines)
        )

    def only(self, paths: DataFrame) -> RenderedReports:
        selected = paths.select("path").distinct()
        return RenderedReports(
            self.headers.join(selected, "path", "left_semi"),
            self.lines.join(selected, "path", "left_semi"),
        )

    def measured(self) -> RenderedReports:
        """Add each report's ``report_rows`` and ``file_size`` (in bytes, including one header line) to ``headers``.

        ``lines`` is not materialized because it is many times larger than the source rows it can be recomputed from.
        """
        stats = self.headers.join(self._body_sizes(), "path", "left").fillna(0)
        header_size = F.zeroifnull(F.octet_length("header") + 1)
        return RenderedReports(
            materialize(
                stats.withColumn("file_size", F.col("file_size") + header_size)
            ),
            self.lines,
        )

    def write(
        self, folder: str, rows_per_file: int, partition_by: Sequence[str] = ("report",)
    ) -> None:
        """Write all reports to the new ``folder``, with one ``<column>=<segment>`` partition level per path segment.

        Regardless of size, each report is a folder of part files that repeat the header and whose names sort in line
        order. A report gets one task per ``rows_per_file`` lines, capped at the job's task count. That count is the
        session's number of shuffle partitions, increased if each task would sort more than ``BYTES_PER_TASK``.
        """
        sizes = (
            self.headers
            if "report_rows" in self.headers.columns
            else materialize(self._body_sizes())
        )
        min_tasks = math.ceil(
            collect_aggregates(sizes, size=F.zeroifnull(F.sum("file_size")))["size"]
            / BYTES_PER_TASK
        )
        num_tasks = max(
            min_tasks,
            int(self.lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partition_id = F.pmod(
            F.xxhash64("path"), num_tasks - F.col("parts") + 1
        ) + F.col("part")
        lines = self._in_parts(sizes, rows_per_file, num_tasks)
        # Skip compression for numbered lines, which must be sorted individually, and when too small to benefit.
        if min_tasks > 1 and "line_number" not in self.lines.columns:
            repartitioned = decompress_blocks(
                packed(lines).repartitionById(num_tasks, partition_id.cast("int"))
            )
        else:
            repartitioned = lines.repartitionById(num_tasks, partition_id.cast("int"))
        sorted_lines = (
            repartitioned.withColumns(
                {key: F.split("path", "/")[i] for i, key in enumerate(partition_by)}
            )
            .sortWithinPartitions(*partition_by, "line_number")
            .select(*partition_by, "line")
        )
        create_writer(sorted_lines, "text").option("maxRecordsPerFile", 0).partitionBy(
            *partition_by
        ).save(folder)

    def _body_sizes(self) -> DataFrame:
        return aggregate(
            self.lines,
            ["path"],
            report_rows=F.count("*"),
            file_size=F.sum(F.octet_length("line") + 1),
        )

    def _in_parts(
        self, sizes: DataFrame, rows_per_file: int, num_tasks: int
    ) -> DataFrame:
        """Return header and body lines, each with its file index (``part``) and its report's file count (``parts``)."""
        large_reports = materialize(
            sizes.where(F.col("report_rows") > rows_per_file).select(
                "path", "report_rows"
            )
        )
        num_parts = F.least(
            F.ceil(F.coalesce("report_rows", F.lit(1)) / rows_per_file),
            F.lit(num_tasks),
        ).alias("parts")
        if "line_number" in self.lines.columns:
            line_number = F.col("line_number")
            part_index = F.zeroifnull(
                F.floor((line_number - 1) * num_parts / F.col("report_rows"))
            )
        else:
            line_number = F.lit(1)
            part_index = F.pmod(F.xxhash64("line"), num_parts)
        # Spark greatly underestimates the size of rendered lines. The left outer join keeps them from being broadcast.
        with_counts = self.lines.join(large_reports, "path", "left")
        body = with_counts.select(
            "path",
            num_parts,
            part_index.alias("part"),
            line_number.alias("line_number"),
            "line",
        )
        headers = (
            self.headers.select("path", "header")
            .dropna()
            .join(large_reports, "path", "left")
        )
        return body.union(
            headers.select(
                "path",
                num_parts,
                F.explode(F.sequence(F.lit(0), num_parts - 1)),
                F.lit(0),
                "header",
            )
        )
