"""The progress report: each learner's completion, certificate and assessment scores in a batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import format_report_date
from rollbook.functions.nested import entry_count, array_or_empty
from rollbook.functions.percent import fraction_percent, rounded_progress, score_percent
from rollbook.functions.text import after_prefix, or_empty, add_prefix
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import SortOrder, first_per_group
from rollbook.plans.attempts import (
    MAX_SCORE_PREFIX,
    SCORE_PREFIX,
    best_attempt_order,
    rename_enrolment_keys,
    get_course_activity,
    latest_attempt_order,
)
from rollbook.plans.batches import BATCH_KEYS, BatchIds
from rollbook.plans.courses import get_course_assessments
from rollbook.plans.enrolments import (
    ENROLMENT_KEYS,
    enrolment_time,
    completed_content_ids,
    is_certified,
    is_completed,
)
from rollbook.reports.batch_report import (
    LEADING_COLUMNS,
    BatchReport,
    unit_enrolments,
    visible,
)
from rollbook.scratch import materialize
from rollbook.sinks.reports import Layout, RenderedReports, csv_header, csv_line
from rollbook.workspace import Workspace

# The report's fixed columns and their headers, followed in the output by one score column per assessment.
PROGRESS_LAYOUT = LEADING_COLUMNS | {
    "state": "State",
    "district": "District",
    "orgname": "Org Name",
    "schoolcode": "School Id",
    "schoolname": "School Name",
    "block": "Block Name",
    "cluster": "Cluster Name",
    "usertype": "User Type",
    "usersubtype": "User Sub Type",
    "board": "Declared Board",
    "enrolment_date": "Enrolment Date",
    "completion_date": "Completion Date",
    "certificate_status": "Certificate Status",
    "progress": "Progress",
    "total_score": "Total Score",
}
SCORE_HEADING_SUFFIX = " - Score"

ScoreSource = Callable[[Workspace, DataFrame], DataFrame]
"""Takes the batches' assessments and returns ``total_score`` and per-content ``scores`` for each scored enrolment."""


def best_attempt_scores(workspace: Workspace, assessments: DataFrame) -> DataFrame:
    return _attempt_scores(workspace, assessments, best_attempt_order())


def last_attempt_scores(workspace: Workspace, assessments: DataFrame) -> DataFrame:
    return _attempt_scores(workspace, assessments, latest_attempt_order())


def counter_scores(workspace: Workspace, assessments: DataFrame) -> DataFrame:
    """Return scores from the activity counters, only for enrolments whose total maximum score is positive."""
    counters = get_course_activity(workspace.read("user_activity_agg")).select(
        "*", F.explode("aggregates")
    )
    content_id = after_prefix(SCORE_PREFIX, "key")
    scores = counters.where(F.col("value").isNotNull()).select(
        *ENROLMENT_KEYS,
        content_id.alias("content_id"),
        F.col("value").alias("score"),
        F.zeroifnull(
            F.col("aggregates")[add_prefix(MAX_SCORE_PREFIX, content_id)]
        ).alias("maximum"),
    )
    percent = score_percent(
        F.col("score"), F.when(F.col("maximum") > 0, F.col("maximum"))
    )
    totals = _aggregate_scores_by_enrolment(
        scores.join(assessments, assessments.columns, "left_semi"), percent
    )
    return totals.where(F.col("maximum") > 0)


def _attempt_scores(
    workspace: Workspace, assessments: DataFrame, order: SortOrder
) -> DataFrame:
    attempts = rename_enrolment_keys(workspace.read("assessment_aggregator")).drop(
        "question", "updated_on"
    )
    course_attempts = attempts.join(assessments, assessments.columns, "left_semi")
    selected_attempts = first_per_group(
        course_attempts, [*ENROLMENT_KEYS, "content_id"], order
    )
    scores = selected_attempts.withColumnsRenamed(
        {"total_score": "score", "total_max_score": "maximum"}
    )
    return _aggregate_scores_by_enrolment(scores, fraction_percent("grand_total"))


def _aggregate_scores_by_enrolment(scores: DataFrame, percent: Column) -> DataFrame:
    """Aggregate scores by enrolment, given one input row per enrolment and assessment.

    The size of the ``scores`` map is bounded by the number of assessments in the course.
    """
    return aggregate(
        scores,
        ENROLMENT_KEYS,
        total_score=score_percent(F.sum("score"), F.sum("maximum")),
        maximum=F.sum("maximum"),
        scores=F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("content_id", percent)))
        ),
    )


def course_progress() -> Column:
    """Return the percentage of required course content completed for an enrolment."""
    completed_count = entry_count(
        F.array_except(completed_content_ids(), array_or_empty("optionalnodes"))
    )
    return F.when(is_completed(), 100).otherwise(
        rounded_progress(completed_count, F.zeroifnull("outline.leafNodesCount"))
    )


@dataclass(frozen=True)
class ProgressReport(BatchReport):
    kind = "progress"
    layout: Layout = field(default_factory=PROGRESS_LAYOUT.copy)
    scores: ScoreSource = best_attempt_scores

    def refusal(self) -> Column:
        return F.when(F.col("outline").isNull(), "The course's hierarchy is unreadable")

    def rows(self, workspace: Workspace, units: DataFrame) -> DataFrame:
        batches = units.select(*BATCH_KEYS).distinct()
        catalog = workspace.read("content_catalog")
        courses = catalog.join(
            batches, catalog["identifier"] == batches["courseid"], "left_semi"
        )
        assessments = materialize(
            get_course_assessments(courses, workspace.settings).join(
                batches, "courseid"
            )
        )

        units = units.withColumn("syllabus", F.struct("outline", "optionalnodes"))
        syllabuses = (
            units.select(*BATCH_KEYS, "syllabus").distinct().select("*", "syllabus.*")
        )
        enrolments = (
            unit_enrolments(workspace, units)
            .join(F.broadcast(syllabuses), BATCH_KEYS)
            .withColumns(
                {
                    "enrolment_date": format_report_date(enrolment_time()),
                    "completion_date": format_report_date("completedon"),
                    "certificate_status": F.when(is_certified(), "Issued"),
                    "progress": course_progress(),
                }
            )
        )
        enrolments_with_scores = enrolments.join(
            self.scores(workspace, assessments), ENROLMENT_KEYS, "left"
        )
        learners = enrolments_with_scores.join(
            self.profiles(workspace, enrolments), "userid"
        )
        return (
            visible(learners, units, "syllabus")
            .select("path", "batchid", *PROGRESS_LAYOUT, "scores")
            .fillna("")
        )

    def render(self, rows: DataFrame, units: DataFrame) -> RenderedReports:
        """Render each report with one score column per assessment for which any of its learners has a score."""
        scored_content = rows.select(
            "path", F.explode(F.map_keys("scores")).alias("content_id")
        )
        score_columns = aggregate(
            scored_content, ["path"], contents=F.sort_array(F.collect_set("content_id"))
        )
        files = materialize(
            units.select("path").distinct().join(score_columns, "path", "left")
        )

        headers = F.transform(
            "contents",
            lambda content: csv_line(F.concat(content, F.lit(SCORE_HEADING_SUFFIX))),
        )
        cells = F.transform(
            "contents", lambda content: or_empty(F.col("scores")[content])
        )
        return RenderedReports(
            files.select(
                "path",
                F.concat_ws(",", csv_header(self.layout), headers).alias("header"),
            ),
            rows.join(files, "path").select(
                "path", F.concat_ws(",", csv_line(*self.layout), cells).alias("line")
            ),
        )


def progress_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    course_filter: Column | str | None = None,
    latest_attempts: bool = False,
    layout: Layout = PROGRESS_LAYOUT,
) -> DataFrame:
    """Write each batch's progress report, scoring learners by their best (or latest) attempts.

    Batches are filtered by ``batch_ids`` and by ``course_filter``, a predicate on the catalog. If a course's
    hierarchy is unreadable, only that course's batches fail.
    """
    report = ProgressReport(
        layout, last_attempt_scores if latest_attempts else best_attempt_scores
    )
    return report.run(
        Workspace(spark, data_dir, output), batch_ids, course_filter
    ).select(
        *BATCH_KEYS,
        "userid",
        "state",
        "district",
        "enrolment_date",
        "completion_date",
        "certificate_status",
        "progress",
        "total_score",
        _content_scores(),
    )


def progress_report_from_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    course_filter: Column | str | None = None,
    layout: Layout = PROGRESS_LAYOUT,
) -> DataFrame:
    """Write each batch's progress report from the activity counters, avoiding a scan of the attempts table."""
    rows = ProgressReport(layout, counter_scores).run(
        Workspace(spark, data_dir, output), batch_ids, course_filter
    )
    return rows.select(
        *BATCH_KEYS, "userid", "progress", "total_score", _content_scores()
    )


def _content_scores() -> Column:
    formatted = F.transform(
        F.map_entries("scores"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return array_or_empty(formatted).alias("content_scores")
