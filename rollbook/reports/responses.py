"""The response report: every question of every attempt in a batch, with its options, answer and score."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.json import display_json, record
from rollbook.functions.text import or_empty
from rollbook.operators.keyed import collect_aggregates
from rollbook.plans.attempts import rename_enrolment_keys
from rollbook.plans.batches import BATCH_KEYS, BatchIds
from rollbook.reports.batch_report import (
    LEADING_COLUMNS,
    BatchReport,
    of_units,
    unit_enrolments,
    visible,
)
from rollbook.sinks.reports import Layout
from rollbook.sources.archive import AttemptArchive
from rollbook.workspace import Workspace

# The report's columns and their headers.
RESPONSE_LAYOUT = LEADING_COLUMNS | {
    "content_id": "QuestionSet Id",
    "content_name": "QuestionSet Title",
    "attempt_id": "Attempt Id",
    "attempted_on": "Attempted On",
    "question_id": "Question Id",
    "question_type": "Question Type",
    "question_title": "Question Title",
    "question_description": "Question Description",
    "duration": "Question Duration",
    "score": "Question Score",
    "max_score": "Question Max Score",
    "options": "Question Options",
    "response": "Question Response",
}


def format_questions() -> Column:
    """Format an attempt's questions for the report. The result is much smaller than the raw arrays of maps."""
    return F.transform(
        "question",
        lambda question: record(
            question_id=question["id"],
            question_type=question["type"],
            question_title=question["title"],
            question_description=question["description"],
            options=display_json(question["params"]),
            response=display_json(question["resvalues"]),
            duration=F.round(question["duration"]).cast("long"),
            score=question["score"],
            max_score=question["max_score"],
        ),
    )


def explode_questions(attempts: DataFrame) -> DataFrame:
    """Return one row per formatted question, numbered from 1; an attempt with none yields an empty row numbered 0."""
    exploded = attempts.select(
        "*", F.posexplode_outer("question").alias("position", "entry")
    )
    return exploded.select("*", "entry.*").withColumns(
        {
            "entry_no": F.zeroifnull(F.col("position") + 1),
            "attempted_on": F.col("last_attempted_on"),
        }
    )


@dataclass(frozen=True)
class ResponseReport(BatchReport):
    kind = "response"
    layout: Layout = field(default_factory=RESPONSE_LAYOUT.copy)
    whole_course: bool = False
    with_archive: bool = False

    def rows(self, workspace: Workspace, units: DataFrame) -> DataFrame:
        attempts = rename_enrolment_keys(self._attempts(workspace, units))
        keys = BATCH_KEYS
        if self.whole_course:
            attempts = attempts.drop("batchid")
            keys = ["courseid"]
        learners = visible(
            unit_enrolments(workspace, units).join(
                workspace.read("user_account"), "userid"
            ),
            units,
        )
        names = workspace.read("content_catalog").select(
            F.col("identifier").alias("content_id"), F.col("name").alias("content_name")
        )
        enriched = (
            of_units(attempts, units, keys)
            .join(learners, [*keys, "userid"])
            .join(names, "content_id", "left")
        )
        # Attempts on the same content repeat its questions, so sorting by content improves compression downstream.
        questions = explode_questions(
            enriched.sortWithinPartitions("path", "content_id")
        )
        if self.with_archive:
            first_position = F.array_position(
                F.concat("earlier_ids", "question_ids"), or_empty("question_id")
            )
            questions = questions.where(
                first_position
                == F.size("earlier_ids") + F.greatest("entry_no", F.lit(1))
            )
        return questions.select(
            "path", "batchid", "entry_no", "origin", *RESPONSE_LAYOUT
        ).fillna("")

    def _attempts(self, workspace: Workspace, units: DataFrame) -> DataFrame:
        """Read live attempts, plus archived attempts if ``with_archive`` is set.

        With the archive, each row also has its ``question_ids`` and those of the same attempt's preceding rows
        (``earlier_ids``), which are used to deduplicate questions.
        """
        formatted = {"question": format_questions()}
        live = (
            workspace.working_copy("assessment_aggregator")
            .read(**formatted)
            .withColumn("origin", F.lit("live"))
        )
        if not self.with_archive:
            return live
        # The collected IDs are bounded by the catalog size. As literals, they enable partition pruning on the archive.
        filters = collect_aggregates(
            units,
            batch_id=F.collect_set("batchid"),
            course_id=F.collect_set("courseid"),
        )
        archived = AttemptArchive(workspace).read(
            **filters | ({"batch_id": None} if self.whole_course else {})
        )
        combined = live.unionByName(
            archived.withColumns(formatted | {"origin": F.lit("archive")}).select(
                *live.columns
            )
        )
        non_null_ids = F.transform("question.question_id", or_empty)
        question_ids = F.when(F.size("question") > 0, non_null_ids).otherwise(
            F.array(F.lit(""))
        )
        attempt_window = Window.partitionBy(
            "course_id", "batch_id", "user_id", "attempt_id"
        )
        live_first = attempt_window.orderBy(F.col("origin") != "live", "content_id")
        earlier_ids = F.collect_list("question_ids").over(
            live_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Repartition by the learner join keys so that the window and the join share a single shuffle.
        join_keys = (
            ["course_id", "user_id"]
            if self.whole_course
            else ["course_id", "batch_id", "user_id"]
        )
        attempts = combined.where(
            F.col("course_id").isin(filters["course_id"])
        ).repartition(*join_keys)
        return attempts.withColumn("question_ids", question_ids).withColumn(
            "earlier_ids", F.flatten(earlier_ids)
        )


def response_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    course_filter: Column | str | None = None,
    whole_course: bool = False,
    layout: Layout = RESPONSE_LAYOUT,
) -> DataFrame:
    """Write each batch's response report from the live attempts.

    With ``whole_course``, a learner's attempts in other batches of the same course are also included.
    """
    rows = ResponseReport(layout, whole_course).run(
        Workspace(spark, data_dir, output), batch_ids, course_filter
    )
    return rows.select(
        *BATCH_KEYS,
        "userid",
        "content_id",
        "attempt_id",
        "entry_no",
        "content_name",
        "attempted_on",
        "question_id",
        "question_type",
        "question_title",
        "duration",
        "score",
        "max_score",
        "options",
        "response",
    )


def response_report_with_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    course_filter: Column | str | None = None,
    layout: Layout = RESPONSE_LAYOUT,
) -> DataFrame:
    """Write each batch's response report from live and archived attempts, deduplicated by attempt and question.

    Live rows take precedence over archived rows. Batches without archive files use only their live rows.
    """
    rows = ResponseReport(layout, with_archive=True).run(
        Workspace(spark, data_dir, output), batch_ids, course_filter
    )
    return rows.select(
        *BATCH_KEYS,
        "userid",
        "attempt_id",
        "question_id",
        "content_id",
        "content_name",
        "origin",
        F.date_format("attempted_on", "yyyy-MM-dd HH:mm:ss").alias("attempted_on"),
        "question_title",
        "duration",
        "score",
        "max_score",
    ).fillna("")
