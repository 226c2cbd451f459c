"""Regroup raw answer events into one message per attempt, from which the scoring service recomputes scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json import record
from rollbook.functions.nested import collect_sorted_list
from rollbook.functions.text import file_name
from rollbook.operators.keyed import aggregate, collect_aggregates, union_all
from rollbook.operators.ranking import with_row_number
from rollbook.plans.batches import BATCH_KEYS, BatchIds, filter_by_batch_ids
from rollbook.plans.enrolments import ENROLMENT_KEYS, active
from rollbook.plans.events import answers
from rollbook.scratch import materialize
from rollbook.settings import Settings
from rollbook.sinks.events import publish_events
from rollbook.sinks.reports import RenderedReports
from rollbook.sinks.table import VersionedTable
from rollbook.sources.backups import read_backups
from rollbook.workspace import Workspace

ATTEMPT_KEYS = [*BATCH_KEYS, "userid", "content_id", "attempt_id"]
SKIPPED_LEVELS = ("course", "batch", "user", "content", "attempt")

_MESSAGE_SUFFIX = "]}"


def join_answers_to_enrolments(
    workspace: Workspace,
    events: DataFrame,
    batch_ids: BatchIds,
    extra: Sequence[str] = (),
    derive_ids: bool = True,
) -> DataFrame:
    """Join each answer to its learner's enrolments in the course, and serialize it as JSON in ``event``.

    With ``derive_ids``, a missing attempt id is derived from the answer's content and enrolment.
    """
    dated_enrolments = active(workspace.read("user_enrolments")).where(
        F.col("enrolleddate").isNotNull()
    )
    enrolments = filter_by_batch_ids(dated_enrolments, batch_ids).select(
        *ENROLMENT_KEYS
    )
    answer_events = answers(
        events, workspace.read("content_catalog"), workspace.settings
    )
    joined = answer_events.join(enrolments, ["userid", "courseid"])
    derived_id = (
        F.md5(F.concat("content_id", "courseid", "userid", "batchid"))
        if derive_ids
        else F.lit("")
    )
    event = record(
        eid=F.col("eid"),
        mid=F.col("mid"),
        ets=F.unix_millis("ets"),
        syncts=F.unix_millis("syncts"),
        actor=record(id=F.col("actor_id"), type=F.col("actor_type")),
        context=record(
            channel=F.col("channel"),
            pdata=record(id=F.col("pdata_id"), pid=F.col("pdata_pid")),
            cdata=F.col("cdata"),
        ),
        object=record(
            id=F.col("object_id"), rollup=record(l1=F.col("object_rollup_l1"))
        ),
        flags=F.col("flags"),
        edata=F.coalesce(F.try_parse_json("edata"), F.col("edata").try_cast("variant")),
    )
    return joined.withColumn(
        "attempt_id", F.coalesce(F.nullif("attempt_id", F.lit("")), derived_id)
    ).select(
        *extra,
        *ATTEMPT_KEYS,
        "ets",
        F.zeroifnull(F.octet_length("edata")).alias("edata_bytes"),
        F.to_json(event).alias("event"),
    )


def compute_message_sizes(
    events: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute each message's exact size in bytes without collecting its events."""
    comma_bytes = F.count("*") - 1
    sizes = aggregate(
        events,
        keys,
        events=F.count("*"),
        first_ets=F.min("ets"),
        last_ets=F.max("ets"),
        edata_bytes=F.sum("edata_bytes"),
        message_bytes=F.octet_length(_message_prefix(settings))
        + len(_MESSAGE_SUFFIX)
        + F.sum(F.octet_length("event"))
        + comma_bytes,
    )
    return sizes.withColumn("oversize", F.col("message_bytes") > settings.message_bytes)


def assemble_messages(
    events: DataFrame, sizes: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Build each ``message`` within the event bus size limit, with its ``events`` count. The limit bounds group size."""
    within_limit = events.join(sizes.where("oversize"), list(keys), "left_anti")
    message = F.concat(
        _message_prefix(settings),
        F.concat_ws(",", collect_sorted_list(F.col("event"), "ets")),
        F.lit(_MESSAGE_SUFFIX),
    )
    return aggregate(within_limit, keys, events=F.count("*"), message=message)


def build_message_fragments(
    events: DataFrame, sizes: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Split oversize messages into one row per event. Concatenating ``message`` in ``part`` order yields the JSON."""
    oversize = events.join(sizes.where("oversize").select(*keys, "events"), list(keys))
    prefix = F.when(F.col("part") == 1, _message_prefix(settings)).otherwise(",")
    suffix = F.when(F.col("part") == F.col("events"), _MESSAGE_SUFFIX).otherwise("")
    ordered = with_row_number(oversize, keys, ["ets", "event"], "part")
    return ordered.select(
        *keys, "part", F.concat(prefix, "event", suffix).alias("message")
    )


def replayed_messages(workspace: Workspace) -> VersionedTable:
    """Return the replay output table, which is overwritten by day. An ``oversize`` message is stored as fragments."""
    schema = """day date, courseid string, batchid string, userid string, content_id string, attempt_id string,
        oversize boolean, part bigint, events bigint, message string"""
    return workspace.table("replayed_messages", schema, ["day"], partition_by=["day"])


def assessment_event_regroup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_ids: BatchIds = None,
    target: str | None = None,
) -> DataFrame:
    """Publish one JSON message per attempt and batch to ``target`` or to a file, and return one row per message.

    A message too large for the event bus is written to a folder under ``skipped-events`` instead. Concatenating
    its part files in name order yields the complete JSON message, regardless of size.
    """
    workspace = Workspace(spark, data_dir, output)
    telemetry = workspace.read("telemetry")
    settings = workspace.settings
    events = materialize(join_answers_to_enrolments(workspace, telemetry, batch_ids))
    sizes = materialize(compute_message_sizes(events, ATTEMPT_KEYS, settings))
    messages = assemble_messages(events, sizes, ATTEMPT_KEYS, settings)
    publish_events(
        messages.select("message"),
        target or workspace.run_folder("assessment-messages"),
    )

    metrics = collect_aggregates(
        sizes,
        regrouped_events=F.zeroifnull(F.sum("events")),
        sent_messages=F.count_if(~F.col("oversize")),
        skipped_messages=F.count_if("oversize"),
    )
    if metrics["skipped_messages"]:
        path = F.concat_ws("/", *map(file_name, ATTEMPT_KEYS))
        fragments = build_message_fragments(
            events, sizes, ATTEMPT_KEYS, settings
        ).withColumn("path", path)
        skipped = RenderedReports.text(fragments, F.col("message"), "part")
        skipped.write(
            workspace.run_folder("skipped-events"),
            settings.rows_per_file,
            SKIPPED_LEVELS,
        )
    workspace.record(
        "assessment_event_regroup", input_events=telemetry.count(), **metrics
    )
    return sizes.drop("message_bytes")


def assessment_event_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    backups: str,
    first_day: date,
    last_day: date,
    output: str | None = None,
) -> DataFrame:
    """Regroup the backed-up answers separately for each day in a date range, overwriting those days' output.

    The previous output stays on storage as a backup, and remains the table's current version until the new one
    is fully written. Returns message and event counts per day and batch for the whole table.
    """
    if first_day > last_day:
        raise ValueError("first_day is after last_day")
    workspace = Workspace(spark, data_dir, output)
    backup_events = read_backups(
        workspace.spark, backups, first_day, last_day
    ).withColumnRenamed("sync_day", "day")
    keys = ["day", *ATTEMPT_KEYS]
    events = materialize(
        join_answers_to_enrolments(
            workspace, backup_events, None, ["day"], derive_ids=False
        )
    )
    sizes = materialize(compute_message_sizes(events, keys, workspace.settings))

    table = replayed_messages(workspace)
    days = workspace.spark.tvf.explode(
        F.sequence(F.lit(first_day), F.lit(last_day))
    ).toDF("day")
    messages = assemble_messages(events, sizes, keys, workspace.settings).withColumn(
        "oversize", F.lit(False)
    )
    fragments = build_message_fragments(
        events, sizes, keys, workspace.settings
    ).withColumn("oversize", F.lit(True))
    table.put(
        union_all(messages, fragments).fillna(1, ["part", "events"]),
        drop=days.join(sizes, "day", "left_anti"),
    )
    event_counts = aggregate(table.read(), keys, events=F.sum("events"))
    return aggregate(
        event_counts,
        ["day", *BATCH_KEYS],
        messages=F.count("*"),
        events=F.sum("events"),
    )


def _message_prefix(settings: Settings) -> Column:
    """Build the JSON text that precedes a message's first event."""
    envelope = record(
        assessmentTs=settings.run_millis,
        batchId=F.col("batchid"),
        courseId=F.col("courseid"),
        userId=F.col("userid"),
        attemptId=F.col("attempt_id"),
        contentId=F.col("content_id"),
    )
    return F.concat(F.rtrim(F.to_json(envelope), F.lit("}")), F.lit(',"events":['))
