"""Tests for streaming jobs, with restarts between micro-batches."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.operators import membership
from rollbook.session import configured
from rollbook.sinks.table import VersionedTable
from rollbook.sources.schemas import SCHEMAS
from rollbook.streaming.enrolments import track_batch_summary
from rollbook.streaming.events import deliver_events_once, track_course_play_hours
from rollbook.streaming.ratings import track_rating_plays
from rollbook.streaming.runner import run_available_now, read_inbox_stream
from rollbook.streaming.scores import track_attempt_scores, track_best_scores
from rollbook.streaming.sessions import track_learner_sessions
from tests import rows
from tests.support import at, collect_tuples, write_rows


@pytest.fixture
def arrive(platform, tmp_path, monkeypatch):
    """Return a function that writes a micro-batch to the inbox and runs a job.

    With ``crash_after``, the job first fails after writing that table but before checkpointing, then is restarted.
    """
    inbox = tmp_path / "inbox"
    original_write = VersionedTable._write

    def run_micro_batch(job, input_rows, table="telemetry", crash_after=None):
        def write_then_fail(self, *args, **kwargs):
            original_write(self, *args, **kwargs)
            if self.path.endswith(crash_after):
                raise RuntimeError("stopped")

        write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", table, input_rows)
        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "_write", write_then_fail)
                platform.run(job, inbox=str(inbox))
        return platform.run(job, inbox=str(inbox))

    return run_micro_batch


def make_timestamp(time_of_day: str) -> str:
    return f"2024-03-01 {time_of_day}"


def test_messages_are_delivered_exactly_once(platform, arrive):
    arrive(
        deliver_events_once,
        [
            rows.event("a", "2024-01-02"),
            rows.event("a", "2024-01-01"),
            rows.event("b", "2024-01-01", ""),
        ],
    )
    second_batch = [
        rows.event("a", "2024-06-01"),
        rows.event("b", "2024-06-01"),
        rows.event(None, "2024-06-01"),
    ]
    delivered_df = arrive(
        deliver_events_once, second_batch, crash_after="rejected_events"
    )
    assert collect_tuples(delivered_df, "mid", "syncts") == [
        ("a", at("2024-01-01")),
        ("b", at("2024-06-01")),
    ]
    assert collect_tuples(
        platform.workspace().table("rejected_events", SCHEMAS["telemetry"]).read(),
        "mid",
    ) == [(None,), ("b",)]


def test_micro_batch_labels_differ_between_streams(platform, tmp_path):
    write_rows(
        tmp_path / "inbox/0.parquet", "telemetry", [rows.event("a", "2024-01-01")]
    )
    workspace, labels = platform.workspace(), []
    stream_df = read_inbox_stream(workspace, str(tmp_path / "inbox"), "telemetry")
    for name in ("first", "second"):
        run_available_now(
            workspace, name, stream_df, lambda _, label: labels.append(label)
        )
    assert len(set(labels)) == 2


def test_plays_at_lateness_boundaries_are_counted(platform, arrive):
    sync_override = {"syncts": at("2024-03-08 10:00")}
    arrive(
        track_course_play_hours,
        [
            rows.play("a", make_timestamp("10:00")),
            rows.play("ahead", "2024-03-09 10:00", -5, **sync_override),
        ],
    )
    late_plays = [
        rows.play("a", make_timestamp("10:00"), **sync_override),
        rows.play("b", make_timestamp("10:00"), 30, **sync_override),
        rows.play("c", make_timestamp("09:59"), **sync_override),
    ]
    hourly_df = arrive(
        track_course_play_hours, late_plays, crash_after="course_play_hours"
    )
    assert collect_tuples(hourly_df) == [
        ("c", at(make_timestamp("10:00")), 2, 1.5),
        ("c", at("2024-03-09 10:00"), 1, 0),
    ]
    assert collect_tuples(
        platform.workspace().table("untimely_plays", SCHEMAS["telemetry"]).read(), "mid"
    ) == [("c",)]


def test_scores_use_latest_answer_by_event_time(platform, arrive):
    platform.fill(content_catalog=[rows.quiz()])
    first_batch = [
        rows.answer("1", make_timestamp("10:00"), "q1", 1),
        rows.answer("2", make_timestamp("10:01"), "q2", 1),
    ]
    assert collect_tuples(
        arrive(track_attempt_scores, first_batch), "questions", "total_score"
    ) == [(2, 2)]
    second_batch = [
        rows.answer("3", make_timestamp("09:00"), "q1", 0),
        rows.answer("4", make_timestamp("10:05"), "q2", 0.5),
    ]
    scores_df = arrive(
        track_attempt_scores, second_batch * 2, crash_after="attempt_answers"
    )
    assert collect_tuples(scores_df) == [
        ("u", "c", "quiz", "a", 2, 1.5, 2, at(make_timestamp("10:05")))
    ]


def test_replayed_micro_batch_does_not_double_count_attempts(arrive):
    arrive(
        track_best_scores,
        [rows.attempt("m", 2.0), rows.attempt("a", None)],
        "assessment_aggregator",
    )
    second_batch = [
        rows.attempt("b", 1.0, last_attempted_on=at("2024-05-01")),
        rows.attempt("k", 2.0),
    ]
    best_scores_df = arrive(
        track_best_scores,
        second_batch,
        "assessment_aggregator",
        crash_after="best_scores",
    )
    assert collect_tuples(best_scores_df) == [
        ("u", "c", "007", "quiz", 4, "k", 2, at("2024-05-01"))
    ]


def test_enrolment_counts_accumulate_across_micro_batches(platform, arrive):
    platform.fill(
        course_batch=[rows.batch()],
        user_account=[rows.user(), rows.user("v")],
        geo_location=rows.LOCATIONS,
    )
    initial_enrolments = [
        rows.enrolment(),
        rows.enrolment("stranger", enrolleddate=None),
        rows.enrolment(batchid="gone"),
    ]
    assert collect_tuples(
        arrive(track_batch_summary, initial_enrolments, "user_enrolments"),
        "state",
        "enrolled",
    ) == [("", 1), ("North", 1)]
    new_enrolments = [rows.enrolment("v", completedon=at("2024-03-01"))]
    summary_df = arrive(
        track_batch_summary,
        new_enrolments,
        "user_enrolments",
        crash_after="batch_summary",
    )
    assert collect_tuples(summary_df, "state", "enrolled", "completed") == [
        ("", 1, 0),
        ("North", 2, 1),
    ]


def test_late_event_merges_two_sessions(arrive):
    first_batch = [
        rows.event(time, make_timestamp(time))
        for time in ("10:00", "11:00", "11:30:00.001")
    ]
    assert arrive(track_learner_sessions, first_batch).count() == 3
    second_batch = [
        first_batch[0],
        rows.event("bridge", make_timestamp("10:30"), object_rollup_l1="other"),
        rows.event("early", make_timestamp("09:45")),
    ]
    assert collect_tuples(
        arrive(track_learner_sessions, second_batch, crash_after="learner_sessions")
    ) == [
        ("u", at(make_timestamp("09:45")), at(make_timestamp("11:00")), 4, 2),
        (
            "u",
            at(make_timestamp("11:30:00.001")),
            at(make_timestamp("11:30:00.001")),
            1,
            1,
        ),
    ]


def test_plays_arriving_after_their_rating_are_counted(arrive):
    ratings = [
        rows.event("r", make_timestamp("10:10"), "FEEDBACK", {"rating": rating})
        for rating in (3, 5, 0)
    ]
    assert collect_tuples(
        arrive(track_rating_plays, ratings), "rating", "plays", "last_play"
    ) == [(5, 0, None)]
    play_times = [
        ("old", "09:39:59.999"),
        ("edge", "09:40"),
        ("twice", "09:20"),
        ("twice", "09:45"),
        ("twice", "10:10"),
        ("after", "10:11"),
    ]
    matched_df = arrive(
        track_rating_plays,
        [rows.play(mid, make_timestamp(time)) for mid, time in play_times],
        crash_after="rating_signals",
    )
    assert collect_tuples(matched_df, "rating", "plays", "last_play") == [
        (5, 2, at(make_timestamp("10:10")))
    ]


@pytest.mark.parametrize("files_per_portion", ["1", "100000"])
def test_out_of_order_backlog_results_are_independent_of_micro_batch_size(
    spark, platform, tmp_path, files_per_portion
):
    for i, (mid, day) in enumerate(
        [("a", "2024-06-01"), ("b", "2024-06-02"), ("a", "2024-03-01")]
    ):
        write_rows(tmp_path / f"inbox/{i}.parquet", "telemetry", [rows.play(mid, day)])
        os.utime(tmp_path / f"inbox/{i}.parquet", (i + 1, i + 1))
    with configured(spark, {"spark.rollbook.files_per_portion": files_per_portion}):
        hourly_df, delivered_df = (
            platform.run(job, inbox=str(tmp_path / "inbox"))
            for job in (track_course_play_hours, deliver_events_once)
        )
    assert collect_tuples(hourly_df, "plays") == [(1,)] * 3
    assert collect_tuples(delivered_df, "mid", "syncts") == [
        ("a", at("2024-03-01")),
        ("b", at("2024-06-02")),
    ]


def test_messages_are_deduplicated_per_session(arrive):
    first_batch = [
        rows.event("m", make_timestamp(time)) for time in ("10:00", "10:30", "11:30")
    ]
    assert collect_tuples(arrive(track_learner_sessions, first_batch), "events") == [
        (1,),
        (1,),
    ]
    second_batch = [
        rows.event("bridge", make_timestamp("11:00")),
        rows.event("m", make_timestamp("12:00")),
    ]
    assert collect_tuples(arrive(track_learner_sessions, second_batch), "events") == [
        (2,)
    ]


def test_semi_join_spreads_hot_key_across_partitions_when_lookup_is_too_large_to_broadcast(
    platform, tmp_path, monkeypatch
):
    monkeypatch.setattr(membership, "BROADCAST_BYTES", 0)
    enrolments = [
        rows.enrolment(f"u{i}", batchid)
        for i in range(200)
        for batchid in ("007", "unknown", None)
    ]
    write_rows(tmp_path / "inbox" / "0.parquet", "user_enrolments", enrolments)
    workspace = platform.fill(course_batch=[rows.batch()] * 2).workspace()
    output_rows = []
    stream_df = read_inbox_stream(workspace, str(tmp_path / "inbox"), "user_enrolments")
    matched_df = membership.skew_safe_semi_join(
        stream_df, workspace.read("course_batch"), ["courseid", "batchid"], ["userid"]
    )
    partition_ids_df = matched_df.selectExpr("batchid", "spark_partition_id()")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(workspace.spark, shuffle_join_conf):
        run_available_now(
            workspace,
            "known",
            partition_ids_df,
            lambda micro_batch_df, _: output_rows.extend(
                collect_tuples(micro_batch_df)
            ),
        )
    batch_ids, partition_ids = zip(*output_rows)
    assert (
        batch_ids == ("007",) * 200
        and max(map(partition_ids.count, partition_ids)) < 100
    )
