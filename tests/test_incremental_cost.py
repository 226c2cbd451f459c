"""Tests that the number of rows read by a small incremental run does not grow with the historical data."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from rollbook.streaming.events import deliver_events_once, track_course_play_hours
from rollbook.streaming.scores import track_attempt_scores
from rollbook.streaming.sessions import track_learner_sessions
from rollbook.telemetry.daily_report import daily_report_merge
from tests import rows
from tests.support import at, write_rows

HISTORY_SIZE = 20_000


def count_rows_read(spark, action) -> int:
    """Run ``action`` and return the number of rows its Spark stages read from files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage, sc.dagScheduler().nextStageId()),
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def make_continuous_session_events(indices: range) -> list[dict]:
    """Generate events ten seconds apart for a single actor, so the session never times out."""
    event_times = {
        index: f"{at('2024-03-01') + timedelta(seconds=10 * index):%F %T}"
        for index in indices
    }
    return [
        (
            rows.play(str(index), time)
            if index % 2
            else rows.answer(str(index), time, attempt_id=str(index // 10))
        )
        for index, time in event_times.items()
    ]


@pytest.mark.parametrize(
    "job",
    [
        deliver_events_once,
        track_course_play_hours,
        track_attempt_scores,
        track_learner_sessions,
    ],
)
def test_streaming_job_does_not_rescan_history(spark, platform, tmp_path, job):
    platform.fill(content_catalog=[rows.quiz()])
    for indices in (range(-HISTORY_SIZE, 0), range(10)):
        write_rows(
            tmp_path / f"inbox/{indices.stop}.parquet",
            "telemetry",
            make_continuous_session_events(indices),
        )
        rows_read = count_rows_read(
            spark, lambda: platform.run(job, inbox=str(tmp_path / "inbox"))
        )
    assert 0 < rows_read < HISTORY_SIZE / 20


def test_daily_report_merge_reads_only_affected_dates(spark, platform):
    path = (
        platform.fill(
            telemetry=make_continuous_session_events(range(-HISTORY_SIZE, 10))
        ).data
        / "telemetry.parquet"
    )
    pq.write_table(pq.read_table(path), path, row_group_size=1000)
    assert (
        0
        < count_rows_read(
            spark,
            lambda: platform.run(daily_report_merge, arrived_since=date(2024, 3, 1)),
        )
        < HISTORY_SIZE / 20
    )
