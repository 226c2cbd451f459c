"""Tests for ingesting, regrouping and merging telemetry events."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.session import configured
from rollbook.telemetry import regroup
from rollbook.telemetry.daily_report import daily_report_merge
from rollbook.telemetry.ingest import (
    clean_events,
    quarantined_lines,
    telemetry_backup_ingest,
)
from rollbook.telemetry.monitoring import job_counter_audit, telemetry_flag_audit
from rollbook.telemetry.usage import contents_used_between
from tests import rows
from tests.support import at, read_csv, records, collect_tuples


def write_backup(backup_dir: Path, day: str, *events: dict | str) -> None:
    def serialize(event: dict | str) -> str:
        if isinstance(event, str):
            return event
        return json.dumps(
            event | {"edata": json.loads(event["edata"])}, default=datetime.isoformat
        )

    (backup_dir / f"sync_day={day}").mkdir(parents=True, exist_ok=True)
    (backup_dir / f"sync_day={day}/events.json").write_text(
        "\n".join(map(serialize, events))
    )


def test_backup_ingest_is_idempotent_and_quarantines_invalid_lines(platform, tmp_path):
    backup_dir = tmp_path / "backups"
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    # Deliberately truncated to produce malformed JSON.
    truncated_line = (
        '{"mid":"x","eid":"START","ets":"2024-03-01T00:00:00Z","edata":{"type"'
    )
    write_backup(
        backup_dir,
        "2024-03-01",
        rows.play("a", "2024-03-01"),
        truncated_line,
        rows.event("", "2024-03-01"),
    )
    write_backup(
        backup_dir,
        "2024-03-02",
        rows.play("a", "2024-03-02"),
        rows.play("b", "2024-02-01", syncts=at("2024-03-02")),
    )
    assert collect_tuples(
        platform.run(telemetry_backup_ingest, backups=str(backup_dir))
    ) == [
        *(
            (first_day, outcome, 1)
            for outcome in ("accepted", "incomplete", "malformed")
        ),
        *((second_day, outcome, 1) for outcome in ("accepted", "duplicate")),
    ]
    assert (
        platform.run(telemetry_backup_ingest, backups=str(backup_dir))
        .where("outcome = 'accepted'")
        .count()
        == 0
    )

    clean_rows = records(clean_events(platform.workspace()).read(), "mid")
    assert [(row["mid"], row["event_day"]) for row in clean_rows] == [
        ("a", first_day),
        ("b", date(2024, 2, 1)),
    ]
    assert json.loads(clean_rows[0]["edata"])["time_spent"] == 60
    quarantine = dict(
        collect_tuples(quarantined_lines(platform.workspace()).read(), "reason", "line")
    )
    assert (
        quarantine.keys() == {"incomplete", "malformed"}
        and quarantine["malformed"] == truncated_line
    )


@pytest.fixture
def enrolled(platform):
    return platform.fill(
        content_catalog=[rows.quiz()],
        user_enrolments=[rows.enrolment(), rows.enrolment(batchid="008")],
    )


def test_message_is_skipped_only_when_it_exceeds_size_limit(spark, enrolled):
    events = [
        rows.answer("late", "2024-03-02", "é"),
        rows.answer("early", "2024-03-01") | {"edata": '{"item"'},
    ]
    enrolled.fill(telemetry=events).run(
        regroup.assessment_event_regroup, batch_ids="007"
    )
    (message,) = enrolled.json("assessment-messages/*/*")
    assert (message["batchId"], message["attemptId"], message["assessmentTs"]) == (
        "007",
        "a",
        1719792000000,
    )
    assert [event["edata"] for event in message["events"]] == [
        '{"item"',
        json.loads(events[0]["edata"]),
    ]

    size = sum(
        path.stat().st_size for path in enrolled.files("assessment-messages/*/*")
    ) - len("\n")
    for limit, skipped in ((size, 0), (size - 1, 1)):
        with configured(spark, {"spark.rollbook.message_bytes": str(limit)}):
            enrolled.run(regroup.assessment_event_regroup, batch_ids="007")
        run_record = enrolled.last_record("assessment_event_regroup")
        assert [
            run_record[metric]
            for metric in ("input_events", "sent_messages", "skipped_messages")
        ] == [2, 1 - skipped, skipped]
    assert [
        json.loads(part.read_text()) for part in enrolled.files("skipped-events/**/*")
    ] == [message]


def test_oversized_message_is_split_into_part_files_that_concatenate_in_order(
    spark, enrolled
):
    enrolled.fill(
        telemetry=[rows.answer(str(day), f"2024-03-0{day}") for day in (5, 1, 4, 2, 3)]
    )
    with configured(
        spark,
        {"spark.rollbook.message_bytes": "10", "spark.rollbook.rows_per_file": "2"},
    ):
        enrolled.run(regroup.assessment_event_regroup, batch_ids="007")
    parts = enrolled.files(
        "skipped-events/*/course=c/batch=007/user=u/content=quiz/attempt=a/*"
    )
    message = json.loads("".join(part.read_text() for part in parts))
    assert len(parts) == 3 and [event["mid"] for event in message["events"]] == list(
        "12345"
    )


def test_replay_defaults_missing_attempt_id_to_empty_and_preserves_oversized_messages(
    spark, enrolled, tmp_path
):
    write_backup(
        tmp_path / "backups",
        "2024-03-01",
        *[rows.answer("m", "2024-03-01") | {"cdata": None}] * 3,
    )
    date_range = dict.fromkeys(["first_day", "last_day"], date(2024, 3, 1))
    with configured(spark, {"spark.rollbook.message_bytes": "10"}):
        summary_df = enrolled.run(
            regroup.assessment_event_replay,
            backups=str(tmp_path / "backups"),
            **date_range,
        )
    assert collect_tuples(summary_df, "messages", "events") == [(1, 3)] * 2
    fragments = records(
        regroup.replayed_messages(enrolled.workspace()).read().where("batchid = '007'"),
        "part",
    )
    message = json.loads("".join(fragment["message"] for fragment in fragments))
    assert (
        message["attemptId"],
        fragments[0]["attempt_id"],
        len(message["events"]),
    ) == ("", "", 3)


def test_replay_overwrites_day_partitions_atomically(enrolled, tmp_path, monkeypatch):
    def replay(first_day, last_day):
        date_range = {
            "first_day": date(2024, 3, first_day),
            "last_day": date(2024, 3, last_day),
        }
        summary_df = enrolled.run(
            regroup.assessment_event_replay,
            backups=str(tmp_path / "backups"),
            **date_range,
        )
        return [
            (day.day, event_count)
            for day, event_count in collect_tuples(
                summary_df.where("batchid = '007'"), "day", "events"
            )
        ]

    def write_daily_backups(*event_counts):
        for day, count in enumerate(event_counts, 1):
            write_backup(
                tmp_path / "backups",
                f"2024-03-0{day}",
                *[rows.answer("m", "2024-03-01")] * count,
            )

    write_daily_backups(1, 1, 1)
    assert replay(1, 3) == [(1, 1), (2, 1), (3, 1)]
    write_daily_backups(5, 0, 2)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        original_assemble = regroup.assemble_messages
        error_col = F.raise_error("lost").cast("string")
        patch.setattr(
            regroup,
            "assemble_messages",
            lambda *args: original_assemble(*args).withColumn("message", error_col),
        )
        replay(1, 3)
    assert regroup.replayed_messages(enrolled.workspace()).read().count() == 6
    assert replay(2, 3) == replay(2, 3) == [(1, 1), (3, 2)]
    table = regroup.replayed_messages(enrolled.workspace())
    assert sorted(partition_dir[-2:] for partition_dir in table.superseded()) == [
        "02",
        "03",
        "03",
    ]
    assert not any(
        partition_dir in path
        for partition_dir in table.superseded()
        for path in table.read().inputFiles()
    )


def test_late_events_are_merged_into_running_report(platform):
    initial_events = [
        rows.event("a", "2024-03-01"),
        rows.event("b", "2024-03-02", channel=None),
    ]
    platform.fill(telemetry=initial_events).run(daily_report_merge)
    late_event = rows.event(
        "c", "2024-03-02", channel="", actor_id="v", syncts=at("2024-03-09")
    )
    platform.fill(
        telemetry=[*initial_events, late_event, rows.event("d", "2024-03-09")]
    )
    merged_rows = collect_tuples(
        platform.run(daily_report_merge, arrived_since=date(2024, 3, 9))
    )
    assert merged_rows == [
        (date(2024, 3, 1), rows.TENANT, 1, 1, "kept"),
        (date(2024, 3, 2), "", 2, 2, "replaced"),
        (date(2024, 3, 9), rows.TENANT, 1, 1, "added"),
    ]
    rerun_df = platform.run(daily_report_merge, arrived_since=date(2024, 3, 9))
    assert collect_tuples(rerun_df.drop("origin")) == [row[:-1] for row in merged_rows]
    (report_dir,) = platform.published(f"daily_usage/running/channel={rows.TENANT}")
    assert sorted(row["day"] for row in read_csv(report_dir)) == [
        "2024-03-01",
        "2024-03-09",
    ]


def test_flag_audit_emits_one_event_per_day(platform):
    flags = {"user_data_retrieved": True, "device_data_retrieved": None}
    platform.fill(
        telemetry=[
            rows.event("a", "2024-03-01", flags=flags),
            rows.event("b", "2024-03-01", "END"),
        ]
    )
    platform.run(telemetry_flag_audit)
    (event,) = platform.json("flag-audit/*/*")
    assert event["edata"]["day"] == "2024-03-01"
    assert [
        (metric["eid"], metric["user_data"], metric["device_data"])
        for metric in event["edata"]["metrics"]
    ] == [
        ("END", 0, 0),
        ("START", 1, 0),
    ]


def test_time_range_bounds_are_inclusive(spark, platform):
    times = [
        "2024-03-01 09:59:59",
        "2024-03-01 10:00",
        "2024-03-01 11:00",
        "2024-03-01 11:00:01",
    ]
    metrics = [
        rows.event("m", time, "METRIC", {"job-name": "mailer", "batch-error-count": 1})
        for time in times
    ]
    platform.fill(
        telemetry=metrics + [rows.play("m", time, object_id=time) for time in times]
    )
    time_range = {"start": at(times[1]), "end": at(times[2])}
    assert collect_tuples(
        contents_used_between(spark, str(platform.data), **time_range), "content_id"
    ) == [(times[1],), (times[2],)]
    assert collect_tuples(
        job_counter_audit(
            spark, str(platform.data), job_names=["mailer"], **time_range
        ),
        "batch_error_count",
    ) == [(2,)]
