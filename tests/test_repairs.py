"""Tests for the table writes, emitted events and idempotency of the repair jobs."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from rollbook.repairs.activity_scores import (
    attempt_details_append,
    score_metric_migration,
)
from rollbook.repairs.archival import assessment_archival, assessment_archive_removal
from rollbook.repairs.batch_status import batch_status_update, course_open_batches
from rollbook.repairs.certificates import (
    certificate_migration_events,
    missing_certificate_events,
)
from rollbook.repairs.counters import activity_counter_rebuild
from rollbook.repairs.purge import deleted_user_purge
from rollbook.repairs.reconciliation import (
    enrolment_reconciliation,
    reconcile_completion_dates,
    reconcile_content_status,
    reconcile_enrolment_dates,
    repair_write_back,
)
from rollbook.repairs.score_correction import (
    assessment_score_correction,
    certificates_to_revoke,
)
from rollbook.repairs.table_copy import (
    copy_table,
    enrolment_table_migration,
    store_migration,
)
from rollbook.sources.archive import AttemptArchive
from tests import rows
from tests.support import at, records, collect_tuples

TEMPLATE = {
    "identifier": "t1",
    "name": "Award",
    "url": "CLOUD_BASE_PATH/award.SVG",
    "issuer": '{"name":"Board"}',
    "signatoryList": '[{"name":"Head"}]',
}

REPAIR_CASES = {
    "leftover": {"contentstatus": {"lesson": 1}},
    "finished": {"status": 2, "completedon": at("2024-03-01")},
    "undated": {"enrolleddate": "2024-01-10 00:00:00:000+0000", "active": True},
}


@pytest.fixture
def damaged(platform):
    """Seed one valid enrolment and one inconsistent enrolment per repair job."""
    late_completion = {"status": 2, "lastcompletedtime": "2024-03-05 14:07:09:382+0000"}
    return platform.fill(
        content_catalog=[rows.course()],
        course_batch=[
            rows.batch(enddate="2024-03-01", cert_templates={"t1": TEMPLATE})
        ],
        user_enrolments=[
            rows.enrolment("sound", contentstatus={"lesson": 2}),
            rows.enrolment("leftover", contentstatus={"lesson": 1, "removed": 2}),
            rows.enrolment(
                "finished",
                status=1,
                contentstatus={"lesson": 2, "quiz": 2},
                consumption=[late_completion],
            ),
            rows.enrolment("undated", enrolleddate=None, active=None),
        ],
    )


def enrolments(platform) -> dict[str, dict]:
    return {row["userid"]: row for row in records(platform.stored("user_enrolments"))}


@pytest.mark.parametrize(
    ("job", "userid"),
    [
        (reconcile_content_status, "leftover"),
        (reconcile_completion_dates, "finished"),
        (reconcile_enrolment_dates, "undated"),
    ],
)
def test_repair_updates_only_target_columns(damaged, job, userid):
    before = enrolments(damaged)
    assert collect_tuples(damaged.run(job, dry_run=True), "userid") == [(userid,)]
    assert enrolments(damaged) == before and damaged.files("tables/dry_runs/*/rows/*/*")
    damaged.run(job)
    assert enrolments(damaged) == before | {
        userid: before[userid] | REPAIR_CASES[userid]
    }
    assert damaged.run(job).count() == 0


def test_reconciliation_applies_all_repairs_and_requests_certificate(damaged):
    before = enrolments(damaged)
    audit = collect_tuples(damaged.run(enrolment_reconciliation))
    assert ("finished_without_date", 1, 0) in audit and enrolments(damaged) == before
    assert [
        event["edata"]["userIds"] for event in damaged.json("certificate-requests/*/*")
    ] == [["finished"]]

    assert (
        collect_tuples(
            damaged.run(
                enrolment_reconciliation,
                dry_run=False,
                target=str(damaged.output / "bus"),
            )
        )
        == audit
    )
    assert enrolments(damaged) == {
        userid: row | REPAIR_CASES.get(userid, {}) for userid, row in before.items()
    }
    run_record = damaged.last_record("enrolment_reconciliation")
    assert [
        run_record[name]
        for name in ("content_status", "completion_dates", "enrolment_dates")
    ] == [1, 1, 1]

    damaged.run(
        missing_certificate_events, dry_run=False, target=str(damaged.output / "again")
    )
    assert (
        damaged.json("again/*")
        == damaged.json("bus/*")
        == damaged.json("certificate-requests/*/*")
    )


def test_certificate_migration_emits_events_and_skips_unmatched_certificates(damaged):
    def make_certificate(identifier, narrative):
        return {
            "id": identifier,
            "isrevoked": False,
            "data": json.dumps(
                {"badge": {"name": "Algebra", "criteria": {"narrative": narrative}}}
            ),
            "related": '{"type":"course","courseId":"c","batchId":"007"}',
            "recipient": '{"id":"u","name":"Ana"}',
        }

    damaged.fill(
        cert_registry=[
            make_certificate("good", "AWARD"),
            make_certificate("lost", "Prize"),
        ]
    )
    damaged.run(certificate_migration_events, batch_ids=["007"])
    (event,) = damaged.json("certificate-migration/*/*")
    assert event["object"] == {"id": "u", "type": "MigrateCertificate"}
    assert {
        name: event["edata"][name]
        for name in ("oldId", "svgTemplate", "issuer", "signatoryList", "related")
    } == {
        "oldId": "good",
        "svgTemplate": "https://store.example/content/award.SVG",
        "issuer": {"name": "Board"},
        "signatoryList": [{"name": "Head"}],
        "related": {"type": "course", "courseId": "c", "batchId": "007"},
    }
    assert [
        row["outcome"] for row in damaged.json("certificate-migration-skipped/*/*")
    ] == ["no_template"]
    assert damaged.run(certificate_migration_events, batch_ids=["other"]).count() == 0
    with pytest.raises(ValueError, match="Name the batches"):
        damaged.run(certificate_migration_events, batch_ids=[])


def test_batch_status_transitions_use_local_dates(platform):
    platform.fill(
        course_batch=[
            rows.batch(
                "begun",
                status=0,
                start_date=at("2024-06-30 18:30"),
                enddate="2030-06-30",
                createdfor=["board"],
            ),
            rows.batch("tomorrow", status=0, start_date=at("2024-07-01 18:30")),
            rows.batch("ended", "closed", end_date=at("2024-06-30 18:29:59")),
            rows.batch("unset", "quiet", status=None),
        ]
    )
    platform.run(course_open_batches)
    documents = {
        row["courseid"]: row["batches"]
        for row in platform.json("course-open-batches/*/*")
    }
    assert documents.keys() == {"c", "closed"} and documents["closed"] is None
    assert [
        (entry["batchId"], entry["enrollmentEndDate"], entry["createdFor"])
        for entry in documents["c"]
    ] == [
        ("begun", "2030-06-29", ["board"]),
        ("tomorrow", None, None),
    ]

    platform.run(batch_status_update)
    statuses = collect_tuples(platform.stored("course_batch"), "batchid", "status")
    assert statuses == [("begun", 1), ("ended", 2), ("tomorrow", 0), ("unset", None)]
    assert {row["batchid"] for row in platform.json("batch-status-changes/*/*")} == {
        "begun",
        "ended",
    }
    assert platform.last_record("batch_status_update")["changed_to_expired"] == 1
    assert platform.run(batch_status_update).where("changed").count() == 0
    assert collect_tuples(
        platform.run(batch_status_update, run_date=date(2024, 7, 2)).where("changed"),
        "batchid",
    ) == [("tomorrow",)]


def test_invalid_attempts_are_recorded_before_deletion(platform):
    platform.fill(
        content_catalog=[rows.quiz()],
        user_enrolments=[rows.enrolment(issued_certificates=[{"identifier": "cert"}])],
        assessment_aggregator=[
            rows.attempt("valid"),
            rows.attempt("short", question=[rows.question(None)]),
            rows.attempt("long", question=[rows.question()] * 2),
            rows.attempt("stray", content_id="gone", question=None),
            rows.attempt("elsewhere", batch_id="008", question=None),
        ],
    )
    platform.run(certificates_to_revoke)
    assert [
        row["valid_attempts"]
        for row in platform.csv("certificates-to-revoke/*/report=007-quiz.csv/*")
    ] == ["1"]

    platform.run(assessment_score_correction, batch_ids=["007"])
    assert platform.stored("assessment_aggregator").count() == 5
    assert {
        row["attempt_id"]
        for row in platform.csv("score-correction/*/invalid-attempts/*")
    } == {"short", "long"}
    assert [
        row["userId"] for row in platform.json("score-correction/*/instructions/*")
    ] == ["u"]
    assert [
        row["certificate_id"]
        for row in platform.csv("score-correction/*/certificates/*")
    ] == ["cert"]
    assert [
        row["content_id"]
        for row in platform.csv("score-correction/*/unknown-contents/*")
    ] == ["gone"]

    for invalid_count, user_count in ((2, 1), (0, 0)):
        result_df = platform.run(
            assessment_score_correction, batch_ids=["007"], dry_run=False
        )
        assert collect_tuples(result_df) == [
            ("007", "gone", None, 0, 0, 1),
            ("007", "quiz", 1, invalid_count, user_count, 1),
        ]
    assert collect_tuples(platform.stored("assessment_aggregator"), "attempt_id") == [
        ("elsewhere",),
        ("stray",),
        ("valid",),
    ]


@pytest.fixture
def counters(platform):
    key = {"activity_type": "Course", "activity_id": "c", "context_id": "cb:007"}
    # One agg_details entry is intentionally malformed JSON.
    existing_values = {
        "agg": {"completedCount": 4},
        "agg_details": ['{"attempt_id":"b"}', '{"attempt_id":"a"'],
    }
    return platform.fill(
        user_activity_agg=[
            key | existing_values | {"user_id": userid} for userid in ("u", "v")
        ],
        assessment_aggregator=[
            rows.attempt("b", 6.0, total_max_score=10.0),
            rows.attempt("a", 7.5, total_max_score=10.0),
        ],
    )


def test_score_migration_merges_counters_and_rebuilds_details(counters):
    _, other_before = records(counters.stored("user_activity_agg"), "user_id")
    assert collect_tuples(counters.run(score_metric_migration)) == collect_tuples(
        counters.run(score_metric_migration)
    )
    updated, other_after = records(counters.stored("user_activity_agg"), "user_id")
    assert other_after == other_before and updated["agg"] == {"completedCount": 4}
    assert updated["aggregates"] == {
        "completedCount": 4,
        "score:quiz": 7.5,
        "max_score:quiz": 10,
        "attempts_count:quiz": 2,
    }
    common_fields = {
        "max_score": 10,
        "type": "attempt_metrics",
        "content_id": "quiz",
        "attempted_on": 1706745600,
    }
    assert [json.loads(entry) for entry in updated["agg_details"]] == [
        common_fields | {"attempt_id": "a", "score": 7.5},
        common_fields | {"attempt_id": "b", "score": 6},
    ]
    assert counters.run(score_metric_migration, batch_ids=["008"]).count() == 0


def test_attempt_details_append_is_idempotent(counters):
    assert collect_tuples(
        counters.run(attempt_details_append), "kept", "appended", "attempt_ids"
    ) == [(2, 1, ["b", "", "a"])]
    assert collect_tuples(
        counters.run(attempt_details_append), "kept", "appended", "attempt_ids"
    ) == [(3, 0, ["b", "", "a"])]


def test_archive_round_trips_rows_removed_from_live_table(platform):
    edge_case_question = rows.question(
        title=' "Q",\r\n\\ é ',
        duration=Decimal("4.25"),
        assess_ts=at("2024-01-01 00:00:00.123"),
        params=[{"1": None}],
    )
    platform.fill(
        assessment_aggregator=[
            rows.attempt(
                "old",
                last_attempted_on=at("2023-01-01"),
                question=[edge_case_question, None],
                grand_total="",
            ),
            rows.attempt("", None, course_id="", question=[]),
            rows.attempt("recent", last_attempted_on=at("2024-06-01")),
            rows.attempt("undated", last_attempted_on=None),
        ]
    )
    before = {
        row["attempt_id"]: row
        for row in records(platform.stored("assessment_aggregator"))
    }
    for _ in range(2):
        summary_df = platform.run(assessment_archival, last_day=date(2024, 3, 31))
    assert collect_tuples(summary_df, "iso_year", "iso_week", "attempts") == [
        (2022, 52, 1),
        (2024, 5, 1),
    ]

    assert collect_tuples(
        platform.run(assessment_archive_removal, due_before=date(2024, 7, 1))
    ) == [
        ("", "007", 1, 1, 0, 0),
        ("c", "007", 3, 1, 2, 1),
    ]
    assert collect_tuples(
        platform.run(assessment_archive_removal, due_before=date(2024, 4, 1))
    ) == [("c", "007", 2, 0, 2, 0)]
    archive = AttemptArchive(platform.workspace())
    assert records(archive.read().drop("iso_year", "iso_week"), "attempt_id") == [
        before[""],
        before["old"],
    ]
    assert collect_tuples(archive.read("007", "c", 2022), "attempt_id") == [("old",)]
    assert archive.read(batch_id="7").count() == archive.read(iso_week=9).count() == 0


def test_table_copy_overwrites_target_and_partitions_by_batch(damaged):
    expected = records(damaged.stored("user_enrolments"), "userid")
    assert (
        records(
            copy_table(damaged.workspace(), "user_enrolments", "copy", ["batchid"]),
            "userid",
        )
        == expected
    )
    summary_df = damaged.fill(user_enrolments=[rows.enrolment(batchid="008")]).run(
        enrolment_table_migration, target="copy"
    )
    assert collect_tuples(summary_df, "batchid", "row_count") == [("008", 1)]
    assert damaged.files("tables/copy/rows/*/batchid=008/*")
    assert (
        damaged.last_record("table_copy").items()
        >= {"status": "SUCCESS", "rows_copied": 1}.items()
    )
    with pytest.raises(ValueError, match="holds no enrolments"):
        damaged.run(enrolment_table_migration, source="course_batch")


def test_store_migration_copies_and_profiles_arbitrary_tables(spark, damaged):
    notes = [("", ["a", None], 1), (None, None, None), ("é", [], 1), ("é", [], 1)]
    spark.createDataFrame(
        notes, "kind string, tags array<string>, n int"
    ).write.parquet(f"{damaged.data}/notes.parquet")
    copies = [
        {"source": "notes", "target": "n", "organise_by": ["kind"]},
        {"source": "user_consent", "target": "c"},
    ]
    stats_df = damaged.run(store_migration, copies=copies).where(
        "column_name IN ('kind', 'tags', 'n', 'expiry')"
    )
    assert collect_tuples(stats_df) == [
        ("notes", "kind", 4, 1, 4, 2),
        ("notes", "n", 4, 1, None, None),
        ("notes", "tags", 4, 1, 2, None),
        ("user_consent", "expiry", 0, 0, None, 0),
    ]
    with pytest.raises(AnalysisException):
        damaged.run(store_migration, copies=[{"source": "missing", "target": "n"}])
    assert damaged.last_record("table_copy")["status"] == "FAILED"


def test_write_back_does_not_mask_later_updates_to_other_columns(damaged):
    before = enrolments(damaged)
    damaged.run(repair_write_back)
    assert enrolments(damaged) == before
    damaged.run(repair_write_back, dry_run=False)
    updated = {
        userid: row | {"lastreadcontentid": "later"} for userid, row in before.items()
    }
    updated["undated"]["completedon"] = at("2024-07-02")
    damaged.fill(user_enrolments=updated.values())
    assert enrolments(damaged) == {
        userid: row | REPAIR_CASES.get(userid, {}) for userid, row in updated.items()
    }


def test_rebuilds_course_and_unit_counters(counters):
    content_status = {"lesson": 2, "quiz": 1, "removed": 2}
    counters.fill(
        content_catalog=[rows.course()],
        user_enrolments=[
            rows.enrolment(contentstatus=content_status),
            rows.enrolment("v"),
        ],
    )
    changes = [
        ("c", "u", "cb:007", 4, 1, "updated"),
        ("c", "v", "cb:007", 4, 0, "updated"),
    ]
    changes.append(("unit", "u", "cb:007", None, 1, "inserted"))
    assert (
        collect_tuples(counters.run(activity_counter_rebuild, dry_run=True)) == changes
    )
    assert collect_tuples(counters.run(activity_counter_rebuild)) == changes
    assert (
        collect_tuples(counters.run(activity_counter_rebuild), "action")
        == [("kept",)] * 3
    )
    stored = records(counters.stored("user_activity_agg"), "activity_id", "user_id")
    assert [row["aggregates"]["completedCount"] for row in stored] == [1, 0, 1] and len(
        stored[0]["agg_details"]
    ) == 2


def test_purge_removes_deleted_users_and_retains_guests(platform):
    platform.fill(
        user_account=[rows.user()],
        user_enrolments=[rows.enrolment(), rows.enrolment("gone", active=False)],
        user_consent=[rows.consent("U")],
        telemetry=[
            rows.event("m", "2024-03-01", actor_id=actor)
            for actor in ("u", "gone", "gone", "guest", None)
        ],
        cert_registry=[
            {"id": "1", "recipient": '{"id":"gone"}'},
            {"id": "2", "recipient": '{"id":"gone"'},
        ],
    )
    assert ("user_enrolments", 2, 2, 1, 1, 2) in collect_tuples(
        platform.run(deleted_user_purge)
    )
    assert collect_tuples(platform.run(deleted_user_purge, dry_run=False)) == [
        ("assessment_aggregator", 0, 0, 0, 0, 0),
        ("cert_registry", 2, 2, 1, 1, 0),
        ("telemetry", 5, 5, 2, 1, 2),
        ("user_activity_agg", 0, 0, 0, 0, 0),
        ("user_consent", 1, 0, 1, 1, 0),
        ("user_enrolments", 2, 1, 1, 1, 1),
    ]
    assert platform.run(deleted_user_purge).where("purged > 0").count() == 0
