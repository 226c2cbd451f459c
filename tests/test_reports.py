"""Tests for the output files and options of the report jobs."""

import json
from datetime import date

import pytest

from rollbook.repairs.archival import assessment_archival
from rollbook.reports.certificate_metrics import course_certificate_metrics
from rollbook.reports.collection_summary import (
    collection_summary_report,
    collection_summary_snapshot,
)
from rollbook.reports.course_metrics import (
    course_consumption_report,
    course_enrolment_report,
)
from rollbook.reports.declared_users import declared_user_report
from rollbook.reports.geo import (
    geo_district_summary,
    geo_school_report,
    geo_tenant_summary,
)
from rollbook.reports.program_snapshot import program_day_snapshot
from rollbook.reports.progress import (
    PROGRESS_LAYOUT,
    progress_report,
    progress_report_from_activity,
)
from rollbook.reports.publishing import report_publication
from rollbook.reports.responses import response_report, response_report_with_archive
from rollbook.reports.user_info import user_info_report
from rollbook.session import configured
from rollbook.sources.archive import AttemptArchive
from rollbook.users.cache import user_cache, user_cache_index
from tests import rows
from tests.support import at, read_csv, collect_tuples


@pytest.fixture
def school(platform):
    """Seed two batches of one course with one learner each, and a batch of a course with truncated hierarchy JSON."""
    exam = rows.node(
        "exam", objectType="QuestionSet", primaryCategory="Practice Question Set"
    )
    return platform.fill(
        content_catalog=[
            rows.course(
                leaves=(rows.node("lesson"), rows.node("quiz", "SelfAssess"), exam),
                optionalnodes=["exam"],
            ),
            rows.course(
                "broken",
                hierarchy='{"leafNodesCount":1',
                userconsent="No",
                name="Biology",
            ),
            rows.quiz(),
        ],
        course_batch=[
            rows.batch(enddate="2024-06-29"),
            rows.batch("008", startdate="2024-05-01"),
            rows.batch("009", "broken", enddate="2024-03-01"),
        ],
        user_enrolments=[
            rows.enrolment(contentstatus={"lesson": 2, "quiz": 1, "exam": 2}),
            rows.enrolment(
                "v",
                "008",
                completedon=at("2024-06-02"),
                certificates=[{"identifier": "x"}],
            ),
            rows.enrolment("v", "009", "broken"),
        ],
        assessment_aggregator=[
            rows.attempt(
                "best", 2.0, question=[rows.question(title='Say "hi",\nthen go')]
            ),
            rows.attempt(
                "later", 1.0, last_attempted_on=at("2024-03-01"), question=None
            ),
            rows.attempt("exam", 3.0, content_id="exam", grand_total="3"),
        ],
        user_account=[
            rows.user(framework={"board": ["State", "Other"]}),
            rows.user("v", email="v@mail.example"),
        ],
        organisation=[rows.tenant()],
        geo_location=rows.LOCATIONS,
    )


def test_progress_files_have_batch_specific_score_columns(school):
    school.run(progress_report)
    first_file, second_file = school.files("progress/*/*/*/*")
    assert (
        first_file.match("course=c/report=007_progress_20240701.csv/*")
        and "008_progress" in second_file.parent.name
    )
    (in_progress_row,), (completed_row,) = read_csv(first_file), read_csv(second_file)
    assert list(in_progress_row) == [
        *PROGRESS_LAYOUT.values(),
        "exam - Score",
        "quiz - Score",
    ]
    assert list(completed_row) == list(PROGRESS_LAYOUT.values())
    assert [
        in_progress_row[name]
        for name in ("Batch Id", "District", "Declared Board", "Enrolment Date")
    ] == [
        "BatchId_007",
        "Hill",
        "State",
        "15/01/2024",
    ]
    assert list(in_progress_row.values())[-4:] == ["33", "84%", "", "67%"]
    assert list(completed_row.values())[-4:] == ["02/06/2024", "Issued", "100", ""]
    statuses = {
        row["batchid"]: row["status"] for row in school.json("progress-status/*/*")
    }
    assert statuses == {"007": "SUCCESS", "008": "SUCCESS", "009": "FAILED"}


def test_progress_report_with_batch_filter_latest_attempts_and_custom_layout(school):
    school.run(
        progress_report,
        batch_ids="007",
        latest_attempts=True,
        layout={"total_score": "Sum", "userid": "Who"},
    )
    assert school.csv("progress/*/*/*/*") == [
        {"Sum": "67%", "Who": "u", "exam - Score": "", "quiz - Score": "34%"}
    ]


def test_counter_scores_match_exact_content_ids(school):
    counters = {
        "score:quiz": 1.0,
        "max_score:quiz": 4.0,
        "score:quiz2": 9.0,
        "max_score:quiz2": 9.0,
        "score:exam": 1.0,
    }
    key = {
        "activity_type": "Course",
        "activity_id": "c",
        "user_id": "u",
        "context_id": "cb:007",
    }
    school.fill(user_activity_agg=[key | {"aggregates": counters}]).run(
        progress_report_from_activity, batch_ids=["007"]
    )
    (learner,) = school.csv("progress/*/*/*/*")
    assert list(learner.items())[-3:] == [
        ("Total Score", "50%"),
        ("exam - Score", ""),
        ("quiz - Score", "25%"),
    ]


def test_reports_can_read_profiles_from_the_cache(spark, school):
    school.run(user_cache_index)
    user_cache(school.workspace()).update(
        spark.createDataFrame(
            [("u", '["Central","State"]')], "userid string, board string"
        )
    )
    with configured(spark, {"spark.rollbook.profile_source": "cache"}):
        school.fill(user_account=[]).run(progress_report, batch_ids="007")
    assert [
        (row["State"], row["Declared Board"]) for row in school.csv("progress/*/*/*/*")
    ] == [("North", "Central")]


def test_responses_round_trip_through_csv_and_support_whole_course(school):
    school.fill(user_enrolments=[rows.enrolment(batchid="008")])
    assert school.run(response_report, course_filter="name = 'Algebra'").count() == 0
    assert school.run(response_report, whole_course=True).count() == 3
    rows_by_attempt = {
        row["Attempt Id"]: row
        for row in school.csv("response/*/*/report=008_response_20240701.csv/*")
    }
    assert rows_by_attempt["best"]["Question Title"] == 'Say "hi",\nthen go'
    assert [
        rows_by_attempt["later"][name] for name in ("Attempted On", "Question Id")
    ] == ["2024-03-01 00:00:00", ""]


def test_live_responses_take_precedence_over_archived_responses(school):
    school.run(assessment_archival)
    school.fill(
        assessment_aggregator=[
            rows.attempt(
                "exam",
                content_id="exam",
                question=[rows.question(title="Corrected")] * 2,
            ),
            rows.attempt("new", user_id="v", batch_id="008"),
        ]
    )
    assert collect_tuples(
        school.run(response_report_with_archive),
        "attempt_id",
        "origin",
        "question_title",
    ) == [
        ("best", "archive", 'Say "hi",\nthen go'),
        ("exam", "live", "Corrected"),
        ("later", "archive", ""),
        ("new", "live", "Why?"),
    ]


def test_user_info_requires_user_consent_and_consent_enabled_course(school):
    consents = [
        rows.consent(status="REVOKED"),
        rows.consent(consumer_id="other"),
        rows.consent("v", status="active"),
    ]
    school.fill(user_consent=[*consents, rows.consent("v", object_id="broken")]).run(
        user_info_report
    )
    assert [path.parent.name for path in school.files("userinfo/*/*/*/*")] == [
        "report=007_userinfo_20240701.csv",
        "report=008_userinfo_20240701.csv",
    ]
    assert [
        (row["Email ID"], row["Consent Provided"])
        for row in school.csv("userinfo/*/*/*/*")
    ] == [("v@mail.example", "true")]
    assert [
        row["batchid"]
        for row in school.json("userinfo-status/*/*")
        if row["status"] == "FAILED"
    ] == ["009"]


def test_summary_is_published_to_dated_and_latest_paths(school):
    school.run(collection_summary_report)
    (version_dir,) = school.published("collection_summary/dated/2024-07-01")
    dated_rows = school.json(f"{version_dir.relative_to(school.output)}/*")
    assert school.published("collection_summary/latest") == [version_dir]
    assert sorted(
        (row["batchid"], row["completionuserscount"], row["timestamp"])
        for row in dated_rows
    ) == [
        (f"batch-{batchid}", completed, 1719792000000)
        for batchid, completed in (("007", 0), ("008", 1), ("009", 0))
    ]
    assert school.last_record("collection_summary_report")["records"] == 3


@pytest.mark.parametrize(
    ("selection", "batchid"),
    [
        ({"only_unexpired": True}, "batch-008"),
        ({"started_since": date(2024, 5, 1)}, "batch-008"),
        ({"course_filter": "name like 'Bio%'"}, "batch-009"),
    ],
)
def test_summary_filters_batches(school, selection, batchid):
    assert collect_tuples(
        school.run(collection_summary_report, **selection), "batchid"
    ) == [(batchid,)]


def test_daily_snapshot_overwrites_only_its_run_date(school):
    school.run(collection_summary_snapshot, run_date=date(2024, 6, 30))
    school.run(collection_summary_snapshot)
    school.fill(user_enrolments=[rows.enrolment(userid, "008") for userid in "uv"])
    snapshot_df = school.run(collection_summary_snapshot, run_date=date(2024, 7, 2))
    counts = [
        (day.day, batch, total)
        for day, batch, total in collect_tuples(
            snapshot_df, "snapshot_day", "batch_id", "total_enrolment"
        )
    ]
    assert counts == [
        (30, "batch-007", 1),
        (30, "batch-008", 1),
        (1, "batch-008", 1),
        (2, "batch-008", 2),
    ]
    rerun_df = school.fill(user_enrolments=[]).run(collection_summary_snapshot)
    assert [day.day for (day,) in collect_tuples(rerun_df, "snapshot_day")] == [
        30,
        30,
        2,
    ]


def test_republishing_a_date_fully_replaces_its_previous_output(spark, platform):
    for day, slugs in ((1, "a"), (2, "ab"), (2, "a")):
        report_df = spark.createDataFrame(
            [(day, slug, "007") for slug in slugs],
            "day int, slug string, batchid string",
        )
        platform.run(
            report_publication, name="r", rows=report_df, run_date=date(2024, 1, day)
        )
    assert [
        row["day"]
        for folder in platform.published("r/running/slug=a")
        for row in read_csv(folder)
    ] == ["1", "2"]
    assert platform.published("r/running/slug=b") == []
    assert collect_tuples(
        spark.read.json(*map(str, platform.published("r/latest")))
    ) == [("007", 2, "a")]
    assert (
        platform.published("r/dated/2024-01-01")
        != platform.published("r/dated/2024-01-02")
        == platform.published("r/latest")
    )


def test_tenants_with_same_batch_id_get_separate_reports(school):
    school.fill(
        content_catalog=[
            rows.course(),
            rows.course("d", channel="other"),
            rows.course("old", status="Retired"),
        ],
        course_batch=[rows.batch(), rows.batch(courseid="d"), rows.batch("008", "old")],
        user_enrolments=[rows.enrolment(), rows.enrolment("v", courseid="d")],
        user_consent=[
            rows.consent(),
            rows.consent("v", consumer_id="other", object_id="d"),
        ],
    ).run(user_info_report, batch_ids=["007", "008", "999"])
    statuses = {
        (row.get("courseid"), row["batchid"]): row
        for row in school.json("userinfo-status/*/*")
    }
    assert [
        [row["User UUID"] for row in read_csv(statuses[course, "007"]["file"])]
        for course in "cd"
    ] == [["u"], ["v"]]
    failures = {
        key: row["message"]
        for key, row in statuses.items()
        if row["status"] == "FAILED"
    }
    assert failures == {
        ("old", "008"): "The course is not published",
        (None, "999"): "Unknown batch",
    }


def test_archive_reads_prune_unselected_partitions(school):
    def make_attempts(score):
        overrides = {"last_attempted_on": at("2024-05-01")}
        return [
            rows.attempt(score=score),
            rows.attempt("other", score, user_id="v", batch_id="008", **overrides),
        ]

    for score in (1.0, 2.0, 2.0):
        school.fill(assessment_aggregator=make_attempts(score)).run(assessment_archival)
    unselected_files = school.files("tables/attempt_archive/rows/*/batch_id=008/**/*")
    assert len(unselected_files) == 2
    for path in unselected_files:
        path.write_text("deliberately corrupted")
    school.fill(assessment_aggregator=[])
    assert collect_tuples(
        school.run(response_report_with_archive, batch_ids="007"), "attempt_id"
    ) == [("a",)]
    assert collect_tuples(
        AttemptArchive(school.workspace()).read(iso_week=5), "total_score"
    ) == [(2,)]


def test_assessment_types_are_configurable(spark, school):
    with configured(spark, {"spark.rollbook.assessment_content_types": "Survey,Poll"}):
        assert collect_tuples(
            school.run(progress_report, batch_ids="007"), "content_scores"
        ) == [(["exam="],)]


def test_cumulative_enrolment_report_retains_earlier_dates(school):
    school.run(course_enrolment_report, run_date=date(2024, 6, 30))
    school.run(course_enrolment_report)
    school.fill(course_batch=[rows.batch()]).run(course_enrolment_report)
    cumulative_rows = [
        row
        for folder in school.published("course_enrollments/running/slug=board")
        for row in read_csv(folder)
    ]
    assert (
        sorted(row["Date"] for row in cumulative_rows)
        == ["01-07-2024"] + ["30-06-2024"] * 3
    )
    assert (
        school.csv("course-metrics/*/slug=board/report=course_enrollments/*")[-1][
            "Enrollment Count"
        ]
        == "1"
    )


def test_consumption_report_filters_by_date_range_and_partitions_by_tenant(school):
    plays = [
        ("2024-06-01 23:59:59", "007"),
        ("2024-06-01", "gone"),
        ("2024-06-02", "007"),
        ("2024-05-31", "007"),
    ]
    school.fill(
        telemetry=[
            rows.play("m", time, 90, cdata=[{"type": "batch", "id": batchid}])
            for time, batchid in plays
        ]
    )
    school.run(
        course_consumption_report, first_day=date(2024, 6, 1), last_day=date(2024, 6, 1)
    )
    for slug, name in (("board", "Algebra"), ("unknown", "")):
        (row,) = school.csv(f"course-metrics/*/slug={slug}/report=course_usage/*")
        assert (row["Date"], row["Course Name"], row["Timespent in mins"]) == (
            "2024-06-01",
            name,
            "1.5",
        )


def test_certificate_metrics_for_a_list_of_courses(school, tmp_path):
    (tmp_path / "courses.csv").write_text("note,courseid\nfirst,c\nagain,c\n")
    school.fill(
        assessment_aggregator=[
            rows.attempt(name, user_id="v", batch_id="008") for name in "ab"
        ]
    )
    school.run(course_certificate_metrics, course_list=str(tmp_path / "courses.csv"))
    (row,) = school.csv("certificate-metrics/*/*.csv")
    assert list(row.values()) == ["c", "2", "1", "1", "0", "1", "0", "0"]
    summary = school.last_record("course_certificate_metrics")
    assert (summary["batches"], summary["enrolments"]) == (2, 2)


def test_declared_details_are_written_per_provider(school):
    declaration = {"orgid": rows.TENANT, "userinfo": {"declared-ext-id": "0042"}}
    school.fill(
        user_account=[rows.user(declarations=[declaration])],
        user_consent=[rows.consent(object_type="Organisation")],
    )
    school.run(declared_user_report)
    (row,) = school.csv("declared-user-detail/*/report=BOARD.csv/*")
    assert [
        row[name] for name in ("State provided ext. ID", "State", "Block", "Cluster")
    ] == ["0042", "North", "", ""]


def test_geo_reports_are_written_per_tenant(school):
    org_locations = {
        "1": rows.locations_json(district="d1", block="b1"),
        "2": rows.locations_json(district="d2"),
        "3": "[]",
    }
    school.fill(
        organisation=[
            rows.tenant(org_id, orglocation=locations, externalid=org_id)
            for org_id, locations in org_locations.items()
        ]
    )
    for job in (geo_school_report, geo_tenant_summary, geo_district_summary):
        school.run(job)
    assert [
        (row["index"], row["School id"])
        for row in school.csv("geo-detail/*/report=board.csv/*")
    ] == [("1", "2"), ("2", "1")]
    assert school.json("geo-summary/*/report=board.json/*") == [
        {"schools": 2, "districts": 2, "blocks": 1}
    ]
    assert json.loads(
        school.files("geo-summary-district/*/report=board.json/*")[0].read_text()
    ) == [
        {"index": 1, "districtName": "Dale", "blocks": 0, "schools": 1},
        {"index": 2, "districtName": "Hill", "blocks": 1, "schools": 1},
    ]


def test_program_snapshot_reload_preserves_dates_outside_range(platform):
    def make_members(*days):
        return [
            rows.user(
                programs=[
                    {"program_id": "p", "created_at": date(2024, 1, day)}
                    for day in days
                ]
            )
        ]

    platform.fill(user_account=make_members(1, 2, 3)).run(program_day_snapshot)
    snapshot_df = platform.fill(user_account=make_members(2, 2)).run(
        program_day_snapshot, first_day=date(2024, 1, 2)
    )
    assert collect_tuples(snapshot_df, "day", "total_count") == [
        (date(2024, 1, 1), 1),
        (date(2024, 1, 2), 2),
    ]
