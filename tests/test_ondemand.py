"""Tests for request queue processing: report files, persisted results, throttling and crash recovery."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from rollbook.ondemand import serving
from rollbook.ondemand.claims import (
    ClaimRound,
    claim_requests,
    request_claim,
    request_release_stuck,
)
from rollbook.ondemand.program_consent import program_consent_decisions
from rollbook.ondemand.program_users import program_user_report
from rollbook.ondemand.rollup import store_batch_results
from rollbook.ondemand.serving import on_demand_all_reports_run, on_demand_progress_run
from rollbook.repairs.archival import assessment_archival
from rollbook.session import configured
from tests import rows
from tests.support import at, read_csv, records, collect_tuples

BATCHES = ["001", "002", "003"]


@pytest.fixture
def queue(platform):
    """Seed three batches, each with one learner from the course's tenant and one from another tenant."""
    return platform.fill(
        content_catalog=[rows.course()],
        course_batch=[rows.batch(batchid) for batchid in BATCHES],
        user_enrolments=[
            rows.enrolment(userid, batchid)
            for userid in ("own", "guest")
            for batchid in BATCHES
        ],
        user_account=[rows.user("own"), rows.user("guest", rootorgid="other")],
        user_consent=[rows.consent("own"), rows.consent("guest", consumer_id="other")],
        organisation=[
            rows.tenant(),
            rows.tenant("other", preferences='{"level":"PLAIN_DATASET"}'),
        ],
    )


def read_stored_requests(platform) -> dict[str, dict]:
    return {row["request_id"]: row for row in records(platform.stored("job_request"))}


def test_throttled_request_completes_in_later_runs_after_crash(
    spark, queue, monkeypatch
):
    queue.fill(
        job_request=[
            rows.request("first", {"batchFilter": BATCHES}),
            rows.request(
                "repeat", {"batchFilter": BATCHES}, requested_by="first", iteration=2
            ),
            rows.request("visitor", {"batchId": "002"}, requested_channel="other"),
            rows.request("unknown", {"batchId": "999"}),
            rows.request("done", {"batchId": "001"}, status="SUCCESS"),
        ]
    )
    before = read_stored_requests(queue)
    with configured(spark, {"spark.rollbook.batches_per_channel": "2"}):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(serving, "store_results", lambda *_: 1 / 0)
            queue.run(on_demand_progress_run)
        assert read_stored_requests(queue) == before

        assert collect_tuples(queue.run(on_demand_progress_run)) == [
            ("first", "first", "SUBMITTED", 0, 2, 4),
            ("repeat", "first", "SUBMITTED", 0, 2, 4),
            ("unknown", "unknown", "FAILED", 1, 0, 0),
            ("visitor", "visitor", "SUCCESS", 0, 1, 1),
        ]
        metrics = queue.last_record("request_queue")
        assert [
            metrics[name] for name in ("total", "successful", "failed", "duplicate")
        ] == [4, 1, 1, 1]
        mtime_by_path = {
            path: path.stat().st_mtime_ns
            for path in queue.files("requested-reports/**/part-*")
        }
        queue.run(on_demand_progress_run)

    after = read_stored_requests(queue)
    urls = after["first"]["download_urls"]
    expected_suffixes = [
        f"job=progress-exhaust/request=first/course=c/report={batchid}_progress_20240701.csv"
        for batchid in BATCHES
    ]
    assert (
        all(map(str.endswith, urls, expected_suffixes))
        and after["repeat"]["download_urls"] == urls
    )
    assert [Path(url) in {path.parent for path in mtime_by_path} for url in urls] == [
        True,
        True,
        False,
    ]
    assert (after["repeat"]["status"], after["repeat"]["dt_job_completed"]) == (
        "SUCCESS",
        at("2024-07-01"),
    )
    assert [
        entry["filePath"] for entry in json.loads(after["first"]["processed_batches"])
    ] == urls
    assert [
        row["User UUID"] for row in read_csv(after["visitor"]["download_urls"][0])
    ] == ["guest"]
    assert (after["unknown"]["iteration"], after["unknown"]["err_message"]) == (
        2,
        "The request names no known batch",
    )
    assert after["done"] == before["done"]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtime_by_path.items()
    )


def test_queue_is_drained_within_per_channel_limits(spark, queue):
    # The encryption keys are dummy test values.
    userinfo_fields = {
        "job_id": "userinfo-exhaust",
        "encryption_key": "k",
        "requested_by": "same person",
    }
    queue.fill(
        job_request=[
            rows.request("a", {"searchFilter": {"identifier": ["c"]}}),
            rows.request("b", {"batchId": "001"}),
            rows.request(
                "responses",
                {"batchId": "001"},
                job_id="response-exhaust",
                requested_channel="System",
            ),
            rows.request("protected", {"batchId": "001"}, **userinfo_fields),
            rows.request(
                "unprotected",
                {"batchId": "001"},
                requested_channel="other",
                **userinfo_fields,
            ),
        ],
        assessment_aggregator=[rows.attempt(user_id="guest", batch_id="001")],
    )
    with configured(
        spark,
        {
            "spark.rollbook.batches_per_channel": "3",
            "spark.rollbook.bytes_per_channel": "100",
        },
    ):
        result_df = queue.run(on_demand_all_reports_run)
    assert collect_tuples(
        result_df,
        "request_id",
        "status",
        "iteration",
        "batches_run",
        "report_rows",
        "last_pass",
    ) == [
        ("a", "SUCCESS", 0, 3, 6, 3),
        ("b", "SUCCESS", 0, 1, 2, 4),
        ("protected", "SUCCESS", 0, 1, 1, 1),
        ("responses", "SUCCESS", 0, 1, 1, 1),
        ("unprotected", "FAILED", 1, 0, 0, 0),
    ]
    after = read_stored_requests(queue)
    assert [len(read_csv(url)) for url in after["a"]["download_urls"]] == [2, 2, 2]
    assert len(queue.files("requested-reports/*/job=progress-exhaust/**/*")) == 3
    assert [
        row["User UUID"]
        for row in queue.csv("requested-reports/*/job=userinfo-exhaust/**/*")
    ] == ["own"]
    security_levels = {
        row["request_id"]: row["level"] for row in queue.json("deliveries/*/*")
    }
    assert (
        security_levels["protected"] == "TEXT_KEY_ENCRYPTED_DATASET"
        and "policy" in after["unprotected"]["err_message"]
    )


def test_response_report_can_include_archived_attempts(queue):
    queue.fill(assessment_aggregator=[rows.attempt(user_id="own", batch_id="001")]).run(
        assessment_archival
    )
    request = rows.request("a", {"batchId": "001"}, job_id="response-exhaust")
    queue.fill(assessment_aggregator=[], job_request=[request])
    queue.run(on_demand_progress_run, job_id="response-exhaust", with_archive=True)
    assert [
        row["Attempt Id"]
        for row in queue.csv("requested-reports/*/job=response-exhaust/**/*")
    ] == ["a"]
    with pytest.raises(ValueError, match="Name one or more"):
        queue.run(on_demand_progress_run, job_id="program-user-exhaust")


def test_batch_results_roll_up_and_completed_files_are_recorded(spark, queue):
    outcomes = {"failed": "FAILED", "waiting": "PROCESSING", "finished": "SUCCESS"}
    queue.fill(
        job_request=[
            rows.request(request_id, {}) for request_id in [*outcomes, "empty"]
        ]
    )
    batch_results_df = spark.createDataFrame(
        [
            (request_id, "c", batchid, status, f"{batchid} broke", f"{batchid}.csv", 5)
            for request_id, outcome in outcomes.items()
            for batchid, status in (("3", outcome), ("2", "SUCCESS"), ("1", outcome))
        ],
        ["request_id", "courseid", "batchid", "status", "message", "file", "file_size"],
    )
    assert collect_tuples(store_batch_results(queue.workspace(), batch_results_df)) == [
        ("empty", "FAILED", 1, "No data found", [], 0),
        ("failed", "FAILED", 1, "1 broke,3 broke", [], 1),
        ("finished", "SUCCESS", 0, "", ["1.csv", "2.csv", "3.csv"], 3),
        ("waiting", "SUBMITTED", 0, "", [], 1),
    ]
    processed_batches = json.loads(
        read_stored_requests(queue)["failed"]["processed_batches"]
    )
    assert processed_batches == [
        {"channel": rows.TENANT, "batchId": "2", "filePath": "2.csv", "fileSize": 5}
    ]


def test_program_reports_are_sorted_reused_and_omit_pii_when_consent_is_not_required(
    platform,
):
    def make_member(userid, program, district, day):
        membership = {
            "program_id": program,
            "pii_consent_required": program == "private",
            "created_at": date(2024, 1, day),
        }
        return rows.user(
            userid,
            programs=[membership | {"user_locations": {"district_name": district}}],
        )

    def make_request(request_id, name, operator, value, **columns):
        conditions = [{"name": name, "operator": operator, "value": value}]
        request_data = {
            "params": {
                "filters": [
                    {"table_name": "program_enrollment", "table_filters": conditions}
                ]
            }
        }
        # The encryption key is a dummy test value.
        return rows.request(
            request_id,
            request_data,
            job_id="program-user-exhaust",
            encryption_key="k",
            **columns,
        )

    platform.fill(
        user_account=[
            make_member("u", "private", "Hill", 1),
            make_member("v", "private", "Dale", 2),
            make_member("w", "open", "Hill", 3),
        ],
        user_consent=[rows.consent(object_id="private")],
        job_request=[
            make_request("private", "program_id", "=", "private"),
            make_request(
                "repeat", "program_id", "=", "private", requested_by="private"
            ),
            make_request("recent", "created_at", ">", "2024-01-02"),
            make_request("injection", "program_id", "=", "x' OR '1'='1"),
            make_request("invalid", "program_id", "like", "%"),
        ],
    ).run(program_user_report)

    after = read_stored_requests(platform)
    assert len(platform.files("requested-reports/**/*")) == 2
    assert after["repeat"]["download_urls"] == after["private"]["download_urls"]
    private_rows, recent_rows = (
        read_csv(after[request_id]["download_urls"][0])
        for request_id in ("private", "recent")
    )
    assert [
        (row["User UUID"], row["User Name(On user consent)"]) for row in private_rows
    ] == [("v", ""), ("u", "'Ana'")]
    assert [list(row.items())[:2] for row in recent_rows] == [
        [("User UUID", "w"), ("Program Name", "")]
    ]
    assert [
        (after[request_id]["status"], after[request_id]["iteration"])
        for request_id in ("injection", "invalid")
    ] == [("FAILED", 1)] * 2
    metrics = platform.last_record("program_user_report")
    assert [
        metrics[name] for name in ("total", "successful", "failed", "duplicate")
    ] == [5, 3, 2, 1]


def make_program_request(
    request_id: str, *consent_conditions: tuple, **columns
) -> dict:
    conditions_by_table = {
        "program_enrollment": [("program_id", "=", "p")],
        "user_consent": consent_conditions,
    }
    filters = [
        {
            "table_name": table,
            "table_filters": [
                dict(zip(("name", "operator", "value"), condition))
                for condition in conditions
            ],
        }
        for table, conditions in conditions_by_table.items()
    ]
    return rows.request(
        request_id,
        {"params": {"filters": filters}},
        job_id="program-user-exhaust",
        **columns,
    )


MEMBERSHIP = {
    "program_id": "p",
    "pii_consent_required": True,
    "user_locations": {"district_name": "Hill"},
}


@pytest.mark.parametrize("job_id", ["program-user-exhaust", "userinfo-exhaust"])
def test_request_without_encryption_key_fails_independently_of_its_duplicate(
    queue, job_id
):
    requests = [
        make_program_request(request_id, encryption_key=key, requested_by=request_id[0])
        for request_id, key in (("a1", ""), ("a2", None), ("b1", None), ("b2", ""))
    ]
    queue.fill(user_account=[rows.user("own", programs=[MEMBERSHIP])])
    if job_id == "userinfo-exhaust":
        requests = [
            request | {"job_id": job_id, "request_data": '{"batchId":"001"}'}
            for request in requests
        ]
        queue.fill(job_request=requests).run(on_demand_progress_run, job_id=job_id)
    else:
        assert collect_tuples(
            queue.fill(job_request=requests).run(program_user_report), "request_id"
        ) == [("a1",), ("b2",)]
    outcomes = {
        request_id: (row["status"], len(row["download_urls"]))
        for request_id, row in read_stored_requests(queue).items()
    }
    assert outcomes == {
        "a1": ("SUCCESS", 1),
        "a2": ("FAILED", 0),
        "b1": ("FAILED", 0),
        "b2": ("SUCCESS", 1),
    }


def test_retry_honours_consent_revocation_after_crash(queue, monkeypatch):
    queue.fill(
        job_request=[
            rows.request(
                "a", {"batchId": "001"}, job_id="userinfo-exhaust", encryption_key=""
            )
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(serving, "store_results", lambda *_: 1 / 0)
        queue.run(on_demand_progress_run, job_id="userinfo-exhaust")
    assert len(queue.csv("requested-reports/**/*")) == 1
    queue.fill(user_consent=[rows.consent("own", status="REVOKED")])
    assert collect_tuples(
        queue.run(on_demand_progress_run, job_id="userinfo-exhaust"),
        "status",
        "learners",
    ) == [("SUCCESS", 0)]
    assert [
        read_csv(url) for url in read_stored_requests(queue)["a"]["download_urls"]
    ] == [[]]


def test_run_claims_scheduled_requests_and_leaves_deferred_requests_unchanged(
    spark, queue, monkeypatch
):
    queue.fill(
        job_request=[
            rows.request(request_id, {"batchId": "001"}) for request_id in "abc"
        ]
    )
    before = read_stored_requests(queue)
    in_flight_statuses = []
    original_store_results = serving.store_results

    def store_results_spy(*args):
        in_flight_statuses.extend(
            collect_tuples(queue.stored("job_request"), "request_id", "status")
        )
        original_store_results(*args)

    monkeypatch.setattr(serving, "store_results", store_results_spy)
    with configured(spark, {"spark.rollbook.batches_per_channel": "1"}):
        queue.run(on_demand_progress_run)
    assert in_flight_statuses == [
        ("a", "PROCESSING"),
        ("b", "SUBMITTED"),
        ("c", "SUBMITTED"),
    ]
    assert [
        request_id
        for request_id, row in read_stored_requests(queue).items()
        if row != before[request_id]
    ] == ["a"]


def test_exactly_one_concurrent_run_claims_a_request(queue):
    workspace = queue.fill(
        job_request=[rows.request("a", {}), rows.request("nameless", {}, job_id=None)]
    ).workspace()
    claim_rounds = {f"run {index}": ClaimRound(workspace) for index in range(3)}
    with ThreadPoolExecutor() as pool:
        claims_per_run = pool.map(
            lambda run_id: records(
                claim_requests(
                    claim_rounds[run_id], run_id, at("2024-07-01"), None, None
                )
            ),
            claim_rounds,
        )
        (claim,) = [row for run_claims in claims_per_run for row in run_claims]
    assert (
        read_stored_requests(queue)["a"].items() >= claim.items()
        and claim["status"] == "PROCESSING"
    )


def test_stuck_requests_are_released_one_day_after_claim(queue, monkeypatch):
    submission_fields = {"dt_job_submitted": at("2024-01-01")}
    requests = [
        rows.request(name, {}, job_id=name, **submission_fields)
        for name in ("stuck", "edge")
    ]
    queue.fill(
        job_request=[
            *requests,
            rows.request("foreign", {}, status="PROCESSING", iteration=2),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ClaimRound, "store", lambda *_: 1 / 0)
        queue.run(request_claim, job_ids=["stuck"], time=at("2024-06-29 23:59:59"))
    assert collect_tuples(
        queue.run(request_claim, time=at("2024-06-30")), "request_id"
    ) == [("edge",)]
    assert collect_tuples(queue.run(request_release_stuck, now=at("2024-07-01"))) == [
        ("stuck", "stuck", 1, True)
    ]
    released_df = queue.run(request_release_stuck, now=at("2024-07-02 00:00:01"))
    assert collect_tuples(released_df, "request_id", "iteration", "will_retry") == [
        ("edge", 1, True),
        ("foreign", 3, False),
    ]


def test_consent_decisions_apply_per_request_filters(platform):
    def make_request(request_id, *conditions):
        return make_program_request(request_id, *conditions, encryption_key="")

    withdrawn_fields = {
        "consumer_id": "other",
        "status": None,
        "last_updated_on": at("2024-02-03"),
    }
    decisions_df = platform.fill(
        user_account=[rows.user(programs=[MEMBERSHIP] * 2)],
        user_consent=[
            rows.consent(object_id="p"),
            rows.consent(object_id="p", **withdrawn_fields),
        ],
        job_request=[
            make_request("own", ("consumer_id", "=", rows.TENANT)),
            make_request("any", ("object_id", ">=", "p")),
            make_request("quoted", ("status", "=", "x' OR '1'='1")),
            make_request("invalid", ("expiry", "=", "")),
            make_request("missing"),
        ],
    ).run(program_consent_decisions)
    assert collect_tuples(decisions_df) == [
        ("any", "u", "p", "withdrawn", "other", "03/02/2024"),
        ("own", "u", "p", "granted", rows.TENANT, ""),
        ("quoted", "u", "p", "none", "", ""),
    ]
    names = [
        row["User Name(On user consent)"]
        for row in platform.csv("program-consent-reports/**/*")
    ]
    assert names == ["", "", "'Ana'", "'Ana'", "", ""]
    assert {
        row["request_id"] for row in platform.json("program-consent-refusals/*/*")
    } == {"invalid", "missing"}
