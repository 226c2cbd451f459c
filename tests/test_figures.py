"""Tests for request queue, usage, account and module metrics against hand-computed results."""

import json
from datetime import date
from rollbook.ondemand.throttle import request_channel_throttle
from rollbook.ondemand.validation import request_security_policy
from rollbook.reports.module_progress import module_progress_report
from rollbook.telemetry.monitoring import telemetry_arrival_counts
from rollbook.telemetry.usage import content_play_sessions, content_ratings
from rollbook.users.accounts import user_framework_index, user_org_resolution
from tests import rows
from tests.support import at, collect_tuples


def test_module_progress_is_truncated_and_null_without_completed_count(platform):
    def make_module(identifier, leaf_count, **fields):
        defaults = {
            "visibility": "default",
            "mimeType": "application/vnd.content-collection",
        }
        return rows.node(
            identifier, "COURSE", leafNodesCount=leaf_count, **defaults | fields
        )

    modules = [
        make_module("m", 3),
        make_module("m", 2),
        make_module("empty", None),
        make_module("new", 1),
        make_module("unit", 1, visibility="Parent"),
    ]
    trees = {
        "c": make_module("c", 100, children=modules),
        "flat": make_module("flat", 2),
    }
    counts = {"c": 29, "m": 2, "empty": 0, "flat": 5}
    platform.fill(
        content_catalog=[
            rows.course(name, hierarchy=json.dumps(tree))
            for name, tree in trees.items()
        ],
        course_batch=[rows.batch(courseid=name) for name in trees],
        user_activity_agg=[
            rows.activity(activity_id=name, agg={"completedCount": count})
            for name, count in counts.items()
        ]
        + [
            rows.activity("v", activity_id="flat"),
            rows.activity(context_id="cb:unknown"),
        ],
    )
    assert collect_tuples(platform.run(module_progress_report).drop("batchid")) == [
        ("u", "c", "empty", 29, 100),
        ("u", "c", "m", 29, 66),
        ("u", "c", "new", 29, None),
        ("u", "flat", "", 100, None),
        ("v", "flat", "", None, None),
    ]


def test_channel_is_throttled_at_file_count_or_size_limit(platform):
    def make_request(request_id, file_sizes, **columns):
        return rows.request(
            request_id,
            {},
            processed_batches=json.dumps([{"fileSize": size} for size in file_sizes]),
            **columns
        )

    requests = [
        make_request("many", [None, -5] * 16, requested_channel=None),
        make_request("early", [2**30 - 1], dt_job_submitted=at("2024-01-01")),
        make_request("a undated", [1, 0]),
        make_request("huge", [2**40], job_id="other"),
    ]
    files_df = (
        platform.fill(job_request=requests)
        .run(request_channel_throttle)
        .drop("batchid")
    )
    assert collect_tuples(files_df) == [
        ("a undated", 1, 1, 1, 2**30 - 1, True),
        ("a undated", 2, 0, 2, 2**30, False),
        ("early", 1, 2**30 - 1, 0, 0, True),
        ("huge", 1, 2**40, 0, 0, True),
        *(
            ("many", prior_files + 1, 0, prior_files, 0, prior_files < 30)
            for prior_files in range(32)
        ),
    ]


def test_job_security_level_overrides_tenant_level_unless_empty(platform):
    job_levels = {
        "userinfo-exhaust": {"level": "PUBLIC_KEY_ENCRYPTED_DATASET"},
        "progress-exhaust": {"level": ""},
    }
    policy = json.dumps(
        {"level": "PLAIN_DATASET", "job": job_levels, "piiFields": ["phone", "EMAIL"]}
    )
    channels = (rows.TENANT, "lax", "unknown")
    platform.fill(
        organisation=[rows.tenant(), rows.tenant("lax", preferences=policy)],
        job_request=[
            rows.request(name, {}, job_id="userinfo-exhaust", requested_channel=name)
            for name in channels
        ]
        + [
            rows.request("progress", {}, requested_channel="lax"),
            rows.request("given up", {}, iteration=3),
        ],
    )
    assert collect_tuples(platform.run(request_security_policy)) == [
        ("lax", "PUBLIC_KEY_ENCRYPTED_DATASET", ["email", "username"], False),
        ("progress", "PLAIN_DATASET", [], True),
        (rows.TENANT, "TEXT_KEY_ENCRYPTED_DATASET", [], True),
        ("unknown", "", ["email", "phone", "username"], False),
    ]


def test_only_positive_numeric_ratings_are_counted(platform):
    events = [
        rows.event("m", "2024-03-01", "FEEDBACK", {"rating": rating})
        for rating in (4, 4, 2.5, 0, -1, "good", None)
    ]
    events += [
        events[0] | {"object_id": None},
        events[0] | {"eid": "feedback"},
        events[0] | {"edata": '{"rating":4'},
    ]
    assert collect_tuples(platform.fill(telemetry=events).run(content_ratings)) == [
        ("quiz", 3, 10.5, 3.5)
    ]


def test_play_sessions_exclude_author_previews(platform):
    events = [rows.play("m", "2024-03-01", seconds) for seconds in (60, 60, -5)]
    events += [
        events[0] | {"pdata_pid": "creation-portal"},
        rows.play("m", "2024-03-01", None, object_id=None, pdata_id=None),
    ]
    assert collect_tuples(
        platform.fill(telemetry=events).run(content_play_sessions)
    ) == [
        ("", "", 1, 0),
        ("quiz", "lms.app", 3, 115),
    ]


def test_arrival_counts_are_grouped_by_local_date(platform):
    event_times = (
        "2024-03-01 18:30",
        "2024-03-01 18:29:59",
        "2024-02-29 18:29:59",
        "2024-03-02 18:30",
    )
    events = [
        rows.event("m", time, syncts=at("2024-03-01 18:30")) for time in event_times
    ]
    events += [
        events[0] | {"ets": None, "eid": None, "mid": None},
        rows.play("m", "2024-03-01 18:29:59"),
    ]
    assert collect_tuples(
        platform.fill(telemetry=events).run(telemetry_arrival_counts)
    ) == [
        (date(2024, 3, 1), "summary", 1, 1, 0, 0, 0, 0, 1),
        (date(2024, 3, 2), "telemetry", 5, 1, 1, 1, 1, 1, 1),
    ]


def test_org_resolution_falls_back_to_root_organisation(platform):
    def make_member(userid, is_deleted, **columns):
        memberships = [
            {"organisationid": rows.TENANT, "isdeleted": False},
            {"organisationid": "s", "isdeleted": is_deleted},
        ]
        return rows.user(userid, memberships=memberships * 2, **columns)

    users = [
        make_member("u", False),
        make_member("v", None),
        make_member("rootless", False, rootorgid=None),
        rows.user("alone"),
    ]
    assert collect_tuples(
        platform.fill(user_account=users, organisation=[rows.tenant()]).run(
            user_org_resolution
        )
    ) == [
        ("u", "s", "sub", None, "Board"),
        ("v", rows.TENANT, "root_only", "Board", "Board"),
    ]


def test_framework_index_explodes_boards_and_frameworks_without_dropping_users(
    platform,
):
    framework = {
        "board": ["b", "b"],
        "id": [],
        "medium": ["Ürdu", "Hindi"],
        "subject": [],
        "gradelevel": ["2"],
    }
    index_df = platform.fill(
        user_account=[rows.user(framework=framework), rows.user("v")]
    ).run(user_framework_index)
    assert collect_tuples(index_df) == [
        ("u", "b", None, '["Ürdu","Hindi"]', "[]", None)
    ] * 2 + [("v", *[None] * 5)]
