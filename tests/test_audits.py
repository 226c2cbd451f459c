"""Tests for audits against hand-computed findings. Malformed JSON in this module is intentional."""

import json

from rollbook.audits.drift import (
    attempt_event_drift,
    attempt_total_drift,
    completed_count_drift,
    score_source_drift,
)
from rollbook.audits.hierarchies import hierarchy_leaf_audit, hierarchy_nodes
from rollbook.audits.references import (
    certificate_registry_audit,
    dangling_reference_audit,
)
from tests import rows
from tests.support import at, collect_tuples


def test_leaf_audit_compares_declared_and_actual_leaves(platform):
    children = [
        rows.node("b"),
        rows.node("empty", children=[]),
        rows.node("unit", children=[rows.node("q", "SelfAssess")] * 2),
    ]
    tree = json.dumps(
        rows.node(
            "c", leafNodes=["b", "gone", None, "gone", "empty"], children=children
        )
    )
    platform.fill(
        content_catalog=[
            rows.course(hierarchy=tree),
            rows.course("cut", hierarchy=tree[:-1]),
            rows.quiz(),
        ],
        user_enrolments=[
            rows.enrolment(),
            rows.enrolment("v", completedon=at("2024-02-01")),
            rows.enrolment("w", active=None),
        ],
    )
    assert collect_tuples(platform.run(hierarchy_leaf_audit)) == [
        ("c", True, None, 2, ["q"], ["empty", "gone"], ["q"], 1),
        ("cut", False, None, 0, [], [], [], 0),
    ]


def test_hierarchy_parsing_handles_deep_nesting_and_rejects_nan(platform):
    deep_json = (
        '{"name":"a \\"[b\\"","children":[' * 6000
        + '{"identifier":"leaf","size":1.5e3,"free":true}'
        + "]}" * 6000
    )
    invalid_json = '{"leafNodesCount":NaN,"children":[{"identifier":"leaf"}]}'
    platform.fill(
        content_catalog=[
            rows.course(hierarchy=deep_json),
            rows.course("nan", hierarchy=invalid_json),
        ]
    )
    nodes = collect_tuples(
        platform.run(hierarchy_nodes), "courseid", "depth", "node_id", "descendants"
    )
    assert nodes == [
        ("c", depth, "leaf" if depth == 6000 else None, 6000 - depth)
        for depth in range(6001)
    ]
    assert collect_tuples(
        platform.run(hierarchy_leaf_audit), "readable", "actual_count"
    ) == [(False, 0), (True, 1)]


def test_score_drift_compares_best_scores_with_counters(platform):
    best_scores = {"same": 2.0, "low": 2.0, "high": 2.0, "lost": 0.0, "unscored": None}
    counters = {
        "score:same": 2.0,
        "score:low": 1.0,
        "score:high": 2.5,
        "score:unscored": 1.0,
        "score:null": None,
    }
    platform.fill(
        assessment_aggregator=[rows.attempt("worse", 1.0, content_id="same")]
        + [
            rows.attempt(score=score, content_id=content_id)
            for content_id, score in best_scores.items()
        ],
        user_activity_agg=[
            rows.activity(
                aggregates=counters | {"max_score:lost": 3.0}, agg={"score:lost": 0}
            ),
            rows.activity(context_id="007", aggregates={"score:lost": 0.0}),
        ],
    )
    assert collect_tuples(
        platform.run(score_source_drift),
        "content_id",
        "attempt_score",
        "counter_score",
        "finding",
    ) == [
        ("high", 2, 2.5, "counter_higher"),
        ("lost", 0, None, "no_counter"),
        ("low", 2, 1, "counter_lower"),
        ("unscored", None, 1, "no_attempt"),
    ]


def test_completed_count_drift_compares_counters_with_status_maps(platform):
    counts = {"same": 1, "low": 0, "high": 2, "null": None}
    content_status = {"lesson": 2, "quiz": 1, "removed": 2}
    platform.fill(
        content_catalog=[rows.course()],
        user_enrolments=[
            rows.enrolment(userid, contentstatus=content_status)
            for userid in (*counts, "lost")
        ]
        + [
            rows.enrolment("new"),
            rows.enrolment("left", active=False, contentstatus=content_status),
        ],
        user_activity_agg=[
            rows.activity(userid, agg={"completedCount": count})
            for userid, count in counts.items()
        ],
    )
    assert collect_tuples(platform.run(completed_count_drift)) == [
        ("c", "007", 6, 2, 1, 1)
    ]


def test_total_drift_compares_totals_with_question_scores_and_grand_total(platform):
    questions = {
        "question": [
            rows.question(score=0.1),
            rows.question(score=0.2, max_score=2.0),
            None,
        ]
    }
    attempts = [
        rows.attempt("sound", 0.3, **questions),
        rows.attempt("unscored", None, **questions),
        rows.attempt("misprinted", 0.3, grand_total="3/3", **questions),
        rows.attempt("bare", question=None),
    ]
    assert collect_tuples(
        platform.fill(assessment_aggregator=attempts).run(attempt_total_drift)
    ) == [("quiz", 4, 1, 1, 1, 1)]


def test_event_drift_compares_stored_attempts_with_events(platform):
    stored_scores = {"same": 1.0, "low": 0.0, "high": 2.0, "null": None}
    platform.fill(
        content_catalog=[rows.quiz()],
        assessment_aggregator=[
            rows.attempt(attempt_id, score)
            for attempt_id, score in stored_scores.items()
        ],
        telemetry=[
            rows.answer("m", day, score=score, attempt_id=attempt_id)
            for attempt_id in (*stored_scores, "lost", "")
            for day, score in (("2024-03-02", 1), ("2024-03-01", 5))
        ],
    )
    assert dict(
        collect_tuples(platform.run(attempt_event_drift), "attempt_id", "finding")
    ) == {
        "high": "stored_higher",
        "lost": "not_stored",
        "low": "stored_lower",
        "null": "unscored",
    }


def test_certificate_audit_reports_first_matching_finding(platform):
    def make_registry_row(identifier, **columns):
        return {
            "id": identifier,
            "related": '{"courseId":"c","batchId":"007"}',
            "recipient": '{"id":"u"}',
        } | columns

    certificates = [
        {"identifier": cert_id}
        for cert_id in ("ok", "revoked", "broken", "stray", "", None)
    ]
    platform.fill(
        user_enrolments=[
            rows.enrolment(certificates=certificates, issued_certificates=certificates),
            rows.enrolment("v", certificates=certificates[:1]),
        ],
        cert_registry=[
            make_registry_row("ok"),
            make_registry_row("revoked", isrevoked=True, recipient=None),
            make_registry_row("broken", recipient='{"id":"u"'),
            make_registry_row("unused", isrevoked=True),
        ],
    )
    assert collect_tuples(platform.run(certificate_registry_audit)) == [
        ("broken", 1, "mismatch"),
        ("ok", 2, "ok"),
        ("revoked", 1, "revoked"),
        ("stray", 1, "not_registered"),
        ("unused", 0, "not_listed"),
    ]


def test_dangling_references_are_counted_by_row_and_by_key(platform):
    platform.fill(
        content_catalog=[rows.course()],
        course_batch=[rows.batch()],
        user_account=[rows.user(), rows.user("v", rootorgid=None)],
        user_enrolments=[
            rows.enrolment(),
            rows.enrolment("U", active=False),
            rows.enrolment("U", courseid="gone"),
        ],
        assessment_aggregator=[rows.attempt(), rows.attempt(batch_id="008")],
    )
    assert collect_tuples(platform.run(dangling_reference_audit)) == [
        ("attempt_content", 2, 2, 1),
        ("attempt_enrolment", 2, 1, 1),
        ("consent_user", 0, 0, 0),
        ("enrolment_batch", 3, 1, 1),
        ("enrolment_course", 3, 1, 1),
        ("enrolment_user", 3, 2, 1),
        ("user_root_org", 1, 1, 1),
    ]
