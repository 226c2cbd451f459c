"""Tests for insight jobs against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from rollbook.insights.engagement import cohort_weekly_retention, effort_to_completion
from rollbook.insights.outcomes import assessment_outcomes
from rollbook.insights.participation import (
    consent_coverage,
    content_dropoff,
    course_funnel_by_place,
    school_participation,
)
from rollbook.insights.questions import question_item_analysis, response_option_shares
from rollbook.insights.scores import batch_leaderboard, latest_attempt_scores
from tests import rows
from tests.support import at, collect_tuples

COMPLETED_FIELDS = {"completedon": at("2024-03-01")}


def test_latest_attempt_scores_include_best_score(platform):
    attempts = [
        rows.attempt("a", 3.0, last_attempted_on=None),
        rows.attempt("b", 1.0),
        rows.attempt("c", 2.0),
        rows.attempt("d", None, content_id="exam"),
        rows.attempt("e", 1.0, user_id="v", total_max_score=0.0),
    ]
    assert collect_tuples(
        platform.fill(assessment_aggregator=attempts).run(latest_attempt_scores)
    ) == [
        ("u", "c", "007", "exam", "d", None, 1, None, 1, 6, "17%"),
        ("u", "c", "007", "quiz", "b", 1, 3, 3, 1, 6, "17%"),
        ("v", "c", "007", "quiz", "e", 1, 1, 1, 1, 0, ""),
    ]


def test_leaderboard_returns_top_ten_with_ties_broken_by_attempts_and_id(platform):
    users = "abcdefghijkl"
    extra_attempts = [
        rows.attempt("again", 1.0, user_id="a"),
        rows.attempt(user_id="l", content_id="exam"),
        rows.attempt("x", None, user_id="b"),
    ]
    platform.fill(
        user_enrolments=[
            rows.enrolment(userid, active=userid != "c") for userid in users
        ],
        assessment_aggregator=[rows.attempt(user_id=userid) for userid in users]
        + extra_attempts,
    )
    actual = collect_tuples(
        platform.run(batch_leaderboard),
        "place",
        "userid",
        "score",
        "contents",
        "attempts",
    )
    assert actual == [
        (1, "l", 4, 2, 2),
        *((rank, userid, 2, 1, 1) for rank, userid in enumerate("bdefghijk", 2)),
    ]


def test_outcomes_compare_first_and_best_attempts(platform):
    exam = rows.node("exam", objectType="QuestionSet", primaryCategory="Exam")
    scores = [
        ("u", "a", 1.0, 4.0),
        ("u", "b", 3.0, 4.0),
        ("v", "a", 4.0, 4.0),
        ("v", "b", 9.0, 0.0),
        ("left", "a", 0.0, 4.0),
    ]
    platform.fill(
        content_catalog=[rows.course(leaves=(rows.node("quiz", "SelfAssess"), exam))],
        course_batch=[rows.batch()],
        user_enrolments=[
            rows.enrolment(userid, active=userid != "left")
            for userid in ("u", "v", "w", "left")
        ],
        assessment_aggregator=[
            rows.attempt(attempt_id, score, user_id=user, total_max_score=max_score)
            for user, attempt_id, score, max_score in scores
        ],
    )
    assert collect_tuples(platform.run(assessment_outcomes, categories=["Exam"])) == [
        ("c", "007", "exam", 3, 0, 0, 0, None, None, None),
        ("c", "007", "quiz", 3, 3, 2, 1, 62.5, 87.5, 87.5),
    ]


def test_item_analysis_uses_first_answers_of_first_attempts(platform):
    def make_answer(identifier, score, seconds=None, **fields):
        return rows.question(
            identifier, score=score, duration=seconds and Decimal(seconds), **fields
        )

    attempts = [
        rows.attempt(
            "b",
            question=[
                make_answer("q", 1.0, 2),
                make_answer("q", 0.0),
                make_answer("r", 0.5),
                make_answer(None, 1.0),
            ],
        ),
        rows.attempt("a", last_attempted_on=None, question=[make_answer("q", 0.0)]),
        rows.attempt(
            user_id="v",
            question=[
                make_answer("q", None),
                make_answer("q", 0.0, 5),
                make_answer("s", 1.0, max_score=0.0),
            ],
        ),
    ]
    assert collect_tuples(
        platform.fill(assessment_aggregator=attempts).run(question_item_analysis)
    ) == [
        ("quiz", "q", 2, 0.5, 0.5, 0, 3.5),
        ("quiz", "r", 1, 0, None, 1, None),
    ]


def test_option_shares_count_multi_select_and_skipped_answers(platform):
    questions = [
        rows.question(resvalues=[{"1": "x"}, {"1": "x", "2": "y"}]),
        rows.question(resvalues=[{"1": "x"}], score=0.0),
        *[rows.question(resvalues=[None], score=None)] * 2,
        rows.question(type="MCQ"),
        rows.question(None),
    ]
    assert collect_tuples(
        platform.fill(assessment_aggregator=[rows.attempt(question=questions)]).run(
            response_option_shares
        )
    ) == [
        ("quiz", "q", "", 2, 1, 0.5, None),
        ("quiz", "q", "1", 2, 1, 0.5, 0.5),
        ("quiz", "q", "2", 1, 1, 0.25, 1),
    ]


def test_funnel_rolls_up_from_district_to_course(platform):
    platform.fill(
        geo_location=rows.LOCATIONS,
        user_account=[rows.user(), rows.user("v", profilelocation=None)],
        user_enrolments=[
            rows.enrolment(contentstatus={"lesson": 1}),
            rows.enrolment(batchid="008", **COMPLETED_FIELDS),
            rows.enrolment("v", certificates=[{}]),
            rows.enrolment("unknown"),
        ],
        assessment_aggregator=[rows.attempt("a"), rows.attempt("b")],
    )
    assert collect_tuples(platform.run(course_funnel_by_place).drop("courseid")) == [
        ("course", "", "", 3, 1, 1, 1, 1, 2),
        ("district", "", "", 1, 0, 0, 0, 1, 1),
        ("district", "North", "Hill", 2, 1, 1, 1, 0, 1),
        ("state", "", "", 1, 0, 0, 0, 1, 1),
        ("state", "North", "", 2, 1, 1, 1, 0, 1),
    ]


def test_schools_with_equal_completions_share_a_rank(platform):
    school_fields = {
        "organisationtype": "2",
        "orglocation": rows.locations_json(district="d1"),
    }
    memberships = [
        {"organisationid": org_id, "isdeleted": None if org_id == "c" else False}
        for org_id in "aabc"
    ]
    platform.fill(
        geo_location=rows.LOCATIONS,
        organisation=[
            *(rows.tenant(org_id, **school_fields) for org_id in "abc"),
            rows.tenant("closed", status=0, **school_fields),
        ],
        user_account=[
            rows.user(memberships=memberships),
            rows.user("v", memberships=memberships[:1]),
        ],
        user_enrolments=[
            rows.enrolment(**COMPLETED_FIELDS),
            rows.enrolment(batchid="008"),
            rows.enrolment("v", active=False),
        ],
    )
    assert collect_tuples(platform.run(school_participation)) == [
        ("a", "d1", 2, 1, 2, 1, 0.5, 1),
        ("b", "d1", 1, 1, 2, 1, 0.5, 1),
        ("c", "d1", 0, 0, 0, 0, None, 3),
    ]


def test_consent_expiring_at_start_of_run_date_counts_as_expired(platform):
    platform.fill(
        content_catalog=[
            rows.course(userconsent="YES"),
            rows.course("open", userconsent="No"),
        ],
        user_enrolments=[
            *map(rows.enrolment, "abcde"),
            rows.enrolment(courseid="open"),
        ],
        user_consent=[
            rows.consent("a", status="Active"),
            rows.consent("b", expiry=at("2024-07-01 00:00:01")),
            rows.consent("c", expiry=at("2024-07-01")),
            rows.consent("d", status=None),
            rows.consent("e", consumer_id="other"),
        ],
    )
    assert collect_tuples(platform.run(consent_coverage)) == [
        ("c", "007", 5, 2, 1, 1, 1)
    ]


def test_dropoff_orders_leaf_nodes_by_first_occurrence(platform):
    platform.fill(
        content_catalog=[rows.course(hierarchy='{"leafNodes":["a",null,"a","b","z"]}')],
        user_enrolments=[
            rows.enrolment(contentstatus={"a": 2, "b": None}, lastreadcontentid="b"),
            rows.enrolment(
                "v",
                "008",
                contentstatus={"b": 2},
                lastreadcontentid="b",
                **COMPLETED_FIELDS
            ),
            rows.enrolment("w"),
        ],
    )
    expected = [
        ("c", "a", 1, 1, 1, 0, 2),
        ("c", "b", 4, 2, 1, 1, -1),
        ("c", "z", 5, 0, 0, 0, 2),
    ]
    assert collect_tuples(platform.run(content_dropoff)) == expected


def test_retention_counts_weeks_from_monday_of_first_enrolment_week(platform):
    event_times = (
        "2024-01-14 23:59:59",
        "2024-01-22",
        "2024-01-28 23:59:59",
        "2024-02-05",
    )
    platform.fill(
        user_enrolments=[
            *map(rows.enrolment, "uv"),
            rows.enrolment(batchid="008", enrolled_date=at("2024-02-01")),
            rows.enrolment("w", enrolleddate="soon"),
        ],
        telemetry=[
            *(rows.event("m", time) for time in event_times),
            rows.event("m", "2024-01-16", actor_type="System"),
        ],
    )
    expected = [
        ("c", date(2024, 1, 15), week, 2, learners, learners / 2)
        for week, learners in ((0, 0), (1, 1), (3, 1))
    ]
    assert collect_tuples(platform.run(cohort_weekly_retention)) == expected


def test_effort_counts_distinct_plays_between_enrolment_and_completion(platform):
    enrolment_times = {
        "u": "2024-02-28",
        "v": "2024-02-29 12:00",
        "backwards": "2024-03-02",
    }
    plays = [
        ("2024-02-28", 60),
        ("2024-02-28", 60),
        ("2024-03-01", 120),
        ("2024-03-01 00:00:01", 600),
        ("2024-02-29", -60),
    ]
    platform.fill(
        user_enrolments=[
            rows.enrolment(userid, enrolled_date=at(time), **COMPLETED_FIELDS)
            for userid, time in enrolment_times.items()
        ],
        telemetry=[rows.play(None, time, seconds) for time, seconds in plays],
    )
    assert collect_tuples(platform.run(effort_to_completion)) == [
        ("c", 2, 1, 1.25, 1.5)
    ]
