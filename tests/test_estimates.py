"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from rollbook.insights.overlap import approx_course_overlap
from rollbook.sqltext import load_sql
from rollbook.telemetry.sketches import (
    approx_active_learners,
    approx_busiest_contents,
    approx_play_time_quantiles,
)
from tests.support import at, query, records, collect_tuples


@pytest.fixture(params=["large", "rough"])
def folder(request, samples) -> str:
    return (
        str(samples / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue("rough_tables")
    )


def test_active_learner_estimates_are_within_error_bounds(spark, folder):
    _, exact = query(
        folder,
        """SELECT object_rollup_l1, period, count(*), count(DISTINCT actor_id)
           FROM telemetry, unnest([strftime(ets, '%Y-%m'), 'all']) AS periods(period)
           WHERE actor_type = 'User' AND actor_id IS NOT NULL AND ets IS NOT NULL AND object_rollup_l1 <> ''
           GROUP BY ALL""",
    )
    estimated = {
        row[:3]: row[3] for row in collect_tuples(approx_active_learners(spark, folder))
    }
    assert set(estimated) == {row[:3] for row in exact}
    errors = [(abs(estimated[row[:3]] - row[3]), row[3]) for row in exact]
    assert all(error <= max(3, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(2, 0.05 * exact_count) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_active_learner_estimates_merge_stored_sketches(platform):
    def make_events(day, users):
        return [
            {
                "actor_id": f"u{user}",
                "actor_type": "User",
                "object_rollup_l1": "c",
                "ets": at(day),
            }
            for user in users
        ]

    platform.fill(telemetry=make_events("2024-03-31", range(20_000))).run(
        approx_active_learners
    )
    platform.fill(telemetry=2 * make_events("2024-04-01", range(10_000, 30_000)))
    for _ in range(2):
        result = records(
            platform.run(approx_active_learners, first_day=date(2024, 4, 1)), "period"
        )
    assert [(row["period"], row["events"]) for row in result] == [
        ("2024-03", 20_000),
        ("2024-04", 40_000),
        ("all", 60_000),
    ]
    assert [row["learners"] for row in result] == pytest.approx(
        [20_000, 20_000, 30_000], rel=0.05
    )


def test_play_time_quantiles_are_within_rank_error_bounds(spark, folder):
    _, exact = query(
        folder,
        f"""SELECT coalesce(object_rollup_l1, ''), coalesce(pdata_id, ''), list(time_spent ORDER BY time_spent)
            FROM ({load_sql("plans/plays")}) WHERE time_spent >= 0 GROUP BY ALL""",
    )
    play_times = {row[:2]: row[2] for row in exact}
    result = records(approx_play_time_quantiles(spark, folder))
    assert len(result) == len(play_times)
    for row in result:
        values = play_times[row["courseid"], row["pdata_id"]]
        assert (row["plays"], row["longest"]) == (len(values), values[-1])
        assert values[0] <= row["p50"] <= row["p90"] <= row["p99"] <= values[-1]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                bisect_left(values, row[column]) <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                bisect_right(values, row[column]) >= (quantile - 0.01) * len(values) - 1
            )


def check_busiest_contents(spark, data_dir):
    _, exact = query(
        data_dir,
        """SELECT coalesce(channel, '') AS tenant, object_id, sum(count(*)) OVER (PARTITION BY tenant), count(*)
           FROM telemetry WHERE object_id IS NOT NULL GROUP BY tenant, object_id""",
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(approx_busiest_contents(spark, data_dir))
    }
    assert {row[:3] for row in exact if row[3] >= 0.005 * row[2]} <= set(estimated)
    assert set(estimated) <= {row[:3] for row in exact if row[3] >= 0.003 * row[2]}
    assert all(
        abs(estimated[row[:3]] - row[3]) <= 0.002 * row[2]
        for row in exact
        if row[:3] in estimated
    )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, folder):
    check_busiest_contents(spark, folder)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark, platform):
    contents = [f"rare{i}" if i % 3 else f"busy{i % 150}" for i in range(90_000)]
    check_busiest_contents(
        spark,
        str(platform.fill(telemetry=[{"object_id": name} for name in contents]).data),
    )


def check_overlap(spark, data_dir):
    users_by_course = defaultdict(set)
    for course, user in query(
        data_dir, "SELECT courseid, userid FROM user_enrolments WHERE active"
    )[1]:
        users_by_course[course].add(user)
    exact = {
        (a, b): len(users_by_course[a] & users_by_course[b])
        / len(users_by_course[a] | users_by_course[b])
        for a, b in combinations(sorted(users_by_course), 2)
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_course_overlap(spark, data_dir))
    }
    similar_pairs = [pair for pair, jaccard in exact.items() if jaccard >= 0.06]
    assert similar_pairs and sum(
        pair in estimated for pair in similar_pairs
    ) >= 0.95 * len(similar_pairs)
    for (a, b), (size_a, size_b, jaccard) in estimated.items():
        assert (size_a, size_b) == (len(users_by_course[a]), len(users_by_course[b]))
        assert exact[a, b] >= 0.01 and abs(jaccard - exact[a, b]) <= 0.02


def test_course_overlap_estimates_are_within_error_bounds(spark, folder):
    check_overlap(spark, folder)


def test_course_overlap_is_accurate_when_cardinality_exceeds_sketch_size(
    spark, platform
):
    users_by_course = {
        "a": range(30_000),
        "b": range(20_000, 50_000),
        "c": range(27_000, 30_000),
        "d": range(29_000),
    }
    enrolments = [
        {"userid": f"u{user}", "courseid": course, "batchid": "b", "active": True}
        for course, users in users_by_course.items()
        for user in users
    ]
    check_overlap(spark, str(platform.fill(user_enrolments=enrolments).data))
