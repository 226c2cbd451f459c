"""Tests that evaluate models on holdout data or against an exact reference fit."""

from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from rollbook.models.completion import completion_prediction, score_open_enrolments
from rollbook.models.difficulty import question_difficulty_model
from rollbook.models.recommendations import course_recommendations
from rollbook.models.segments import learner_segments
from rollbook.sqltext import load_sql
from tests.support import assert_matches_sql, at, query, records, collect_tuples


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_completion_prediction_beats_baselines_on_holdout_users(spark, samples):
    predictions = pd.DataFrame(
        records(completion_prediction(spark, str(samples / "sf0.1")))
    )
    holdout = predictions[predictions.holdout]
    base_rate = predictions[~predictions.holdout].completed.mean()
    assert len(holdout) >= 2000 and predictions.probability.between(0, 1).all()
    assert area_under_curve(holdout.probability, holdout.completed) > area_under_curve(
        holdout.early_done, holdout.completed
    )
    assert ((holdout.probability - holdout.completed) ** 2).mean() < (
        (base_rate - holdout.completed) ** 2
    ).mean()


def test_saved_completion_model_reproduces_predictions_for_open_enrolments(
    spark, rough_tables, tmp_path
):
    predictions_df = completion_prediction(spark, rough_tables, output=str(tmp_path))
    assert_matches_sql(
        predictions_df.drop("probability"),
        rough_tables,
        f"""SELECT userid, courseid, batchid, completedon IS NOT NULL AS completed, md5(userid) < '4' AS holdout,
                   len([r FOR r IN reads IF r.status = 2 AND r.time < enrolment_time + INTERVAL 7 DAY]) AS early_done
            FROM ({load_sql("plans/enrolment_facts")}) WHERE active AND enrolment_time < DATE '2024-06-01'""",
    )
    (model_path,) = tmp_path.glob("completion-model/*")
    columns = ("userid", "courseid", "batchid", "probability")
    scored_rows = collect_tuples(
        score_open_enrolments(spark, rough_tables, model=str(model_path)), *columns
    )
    assert set(collect_tuples(predictions_df.where("not completed"), *columns)) < set(
        scored_rows
    )


def test_completion_prediction_falls_back_to_constant_rate_for_single_class(platform):
    enrolment = {
        "courseid": "c",
        "batchid": "b",
        "active": True,
        "enrolled_date": at("2024-02-01"),
    }
    platform.fill(user_enrolments=[enrolment | {"userid": user} for user in "bcde"])
    (probability,) = {
        row["probability"] for row in records(platform.run(completion_prediction))
    }
    assert 0 < probability < 0.5


def check_recommendations(rows: list[dict], enrolments: list[tuple]) -> tuple[int, int]:
    """Validate the recommendations and return the hit counts of the model and a popularity baseline."""
    courses_by_user = defaultdict(set)
    for user, course in enrolments:
        courses_by_user[user].add(course)
    holdout_by_user = {
        user: min(
            (md5((user + course).encode()).hexdigest(), course) for course in courses
        )[1]
        for user, courses in courses_by_user.items()
        if len(courses) >= 3
    }
    training_by_user = {
        user: courses - {holdout_by_user.get(user)}
        for user, courses in courses_by_user.items()
    }
    popularity = Counter(
        course for courses in training_by_user.values() for course in courses
    )
    popular_courses = sorted(
        popularity, key=lambda course: (-popularity[course], course)
    )
    recommendations_by_user = defaultdict(list)
    for row in rows:
        recommendations_by_user[row["userid"]].append(row)
        assert row["hit"] == (row["courseid"] == holdout_by_user.get(row["userid"]))
    baseline_hits = 0
    for user, courses in training_by_user.items():
        candidates = [course for course in popular_courses if course not in courses]
        ranked_rows = sorted(
            recommendations_by_user[user], key=lambda row: row["place"]
        )
        assert [row["place"] for row in ranked_rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row["courseid"] for row in ranked_rows} & set(candidates)) == len(
            ranked_rows
        )
        assert [row["score"] for row in ranked_rows] == sorted(
            (row["score"] for row in ranked_rows), reverse=True
        )
        baseline_hits += holdout_by_user.get(user) in candidates[:10]
    return sum(row["hit"] for row in rows), baseline_hits


def test_recommendations_beat_popularity_baseline_on_holdout_courses(spark, samples):
    data_dir = str(samples / "sf0.1")
    _, enrolments = query(
        data_dir, "SELECT userid, courseid FROM user_enrolments WHERE active"
    )
    hits, baseline_hits = check_recommendations(
        records(course_recommendations(spark, data_dir)), enrolments
    )
    assert hits >= 1.8 * baseline_hits


def test_recommendations_with_few_candidates(platform):
    enrolments = [("u1", course) for course in "abcde"] + [
        ("u2", "a"),
        ("u2", "b"),
        ("u3", "e"),
        ("", ""),
    ]
    platform.fill(
        user_enrolments=[
            {"userid": u, "courseid": c, "batchid": "b", "active": True}
            for u, c in enrolments
        ]
    )
    check_recommendations(
        records(platform.run(course_recommendations, tolerance=0.1)), enrolments
    )


def exact_difficulties(answers: list[tuple]) -> dict[str, float]:
    """Minimise the L2-regularised Rasch negative log-likelihood by coordinate descent until convergence."""
    df = pd.DataFrame(answers, columns=["user", "question", "correct"])
    (user_codes, _), (question_codes, question_ids) = pd.factorize(
        df.user
    ), pd.factorize(df.question)
    correct = df.correct.to_numpy(float)
    ability = np.zeros(user_codes.max() + 1)
    difficulty = np.zeros(len(question_ids))
    while True:
        max_gradient = 0
        for params, codes, sign in (
            (ability, user_codes, 1),
            (difficulty, question_codes, -1),
        ):
            probability = 1 / (
                1 + np.exp(difficulty[question_codes] - ability[user_codes])
            )
            gradient = sign * np.bincount(codes, correct - probability) - params
            params += gradient / (np.bincount(codes) / 4 + 1)
            max_gradient = max(max_gradient, np.abs(gradient).max())
        if max_gradient < 1e-4:
            return dict(zip(question_ids, difficulty, strict=True))


def check_difficulties(spark, data_dir):
    _, answers = query(
        data_dir,
        """SELECT user_id, q.id, q.score >= q.max_score
           FROM assessment_aggregator, unnest(question) WITH ORDINALITY AS entries(q, place)
           WHERE q.id IS NOT NULL AND q.score IS NOT NULL AND q.max_score > 0
           QUALIFY row_number() OVER (PARTITION BY user_id, q.id
               ORDER BY last_attempted_on NULLS LAST, attempt_id, course_id, batch_id, content_id, place) = 1""",
    )
    fitted = {
        row["question_id"]: row
        for row in records(question_difficulty_model(spark, data_dir))
    }
    assert {
        question_id: row["answers"] for question_id, row in fitted.items()
    } == Counter(answer[1] for answer in answers)
    assert Counter(
        {question_id: row["correct"] for question_id, row in fitted.items()}
    ) == Counter(a[1] for a in answers if a[2])
    assert {
        question_id: row["difficulty"] for question_id, row in fitted.items()
    } == pytest.approx(exact_difficulties(answers), abs=0.03)


def test_difficulties_match_reference_fit(spark, samples):
    check_difficulties(spark, str(samples / "sf0.1"))


def test_difficulties_with_malformed_attempts(spark, rough_tables):
    check_difficulties(spark, rough_tables)


def test_difficulties_with_long_easy_and_hard_assessments(spark, platform):
    rng = np.random.default_rng(7)
    attempts = [
        dict.fromkeys(("course_id", "batch_id", "content_id", "attempt_id"), "x")
        | {
            "user_id": f"u{user}",
            "question": [
                {
                    "id": f"{user % 2}-{index}",
                    "max_score": 1.0,
                    "score": float(index == 0 or rng.random() < p_correct),
                }
                for index in range(80)
            ],
        }
        for user, p_correct in enumerate([0.9, 0.3] * 60)
    ]
    check_difficulties(spark, str(platform.fill(assessment_aggregator=attempts).data))


def test_segments_are_compact_and_converged(spark, tables):
    result_df = learner_segments(spark, tables)
    assert_matches_sql(
        result_df.drop("segment"),
        tables,
        """SELECT userid, count(*) AS enrolments, count(completedon) AS completions,
                  coalesce(sum(len([s FOR s IN map_values(contentstatus) IF s = 2])), 0) AS contents_done,
                  (SELECT count(*) FROM assessment_aggregator WHERE user_id = userid) AS attempts
           FROM user_enrolments WHERE active GROUP BY userid""",
    )
    learners = pd.DataFrame(records(result_df))
    log_features = np.log1p(
        learners[["enrolments", "completions", "contents_done", "attempts"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(learners.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == learners.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(learners)), learners.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


def test_identical_learners_share_one_segment(platform):
    platform.fill(
        user_enrolments=[
            {"userid": user, "courseid": "c", "batchid": "b", "active": True}
            for user in "abc"
        ]
    )
    assert collect_tuples(platform.run(learner_segments), "segment") == [(0,)] * 3
