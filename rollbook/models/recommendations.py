"""Recommend courses based on the enrolments of similar learners.

Learners are modelled as a mixture whose components (taste groups) each have their own distribution over courses.
The mixture is fitted by expectation-maximisation (EM), at two aggregations over the enrolments per iteration.
Neither fitting nor recommending builds course-course pairs or cross joins learners with courses.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.operators.ranking import top_n_per_group
from rollbook.plans.enrolments import active
from rollbook.scratch import IterationCheckpointer, materialize
from rollbook.workspace import Workspace

# Pseudo-count of enrolments that smooths each component towards overall course popularity.
SMOOTHING = 50

# Learners with at least this many courses have one held out for evaluation.
MIN_COURSES_FOR_HOLDOUT = 3


def build_learner_baskets(enrolments: DataFrame) -> DataFrame:
    """Per ``userid``, return any holdout course (``hidden``) and the other ``courses``, bounded by catalogue size."""
    baskets = aggregate(enrolments, ["userid"], courses=F.collect_set("courseid"))
    hashed_courses = F.transform(
        "courses",
        lambda course: F.struct(
            F.md5(F.concat("userid", course)), course.alias("course")
        ),
    )
    holdout_course = F.when(
        F.size("courses") >= MIN_COURSES_FOR_HOLDOUT,
        F.array_min(hashed_courses)["course"],
    )
    with_holdout = baskets.withColumn("hidden", holdout_course)
    return with_holdout.withColumn(
        "courses", F.array_except("courses", F.array("hidden"))
    )


def init_course_shares(baskets: DataFrame, components: list[str]) -> DataFrame:
    """Initialise each component from the courses that co-occur with one of the most popular courses."""
    enrolments = baskets.withColumn("courseid", F.explode("courses"))
    top_courses = (
        enrolments.groupBy("courseid")
        .count()
        .orderBy(F.desc("count"), "courseid")
        .limit(len(components))
    )
    seeds = collect_aggregates(
        top_courses, seeds=F.sort_array(F.collect_list("courseid"))
    )["seeds"]
    cooccurrences = {
        component: (
            F.array_contains("courses", seed) & (F.col("courseid") != seed)
        ).cast("double")
        for component, seed in zip(components, seeds, strict=False)
    }
    return enrolments.withColumns(dict.fromkeys(components, F.lit(0.0)) | cooccurrences)


def fit_mixture_model(
    baskets: DataFrame, components: list[str], tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Run EM on the learners' ``courses`` until the log-likelihood per enrolment improves by less than ``tolerance``.

    Returns the course probabilities and the learner log-likelihoods, each with one column per component.
    """
    enrolments = baskets.select("userid", F.explode("courses").alias("courseid"))
    responsibilities = init_course_shares(baskets, components).withColumn(
        "fit", F.lit(0.0)
    )
    checkpointer = IterationCheckpointer(baskets.sparkSession)
    log_likelihoods = []
    while (
        len(log_likelihoods) < 3
        or log_likelihoods[-1] - log_likelihoods[-2] >= tolerance
    ):
        sum_exprs = {name: F.sum(name) for name in ["fit", *components]}
        counts = checkpointer.materialize(
            aggregate(responsibilities, ["courseid"], picks=F.count("*"), **sum_exprs)
        )
        totals = collect_aggregates(
            counts,
            **{name: F.zeroifnull(F.sum(name)) for name in ["picks", *sum_exprs]},
        )
        log_likelihoods.append(totals["fit"] / max(totals["picks"], 1))
        prior = SMOOTHING * F.col("picks") / max(totals["picks"], 1)
        course_probs = counts.withColumns(
            {
                name: (F.col(name) + prior) / (totals[name] + SMOOTHING)
                for name in components
            }
        )
        log_joint = {
            name: F.sum(F.log(name)) + math.log(totals[name] + SMOOTHING)
            for name in components
        }
        enrolment_probs = enrolments.join(course_probs, "courseid", "left")
        learners = aggregate(
            enrolment_probs, ["userid"], courses=F.collect_list("courseid"), **log_joint
        )
        posteriors = _softmax(learners, components).withColumn(
            "fit", F.col("fit") / F.size("courses")
        )
        responsibilities = posteriors.withColumn("courseid", F.explode("courses"))
    return course_probs, learners


def course_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    places: int = 10,
    taste_groups: int = 16,
    tolerance: float = 0.005,
) -> DataFrame:
    """Recommend the top courses of each learner's most likely component, excluding courses they have taken.

    ``hit`` flags a recommendation of the learner's holdout course, so the hit rate can be computed from the result.
    """
    enrolments = active(Workspace(spark, data_dir, output).read("user_enrolments"))
    baskets = materialize(build_learner_baskets(enrolments))
    components = [f"group_{index}" for index in range(taste_groups)]
    course_probs, log_likelihoods = fit_mixture_model(baskets, components, tolerance)

    scores = course_probs.select(
        "courseid", F.posexplode(F.array(*components)).alias("taste", "score")
    )
    rank = F.row_number().over(
        Window.partitionBy("taste").orderBy(F.desc("score"), "courseid")
    )
    ranked_courses = materialize(scores.withColumn("rank", rank))

    best_component = (
        F.array_position(F.array(*components), F.array_max(F.array(*components))) - 1
    )
    learners = baskets.join(
        log_likelihoods.select("userid", best_component.cast("int").alias("taste")),
        "userid",
    )
    # Fetch one extra rank per course taken, so that enough candidates remain after those are filtered out.
    candidate_ranks = learners.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.size("courses") + places))
    )
    candidates = candidate_ranks.join(ranked_courses, ["taste", "rank"]).where(
        ~F.array_contains("courses", F.col("courseid"))
    )
    is_hit = F.col("courseid").eqNullSafe(F.col("hidden"))
    with_hits = candidates.select(
        "userid", "rank", "courseid", "score", is_hit.alias("hit")
    )
    return top_n_per_group(with_hits, ["userid"], ["rank"], places).select(
        "userid", "place", "courseid", "score", "hit"
    )


def _softmax(df: DataFrame, columns: list[str]) -> DataFrame:
    """Normalise log-likelihood columns to probabilities that sum to 1, and add their log-sum-exp as ``fit``."""
    with_max = df.withColumn("peak", F.array_max(F.array(*columns)))
    exponentiated = with_max.withColumns(
        {name: F.exp(F.col(name) - F.col("peak")) for name in columns}
    )
    with_total = exponentiated.withColumn(
        "total", reduce(add, map(F.col, columns))
    ).withColumn("fit", F.col("peak") + F.log("total"))
    return with_total.withColumns(
        {name: F.col(name) / F.col("total") for name in columns}
    ).drop("peak", "total")
