"""Segment learners by their counts of enrolments, completions, completed contents and attempts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.plans.enrolments import active, completed_content_count, is_completed
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

COUNT_COLUMNS = ["enrolments", "completions", "contents_done", "attempts"]

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3


def count_learner_activity(enrolments: DataFrame, attempts: DataFrame) -> DataFrame:
    enrolment_counts = aggregate(
        enrolments,
        ["userid"],
        enrolments=F.count("*"),
        completions=F.count_if(is_completed()),
        contents_done=F.sum(completed_content_count("contentstatus")),
    )
    attempt_counts = aggregate(
        attempts, [F.col("user_id").alias("userid")], attempts=F.count("*")
    )
    return enrolment_counts.join(attempt_counts, "userid", "left").fillna(0)


def build_weighted_points(learners: DataFrame) -> DataFrame:
    """Return each distinct combination of counts with its weight (``users``) and standardised log features.

    Many learners have the same counts, so k-means iterates over far fewer rows than there are users.
    """
    log_counts = {name: F.log1p(name) for name in COUNT_COLUMNS}
    moments = collect_aggregates(
        learners,
        **{
            name: F.array(F.avg(value), F.stddev_pop(value))
            for name, value in log_counts.items()
        },
    )
    scaled = [
        (log_counts[name] - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in moments.items()
    ]
    return aggregate(learners, COUNT_COLUMNS, users=F.count("*")).withColumn(
        "features", array_to_vector(F.array(*scaled))
    )


def learner_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Assign every learner with an active enrolment to one of ``segments`` k-means clusters."""
    workspace = Workspace(spark, data_dir, output)
    enrolments = active(workspace.read("user_enrolments"))
    learners = materialize(
        count_learner_activity(enrolments, workspace.read("assessment_aggregator"))
    )
    assignments = materialize(
        _cluster(materialize(build_weighted_points(learners)), segments).select(
            *COUNT_COLUMNS, "segment"
        )
    )
    return learners.join(assignments, COUNT_COLUMNS).select(
        "userid", *COUNT_COLUMNS, "segment"
    )


def _cluster(points: DataFrame, num_segments: int) -> DataFrame:
    """Add each point's ``segment``. With at most ``num_segments`` points, each gets its own segment."""
    if points.count() <= num_segments:
        return points.withColumn(
            "segment",
            F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*COUNT_COLUMNS))
            - 1,
        )
    k_means = KMeans(
        k=num_segments, weightCol="users", predictionCol="segment", maxIter=50, tol=0.01
    )
    models = [k_means.setSeed(seed).fit(points) for seed in range(NUM_INITIALIZATIONS)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
