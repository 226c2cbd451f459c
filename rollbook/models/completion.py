"""Predict whether an enrolment will be completed from its first week of activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.nested import entry_count
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.plans.attempts import rename_enrolment_keys
from rollbook.plans.courses import get_course_leaves
from rollbook.plans.enrolments import (
    STATUS_COMPLETED,
    ENROLMENT_KEYS,
    active,
    enrolment_time,
    is_completed,
    read_time,
)
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

FIRST_WEEK = timedelta(days=7)

# Minimum age of an enrolment used for training, so that it has had time to be completed.
COMPLETION_WINDOW = timedelta(days=30)

# Users whose hashed id starts with one of these hex digits (25% of users) form the holdout set.
HOLDOUT_DIGITS = ("0", "1", "2", "3")

FEATURES = (
    "any_done",
    "log_done",
    "share_done",
    "all_done",
    "days_idle",
    "log_course_length",
    "log_attempts",
    "score_share",
    "self_registered",
)


def with_first_week_features(workspace: Workspace, enrolments: DataFrame) -> DataFrame:
    """Add ``early_done`` and the feature columns, all of which are known seven days after enrolment."""
    with_cutoff = enrolments.withColumn("mark", enrolment_time() + F.lit(FIRST_WEEK))
    attempts = rename_enrolment_keys(workspace.read("assessment_aggregator")).join(
        with_cutoff.select(*ENROLMENT_KEYS, "mark"), ENROLMENT_KEYS
    )
    score_ratio = F.nanvl(F.try_divide("total_score", "total_max_score"), F.lit(0.0))
    first_week_attempts = aggregate(
        attempts.where(F.col("last_attempted_on") < F.col("mark")),
        ENROLMENT_KEYS,
        attempts=F.count("*"),
        best_share=F.max(F.least(F.greatest(score_ratio, F.lit(0.0)), F.lit(1.0))),
    )
    completion_times = F.transform(
        F.filter("consumption", lambda entry: entry["status"] == STATUS_COMPLETED),
        read_time,
    )
    enriched = (
        with_cutoff.withColumn(
            "early", F.filter(completion_times, lambda time: time < F.col("mark"))
        )
        .withColumns(
            {"early_done": entry_count("early"), "last_early": F.array_max("early")}
        )
        .join(first_week_attempts, ENROLMENT_KEYS, "left")
        .join(
            get_course_leaves(workspace.read("content_catalog")).drop("leaves"),
            "courseid",
            "left",
        )
        .join(
            workspace.read("user_account").select("userid", "rootorgid"),
            "userid",
            "left",
        )
    )
    completed_count = F.col("early_done")
    course_length = F.when(F.col("leaf_count") > 0, F.col("leaf_count"))
    idle_days = (F.unix_seconds("mark") - F.unix_seconds("last_early")) / timedelta(
        days=1
    ).total_seconds()
    features = {
        "any_done": completed_count > 0,
        "log_done": F.log1p(completed_count),
        "share_done": F.least(completed_count, course_length) / course_length,
        "all_done": completed_count >= course_length,
        "days_idle": F.least(idle_days, F.lit(FIRST_WEEK.days)),
        "log_course_length": F.log1p(course_length),
        "log_attempts": F.log1p("attempts"),
        "score_share": F.col("best_share"),
        "self_registered": F.col("rootorgid") == workspace.settings.custodian_org,
    }
    return enriched.withColumns(
        {name: F.zeroifnull(features[name].cast("double")) for name in FEATURES}
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``completed`` from the features."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        regParam=0.001,
        maxIter=30,
        tol=1e-4,
        family="binomial",
        probabilityCol="chances",
    )
    return Pipeline(stages=[assembler, regression]).fit(
        examples.withColumn("label", F.col("completed").cast("double"))
    )


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn(
        "probability", vector_to_array(F.col("chances"))[1]
    )


def completion_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    enrolled_before: date | None = None,
) -> DataFrame:
    """Train and save the completion model, then score the training and holdout enrolments.

    A quarter of the users are held out for evaluation. If the training set does not contain both classes,
    no model is trained and every row gets the smoothed completion rate.
    """
    workspace = Workspace(spark, data_dir, output)
    cutoff = enrolled_before or workspace.settings.run_date - COMPLETION_WINDOW
    enrolments = active(workspace.read("user_enrolments")).where(
        enrolment_time() < F.lit(cutoff)
    )
    examples = materialize(
        with_first_week_features(workspace, enrolments).select(
            *ENROLMENT_KEYS,
            is_completed().alias("completed"),
            F.substring(F.md5("userid"), 1, 1).isin(*HOLDOUT_DIGITS).alias("holdout"),
            "early_done",
            *FEATURES,
        )
    )
    training = examples.where(~F.col("holdout"))
    counts = collect_aggregates(
        training, examples=F.count("*"), completed=F.count_if("completed")
    )
    if 0 < counts["completed"] < counts["examples"]:
        model = train(training)
        model_path = workspace.run_folder("completion-model")
        model.save(model_path)
        scored = predict(model, examples)
    else:
        model_path = None
        scored = examples.withColumn(
            "probability", F.lit((counts["completed"] + 1) / (counts["examples"] + 2))
        )
    workspace.record("completion_prediction", model=model_path, **counts)
    return scored.select(
        *ENROLMENT_KEYS, "completed", "holdout", "early_done", "probability"
    )


def score_open_enrolments(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Predict the completion probability of every active, incomplete enrolment with the saved ``model``.

    Until ``week_over``, it is based on less than a week of data. It is null if the enrolment has no timestamp.
    """
    workspace = Workspace(spark, data_dir, output, run_date=run_date)
    enrolments = active(workspace.read("user_enrolments")).where(~is_completed())
    scored = predict(
        PipelineModel.load(model), with_first_week_features(workspace, enrolments)
    )
    return scored.select(
        *ENROLMENT_KEYS,
        "early_done",
        (F.col("mark") <= workspace.settings.run_time)
        .eqNullSafe(True)
        .alias("week_over"),
        F.when(F.col("mark").isNotNull(), F.col("probability")).alias("probability"),
    )
