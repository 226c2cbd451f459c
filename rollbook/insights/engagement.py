"""Course engagement metrics: cohort retention and time to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import truncate_to_week
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import exact_median
from rollbook.plans.enrolments import ENROLMENT_KEYS, active, enrolment_time
from rollbook.plans.events import get_learner_events, play_dedup_keys, plays
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

LEARNER_KEY = ["userid", "courseid"]
MICROS_PER_DAY = 86_400_000_000


def cohort_weekly_retention(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute weekly retention per course and enrolment-week cohort, starting from the week of enrolment."""
    workspace = Workspace(spark, data_dir, output)
    enrolments = active(workspace.read("user_enrolments"))
    learners = aggregate(
        enrolments, LEARNER_KEY, cohort_week=truncate_to_week(F.min(enrolment_time()))
    ).dropna()
    active_weeks = (
        get_learner_events(workspace.read("telemetry"))
        .select(*LEARNER_KEY, truncate_to_week("ets").alias("week"))
        .distinct()
    )

    cohort_keys = ["courseid", "cohort_week"]
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    visits = active_weeks.join(learners, LEARNER_KEY).select(
        *cohort_keys, week_no.alias("week_no"), F.lit(True).alias("is_visit")
    )
    # Add a non-visit row per learner in week 0 to compute the cohort size and ensure every cohort has a week 0 row.
    members = learners.select(
        *cohort_keys, F.lit(0).alias("week_no"), F.lit(False).alias("is_visit")
    )
    weekly_counts = aggregate(
        visits.where(F.col("week_no") >= 0).unionByName(members),
        [*cohort_keys, "week_no"],
        members=F.count_if(~F.col("is_visit")),
        active_learners=F.count_if("is_visit"),
    )
    cohort_size = F.sum("members").over(Window.partitionBy(*cohort_keys))
    return weekly_counts.select(
        *cohort_keys, "week_no", cohort_size.alias("cohort_size"), "active_learners"
    ).withColumn("retention", F.col("active_learners") / F.col("cohort_size"))


def effort_to_completion(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the median days and mean play minutes from enrolment to completion for each course."""
    workspace = Workspace(spark, data_dir, output)
    enrolments = active(workspace.read("user_enrolments")).withColumn(
        "enrolled", enrolment_time()
    )
    start = F.col("enrolled")
    end = F.col("completedon")
    completions = materialize(
        enrolments.where(end >= start).select(*ENROLMENT_KEYS, start, end)
    )

    play_events = plays(workspace.read("telemetry")).where(F.col("time_spent") > 0)
    learner_plays = play_events.withColumnsRenamed(
        {"actor_id": "userid", "object_rollup_l1": "courseid"}
    )
    distinct_plays = learner_plays.select(
        *LEARNER_KEY, *play_dedup_keys(), "time_spent"
    ).distinct()
    play_totals = aggregate(
        distinct_plays.join(completions, LEARNER_KEY).where(
            F.col("ets").between(start, end)
        ),
        ["courseid"],
        with_plays=F.count_distinct("userid", "batchid"),
        minutes=F.sum("time_spent") / 60,
    )
    durations = completions.withColumn(
        "days", (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY
    )
    return (
        aggregate(completions, ["courseid"], completions=F.count("*"))
        .join(play_totals, "courseid", "left")
        .fillna(0)
        .join(exact_median(durations, ["courseid"], "days", "median_days"), "courseid")
        .withColumn("mean_minutes", F.col("minutes") / F.col("completions"))
        .drop("minutes")
    )
