"""Participation metrics: course funnels, school participation, consent coverage and content drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.nested import entry_count, lookup
from rollbook.operators.keyed import aggregate
from rollbook.operators.ranking import with_rank
from rollbook.plans.attempts import rename_enrolment_keys
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.courses import get_course_leaves
from rollbook.plans.enrolments import (
    STATUS_COMPLETED,
    ENROLMENT_KEYS,
    active,
    is_completed,
    outcome_counts,
    outcome_flags,
)
from rollbook.plans.places import user_places, with_locations
from rollbook.plans.profiles import SCHOOL_TYPE, current_memberships, is_consent_granted
from rollbook.scratch import materialize
from rollbook.workspace import Workspace


def course_funnel_by_place(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each course's enrolment-to-certificate funnel by district, with state and course rollups."""
    workspace = Workspace(spark, data_dir, output)
    enrolments = active(workspace.read("user_enrolments")).select(
        *ENROLMENT_KEYS,
        *outcome_flags(),
        (entry_count("contentstatus") > 0).alias("has_started"),
    )
    attempt_counts = (
        rename_enrolment_keys(workspace.read("assessment_aggregator"))
        .groupBy(*ENROLMENT_KEYS)
        .count()
    )
    locations = user_places(
        workspace.read("user_account"),
        workspace.read("geo_location"),
        ["state", "district"],
    )
    group_keys = ["courseid", "state", "district"]
    district_counts = aggregate(
        enrolments.join(attempt_counts, ENROLMENT_KEYS, "left").join(
            locations.fillna(""), "userid"
        ),
        group_keys,
        **outcome_counts(),
        started=F.count_if("has_started"),
        assessed=F.count("count"),
        learners=F.count_distinct("userid"),
    )
    # Each user has one district, so even distinct learner counts are additive and can be rolled up from district rows.
    stages = ["enrolled", "started", "assessed", "completed", "certified", "learners"]
    level = lookup(
        {0: "district", 1: "state", 3: "course"}, F.grouping_id().cast("int")
    )
    funnel = district_counts.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(level.alias("level"), *(F.sum(stage).alias(stage) for stage in stages))
    return funnel.select("courseid", "level", "state", "district", *stages).fillna("")


def school_participation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count members, enrolments and completions per active school, ranked by completions within each district."""
    workspace = Workspace(spark, data_dir, output)
    enrolments = active(workspace.read("user_enrolments"))
    user_counts = aggregate(
        enrolments,
        ["userid"],
        enrolments=F.count("*"),
        completions=F.count_if(is_completed()),
    )
    members = workspace.read("user_account").select(
        "userid", F.explode(current_memberships()).alias("school_id")
    )
    school_counts = aggregate(
        members.join(user_counts, "userid", "left"),
        ["school_id"],
        members=F.count("*"),
        enrolled_members=F.count("enrolments"),
        enrolments=F.sum("enrolments"),
        completions=F.sum("completions"),
    )
    schools = workspace.read("organisation").where(
        (F.col("organisationtype") == SCHOOL_TYPE) & (F.col("status") == 1)
    )
    school_locations = with_locations(
        schools, workspace.read("geo_location"), "orglocation", ["district"]
    )
    joined = school_locations.select(
        F.col("id").alias("school_id"), "district_id"
    ).join(school_counts, "school_id", "left")
    metrics = (
        joined.fillna(0)
        .fillna("")
        .withColumn("completion_rate", F.try_divide("completions", "enrolments"))
    )
    return with_rank(
        materialize(metrics), ["district_id"], "completions", "district_rank"
    )


def consent_coverage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count learners per batch whose consent to the course owner is granted, expired, withdrawn or unanswered."""
    workspace = Workspace(spark, data_dir, output)
    consent_courses = workspace.read("content_catalog").where(
        F.lower("userconsent") == "yes"
    )
    owners = consent_courses.select(
        F.col("identifier").alias("courseid"), F.col("channel").alias("consumer_id")
    )
    not_expired = F.col("expiry").isNull() | (
        F.col("expiry") > workspace.settings.run_time
    )
    status = (
        F.when(is_consent_granted() & not_expired, "granted")
        .when(is_consent_granted(), "expired")
        .otherwise("withdrawn")
    )
    consents = workspace.read("user_consent").select(
        F.col("user_id").alias("userid"),
        "consumer_id",
        F.col("object_id").alias("courseid"),
        status.alias("answer"),
    )
    enrolments = active(workspace.read("user_enrolments")).join(owners, "courseid")
    return aggregate(
        enrolments.join(consents, ["userid", "consumer_id", "courseid"], "left"),
        BATCH_KEYS,
        enrolled=F.count("*"),
        **{
            name: F.count_if(F.col("answer") == name)
            for name in ("granted", "expired", "withdrawn")
        },
        unanswered=F.count_if(F.col("answer").isNull()),
    )


def content_dropoff(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count the learners who reach, complete and drop off at each content item in the course sequence."""
    workspace = Workspace(spark, data_dir, output)
    enrolments = active(workspace.read("user_enrolments"))
    content_keys = ["courseid", "content_id"]
    outlines = get_course_leaves(workspace.read("content_catalog"))
    leaves = outlines.select(
        "courseid", F.posexplode("leaves").alias("position", "content_id")
    ).dropna()
    steps = aggregate(leaves, content_keys, step=F.min("position") + 1)

    statuses = enrolments.select(
        "courseid", F.explode("contentstatus").alias("content_id", "state")
    )
    visits = aggregate(
        statuses,
        content_keys,
        reached=F.count("*"),
        done=F.count_if(F.col("state") == STATUS_COMPLETED),
    )
    last_read = enrolments.where(~is_completed()).withColumnRenamed(
        "lastreadcontentid", "content_id"
    )
    counts = (
        steps.join(
            aggregate(enrolments, ["courseid"], enrolled=F.count("*")), "courseid"
        )
        .join(visits, content_keys, "left")
        .join(
            aggregate(last_read, content_keys, stopped=F.count("*")),
            content_keys,
            "left",
        )
        .fillna(0)
    )
    prev_reached = F.coalesce(
        F.lag("reached").over(Window.partitionBy("courseid").orderBy("step")),
        "enrolled",
    )
    return counts.withColumn("lost", prev_reached - F.col("reached")).drop("enrolled")
