"""Approximate audience overlap between courses, computed without a self-join of enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate
from rollbook.plans.enrolments import active
from rollbook.scratch import materialize
from rollbook.workspace import Workspace

# Two courses with Jaccard similarity j match on a given MinHash value with probability j, so with this many
# hashes a pair at 0.06 is missed about once in 2,700 times.
NUM_MINHASHES = 128

# A theta sketch is exact below 2^12 users; for larger audiences, the overlap has a standard error below 0.008.
SKETCH_BITS = 12


def build_audience_sketches(enrolments: DataFrame) -> DataFrame:
    """Return one bounded-size row per course: exact ``audience`` size, MinHash ``signature`` and theta ``sketch``."""
    members = (
        enrolments.select("courseid", "userid")
        .distinct()
        .withColumn("member", F.xxhash64("userid"))
    )
    # Aggregate the MinHash values separately from the sketch so they can use codegen and a plain hash aggregate.
    minhashes = F.array(
        *(F.min(F.xxhash64("member", F.lit(seed))) for seed in range(NUM_MINHASHES))
    )
    sketch = F.theta_sketch_agg("member", SKETCH_BITS)
    signatures = aggregate(members, ["courseid"], signature=minhashes)
    return signatures.join(
        aggregate(members, ["courseid"], audience=F.count("*"), sketch=sketch),
        "courseid",
    )


def approx_course_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    min_overlap: float = 0.035,
) -> DataFrame:
    """Find course pairs with overlapping audiences, using the estimated Jaccard similarity of their learners.

    Only courses that share a MinHash value are compared, so the cost after the first aggregation scales with
    the number of similar pairs rather than the number of enrolments.
    """
    courses = materialize(
        build_audience_sketches(
            active(Workspace(spark, data_dir, output).read("user_enrolments"))
        )
    )
    hashes = courses.select("courseid", F.posexplode("signature"))
    matches = hashes.toDF("course_a", "seed", "hash").join(
        hashes.toDF("course_b", "seed", "hash"), ["seed", "hash"]
    )
    candidates = (
        matches.where(F.col("course_a") < F.col("course_b"))
        .select("course_a", "course_b")
        .distinct()
    )

    sketches = courses.select("courseid", "audience", "sketch")
    for side in "ab":
        side_sketches = sketches.toDF(
            f"course_{side}", f"audience_{side}", f"sketch_{side}"
        )
        candidates = candidates.join(side_sketches, f"course_{side}")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    overlap = F.least(
        intersection_size
        / (F.col("audience_a") + F.col("audience_b") - intersection_size),
        F.lit(1.0),
    )
    scored_pairs = candidates.select(
        "course_a", "course_b", "audience_a", "audience_b", overlap.alias("overlap")
    )
    return scored_pairs.where(F.col("overlap") >= min_overlap)
