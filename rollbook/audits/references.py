"""Referential integrity checks for dangling and mismatched references."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.nested import array_or_empty
from rollbook.functions.text import has_text
from rollbook.operators.keyed import aggregate, union_all
from rollbook.plans.attempts import ENROLMENT_KEY_MAPPING
from rollbook.plans.batches import BATCH_KEYS
from rollbook.plans.certificates import parse_certificate_registry
from rollbook.plans.enrolments import ENROLMENT_KEYS
from rollbook.scratch import materialize
from rollbook.sources.schemas import PRIMARY_KEYS
from rollbook.workspace import Workspace


class ForeignKey(NamedTuple):
    """A reference from the ``columns`` of ``table`` to the primary key of ``target``."""

    table: str
    columns: list[str]
    target: str


FOREIGN_KEYS = {
    "enrolment_user": ForeignKey("user_enrolments", ["userid"], "user_account"),
    "enrolment_course": ForeignKey("user_enrolments", ["courseid"], "content_catalog"),
    "enrolment_batch": ForeignKey("user_enrolments", BATCH_KEYS, "course_batch"),
    "attempt_enrolment": ForeignKey(
        "assessment_aggregator", list(ENROLMENT_KEY_MAPPING), "user_enrolments"
    ),
    "attempt_content": ForeignKey(
        "assessment_aggregator", ["content_id"], "content_catalog"
    ),
    "consent_user": ForeignKey("user_consent", ["user_id"], "user_account"),
    "user_root_org": ForeignKey("user_account", ["rootorgid"], "organisation"),
}


def dangling_reference_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count rows with a dangling reference for each foreign key. Reports silently drop these rows."""
    workspace = Workspace(spark, data_dir, output)

    def check_foreign_key(name: str, fk: ForeignKey) -> DataFrame:
        # Pre-aggregate to one row per key so that hot keys do not skew the join.
        reference_counts = (
            workspace.read(fk.table)
            .dropna(subset=fk.columns)
            .groupBy(*fk.columns)
            .count()
        )
        target_keys = (
            workspace.read(fk.target)
            .select(*PRIMARY_KEYS[fk.target], F.lit(True))
            .toDF(*fk.columns, "found")
        )
        is_missing = F.col("found").isNull()
        return reference_counts.join(target_keys, fk.columns, "left").select(
            F.lit(name).alias("link"),
            F.zeroifnull(F.sum("count")).alias("checked"),
            F.zeroifnull(F.sum(F.when(is_missing, F.col("count")))).alias("dangling"),
            F.count_if(is_missing).alias("missing_keys"),
        )

    return union_all(
        *(check_foreign_key(name, fk) for name, fk in FOREIGN_KEYS.items())
    )


def certificate_registry_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Reconcile the certificates listed on enrolments against the registry, returning one finding per certificate."""
    workspace = Workspace(spark, data_dir, output)
    entries = F.concat(
        array_or_empty("certificates"), array_or_empty("issued_certificates")
    )
    certificate_ids = F.array_distinct(
        F.transform(entries, lambda entry: entry["identifier"])
    )
    enrolment_certs = workspace.read("user_enrolments").select(
        F.struct(*ENROLMENT_KEYS).alias("listed_for"),
        F.explode(certificate_ids).alias("certificate_id"),
    )
    registry = parse_certificate_registry(
        workspace.read("cert_registry")
    ).withColumnRenamed("id", "certificate_id")
    registry_certs = materialize(
        registry.select(
            "certificate_id", F.struct(*ENROLMENT_KEYS).alias("issued_for"), "isrevoked"
        )
    )
    # A certificate id can be a hot key. Spark cannot split skewed partitions in a full outer join, so aggregate first.
    enrolment_counts = aggregate(
        enrolment_certs.where(has_text("certificate_id")).join(
            registry_certs, "certificate_id", "left"
        ),
        ["certificate_id"],
        enrolments=F.count("*"),
        matches=F.bool_or(F.col("listed_for") == F.col("issued_for")),
    )
    finding = (
        F.when(F.col("issued_for").isNull(), "not_registered")
        .when(F.col("enrolments").isNull(), "not_listed")
        .when(F.col("isrevoked"), "revoked")
        .when(F.col("matches"), "ok")
        .otherwise("mismatch")
    )
    return enrolment_counts.join(registry_certs, "certificate_id", "full").select(
        "certificate_id",
        F.zeroifnull("enrolments").alias("enrolments"),
        finding.alias("finding"),
    )
