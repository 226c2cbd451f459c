"""Column expressions and filters for enrolments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import stored_time
from rollbook.functions.nested import entry_count

ENROLMENT_KEYS = ["userid", "courseid", "batchid"]

# Status code for a completed content item, consumption entry or enrolment.
STATUS_COMPLETED = 2


def active(enrolments: DataFrame) -> DataFrame:
    return enrolments.where(F.col("active"))


def filter_reportable_enrolments(enrolments: DataFrame) -> DataFrame:
    """Return the enrolments included in batch reports: those that are active and have an enrolment date."""
    return active(enrolments).where(~is_enrolment_date_missing())


def is_enrolment_date_missing() -> Column:
    return F.col("enrolleddate").isNull() & F.col("enrolled_date").isNull()


def enrolment_time() -> Column:
    return stored_time("enrolled_date", "enrolleddate")


def read_time(read: Column) -> Column:
    """Return the completion timestamp of a ``consumption`` entry."""
    return stored_time(read["last_completed_time"], read["lastcompletedtime"])


def is_completed() -> Column:
    return F.col("completedon").isNotNull()


def certificate_count() -> Column:
    return entry_count("certificates") + entry_count("issued_certificates")


def is_certified() -> Column:
    return certificate_count() > 0


def completed_content_ids(status_map: Column | str = "contentstatus") -> Column:
    """Return the IDs of the completed items in a content status map."""
    return F.map_keys(
        F.map_filter(status_map, lambda _, status: status == STATUS_COMPLETED)
    )


def completed_content_count(status_map: Column | str) -> Column:
    return entry_count(completed_content_ids(status_map))


def outcome_flags() -> list[Column]:
    """Return the flags required by :func:`outcome_counts`, precomputed to avoid shuffling certificate arrays."""
    return [is_completed().alias("is_completed"), is_certified().alias("is_certified")]


def outcome_counts() -> dict[str, Column]:
    return {
        "enrolled": F.count("*"),
        "completed": F.count_if("is_completed"),
        "certified": F.count_if("is_certified"),
    }
