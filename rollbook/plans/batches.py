"""Keys, dates and statuses of course batches. A batch is a single run of a course."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import local_date_or_legacy
from rollbook.functions.nested import lookup

BATCH_KEYS = ["courseid", "batchid"]

UPCOMING, ONGOING, EXPIRED = 0, 1, 2
STATUS_NAMES = {UPCOMING: "Upcoming", ONGOING: "Ongoing", EXPIRED: "Expired"}

BatchIds = str | Sequence[str] | None
"""A single batch id, a sequence of ids, or None for all batches."""


def to_id_list(ids: str | Sequence[str]) -> list[str]:
    return [ids] if isinstance(ids, str) else list(ids)


def filter_by_batch_ids(
    rows: DataFrame, batch_ids: BatchIds, column: str = "batchid"
) -> DataFrame:
    return (
        rows
        if batch_ids is None
        else rows.where(F.col(column).isin(to_id_list(batch_ids)))
    )


def start_day(timezone: str = "UTC") -> Column:
    return local_date_or_legacy("start_date", "startdate", timezone)


def end_day(timezone: str = "UTC") -> Column:
    return local_date_or_legacy("end_date", "enddate", timezone)


def get_batch_dates(batches: DataFrame) -> DataFrame:
    return batches.select(
        *BATCH_KEYS, start_day().alias("start_day"), end_day().alias("end_day")
    )


def status_name(status: Column) -> Column:
    """Return the display name for a batch status code, or the code as a string if it is unknown."""
    return F.coalesce(lookup(STATUS_NAMES, status), status.cast("string"))
