"""Date and timestamp helpers, including support for the string formats of the platform's legacy columns."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LEGACY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss:SSSZ"


def legacy_time(text: Column | str) -> Column:
    """Parse text like ``2024-03-05 14:07:09:382+0000``; any other text is null."""
    is_well_formed = F.rlike(
        text, F.lit(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d:\d{3}[+-]\d{4}\z")
    )
    return F.when(
        is_well_formed, F.try_to_timestamp(text, F.lit(LEGACY_TIMESTAMP_FORMAT))
    )


def legacy_day(text: Column | str) -> Column:
    """Parse a date like ``2024-03-05``; return null for any other format."""
    return F.regexp_extract(text, r"^\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def format_legacy_timestamp(time: Column | str) -> Column:
    return F.date_format(time, LEGACY_TIMESTAMP_FORMAT)


def stored_time(time: Column | str, legacy: Column | str) -> Column:
    """Return the timestamp, falling back to the parsed legacy string column if it is null."""
    return F.coalesce(time, legacy_time(legacy))


def local_date_or_legacy(
    time: Column | str, legacy: Column | str, zone: str = "UTC"
) -> Column:
    """Return the timestamp's date in ``zone``, falling back to the legacy date if the timestamp is null."""
    return F.coalesce(to_local_date(zone, time), legacy_day(legacy))


def to_local_date(zone: str, time: Column | str) -> Column:
    return F.to_date(F.from_utc_timestamp(time, zone))


def truncate_to_second(time: Column | str) -> Column:
    return F.date_trunc("second", time)


def truncate_to_week(time: Column | str) -> Column:
    return F.trunc(F.to_date(time), "week")


def time_bucket(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``duration`` that contains ``time``."""
    return F.floor(F.unix_seconds(time) / duration.total_seconds())


def format_report_date(time: Column | str) -> Column:
    """Format the date as ``dd/MM/yyyy`` for reports."""
    return F.date_format(time, "dd/MM/yyyy")


def oldest_first(time: str) -> list[Column]:
    """Return ascending sort keys that put the earliest timestamp first and nulls last."""
    return [F.isnull(time), F.col(time)]


def newest_first(time: str) -> list[Column]:
    """Return ascending sort keys that put the latest timestamp first and nulls last."""
    return [F.isnull(time), -F.unix_micros(time)]


def in_range(
    value: Column, start: date | datetime | None, end: date | datetime | None
) -> Column:
    """Return whether ``value`` is non-null and within the inclusive bounds. A bound of None means unbounded."""
    condition = value.isNotNull()
    if start is not None:
        condition &= value >= F.lit(start)
    if end is not None:
        condition &= value <= F.lit(end)
    return condition


def in_date_range(time: Column, start: date | None, end: date | None) -> Column:
    """Like :func:`in_range` for the date of a timestamp, in a form that allows predicate pushdown."""
    condition = in_range(time, start, None)
    return condition if end is None else condition & (time < F.date_add(F.lit(end), 1))
