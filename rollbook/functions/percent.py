"""Percentage calculations for the three rounding modes used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import or_empty


def score_percent(score: Column, max_score: Column) -> Column:
    """Format a score as a percentage like ``67%``, rounded up. Return an empty string if it cannot be computed."""
    # Round to nine decimal places first so that floating-point error cannot push a whole percentage up by one.
    percent = F.round(F.try_divide(score * 100, max_score), 9)
    return or_empty(F.concat(F.ceil(percent.try_cast("decimal(38, 9)")), F.lit("%")))


def fraction_percent(text: Column | str) -> Column:
    """Apply :func:`score_percent` to a fraction string like ``4/5`` or ``4.0/5.0``."""
    parts = F.split(text, "/", 2)
    return score_percent(
        F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double")
    )


def rounded_progress(done: Column, total: Column) -> Column:
    """Return the completion percentage rounded half up, or 100 if ``done`` is at least ``total``."""
    return (
        F.when(done >= total, 100)
        .otherwise(F.round(F.try_divide(done * 100.0, total)))
        .try_cast("int")
    )


def truncated_progress(done: Column, total: Column) -> Column:
    """Return the completion percentage truncated to an integer, or 100 if ``done`` is at least ``total``."""
    return (
        F.when(done >= total, 100)
        .otherwise(F.try_divide(done * 100.0, total))
        .try_cast("int")
    )
