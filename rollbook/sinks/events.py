"""Publish JSON events to downstream services."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from rollbook.sinks.files import write_files


def resolve_event_target(target: str | None, dry_run: bool, dry_run_folder: str) -> str:
    """Return the target for a job's events. Jobs call this before any writes to fail fast if it is missing."""
    if dry_run:
        return dry_run_folder
    if target is None:
        raise ValueError("A run that is not a dry run needs a target for its events.")
    return target


def publish_events(events: DataFrame, target: str) -> None:
    """Send a single text column to ``kafka://<brokers>/<topic>``, or write it as lines to a new folder."""
    values = events.toDF("value")
    url = urlsplit(target)
    if url.scheme == "kafka":
        options = {"kafka.bootstrap.servers": url.netloc, "topic": url.path.strip("/")}
        values.write.format("kafka").options(**options).save()
    else:
        write_files(values, target, "text")
