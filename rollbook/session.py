"""Create and configure Spark sessions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Optimizer defaults that the jobs' query plans rely on. Values already set on the session take precedence.
PLAN_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Base broadcast decisions on a table's estimated in-memory size rather than its compressed file size.
    "spark.sql.sources.fileCompressionFactor": "4",
}

TIME_ZONE_KEY = "spark.sql.session.timeZone"

STARTUP_SETTINGS = {
    TIME_ZONE_KEY: "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# On a local filesystem, the default manager spawns a process for every rename of a streaming checkpoint file.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on ``cores`` local threads, or on the master set by spark-submit."""
    builder = SparkSession.builder.appName("rollbook").config(map=STARTUP_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            map=LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    set_defaults(spark, PLAN_SETTINGS)
    return spark


def get_utc_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if its time zone is UTC, or a new UTC session with otherwise identical configuration."""
    if spark.conf.get(TIME_ZONE_KEY) in ("UTC", "Etc/UTC"):
        return spark
    utc_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {TIME_ZONE_KEY: "UTC"}
    ).items() - utc_session.conf.getAll.items():
        utc_session.conf.set(name, value)
    return utc_session


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block. A value of None unsets the key."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, previous_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
