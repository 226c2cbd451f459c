"""Per-channel limits on the number and size of files delivered in one pass over the queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.ondemand.queue import processed_files, queue_order
from rollbook.operators.ranking import (
    with_row_number,
    with_running_totals,
    top_n_per_group,
)
from rollbook.workspace import Workspace

# Files are queued separately for each job and channel.
CHANNEL_KEY = ["job_id", "requested_channel"]


def with_queue_position(units: DataFrame, limit: int | None) -> DataFrame:
    """Add each unit's position in its channel's queue as ``place``, keeping the first ``limit`` per queue if set."""
    order = [*queue_order(), "batchid", "courseid"]
    return (
        with_row_number(units, CHANNEL_KEY, order, "place")
        if limit is None
        else top_n_per_group(units, CHANNEL_KEY, order, limit)
    )


def select_first_pass(units: DataFrame, byte_limit: int | None) -> DataFrame:
    """From units already limited by count, keep those whose preceding ``file_size`` total is below ``byte_limit``."""
    if byte_limit is not None:
        units = (
            units.withColumn("_fits", _bytes_before(CHANNEL_KEY) < byte_limit)
            .where("_fits")
            .drop("_fits")
        )
    return units.withColumn("pass_number", F.lit(1))


def with_pass_number(units: DataFrame, batch_limit: int, byte_limit: int) -> DataFrame:
    """Assign each unit a 1-based ``pass_number`` from its queue position and ``file_size``.

    A pass contains at most ``batch_limit`` files and accepts no more once it has reached ``byte_limit``.
    """
    chunk_keys = [*CHANNEL_KEY, F.ceil(F.col("place") / batch_limit)]
    with_overflow = units.withColumn(
        "_overflow", F.floor(_bytes_before(chunk_keys) / byte_limit)
    )
    is_pass_start = ~F.col("_overflow").eqNullSafe(
        F.lag("_overflow").over(Window.partitionBy(*chunk_keys).orderBy("place"))
    )
    flagged = with_overflow.withColumn("_opens", is_pass_start.cast("int"))
    with_pass_counts = with_running_totals(
        flagged, CHANNEL_KEY, ["place"], _passes=F.col("_opens")
    )
    return with_pass_counts.select(
        *units.columns,
        (F.col("_passes") + F.col("_opens")).cast("int").alias("pass_number"),
    )


def request_channel_throttle(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag which processed files would fit within each channel's limits if delivered in a single run."""
    workspace = Workspace(spark, data_dir, output)
    settings = workspace.settings
    entries = workspace.read("job_request").select(
        "*", F.posexplode(processed_files()).alias("position", "file")
    )
    files = entries.select(
        *CHANNEL_KEY,
        "dt_job_submitted",
        "request_id",
        (F.col("position") + 1).alias("entry_no"),
        F.col("file.batchId").alias("batchid"),
        F.greatest("file.fileSize", F.lit(0)).alias("file_size"),
    )
    queued = with_running_totals(
        files,
        CHANNEL_KEY,
        [*queue_order(), "entry_no"],
        files_before=F.lit(1),
        bytes_before=F.col("file_size"),
    )
    within_limits = (F.col("files_before") < settings.batches_per_channel) & (
        F.col("bytes_before") < settings.bytes_per_channel
    )
    return queued.drop(*CHANNEL_KEY, "dt_job_submitted").withColumn(
        "admitted", within_limits
    )


def _bytes_before(partition_keys: Sequence[Column | str]) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("file_size").over(preceding_rows))
