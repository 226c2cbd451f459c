"""Helpers for reading incoming files as a stream and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import collect_aggregates
from rollbook.session import set_defaults
from rollbook.sources.schemas import SCHEMAS
from rollbook.workspace import Workspace

# Arrival window: how long after, or before, its device-reported event time an event may arrive.
MAX_EVENT_DELAY = timedelta(days=7)
MAX_CLOCK_SKEW = timedelta(days=1)

# Keep state on executor disks instead of in memory, and checkpoint only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MicroBatchHandler = Callable[[DataFrame, str], None]
"""Callback taking a micro-batch and its label. A micro-batch replayed after a restart has the same label."""


def is_within_arrival_window() -> Column:
    return F.col("syncts").between(
        F.col("ets") - F.lit(MAX_CLOCK_SKEW), F.col("ets") + F.lit(MAX_EVENT_DELAY)
    )


def min_time_literal(df: DataFrame, time_col: str) -> Column:
    """Return the minimum of ``time_col`` as a literal, so predicate pushdown can skip a table's older files."""
    micros = collect_aggregates(df, first=F.unix_micros(F.min(time_col)))["first"]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def read_inbox_stream(workspace: Workspace, inbox: str, table_name: str) -> DataFrame:
    """Stream Parquet files from the ``inbox`` directory, oldest first, using the schema of ``table_name``."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": workspace.settings.files_per_portion,
    }
    return (
        workspace.spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(inbox)
    )


def run_available_now(
    workspace: Workspace, name: str, stream: DataFrame, handler: MicroBatchHandler
) -> None:
    """Pass all data that has arrived since the last run to ``handler``, then stop.

    Offsets and state are checkpointed in the workspace under ``name``. For a streaming aggregation, each
    micro-batch contains only the updated groups.
    """

    def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a query with a fresh checkpoint does not reuse earlier labels.
        query_id = workspace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(micro_batch, f"{query_id}-{batch_id}")

    set_defaults(workspace.spark, STATE_STORE_SETTINGS)
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{workspace.output}/streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregates(
    workspace: Workspace, name: str, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch of a streaming aggregation into table ``name``, and return the table.

    Micro-batches contain totals rather than deltas, so the upsert is idempotent.
    """
    table = workspace.table(name, aggregates.schema, keys)
    run_available_now(
        workspace, name, aggregates, lambda micro_batch, _: table.put(micro_batch)
    )
    return table.read()
