"""Write a DataFrame to a new folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from rollbook.session import configured
from rollbook.sources.formats import WRITE_OPTIONS

_FILE_SYSTEM_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # On a local filesystem, skip the checksum file written alongside each output file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Unlike the default INT96, this type has column statistics, which enables data skipping for timestamp filters.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Partitioned writes are dominated by per-file overhead, so use every core even for small datasets.
MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer with the library's options. Spark's default save mode fails if the output folder exists."""
    return rows.write.format(file_format).options(
        **_FILE_SYSTEM_OPTIONS, **WRITE_OPTIONS[file_format]
    )


def write_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``rows`` to ``folder``, optionally partitioned by ``partition_by``.

    Rebalancing produces one file for each small partition and splits large partitions across tasks as needed.
    """
    settings = _PARQUET_TIMESTAMP_SETTINGS
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
        settings = settings | MAX_PARALLELISM_SETTINGS
    with configured(rows.sparkSession, settings):
        create_writer(rows, file_format).options(**options).partitionBy(
            *partition_by
        ).save(folder)
