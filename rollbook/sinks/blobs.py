"""Write and read raw binary files, one per row, for which Spark has no built-in writer.

Tasks access the files through PyArrow, so they must be on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.scratch import materialize
from rollbook.session import configured
from rollbook.sinks.files import MAX_PARALLELISM_SETTINGS
from rollbook.storage import Folder


def write_blobs(df: DataFrame, folder: str, data_column: str) -> DataFrame:
    """Write each row's ``data_column`` to its ``path`` under ``folder``, skipping null paths.

    Returns the input without ``data_column`` and with a ``folder`` column added. Each file is written under a
    temporary name and renamed once complete, so a retried task replaces the whole file.
    """
    uri = Folder(df.sparkSession, folder).uri.replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch[data_column], strict=True
            ):
                if path is not None:
                    fs.create_dir(parent := posixpath.dirname(f"{root}/{path}"))
                    with fs.open_output_stream(
                        temp_path := f"{parent}/.{uuid4().hex}"
                    ) as file:
                        file.write(content.as_buffer())
                    fs.move(temp_path, f"{root}/{path}")
            yield batch.drop_columns(data_column)

    with configured(df.sparkSession, MAX_PARALLELISM_SETTINGS):
        return materialize(
            df.mapInArrow(write_batches, df.drop(data_column).schema).withColumn(
                "folder", F.lit(uri)
            )
        )


def read_blob() -> Column:
    """Return the file contents for a :func:`write_blobs` row, or null if its path is null or the file is missing."""

    @F.arrow_udf("binary")
    def read(folders: pa.Array, paths: pa.Array) -> pa.Array:
        get_filesystem = cache(FileSystem.from_uri)

        def read_file(folder: str, path: str) -> bytes | None:
            fs, root = get_filesystem(folder)
            try:
                with fs.open_input_file(f"{root}/{path}") as file:
                    return file.read()
            except FileNotFoundError:
                return None

        locations = zip(folders.to_pylist(), paths.to_pylist(), strict=True)
        return pa.array(
            [path and read_file(folder, path) for folder, path in locations],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it wherever its result is referenced.
    return read.asNondeterministic()("folder", "path")
