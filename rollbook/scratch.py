"""Shared scratch storage for intermediate job results."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from rollbook.sinks.files import write_files
from rollbook.storage import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="rollbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch folder and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics,
    so the result is broadcast only when it is actually small.
    """
    return IterationCheckpointer(df.sparkSession).materialize(df)


class IterationCheckpointer:
    """Checkpoints loop state to the scratch folder. Each write deletes the previous iteration's checkpoint."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_scratch_folder(spark))

    def materialize(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder.temporary()}/rows"
        write_files(df, path, "parquet")
        self._folder.release_earlier()
        return df.sparkSession.read.schema(df.schema).parquet(path)
