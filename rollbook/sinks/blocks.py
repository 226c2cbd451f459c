"""Compress text lines into blocks to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.text import or_empty

COMPRESSION_CODEC = "zstd"


def packed(lines: DataFrame) -> DataFrame:
    """Compress ``line`` values into blocks, grouping by all other columns within each Arrow batch."""
    key_schema = lines.drop("line").schema
    keys = key_schema.names

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.Table.from_batches([batch])
                .group_by(keys, use_threads=False)
                .aggregate([("line", "list")])
            )
            line_lists = groups["line_list"]
            texts = pc.binary_join(
                line_lists, pa.scalar(b"\n", line_lists.type.value_type)
            )
            blocks = pa.array(
                [
                    pa.compress(text.as_buffer(), COMPRESSION_CODEC, asbytes=True)
                    for text in texts
                ],
                texts.type,
            )
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield from groups.select(keys).append_column("size", sizes).append_column(
                "block", blocks
            ).to_batches()

    schema = StructType(list(key_schema)).add("size", "long").add("block", "binary")
    return lines.select(
        *keys, or_empty("line").cast("binary").alias("line")
    ).mapInArrow(compress_batches, schema)


def decompress_blocks(blocks: DataFrame) -> DataFrame:
    """Decompress each block into one row whose ``line`` holds the block's newline-separated lines."""
    key_schema = blocks.drop("size", "block").schema
    keys = key_schema.names

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (size, block) in enumerate(
                zip(batch["size"], batch["block"], strict=True)
            ):
                text = pa.decompress(
                    block.as_buffer(), size.as_py(), COMPRESSION_CODEC, asbytes=True
                )
                yield batch.select(keys).slice(i, 1).append_column(
                    "line", pa.array([text], block.type)
                )

    lines = blocks.mapInArrow(
        decompress_batches, StructType(list(key_schema)).add("line", "binary")
    )
    return lines.withColumn("line", F.col("line").cast("string"))
