"""Corpus table reader and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import null_safe_join_condition, collect_aggregates
from rollbook.scratch import materialize
from rollbook.session import PLAN_SETTINGS, set_defaults

BROADCAST_BYTES = 16 << 20

# Composite key that identifies documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    set_defaults(spark, PLAN_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into lowercase tokens of Unicode letters, marks and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def held_out(num_folds: int) -> Column:
    """Flag the one fold in ``num_folds`` that is excluded from training. Documents with null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    ).alias("held_out")


def document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def pack_with_document_key(docs: DataFrame) -> DataFrame:
    """Pack all columns into the ``row`` struct and add the document key columns."""
    return docs.select(F.struct("*").alias("row"), *document_key_columns())


def unpack_row(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, which replace fields of the same name.

    Operators keep the caller's columns in this struct to avoid name collisions with their internal columns.
    """
    if extra_cols:
        rows = rows.withColumn("row", F.col("row").dropFields(*extra_cols))
    return rows.select(
        "row.*", *(column.alias(name) for name, column in extra_cols.items())
    )


def materialize_for_join(rows: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size allows; otherwise the join shuffles."""
    materialized = materialize(rows)
    size_bytes = (
        collect_aggregates(materialized, size=F.sum(F.lit(row_bytes)))["size"] or 0
    )
    return F.broadcast(materialized) if size_bytes <= BROADCAST_BYTES else materialized


def filter_documents(docs: DataFrame, doc_keys: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose document key is in ``doc_keys``, preserving all columns."""
    packed = pack_with_document_key(docs).alias("docs")
    filter_keys = materialize_for_join(doc_keys.select(*DOCUMENT_KEY)).alias("listed")
    return unpack_row(
        packed.join(
            filter_keys,
            null_safe_join_condition("docs", "listed", DOCUMENT_KEY),
            "semi" if keep else "anti",
        )
    )
