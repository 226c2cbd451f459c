"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path
from zlib import crc32

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sqltext import load_sql

SYLLABLES = "ba ke di lo mu na pe ri so tu va ze".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*names.split(), "odd.name"]}
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def run_sql_statement(data_dir: Path, table: str, statement_name: str) -> list[tuple]:
    """Run a packaged SQL statement in DuckDB against a Parquet table in ``data_dir`` and return the rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(load_sql(f"llm/{statement_name}")).fetchall()
