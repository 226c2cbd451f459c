"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
import random
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import Workspace
from rollbook.sources.schemas import PRIMARY_KEYS, SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (
        (df.orderBy(*order_by) if order_by else df)
        .toArrow()
        .to_pylist(maps_as_pydicts="strict")
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def read_csv(path: str | Path) -> list[dict]:
    """Read rows from a CSV file, or from all part files in a report directory."""
    if Path(path).is_dir():
        return [
            row for part in sorted(Path(path).glob("part-*")) for row in read_csv(part)
        ]
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


class PlatformFixture:
    """Small input tables populated by a test, and an output directory shared by its successive job runs."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data = base_dir / "data"
        self.output = base_dir / "output"
        self.fill(**dict.fromkeys(SCHEMAS, ()))

    def fill(self, **tables: Iterable[dict]) -> PlatformFixture:
        """Overwrite each named table with the given rows; omitted columns are null."""
        for name, rows in tables.items():
            write_rows(self.data / f"{name}.parquet", name, rows)
        return self

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        return job(self.spark, str(self.data), output=str(self.output), **options)

    def workspace(self) -> Workspace:
        return Workspace(self.spark, str(self.data), str(self.output))

    def stored(self, table: str) -> DataFrame:
        return self.workspace().read(table)

    def files(self, pattern: str) -> list[Path]:
        return sorted(
            path
            for path in self.output.glob(pattern)
            if path.is_file() and path.name[0] not in "._"
        )

    def csv(self, pattern: str) -> list[dict]:
        return [row for path in self.files(pattern) for row in read_csv(path)]

    def json(self, pattern: str) -> list:
        return [
            json.loads(line)
            for path in self.files(pattern)
            for line in path.read_bytes().splitlines()
        ]

    def published(self, destination: str) -> list[Path]:
        return list(
            map(
                Path,
                (self.output / "published" / destination / "manifest")
                .read_text()
                .splitlines(),
            )
        )

    def last_record(self, job: str) -> dict:
        return self.json(f"runs/{job}/*")[-1]


def query(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, expected = query(data_dir, sql)
    assert expected, "a comparison without rows would show nothing"
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding errors."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _approx_equal(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"\n   got {row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def copy_with_dirty_data(
    source: Path, target: Path, seed: int = 1, rate: float = 0.03
) -> str:
    """Copy the tables, adding nulls, blanks, duplicates, ties, zeros, negatives and bad JSON to non-key columns."""
    rng = random.Random(seed)

    def corrupt_value(value: object) -> object:
        if rng.random() < rate:
            return None
        if isinstance(value, dict):
            return {key: corrupt_value(entry) for key, entry in value.items()}
        if isinstance(value, list):
            entries = [corrupt_value(entry) for entry in value]
            return rng.choice([[], entries * 2]) if rng.random() < rate else entries
        if isinstance(value, str) and value[:1] in ("{", "["):
            return corrupt_json(value)
        if isinstance(value, str) and rng.random() < rate:
            return rng.choice(["", value.upper(), f" {value} ", f'{value},"\\\r\né'])
        if type(value) in (int, float) and rng.random() < rate:
            return rng.choice([value * 0, -value])
        if isinstance(value, datetime) and rng.random() < rate:
            return value.replace(hour=0, minute=0, second=0, microsecond=0)
        return value

    def corrupt_json(text: str) -> str:
        if rng.random() < rate:
            return rng.choice(
                [
                    text[:-1],
                    text[: len(text) // 2],
                    f"{text} x",
                    "[]",
                    "{}",
                    "7",
                    "null",
                    "",
                ]
            )
        try:
            return (
                json.dumps(corrupt_value(json.loads(text)), ensure_ascii=False)
                if rng.random() < 0.3
                else text
            )
        except ValueError:
            return text

    for name, keys in PRIMARY_KEYS.items():
        protected_columns = {*keys, "syncts"}
        rows = [
            {
                column: value if column in protected_columns else corrupt_value(value)
                for column, value in row.items()
            }
            for row in read_rows(source, name)
        ]
        if name == "course_batch":
            # Add rows so that some batch IDs appear in two courses.
            pairs = zip(rows[:40], rows[40:], strict=False)
            shared_batches = {
                (row["courseid"], other["batchid"]): row for row, other in pairs
            }
            existing_keys = {(row["courseid"], row["batchid"]) for row in rows}
            rows += [
                row | {"batchid": key[1]}
                for key, row in shared_batches.items()
                if key not in existing_keys
            ]
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")
    return str(target)


def _approx_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> list:
    def to_comparable(value: object) -> object:
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, list | dict) else value

    return [(0, "") if value is None else (1, to_comparable(value)) for value in row]
