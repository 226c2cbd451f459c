"""Tests for versioned tables, report files, sources and settings."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook import Settings
from rollbook.functions.contacts import decrypt
from rollbook.functions.text import file_name
from rollbook.scratch import IterationCheckpointer, materialize
from rollbook.session import configured
from rollbook.sinks.events import resolve_event_target
from rollbook.sinks.reports import RenderedReports, report_location
from rollbook.sources.tables import read_table
from tests.support import assert_same_rows, at, read_csv, collect_tuples

SCHEMA = "key string, name string, size int"

# Synthetic strings covering nulls, whitespace, quoting, escaping and Unicode.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 007 ",
    'say "hi", twice',
    "two\nlines",
    "cr\rand\r\nboth",
    "back\\slash\\",
    "\\N",
    "#é😀",
]


@pytest.fixture
def frame(spark):
    return lambda *rows, schema=SCHEMA: spark.createDataFrame(list(rows), schema)


def test_changes_apply_in_order_on_top_of_origin(platform, frame):
    table = platform.workspace().table(
        "t", SCHEMA, ["key"], origin=frame(("a", "A", 1), ("b", "B", 2), ("c", "C", 3))
    )
    snapshot_df = table.read()
    table.update(frame(("a", None), ("z", 9), schema="key string, size int"))
    table.delete(frame(("b",), ("c",), schema="key string"))
    table.upsert(
        frame(("a", None), ("b", "again"), schema="key string, name string"),
        keep_on_null=True,
    )
    expected = [("a", "A", None), ("b", "again", None)]
    assert collect_tuples(table.read()) == expected and snapshot_df.count() == 3

    table.compact(min_writes=4)
    assert table.superseded() == []
    table.compact()
    assert collect_tuples(table.read()) == expected and len(table.superseded()) == 4


def test_writes_are_atomic_and_labelled_writes_are_idempotent(platform, frame):
    table = platform.workspace().table("t", SCHEMA, ["key"])
    table.append(frame(("a", "A", 1)), "portion-0")
    with pytest.raises(PySparkException):
        table.put(
            frame(("a", "B", 0)).withColumn("size", 1 % F.col("size")),
            frame(("a", "", 0)),
            "portion-1",
        )
    assert collect_tuples(table.read()) == [("a", "A", 1)]
    for label in ("portion-0", "portion-1", "portion-1"):
        table.append(frame(("b", "B", 2)), label)
    assert collect_tuples(table.read()) == [("a", "A", 1), ("b", "B", 2)]


def test_put_overwrites_partitions_and_preserves_special_partition_values(
    platform, frame
):
    table = platform.workspace().table("t", SCHEMA, ["key"], partition_by=["key"])
    table.put(
        frame(
            *(
                (key, "old", size)
                for key in (None, "", "007", "a/b=c")
                for size in (1, 2)
            )
        )
    )
    table.put(frame((None, "new", 3)), drop=frame(("a/b=c", "", 0)))
    table.put(frame())
    assert collect_tuples(table.read()) == [
        (None, "new", 3),
        ("", "old", 1),
        ("", "old", 2),
        ("007", "old", 1),
        ("007", "old", 2),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_edge_case_values(platform, frame, file_format):
    rows = [(text, text, size) for size, text in enumerate(EDGE_CASE_STRINGS)] + [
        ("last", "", None)
    ]
    table = platform.workspace().table("t", SCHEMA, file_format=file_format)
    table.replace(frame(*rows))
    assert_same_rows(collect_tuples(table.read()), rows)


def test_origin_changes_stay_visible_after_updates_are_compacted(platform, frame):
    def open_table(*origin_rows):
        return platform.workspace().table(
            "t", SCHEMA, ["key"], origin=frame(*origin_rows), max_writes=3
        )

    for key, size in (("a", 5), ("b", 6), ("a", None)):
        open_table().update(frame((key, size), schema="key string, size int"))
    table = open_table(("a", "renamed", 1), ("b", "B", 2), ("c", "new", 3))
    assert collect_tuples(table.read()) == [
        ("a", "renamed", None),
        ("b", "B", 6),
        ("c", "new", 3),
    ]
    assert (
        len(table.superseded()) == 3
        and len({Path(path).parent for path in table.read().inputFiles()}) == 1
    )


def test_table_without_origin_is_compacted_on_write(platform, frame):
    table = platform.workspace().table("t", SCHEMA, ["key"], max_writes=2)
    for size in range(3):
        table.put(frame(("a", "A", size)))
    assert collect_tuples(table.read()) == [("a", "A", 2)] and all(
        ".full." in path for path in table.read().inputFiles()
    )


def test_sink_receives_only_keys_and_changed_columns(spark, platform, frame):
    sink_config = json.dumps({"format": "json", "path": str(platform.output / "sink")})
    with configured(spark, {"spark.rollbook.sink.job_request": sink_config}):
        queue = platform.workspace().working_copy("job_request")
    queue.update(
        frame(
            ("r", "SUCCESS", 1), schema="request_id string, status string, helper int"
        )
    )
    assert platform.json("sink/*") == [
        {"request_id": "r", "status": "SUCCESS"}
    ] and not platform.files("tables/**/*")


def test_reports_have_expected_paths_headers_and_file_sizes(frame, tmp_path):
    df = frame(
        *(("x/odd%2F.csv", text, size) for size, text in enumerate(EDGE_CASE_STRINGS))
    ).withColumnRenamed("key", "path")
    paths_df = frame(("x/odd%2F.csv",), ("y/empty.csv",), schema="path string")
    reports = RenderedReports.csv(
        df, {"size": "No.", "name": 'The "name", in full'}, paths=paths_df
    ).measured()
    output_dir = str(tmp_path / "reports")
    partition_cols = ["kind", "report"]
    reports.write(output_dir, 100, partition_cols)

    (escaped_path, _), (empty_path, _) = sizes = collect_tuples(
        reports.headers.select(report_location(output_dir, partition_cols), "file_size")
    )
    assert (
        empty_path == f"{output_dir}/kind=y/report=empty.csv"
        and read_csv(empty_path) == []
    )
    written = {
        int(row["No."]): row['The "name", in full'] for row in read_csv(escaped_path)
    }
    assert written == {size: text or "" for size, text in enumerate(EDGE_CASE_STRINGS)}
    assert all(
        [part.stat().st_size for part in Path(location).iterdir()] == [size]
        for location, size in sizes
    )


@pytest.mark.parametrize("line_number", ["id", None])
@pytest.mark.parametrize(
    ("rows_per_file", "parts"), [(1000, 1), (999, 2), (400, 3), (2, 4)]
)
def test_report_layout_is_consistent_across_part_counts(
    spark, tmp_path, line_number, rows_per_file, parts
):
    df = spark.range(1, 1001).withColumn("path", F.lit("large.csv"))
    RenderedReports.csv(df, {"id": "Id"}, line_number).write(
        str(tmp_path / "reports"), rows_per_file
    )
    report_dir = tmp_path / "reports/report=large.csv"
    ids = [int(row["Id"]) for row in read_csv(report_dir)]
    assert len(list(report_dir.iterdir())) == parts and (
        ids if line_number else sorted(ids)
    ) == list(range(1, 1001))


def test_long_unicode_report_names_do_not_collide(spark, tmp_path):
    df = spark.createDataFrame(
        [("विद्यालय" * 40 + suffix,) for suffix in "ab"], "name string"
    )
    RenderedReports.csv(
        df.withColumn("path", file_name("name", ".csv")), {"name": "Name"}
    ).write(str(tmp_path / "r"), 10)
    assert sorted(
        row["Name"][-1] for (row,) in map(read_csv, tmp_path.glob("r/report=*"))
    ) == ["a", "b"]


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.materialize(spark.range(3))
    second_df = checkpointer.materialize(first_df.selectExpr("id + 1"))
    assert (
        collect_tuples(second_df) == [(1,), (2,), (3,)]
        and not Path(urlsplit(first_df.inputFiles()[0]).path).exists()
    )


def test_job_preserves_caller_session_time_zone(spark, platform):
    platform.fill(telemetry=[{"ets": at("2024-03-01 23:00")}])
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = collect_tuples(platform.stored("telemetry").select(F.to_date("ets")))
        assert (
            days == [(date(2024, 3, 1),)]
            and spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        )


def test_contact_key_has_no_default_and_loads_from_settings_file(
    spark, monkeypatch, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.rollbook.contact_key")
    monkeypatch.delenv("ROLLBOOK_SETTINGS", raising=False)
    with pytest.raises(ValueError, match="needs contact_key"):
        decrypt("email", Settings.load(session))
    (tmp_path / "own.toml").write_text('contact_key = "made up"')
    monkeypatch.setenv("ROLLBOOK_SETTINGS", str(tmp_path / "own.toml"))
    assert Settings.load(session).contact_key == "made up"


def test_read_table_uses_source_override(spark, tmp_path):
    records = [
        {"userid": "u", "active": "TRUE", "status": "2", "extra": 1},
        {"userid": "v", "active": "maybe"},
    ]
    (tmp_path / "rows.json").write_text("\n".join(map(json.dumps, records)))
    with configured(
        spark,
        {
            "spark.rollbook.source.user_enrolments": json.dumps(
                {"format": "json", "path": str(tmp_path)}
            )
        },
    ):
        df = read_table(spark, "unused", "user_enrolments")
    assert collect_tuples(df, "userid", "active", "status", "contentstatus") == [
        ("u", True, 2, None),
        ("v", None, None, None),
    ]


def test_settings_load_from_spark_conf_and_repr_omits_contact_key(spark):
    with configured(
        spark,
        {"spark.rollbook.run_date": "2025-01-02", "spark.rollbook.max_failures": "5"},
    ):
        settings = Settings.load(spark, max_failures=None, rows_per_file=7)
    assert (settings.run_date, settings.max_failures, settings.rows_per_file) == (
        date(2025, 1, 2),
        5,
        7,
    )
    assert settings.contact_key not in repr(settings)


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_live_run_requires_event_target():
    assert resolve_event_target("kafka://bus/topic", True, "folder") == "folder"
    with pytest.raises(ValueError, match="needs a target"):
        resolve_event_target(None, False, "folder")
