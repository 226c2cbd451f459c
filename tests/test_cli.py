"""Tests for the command-line interface."""

from datetime import date

import pytest

from rollbook.cli import build_parser, main
from rollbook.session import configured
from tests import rows
from tests.support import at, collect_tuples


def parse_cli_args(*arguments: str) -> dict:
    return vars(build_parser().parse_args(arguments))


def test_options_are_derived_from_job_signatures():
    progress_args = parse_cli_args(
        "progress_report",
        "in",
        "--batch-ids",
        "007",
        "008",
        "--latest-attempts",
        "--layout",
        '{"userid":"Who"}',
    )
    assert [
        progress_args[name] for name in ("batch_ids", "latest_attempts", "layout")
    ] == [
        ["007", "008"],
        True,
        {"userid": "Who"},
    ]
    assert parse_cli_args("contents_used_between", "in", "--end", "2024-03-01T10:00")[
        "end"
    ] == at("2024-03-01 10:00")
    assert parse_cli_args(
        "collection_summary_snapshot", "in", "--run-date", "2024-03-01"
    )["run_date"] == date(2024, 3, 1)
    assert (
        parse_cli_args("enrolment_reconciliation", "in", "--no-dry-run")["dry_run"]
        is False
    )
    assert "track_best_scores" in build_parser().format_help()


@pytest.mark.parametrize(
    "arguments",
    [
        ("track_best_scores", "in"),
        ("certificate_migration_events", "in"),
        ("name_slugs", "in", "--set", "colour=red"),
    ],
)
def test_rejects_missing_and_unknown_options(arguments):
    with pytest.raises(SystemExit):
        parse_cli_args(*arguments)


def test_run_date_defaults_to_today_unless_overridden(
    spark, platform, tmp_path, monkeypatch
):
    monkeypatch.delenv("ROLLBOOK_SETTINGS", raising=False)
    platform.fill(course_batch=[rows.batch(enddate="2024-12-31")])
    for name, extra_args, expected_status in (
        ("today", [], 2),
        ("earlier", ["--set", "run_date=2024-07-01"], 1),
    ):
        with configured(spark, {"spark.rollbook.run_date": None}):
            main(
                [
                    "batch_status_update",
                    str(platform.data),
                    "--result",
                    str(tmp_path / name),
                    *extra_args,
                ]
            )
        assert collect_tuples(spark.read.parquet(str(tmp_path / name)), "status") == [
            (expected_status,)
        ]
