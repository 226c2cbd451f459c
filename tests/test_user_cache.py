"""Tests for user cache indexing, incremental updates and refreshes."""

from datetime import date

import pytest

from rollbook.sinks.table import VersionedTable
from rollbook.users.cache import (
    user_cache,
    user_cache_incremental,
    user_cache_index,
    user_cache_refresh,
)
from tests import rows
from tests.support import records, collect_tuples

ANONYMOUS_USER = (' dev "1",\n', None, "Anonymous", " app ")


@pytest.fixture
def cached(spark, platform):
    """Seed two accounts and a cache containing one of them, a deleted user and an anonymous user."""
    platform.fill(
        user_account=[
            rows.user(
                firstname=None,
                updateddate="2024-06-02 00:00:00:000+0000",
                framework={"medium": ["Hindi", "Ürdu"]},
            ),
            rows.user("v", updateddate="2024-05-31 23:59:59:999+0000"),
        ],
        geo_location=rows.LOCATIONS,
    )
    existing_rows = [
        ("u", "Old", "Validated", "password"),
        ("deleted", "Gone", "Validated", None),
        ANONYMOUS_USER,
    ]
    schema = (
        "userid string, firstname string, usersignintype string, userlogintype string"
    )
    user_cache(platform.workspace()).upsert(
        spark.createDataFrame(existing_rows, schema)
    )
    return platform


def test_indexing_preserves_values_written_by_other_services(cached):
    cached.run(user_cache_index)
    first_run_rows = records(user_cache(cached.workspace()).read(), "userid")
    cached.run(user_cache_index)
    assert records(user_cache(cached.workspace()).read(), "userid") == first_run_rows
    assert (
        cached.spark.read.parquet(
            str(max(cached.output.glob("tables/user_cache/rows/*")))
        ).count()
        == 0
    )
    assert [
        first_run_rows[2][column]
        for column in ("userid", "firstname", "userlogintype", "medium")
    ] == [
        "u",
        None,
        "password",
        '["Hindi","Ürdu"]',
    ]


def test_incremental_run_upserts_only_changed_or_requested_users(cached):
    columns = ("userid", "firstname", "state", "action")
    assert collect_tuples(
        cached.run(user_cache_incremental, since=date(2024, 6, 1)), *columns
    )[1:] == [
        ("deleted", "Gone", None, "kept"),
        ("u", "Old", "North", "updated"),
    ]
    assert collect_tuples(cached.run(user_cache_incremental, user_id="v"), *columns)[
        2:
    ] == [
        ("u", "Old", "North", "kept"),
        ("v", "Ana", "North", "inserted"),
    ]


def test_refresh_recovers_anonymous_users_after_failed_restore(cached, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "upsert", lambda *_, **__: 1 / 0)
        cached.run(user_cache_refresh)
    assert collect_tuples(user_cache(cached.workspace()).read(), "userid") == [
        ("u",),
        ("v",),
    ]
    assert collect_tuples(cached.run(user_cache_refresh)) == [
        ANONYMOUS_USER,
        ("u", None, "Validated", None),
        ("v", "Ana", "Validated", None),
    ]


def test_anonymous_users_can_be_copied_without_refresh(cached):
    assert collect_tuples(
        cached.run(user_cache_refresh, copy_anonymous_to="visitors")
    ) == [ANONYMOUS_USER]
    assert user_cache(cached.workspace()).read().count() == 3
