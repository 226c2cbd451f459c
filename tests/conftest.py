"""Fixtures for the shared Spark session, the sample tables and small per-test tables."""

from __future__ import annotations

import os
import tomllib
from pathlib import Path

import pytest

from rollbook import build_session
from rollbook.settings import CONF_PREFIX
from tests.support import PlatformFixture, copy_with_dirty_data

SESSION_SETTINGS = {
    "spark.driver.memory": "4g",
    # Tests run many short queries, for which the JVM's optimising compiler costs more than it saves.
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    deployment_config = tomllib.loads(
        Path(__file__).with_name("settings.toml").read_text()
    )
    session = build_session(
        4,
        SESSION_SETTINGS
        | {CONF_PREFIX + name: str(value) for name, value in deployment_config.items()},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_tables(samples, tmp_path_factory) -> str:
    return copy_with_dirty_data(samples / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session", params=["sample", "rough"])
def tables(request, samples) -> str:
    """Parametrize over the original sample tables and a copy with dirty data at every nesting level."""
    return (
        str(samples / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("rough_tables")
    )


@pytest.fixture
def platform(spark, tmp_path) -> PlatformFixture:
    return PlatformFixture(spark, tmp_path)
