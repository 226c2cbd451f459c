"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.llm import corpus
from rollbook.session import configured


@pytest.fixture
def no_python(monkeypatch):
    """Fail if a saved DataFrame's physical plan contains a Python UDF, Cartesian product or nested loop join."""
    original_save = DataFrameWriter.save

    def check_plan_and_save(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", check_plan_and_save)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every lookup table as too large to broadcast, as it would be for a very large corpus."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
