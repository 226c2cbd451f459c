"""Tests for predicate pushdown and column pruning in scans of the large tables."""

import re

import pytest

from rollbook.insights.participation import consent_coverage
from rollbook.insights.questions import response_option_shares
from rollbook.session import configured
from rollbook.telemetry.usage import content_ratings, contents_used_between


@pytest.fixture
def plan(spark, samples, capsys):
    def explain_job(job) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            job(spark, str(samples / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_event_type_and_time_filters_are_pushed_down(plan):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: .*", plan(contents_used_between))
    )
    assert (
        "EqualTo(eid,ME_WORKFLOW_SUMMARY)" in pushed_filters
        and "GreaterThanOrEqual(ets," in pushed_filters
    )


def test_payload_is_parsed_once_and_unused_columns_are_pruned(plan):
    plan_text = plan(content_ratings)
    assert "ReadSchema: struct<eid:string,object_id:string,edata:string>" in plan_text
    assert plan_text.count("StructField(rating") == 1


def test_long_question_text_fields_are_pruned(plan):
    (schema,) = re.findall(r"ReadSchema: .*", plan(response_option_shares))
    assert "resvalues" in schema and not re.search("title|description|params", schema)


def test_nested_enrolment_columns_are_pruned(plan):
    assert not re.search("consumption|contentstatus|hierarchy", plan(consent_coverage))
