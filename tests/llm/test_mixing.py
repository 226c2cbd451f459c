"""Tests that raked probabilities and the resulting sample match the target marginals."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.llm import mixing
from rollbook.llm.mixing import sample_training_mix, rake, tag_topics
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def compute_shares(df, group_col, weight_col) -> dict:
    totals = dict(collect_tuples(df.groupBy(group_col).agg(F.sum(weight_col))))
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_raking_matches_reference_iterative_proportional_fitting(spark, no_python):
    tokens = np.random.default_rng(0).integers(100, 1000, (3, 2, 2))
    targets = {"source": [0.2, 0.3, 0.5], "lang": [0.7, 0.3], "topic": [0.4, 0.6]}
    fitted = tokens.astype(float)
    for _ in range(100):
        for axis, target in enumerate(targets.values()):
            marginal = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= 0.1 * tokens.sum() * np.reshape(target, marginal.shape) / marginal

    cells_df = spark.createDataFrame(
        [(*cell, int(n)) for cell, n in np.ndenumerate(tokens)], [*targets, "n_tokens"]
    )
    raked_df = rake(
        cells_df,
        {name: dict(enumerate(target)) for name, target in targets.items()},
        0.1,
        tolerance=1e-7,
    )
    assert [row[-1] for row in collect_tuples(raked_df)] == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-5
    )


@pytest.mark.usefixtures("no_broadcasts", "no_python")
def test_raking_avoids_window_for_oversized_partitions_with_same_result(
    spark, monkeypatch
):
    cells_df = spark.range(600).selectExpr(
        "id div 3 AS source", "id % 3 AS lang", "1 + id * id % 997 AS n_tokens"
    )
    targets = {"source": 0.0, "lang": {0: 2, 1: 1, 2: 1}}
    expected = collect_tuples(rake(cells_df, targets, 0.5, max_sweeps=5))
    assert any(probability == 1 for *_, probability in expected)

    window_keys = set()
    partition_by = Window.partitionBy
    monkeypatch.setattr(
        Window, "partitionBy", lambda key: window_keys.add(key) or partition_by(key)
    )
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 100)
    assert_same_rows(
        collect_tuples(rake(cells_df, targets, 0.5, max_sweeps=5)), expected
    )
    assert window_keys == {"margin_0"}


def test_fully_samples_undersized_sources_and_excludes_sources_without_target(spark):
    token_counts = [
        ("large", 10_000),
        ("middle", 1000),
        ("small", 100),
        (None, 900),
        ("unwanted", 8000),
        ("blank", None),
    ]
    target = {"large": 1, "middle": 1, "small": 1, None: 0.25, "blank": 1, "absent": 9}
    raked_df = rake(
        spark.createDataFrame(token_counts, "source string, n_tokens long"),
        {"source": target},
        0.18,
    )
    sampled_tokens = {
        source: round(tokens * probability)
        for source, tokens, probability in collect_tuples(raked_df)
    }
    assert sampled_tokens == {
        "large": 2000,
        "middle": 1000,
        "small": 100,
        None: 500,
        "unwanted": 0,
        "blank": 0,
    }


def test_conflicting_targets_log_warning(spark, caplog):
    cells_df = spark.createDataFrame(
        [("a", "en", 100), ("b", "de", 100)],
        "source string, lang string, n_tokens long",
    )
    raked_df = rake(
        cells_df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, 0.4
    )
    assert (
        collect_tuples(raked_df, "lang", "probability") == [("de", 0.6), ("en", 0.2)]
        and "missed" in caplog.text
    )


def test_sample_matches_target_shares_regardless_of_partitioning(spark, no_python):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', concat('s', id % 7)) AS source",
        "if(id % 5 = 0 OR id % 21 = 1, 'de', 'en') AS lang",
        "10 + id % 90 AS n_tokens",
        "'' AS text",
    )
    targets = {"source": 0.0, "lang": {"en": 3, "de": 2}}
    sample_df = sample_training_mix(docs_df, targets, 0.3)
    assert list(
        compute_shares(sample_df, "source", "n_tokens").values()
    ) == pytest.approx([1 / 8] * 8, abs=0.01)
    assert compute_shares(sample_df, "lang", "n_tokens") == pytest.approx(
        {"en": 0.6, "de": 0.4}, abs=0.01
    )
    assert sample_df.count() == pytest.approx(18_000, rel=0.03)
    assert collect_tuples(
        sample_training_mix(docs_df.repartition(7), targets, 0.3), "doc_id"
    ) == collect_tuples(sample_df, "doc_id")


@pytest.mark.usefixtures("no_broadcasts")
def test_tags_and_samples_edge_case_rows(spark):
    texts = [
        None,
        "",
        "The PATIENT, a doctor and the market.",
        "court market",
        "court market",
        generate_text(100_000, 0) + " api",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, zip([1, None, 2, 3, 3, 4], texts)),
        "topic n_tokens probability draw margin_0 row",
    )
    sample_df = sample_training_mix(
        tag_topics(docs_df.withColumn("lang", F.lit(None))),
        {"lang": 1.0, "topic": 1.0},
        1.0,
    )
    assert collect_tuples(
        sample_df, "doc_id", "topic", "n_tokens", "probability", "draw"
    ) == [
        (None, "general", 0, 1, "mine"),
        (1, "general", 0, 1, "mine"),
        (2, "health", 7, 1, "mine"),
        *[(3, "business", 2, 1, "mine")] * 2,
        (4, "software", 100_001, 1, "mine"),
    ]


def test_handles_empty_input_and_rejects_invalid_token_share(spark):
    assert (
        sample_training_mix(
            tag_topics(documents(spark, [])), {"topic": 0.5}, 0.5
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="token share"):
        sample_training_mix(documents(spark, []), {"topic": 0.5}, 1.5)
