"""Tests for the language model: exact counts, normalized probabilities and gains on held-out texts."""

import random
from math import log10

import pytest
from pyspark.sql import functions as F

from rollbook.llm.language_model import score_documents, train_language_model
from rollbook.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    generate_text,
    run_sql_statement,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

SMALL_MODEL_PARAMS = {"width": 4, "table_bits": 14}


def test_sample_counts_match_reference_sql_and_context_improves_held_out_scores(
    spark, samples
):
    scores_df = language_model_scores(spark, str(samples / "sf0.01"))
    expected = run_sql_statement(samples / "sf0.01", "documents", "unigram_scores")
    assert_same_rows(collect_tuples(scores_df.drop("score", "perplexity")), expected)
    ((gain,),) = collect_tuples(
        scores_df.where("held_out").agg(
            F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
        )
    )
    assert gain > 0.3


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", k=rng.choice([0, 0, 0, 1, 1, 2])))
        for _ in range(20_000)
    ]
    model = train_language_model(
        documents(spark, enumerate(texts)), width=2, table_bits=12, rate=4
    )
    all_texts = longest_texts = [""]
    for _ in range(6):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unseen")
        ]
        all_texts = all_texts + longest_texts
    scores = collect_tuples(
        score_documents(documents(spark, enumerate(all_texts)), model), "score"
    )
    assert 0.995 < sum(10**score for (score,) in scores) < 1.0001


def test_skip_gram_feature_learns_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def generate_paired_text() -> str:
        return " ".join(
            f"open{n} {rng.randrange(100)} shut{n}"
            for n in rng.choices(range(3), k=100)
        )

    train_df, held_out_df = (
        documents(spark, [(n, generate_paired_text()) for n in range(count)])
        for count in (600, 10)
    )

    def compute_perplexity(features) -> float:
        scores_df = score_documents(
            held_out_df,
            train_language_model(train_df, features=features, **SMALL_MODEL_PARAMS),
        )
        return collect_tuples(scores_df.agg(F.avg("perplexity")))[0][0]

    assert compute_perplexity([(1,), (2,)]) < 0.8 * compute_perplexity([(1,)])


@pytest.mark.parametrize("max_common_words", [1, 4, 1000])
def test_counts_are_exact_whether_broadcast_or_joined(spark, max_common_words):
    train_df = documents(
        spark, [(1, "A a\tb É"), (1, "a a b É"), (None, None), (2, " c ")]
    )
    model = train_language_model(
        train_df, rounds=1, max_common_words=max_common_words, **SMALL_MODEL_PARAMS
    )
    docs_df = documents(
        spark,
        [
            (1, "B é c"),
            (1, "B é c"),
            (1, None),
            (None, ""),
            (3, generate_text(200_000, 0)),
        ],
    )

    def unigram_score(*counts: int) -> float:
        return sum(log10((count + 0.1) / (13 + 0.1 * 6)) for count in counts)

    expected = [(1, 4, 3, unigram_score(2, 0, 1, 4))] * 2 + [
        (1, 1, 1, unigram_score(4)),
        (None, 1, 1, unigram_score(4)),
    ]
    scores_df = score_documents(
        with_conflicting_columns(docs_df, "row score rare"), model
    )
    assert_same_rows(
        collect_tuples(scores_df.drop("score", "perplexity")),
        [*expected, (3, 200_001, 1, 200_000 * unigram_score(0) + unigram_score(4))],
    )
    assert all(
        float("-inf") < score < 0 for (score,) in collect_tuples(scores_df, "score")
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = train_language_model(documents(spark, []), **SMALL_MODEL_PARAMS)
    ((*counts, base_score, score, _),) = collect_tuples(
        score_documents(documents(spark, [(1, "a b")]), model)
    )
    assert counts == [1, 3, 0] and [base_score, score] == pytest.approx(
        [0, 0], abs=1e-6
    )
    assert score_documents(documents(spark, []), model).count() == 0
