"""Tests for the recurrent toxicity model's gradients and held-out accuracy. The toxic words here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.queries import toxicity_scores
from rollbook.llm.recurrent import forward, init_weights
from rollbook.llm.toxicity import (
    WINDOW_WORDS,
    Windows,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, collect_tuples


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        tokens = words(rng.randint(5, 150), doc_id)
        for _ in range(0 if doc_id % 4 else 2):
            tokens.insert(rng.randrange(len(tokens)), "grobnik" + rng.choice(SYLLABLES))
        texts.append(" ".join(tokens))
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (400, None), (3, texts[3])]), "toxic lot"
    )
    return train_toxicity_model(
        docs_df, with_conflicting_columns(labels(spark, label_rows), "text"), steps=40
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    output_grads = rng.normal(size=4)
    weight_grads, input_grads = forward(weights, inputs, mask)[1](output_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(forward(weights, inputs, mask)[0] @ output_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("size", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_overlapping_windows_cover_all_words_without_crossing_documents(size):
    windows = Windows.of(
        pa.array(["before", "", " ".join(map(str, range(size))), "after"])
    )
    token_ids, mask = windows.contents(windows.owners == 2)
    tokens = windows.words.vocabulary.take(token_ids[mask]).to_pylist()
    assert set(tokens) == set(map(str, range(size))) and (len(tokens) > size) == (
        size > WINDOW_WORDS
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(samples / "sf0.1", "labels")
    }
    scores_df = toxicity_scores(spark, str(samples / "sf0.1")).where("held_out")
    label_pairs = np.array(
        [
            (true_labels[doc_id], predicted)
            for doc_id, predicted in collect_tuples(scores_df, "doc_id", "predicted")
            if doc_id in true_labels
        ]
    )
    is_toxic = label_pairs[:, 0] == 1
    assert (
        label_pairs[is_toxic, 1].mean() > 0.88
        and label_pairs[~is_toxic, 1].mean() < 0.02
    )


def test_detects_unseen_toxic_word_variant_at_end_of_long_text(spark, model):
    clean_text = generate_text(100_000, "long")
    docs_df = documents(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} GROBNIKS! {generate_text(3, 0)}"),
            (3, "x" * 1_000_000),
        ],
    )
    (_, clean_score, _), (_, toxic_score, offset), (_, long_word_score, _) = (
        collect_tuples(score_toxicity(docs_df, model))
    )
    assert (
        clean_score < 0.5 < toxic_score
        and 100_000 - WINDOW_WORDS < offset <= 100_000
        and long_word_score < 0.5
    )


def test_scores_edge_case_rows_independently(spark, model):
    clean_rows = [
        (None, generate_text(9, 1)),
        (1, None),
        (2, " "),
        (3, generate_text(9, 3)),
        (3, generate_text(9, 3)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (3, "so grobnikba"), (None, "grobnikke")]),
        "score row text_hash",
    )
    clean_df = drop_toxic(docs_df, model)
    assert (
        clean_df.columns == docs_df.columns
        and collect_tuples(clean_df, "doc_id", "text") == clean_rows
    )
    assert collect_tuples(score_toxicity(docs_df, model).where("doc_id IN (1, 2)")) == [
        (1, 0, None),
        (2, 0, None),
    ]
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, marks):
    docs_df = documents(spark, [(1, "some text")])
    assert (
        drop_toxic(docs_df, train_toxicity_model(docs_df, labels(spark, marks))).count()
        == 1
    )
