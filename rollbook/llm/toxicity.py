"""Toxicity scoring with a recurrent network over overlapping sliding windows of text.

Each word embedding is concatenated with the word's pooled character n-gram embeddings, so the model recognises unseen
forms and spellings of known insults. A text's score is the maximum over its windows, so a short toxic passage is not
diluted by averaging. Labels are document-level, so training alternates between selecting each text's highest-scoring
window and fitting on those windows (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    TokenizedTexts,
    byte_buffer,
    find_sorted,
    hash_words,
    map_texts,
    mix_hash_bits,
    split_words,
    slice_text_batches,
)
from rollbook.llm.corpus import materialize_for_join, text_or_empty
from rollbook.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid
from rollbook.operators.keyed import aggregate, collect_aggregates
from rollbook.scratch import materialize

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
GRAM_BYTES = (3, 4, 5)
GRAM_BITS = 17
EDGE_PUNCTUATION = punctuation + "¡¿«»‘’‚“”„…"

WINDOWS_PER_STEP = 512
BYTES_PER_STEP = 1 << 16
EXAMPLES_PER_CLASS = 32
NETWORK_RATE, VECTOR_RATE = 0.02, 0.3
WORD_DROPOUT = 0.15


@dataclass(frozen=True)
class Windows:
    """Ordered sliding windows over a batch of texts, with each window's text index and first word offset."""

    words: TokenizedTexts
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Windows:
        raw_vocab, codes, offsets = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw_vocab), EDGE_PUNCTUATION
        ).dictionary_encode()
        max_starts = np.maximum(np.diff(offsets) - WINDOW_WORDS, 0)
        window_counts = np.where(
            np.diff(offsets) > 0, 1 - -max_starts // WINDOW_STRIDE, 0
        )
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        strides = (
            np.arange(len(text_ids))
            - (window_counts.cumsum() - window_counts)[text_ids]
        )
        starts = offsets[text_ids] + np.minimum(
            strides * WINDOW_STRIDE, max_starts[text_ids]
        )
        return cls(
            TokenizedTexts(
                normalized.dictionary, normalized.indices.to_numpy()[codes], offsets
            ),
            text_ids,
            starts,
        )

    def contents(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word codes and a mask of non-padding positions, both shaped (step, window)."""
        positions = self.starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return (
            self.words.codes.take(positions, mode="clip"),
            positions < self.words.offsets[self.owners[indices] + 1],
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each non-empty text's highest-scoring window, taking the first on ties."""
        return np.lexsort((-scores, self.owners))[
            np.flatnonzero(np.diff(self.owners, prepend=-1))
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings and network weights of the toxicity classifier.

    ``known_words`` holds sorted word hashes. The last row of ``word_vectors`` is the out-of-vocabulary embedding.
    """

    known_words: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: Weights

    def embed(self, words: pa.Array, rows: np.ndarray) -> np.ndarray:
        subword_vectors = np.zeros((len(words), self.gram_vectors.shape[1]), np.float32)
        for word_ids, ngram_ids, weights in _character_ngrams(words):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            vectors = sum(self.gram_vectors.take(ids, axis=0) for ids in ngram_ids)
            subword_vectors[word_ids[starts]] += (
                np.add.reduceat(vectors, starts) * weights[starts]
            )
        return np.hstack([self.word_vectors[rows], subword_vectors])

    def logits(self, windows: Windows) -> np.ndarray:
        vocabulary = windows.words.vocabulary
        embeddings = self.embed(
            vocabulary, find_sorted(self.known_words, hash_words(vocabulary))
        )
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), WINDOWS_PER_STEP):
            batch = slice(start, start + WINDOWS_PER_STEP)
            codes, mask = windows.contents(batch)
            logits[batch] = forward(
                self.network,
                np.ascontiguousarray(embeddings.take(codes, axis=0).mT),
                mask,
            )[0]
        return logits


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 5000,
    sample_chars: int = 20_000_000,
    hidden: int = 8,
    rounds: int = 3,
    steps: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on a sample of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Sampling is hash-based and capped at ``sample_rows`` texts and ``sample_chars`` characters, half for each class.
    Scores are corrected for the class prior across all labels. Null ids and labels are ignored, conflicting labels
    resolve to toxic, and near-duplicates count once. Every text scores close to 0 if there are no toxic examples, and
    close to 1 if there are no clean ones.
    """
    doc_labels = aggregate(
        labels.dropna(subset="toxic"),
        ["doc_id"],
        toxic=F.max(F.col("toxic").cast("boolean")),
    )
    doc_labels = materialize(doc_labels.join(docs.select("doc_id"), "doc_id", "semi"))
    sample = _sample_training_data(
        docs, doc_labels, sample_rows // 2, sample_chars // 2, seed
    )
    sample = sample.filter(
        _minhash_dedup_mask(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    )
    toxic = sample["toxic"].to_numpy()
    model = fit(
        sample["text"].combine_chunks(),
        toxic,
        hidden,
        rounds,
        steps,
        np.random.default_rng(seed),
    )
    # Release the sample's memory, which Arrow's pool would otherwise retain until the application exits.
    del sample
    pa.default_memory_pool().release_unused()
    if 0 < toxic.sum() < len(toxic):
        class_counts = collect_aggregates(
            doc_labels, toxic=F.count_if("toxic"), clean=F.count_if(~F.col("toxic"))
        )
        model.network["offset"] += log(class_counts["toxic"] / class_counts["clean"])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and the ``first_word`` index of its highest-scoring window.

    Scores depend only on the text. Null and blank texts have no windows and score 0. Duplicate rows are preserved.
    """
    return map_texts(
        docs.select("doc_id", text_or_empty()),
        _build_scorer(docs, model),
        "score double, first_word long",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicates. Requires no shuffle."""
    score_batch = _build_scorer(docs, model)

    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [score_batch(batch["text"])[0] < threshold for batch in batches]
            )
        )

    return docs.where(is_clean(text_or_empty()))


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    hidden: int,
    rounds: int,
    steps: int,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Train on class-balanced batches. Each round reselects the training windows and runs ``steps`` gradient steps."""
    windows = Windows.of(texts)
    hashes = hash_words(windows.words.vocabulary)
    doc_freqs = _document_frequencies(windows.words, toxic)
    known_ids = np.flatnonzero(doc_freqs.sum(axis=0) > 1)
    known_ids = known_ids[np.argsort(hashes[known_ids])]
    word_vectors = np.zeros((len(known_ids) + 1, hidden), np.float32)
    word_vectors[:-1, 0] = _significant_log_odds(doc_freqs)[known_ids]
    gram_vectors = np.zeros((1 << GRAM_BITS, hidden), np.float32)
    gram_vectors[:, 0] = _significant_log_odds(
        _count_ngrams(windows.words.vocabulary, doc_freqs)
    )
    model = ToxicityModel(
        hashes[known_ids],
        word_vectors,
        gram_vectors,
        init_weights(2 * hidden, hidden, rng),
    )
    if not 0 < toxic.sum() < len(toxic):
        model.network["offset"] += 20 if toxic.any() else -20
        return model

    optimiser = Adam(model.network)
    clean_ids = np.flatnonzero(~toxic[windows.owners])
    codes, mask = windows.contents(slice(None))
    word_scores = model.embed(
        windows.words.vocabulary, find_sorted(model.known_words, hashes)
    ).sum(axis=1)
    initial_scores = (word_scores[codes] * mask).max(axis=0) + rng.random(
        len(windows.starts)
    ) / 100
    for round_idx in range(rounds):
        top_ids = windows.worst(model.logits(windows) if round_idx else initial_scores)
        is_toxic = toxic[windows.owners[top_ids]]
        pools = (
            top_ids[is_toxic],
            np.r_[
                top_ids[~is_toxic],
                rng.choice(clean_ids, np.count_nonzero(~is_toxic) // 2),
            ],
        )
        for step in range(steps):
            batch_ids = np.concatenate(
                [rng.choice(pool, EXAMPLES_PER_CLASS) for pool in pools]
            )
            lr_scale = 1 - 0.9 * (round_idx * steps + step) / (rounds * steps)
            _train_step(
                model,
                optimiser,
                windows,
                batch_ids,
                toxic[windows.owners[batch_ids]],
                lr_scale,
                rng,
            )
    return model


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    windows: Windows,
    batch_ids: np.ndarray,
    targets: np.ndarray,
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Run one gradient step on the log loss. Word dropout forces the model to learn from character n-grams."""
    codes, mask = windows.contents(batch_ids)
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    words = windows.words.vocabulary.take(unique_codes)
    rows = np.where(
        rng.random(len(words)) < WORD_DROPOUT,
        -1,
        find_sorted(model.known_words, hash_words(words)),
    )
    logits, backward = forward(
        model.network, np.ascontiguousarray(model.embed(words, rows)[inverse].mT), mask
    )
    grad_weights, grad_inputs = backward((sigmoid(logits) - targets) / len(targets))
    optimiser.step(grad_weights, NETWORK_RATE * lr_scale)

    grad_embed = np.stack(
        [
            np.bincount(inverse.ravel(), grad.ravel())
            for grad in grad_inputs.swapaxes(0, 1)
        ],
        axis=1,
    )
    grad_words, grad_subwords = np.hsplit(
        (grad_embed * VECTOR_RATE * lr_scale).clip(-0.2, 0.2).astype(np.float32), 2
    )
    model.word_vectors[rows[rows >= 0]] -= grad_words[rows >= 0]
    for word_ids, ngram_ids, weights in _character_ngrams(words):
        for column, update in zip(
            model.gram_vectors.T, (grad_subwords[word_ids] * weights).T, strict=True
        ):
            np.subtract.at(column, ngram_ids.ravel(), np.tile(update, len(ngram_ids)))


def _build_scorer(
    docs: DataFrame, model: ToxicityModel
) -> Callable[[pa.Array], list[np.ndarray]]:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(batch: pa.Array) -> list[np.ndarray]:
        windows = Windows.of(batch)
        logits = ToxicityModel(**broadcast_model.value).logits(windows)
        top_ids = windows.worst(logits)
        rows = windows.owners[top_ids]
        scores = np.zeros(len(batch))
        starts = np.ma.masked_all(len(batch), np.int64)
        scores[rows], starts[rows] = (
            sigmoid(logits[top_ids]),
            windows.starts[top_ids] - windows.words.offsets[rows],
        )
        return [scores, starts]

    return score_batch


def _character_ngrams(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of word indices, hashed n-gram ids and pooling weights for each start byte in ``<word>``."""
    markers = [pa.scalar(text, words.type) for text in ("<", ">", "")]
    data, offsets = byte_buffer(
        pc.binary_join_element_wise(markers[0], words, *markers[1:])
    )
    padded = np.r_[data, np.zeros(8, np.uint8)]
    lookahead = np.ndarray(len(data), "<u8", padded, strides=(1,))
    all_word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
    weights = (np.diff(offsets) * len(GRAM_BYTES)).astype(np.float32) ** -0.5
    for start in range(0, len(data), BYTES_PER_STEP):
        word_ids = all_word_ids[start : start + BYTES_PER_STEP]
        remaining_bytes = offsets[word_ids + 1] - np.arange(
            start, start + len(word_ids)
        )
        valid_idx = np.flatnonzero(remaining_bytes >= min(GRAM_BYTES))
        masks = (1 << 8 * np.minimum.outer(GRAM_BYTES, remaining_bytes[valid_idx])) - 1
        ngram_ids = mix_hash_bits(
            lookahead[start + valid_idx] & masks.view(np.uint64)
        ) >> np.uint64(64 - GRAM_BITS)
        yield word_ids[valid_idx], ngram_ids.view(np.int64), weights[
            word_ids[valid_idx], None
        ]


def _document_frequencies(words: TokenizedTexts, toxic: np.ndarray) -> np.ndarray:
    """Count the clean and toxic texts that contain each word."""
    vocab_size = len(words.vocabulary)
    text_ids = np.repeat(np.arange(len(toxic)), np.diff(words.offsets))
    pairs = np.sort(text_ids * vocab_size + words.codes)
    text_ids, codes = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1)
    )
    return np.stack(
        [
            np.bincount(codes[toxic[text_ids] == label], minlength=vocab_size)
            for label in (False, True)
        ]
    )


def _count_ngrams(words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, 1 << GRAM_BITS))
    for word_ids, ngram_ids, _ in _character_ngrams(words):
        for totals, doc_freqs in zip(counts, word_counts, strict=True):
            totals += np.bincount(
                ngram_ids.ravel(),
                np.tile(doc_freqs[word_ids], len(ngram_ids)),
                len(totals),
            )
    return counts


def _significant_log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute initial embedding values: each feature's clipped toxic log-odds, gated by G-test significance."""
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = class_priors * np.maximum(counts.sum(axis=0), 1)
    z_scores = np.sqrt(
        np.abs(2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0))
    )
    clean_rate, toxic_rate = counts / class_priors + 1
    return (np.log(toxic_rate / clean_rate) - 1.5).clip(0, 2) * (z_scores - 3.5).clip(
        0, 1
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    chars_per_class: int,
    seed: int,
) -> pa.Table:
    hashed = labels.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    toxic, clean = (
        hashed.where(F.col("toxic") == label).orderBy("lot").limit(rows_per_class)
        for label in (True, False)
    )
    sampled = docs.select("doc_id", text_or_empty()).join(
        materialize_for_join(toxic.union(clean)), "doc_id"
    )
    texts = aggregate(
        sampled.where(F.length("text") <= chars_per_class),
        ["toxic", "text"],
        lot=F.min("lot"),
    )
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("lot", "text")
    )
    capped = texts.withColumn("chars", cumulative_chars).where(
        F.col("chars") <= chars_per_class
    )
    return capped.toArrow().sort_by([("toxic", "ascending"), ("chars", "ascending")])


def _minhash_dedup_mask(
    texts: pa.Array, toxic: np.ndarray, sketch_size: int = 4
) -> np.ndarray:
    """Return a mask of non-empty texts that share no word-trigram MinHash with an earlier text of the same class."""
    vocabulary, codes, offsets = split_words(texts)
    hashes = hash_words(vocabulary).view(np.uint64)[codes]
    seen = set()
    keep_mask = np.zeros(len(texts), bool)
    for text_id in np.flatnonzero(np.diff(offsets)):
        word_hashes = hashes[offsets[text_id] : offsets[text_id + 1]]
        trigrams = (
            word_hashes + 3 * np.roll(word_hashes, 1) + 5 * np.roll(word_hashes, 2)
        )
        sketch = {
            (toxic[text_id], mix_hash_bits(trigrams + salt).min())
            for salt in range(sketch_size)
        }
        keep_mask[text_id] = seen.isdisjoint(sketch)
        seen |= sketch
    return keep_mask
