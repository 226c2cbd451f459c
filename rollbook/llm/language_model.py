"""A hashed maximum-entropy language model with a class-factored softmax, for scoring documents.

The model predicts one of ``width * width`` outputs in two steps: the class, then the class member (Goodman, 2001).
The most frequent words have dedicated outputs. All other words are bucketed into outputs by suffix and split their
bucket's probability in proportion to their counts. Both softmaxes sum the weights of n-gram and skip-gram features,
which are hashed into a single table (Mikolov et al., 2011). With zero weights, this is the smoothed unigram model.

Training uses iterative parameter mixing (McDonald et al., 2010): each task runs gradient descent on its partition, and
the weight deltas are averaged in a shuffle. Training runs for one epoch. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    byte_buffer,
    find_sorted,
    hash_words,
    map_texts,
    mix_hash_bits,
    split_words,
    slice_text_batches,
)
from rollbook.llm.corpus import text_or_empty
from rollbook.operators.keyed import aggregate
from rollbook.scratch import materialize

# Each feature lists the backward offsets of its context words: a bigram, a trigram and a skip bigram.
FEATURES = ((1,), (1, 2), (2,))
SMOOTHING = 0.1

# Context words below this count are represented by their output id instead of their hash.
MIN_CONTEXT_COUNT = 200
TOKENS_PER_STEP = 4096
WORDS_PER_COUNT = 1 << 20

# Weights are averaged in shards of table rows. Shards shrink as the replica count grows to bound each task's input.
ROWS_PER_SHARD = 1 << 12
CHANGES_PER_SHARD = 1 << 22


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts: ``codes`` indexes the distinct ``words``. An empty word marks the end of each text."""

    words: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
        terminated_codes = np.insert(codes, offsets[1:], len(vocabulary)).astype(
            np.intp
        )
        vocabulary = pa.concat_arrays([vocabulary, pa.array([""], vocabulary.type)])
        data, bounds = byte_buffer(vocabulary)
        padded = np.r_[0, 0, data].astype(np.int64)
        lengths = np.diff(bounds)
        last_two_bytes = padded[bounds[1:]] * (lengths > 1) << 8 | padded[
            bounds[1:] + 1
        ] * (lengths > 0)
        return cls(
            hash_words(vocabulary),
            last_two_bytes,
            terminated_codes,
            offsets[:-1] + np.arange(len(texts)),
        )


@dataclass(frozen=True)
class Predictor:
    """The fixed-size part of the model, which is broadcast to every task."""

    features: Sequence[Sequence[int]]
    common_words: np.ndarray
    common_counts: np.ndarray
    common_outputs: np.ndarray
    ending_outputs: np.ndarray
    output_shares: np.ndarray
    weights: np.ndarray
    updates: np.ndarray

    def counts(self, tokens: Tokens) -> np.ndarray:
        """Return the training count of each distinct word, or 0 if it is not a common word."""
        return np.r_[self.common_counts, 0][
            find_sorted(self.common_words, tokens.words)
        ]

    def gains(self, tokens: Tokens) -> np.ndarray:
        """Return each token's log-likelihood ratio (natural log) against the unigram model."""
        gains = []
        for _, targets, probs in self._steps(tokens):
            log_probs = np.log(
                probs[np.arange(len(targets)), targets], dtype=np.float64
            ).reshape(2, -1)
            gains.append(
                log_probs.sum(axis=0)
                - np.log(self.output_shares[tuple(targets.reshape(2, -1))])
            )
        return np.concatenate(gains)

    def learn(self, tokens: Tokens, rate: float) -> None:
        """Run mini-batch gradient descent in place. Each row's step size decays with its update count."""
        row_index = np.empty(len(self.weights), np.intp)
        for rows, targets, errors in self._steps(tokens):
            errors[np.arange(len(targets)), targets] -= 1
            flat_rows = rows.ravel()
            row_index[flat_rows] = positions = np.arange(len(flat_rows))
            unique_rows = flat_rows[row_index[flat_rows] == positions]
            row_index[unique_rows] = np.arange(len(unique_rows))
            bins = row_index[flat_rows]
            grads = [
                np.bincount(bins, np.tile(column, len(rows)))
                for column in errors.T.astype(np.float64, order="C")
            ]
            counts = np.bincount(bins)
            self.updates[unique_rows] += counts
            steps = (
                1 / (np.sqrt(self.updates[unique_rows] + 16) / rate + counts / 2)
            ).astype(np.float32)
            self.weights[unique_rows] = (
                self.weights.take(unique_rows, axis=0)
                - (np.array(grads, np.float32) * steps).T
            )

    def _steps(
        self, tokens: Tokens
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield feature rows, targets and softmax probabilities per mini-batch, for classes and then for members."""
        width = len(self.output_shares)
        class_probs = self.output_shares.sum(axis=1)
        log_priors = np.log(
            np.vstack([self.output_shares / class_probs[:, None], class_probs])
        ).astype(np.float32)
        outputs, slots = self._encode(tokens)
        for start in range(0, len(outputs), TOKENS_PER_STEP):
            classes, members = np.divmod(
                outputs[start : start + TOKENS_PER_STEP], width
            )
            softmax_ids = np.r_[np.full(len(classes), width), classes]
            rows = (
                np.tile(slots[:, start : start + TOKENS_PER_STEP], 2) + softmax_ids
            ) & (len(self.weights) - 1)
            logits = log_priors.take(softmax_ids, axis=0)
            for feature_rows in rows:
                logits += self.weights.take(feature_rows, axis=0)
            probs = np.exp(logits.clip(-40, 40, out=logits), out=logits)
            probs *= 1 / (probs @ np.ones((width, 1), np.float32))
            yield rows, np.r_[classes, members], probs

    def _encode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's output id and the base weight-table row of each of its features."""
        indices = find_sorted(self.common_words, tokens.words)
        common = np.flatnonzero(indices >= 0)
        outputs = self.ending_outputs[tokens.endings]
        outputs[common] = self.common_outputs[indices[common]]
        frequent = common[self.common_counts[indices[common]] >= MIN_CONTEXT_COUNT]
        context_ids = outputs + 1
        context_ids[frequent] = tokens.words[frequent]

        history = [mix_hash_bits(context_ids)[tokens.codes]]
        for _ in range(max(map(max, self.features))):
            history.append(np.roll(history[-1], 1))
            history[-1][tokens.starts] = 0
        slots = np.empty((len(self.features), len(tokens.codes)), np.intp)
        for feature_id, distances in enumerate(self.features):
            feature_hash = np.uint64(feature_id + 1)
            for distance in distances:
                feature_hash = mix_hash_bits(feature_hash + history[distance])
            slots[feature_id] = feature_hash >> np.uint64(32)
        return outputs[tokens.codes], slots


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` holds the ``word`` and ``count`` of every word not stored in the predictor."""

    predictor: Predictor
    rare_counts: DataFrame
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    *,
    features: Sequence[Sequence[int]] = FEATURES,
    width: int = 16,
    table_bits: int = 18,
    rounds: int = 3,
    rate: float = 1.0,
    max_common_words: int = 1 << 22,
) -> LanguageModel:
    """Train a model on ``text``, split into ``rounds`` subsets, averaging the tasks' weights after each subset.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; null texts count as empty.
    Duplicate rows are counted each time. Empty input gives a model with only the unknown word. Words with a relative
    frequency of at least ``1 / max_common_words`` are broadcast; all other word counts remain in a DataFrame.
    """
    texts = docs.select(text_or_empty())
    partial_counts = texts.mapInArrow(
        _count_words, "word long, ending long, count long"
    )
    counts = materialize(
        aggregate(
            partial_counts, ["word"], ending=F.min("ending"), count=F.sum("count")
        )
    )
    suffix_counts = aggregate(
        counts, ["ending"], count=F.sum("count"), words=F.count("*")
    ).toArrow()
    total_tokens, vocab_size = (
        int(suffix_counts[name].to_numpy().sum()) for name in ("count", "words")
    )
    is_common = F.col("count") >= ceil(total_tokens / max_common_words)

    predictor = _build_unigram_predictor(
        counts.where(is_common).toArrow(), suffix_counts, features, width, table_bits
    )
    # Use a multiple of the core count so tasks run in full waves, each training on at most one input split's worth.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_replicas = cores * max(1, ceil(texts.rdd.getNumPartitions() / (rounds * cores)))
    for round_index in range(rounds):
        round_texts = texts.where(F.pmod(F.xxhash64("text"), rounds) == round_index)
        predictor = _train_round(round_texts, num_replicas, predictor, rate)
    return LanguageModel(
        predictor, counts.where(~is_common).drop("ending"), total_tokens, vocab_size
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability under the model and ``base_score`` under the unigram model, which adds
    ``SMOOTHING`` to every count. Both map out-of-vocabulary words to one word with count 0. A null or blank text has
    only the end token. Rows are scored independently, even if they share an id, and other columns are ignored.
    """
    predictor_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(model.predictor)
    )

    def score_batch(texts: pa.Array) -> list:
        tokens = Tokens.of(texts)
        predictor = Predictor(**predictor_broadcast.value)
        counts = predictor.counts(tokens)
        rare = np.flatnonzero((counts == 0)[tokens.codes])
        bounds = np.r_[tokens.starts, len(tokens.codes)]
        return [
            np.diff(bounds),
            np.add.reduceat(
                np.log10(counts / SMOOTHING + 1)[tokens.codes], tokens.starts
            ),
            np.add.reduceat(predictor.gains(tokens), tokens.starts) / log(10),
            pa.ListArray.from_arrays(
                rare.searchsorted(bounds).astype(np.int32),
                tokens.words[tokens.codes[rare]],
            ),
        ]

    # A token's lift is the log10 ratio of its unigram probability to that of an out-of-vocabulary word.
    score_schema = "n_tokens long, lift double, gain double, rare array<long>"
    scored = map_texts(
        docs.select("doc_id", text_or_empty()), score_batch, score_schema
    )
    indexed = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    predictor_broadcast.destroy()
    known_rare = indexed.select("row", F.explode("rare").alias("word")).join(
        model.rare_counts, "word"
    )
    rare_stats = aggregate(
        known_rare,
        ["row"],
        rare_known=F.count("*"),
        rare_lift=F.sum(F.log10(F.col("count") / SMOOTHING + 1)),
    )

    oov_log_prob = log(
        SMOOTHING / (model.tokens + SMOOTHING * (model.distinct_tokens + 1)), 10
    )
    base_score = (
        F.col("n_tokens") * oov_log_prob + F.col("lift") + F.zeroifnull("rare_lift")
    )
    return (
        indexed.withColumn("rare", F.size("rare"))
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("rare") + F.zeroifnull("rare_known")).alias(
                "n_known"
            ),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
            F.pow(10.0, -(base_score + F.col("gain")) / F.col("n_tokens")).alias(
                "perplexity"
            ),
        )
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["word", "ending"], use_threads=False
        )
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .to_batches(1 << 16)
        )

    buffer = []
    for batch in slice_text_batches(batches):
        tokens = Tokens.of(batch["text"])
        buffer.append(
            pa.table(
                {
                    "word": tokens.words,
                    "ending": tokens.endings,
                    "count": np.bincount(tokens.codes),
                }
            )
        )
        if sum(map(len, buffer)) > WORDS_PER_COUNT:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_unigram_predictor(
    common_words: pa.Table,
    suffixes: pa.Table,
    features: Sequence[Sequence[int]],
    width: int,
    table_bits: int,
) -> Predictor:
    """Assign up to half of the outputs to the most frequent words, and the rest to suffixes in round-robin order."""
    common_words = common_words.sort_by("word")
    words, word_suffixes, counts = (
        common_words[name].to_numpy() for name in ("word", "ending", "count")
    )
    top_words = np.argsort(-counts, kind="stable")[: width * width // 2]

    masses = np.zeros(1 << 16)
    masses[suffixes["ending"].to_numpy()] = (
        suffixes["count"].to_numpy() + SMOOTHING * suffixes["words"].to_numpy()
    )
    np.subtract.at(masses, word_suffixes[top_words], counts[top_words] + SMOOTHING)
    used_suffixes = np.argsort(-masses, kind="stable")[: np.count_nonzero(masses > 0.5)]
    suffix_outputs = np.full(len(masses), len(top_words))
    suffix_outputs[used_suffixes] += np.arange(len(used_suffixes)) % (
        width * width - len(top_words)
    )
    outputs = suffix_outputs[word_suffixes]
    outputs[top_words] = np.arange(len(top_words))

    priors = np.bincount(
        suffix_outputs[used_suffixes], masses[used_suffixes], width * width
    ).astype(np.float64)
    priors[: len(top_words)] = counts[top_words] + SMOOTHING
    priors[len(top_words)] += SMOOTHING
    priors = np.maximum(priors / priors.sum(), 1e-15).reshape(width, width)
    weights = np.zeros((1 << table_bits, width), np.float32)
    return Predictor(
        features,
        words,
        counts,
        outputs,
        suffix_outputs,
        priors,
        weights,
        np.zeros(len(weights)),
    )


def _train_round(
    texts: DataFrame, num_replicas: int, predictor: Predictor, rate: float
) -> Predictor:
    """Train one replica per task, then average each table row's deltas, weighted by the replicas' update counts."""
    predictor_broadcast = texts.sparkSession.sparkContext.broadcast(vars(predictor))
    width = predictor.weights.shape[1]
    shard_rows = min(ROWS_PER_SHARD, ceil(CHANGES_PER_SHARD / num_replicas))
    dtype = np.dtype([("row", "<i4"), ("uses", "<f4"), ("change", "<f2", width)])
    schema = "shard long, changes binary"

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = Predictor(**predictor_broadcast.value)
        replica = replace(
            initial, weights=initial.weights.copy(), updates=initial.updates.copy()
        )
        for batch in slice_text_batches(batches):
            replica.learn(Tokens.of(batch["text"]), rate)
        counts = replica.updates - initial.updates
        for offset in range(0, len(counts), shard_rows):
            if len(
                rows := offset + np.flatnonzero(counts[offset : offset + shard_rows])
            ):
                deltas = np.rec.fromarrays(
                    [rows, counts[rows], replica.weights[rows] - initial.weights[rows]],
                    dtype,
                )
                yield pa.record_batch(
                    {"shard": [offset], "changes": [deltas.tobytes()]}
                )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shard_rows)
        squares = np.zeros(shard_rows)
        sums = np.zeros((shard_rows, width))
        for batch in batches:
            offset = batch["shard"][0].as_py()
            for payload in batch["changes"]:
                deltas = np.frombuffer(payload.as_buffer(), dtype)
                rows = deltas["row"] - offset
                counts[rows] += deltas["uses"]
                squares[rows] += deltas["uses"] ** 2
                sums[rows] += deltas["change"] * deltas["uses"][:, None]
        rows = np.flatnonzero(counts)
        # An averaged row has trained only as much as a typical replica's, so record the weighted mean update count.
        merged = np.rec.fromarrays(
            [
                offset + rows,
                squares[rows] / counts[rows],
                sums[rows] / counts[rows, None],
            ],
            dtype,
        )
        yield pa.record_batch({"shard": [offset], "changes": [merged.tobytes()]})

    shards = (
        texts.coalesce(num_replicas)
        .mapInArrow(train, schema)
        .groupBy("shard")
        .applyInArrow(average, schema)
        .toArrow()
    )
    predictor_broadcast.destroy()
    deltas = np.frombuffer(b"".join(shards["changes"].to_pylist()), dtype)
    weights = predictor.weights.copy()
    updates = predictor.updates.copy()
    weights[deltas["row"]] += deltas["change"]
    updates[deltas["row"]] += deltas["uses"]
    return replace(predictor, weights=weights, updates=updates)
