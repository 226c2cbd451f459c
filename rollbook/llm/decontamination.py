"""Benchmark contamination detection using only built-in DataFrame functions.

Texts are split into word shingles, weighted by their rarity across benchmark items. Each document window with the
same length as some item gets a SimHash fingerprint. Multi-index hashing (Norouzi et al., 2012) finds all items of that
length within a Hamming radius, and these candidates are verified by exact weighted shingle overlap.

A window's fingerprint uses only shingles that occur in items of the same length. Other shingles would only add noise,
and excluding them lets a single corpus scan prune text in which no window can reach the similarity threshold.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    DOCUMENT_KEY,
    filter_documents,
    document_key_columns,
    materialize_for_join,
    text_or_empty,
    tokenize_words,
)
from rollbook.operators.keyed import aggregate, join_groups
from rollbook.scratch import materialize

# Weight of a shingle that occurs in at most one item. Weights are integers so that sums are exact.
FULL_WEIGHT = 1000
FLIPS_PER_BLOCK = 2

# Bloom filter size in 64-bit words. With a million shingles, the false positive rate is about 1 in 600.
BLOOM_FILTER_WORDS = 1 << 19


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 17,
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``item_id``, ``similarity``, ``distance``, ``first_word``.

    The last three describe the most similar window, with ties going to the earliest. Similarity is the weight of the
    shared shingles divided by the larger of the item and window weights; a window may extend past the end of the text.
    With the default ``radius``, recall is 99.6% at the default similarity and 100% for exact copies of an item.

    Case and punctuation are ignored. Null texts, and texts or items with fewer than ``shingle_words`` words, never
    match. Duplicate rows count once, null ids are returned as null, and other columns are ignored.
    """
    return _find_matches(docs, benchmark, shingle_words, min_similarity, radius).drop(
        "text_hash"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 17,
) -> DataFrame:
    """Drop documents matched by ``find_benchmark_matches``, preserving all columns and duplicates in the rest."""
    return filter_documents(
        docs,
        _find_matches(docs, benchmark, shingle_words, min_similarity, radius),
        keep=False,
    )


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` values have a Hamming ``distance`` of at most ``radius``.

    Fingerprints are split into enough blocks that at least one differs by at most ``FLIPS_PER_BLOCK`` bits.
    Each block is indexed under all such neighbouring values. To avoid duplicates, a pair is emitted only for
    its first matching block.
    """
    num_blocks = max(4, radius // (FLIPS_PER_BLOCK + 1) + 1)
    max_flips = radius // num_blocks
    blocks = list(pairwise(64 * i // num_blocks for i in range(num_blocks + 1)))

    def split_blocks(bits: Column) -> Column:
        return F.array(
            *(
                F.shiftrightunsigned(bits, low).bitwiseAND((1 << high - low) - 1)
                for low, high in blocks
            )
        )

    def build_flip_masks(width: int) -> Column:
        bits = [1 << position for position in range(width)]
        values = (
            str(sum(flipped))
            for num_flips in range(max_flips + 1)
            for flipped in combinations(bits, num_flips)
        )
        return F.expr(f"array({', '.join(values)})")

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "part")
        )

    flip_mask = F.explode(
        F.array(*(build_flip_masks(high - low) for low, high in blocks))[F.col("block")]
    )
    index = (
        explode_blocks(indexed)
        .withColumn("mask", flip_mask)
        .withColumn("part", F.col("part").bitwiseXOR(F.col("mask")))
    )
    pairs = explode_blocks(probes).join(
        index.withColumnRenamed("fingerprint", "other"), ["size", "block", "part"]
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    first_block = (
        F.array_position(
            F.transform(
                split_blocks(diff_bits), lambda part: F.bit_count(part) <= max_flips
            ),
            True,
        )
        - 1
    )
    matches = pairs.withColumn("distance", F.bit_count(diff_bits))
    matches = matches.where(
        (F.col("distance") <= radius) & (F.col("block") == first_block)
    )
    return matches.drop("fingerprint", "other", "block", "part", "mask")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    radius: int,
) -> DataFrame:
    tokenized_items = benchmark.select(
        "item_id", tokenize_words(text_or_empty()).alias("words")
    ).withColumn("item", F.xxhash64("words"))
    items = materialize(
        _weight_item_shingles(
            tokenized_items.select("item", "words").distinct(), shingle_words
        )
    )
    vocabulary = materialize_for_join(
        items.select("shingle", "size", "weight").distinct()
    )

    tokenized_docs = docs.select(
        *document_key_columns(), tokenize_words(text_or_empty()).alias("words")
    )
    matched_shingles = _prefilter_shingles(
        _explode_shingles(tokenized_docs, shingle_words).drop("size"), items
    ).join(vocabulary, "shingle")
    doc_windows = materialize(_build_candidate_windows(matched_shingles, threshold))
    window_shingles = doc_windows.dropDuplicates(["window"]).select(
        "window", "size", F.inline("shingles")
    )
    windows = materialize(
        aggregate(
            window_shingles,
            ["window", "size", "shingle", "weight"],
            repeats=F.count("*"),
        )
    )

    candidates = join_within_hamming_radius(
        _compute_fingerprints(windows, "window"),
        _compute_fingerprints(items, "item"),
        radius,
    )
    verified = _compute_similarities(candidates, windows, items).where(
        F.col("similarity") >= threshold
    )
    matches = verified.join(
        tokenized_items.select("item", "item_id").distinct(), "item"
    )
    best_window = F.max_by(
        F.struct("similarity", "distance", "first_word"),
        F.struct("similarity", -F.col("first_word")),
    )
    best_matches = aggregate(
        doc_windows.join(materialize_for_join(matches, 64), "window"),
        [*DOCUMENT_KEY, "item_id"],
        best=best_window,
    )
    return best_matches.select(*DOCUMENT_KEY, "item_id", "best.*")


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one hashed ``shingle`` per ``position``; ``size`` is the text's shingle count."""
    with_size = texts.withColumn("size", F.size("words") - shingle_words + 1)
    exploded = with_size.withColumn(
        "position",
        F.explode(F.when(F.col("size") > 0, F.sequence(F.lit(0), F.col("size") - 1))),
    )
    words = (
        F.col("words")[F.col("position") + offset] for offset in range(shingle_words)
    )
    return exploded.withColumn("shingle", F.xxhash64(*words)).drop("words")


def _prefilter_shingles(shingles: DataFrame, items: DataFrame) -> DataFrame:
    """Drop most non-benchmark shingles with a Bloom filter.

    This keeps the shuffle small when the benchmark is too large to broadcast.
    """
    word_index = F.col("shingle").bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("word")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    probed = shingles.select("*", word_index).join(
        F.broadcast(aggregate(items, [word_index], bits=F.bit_or(mask))), "word"
    )
    return probed.where(F.col("bits").bitwiseAND(mask) == mask).drop("word", "bits")


def _weight_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles, down-weighting those common to many items, such as instructions."""
    shingle_counts = aggregate(
        _explode_shingles(items, shingle_words),
        ["item", "size", "shingle"],
        repeats=F.count("*"),
    )
    weights = aggregate(
        shingle_counts,
        ["shingle"],
        weight=F.ceil(FULL_WEIGHT / (1 + F.log2(F.count("*")))),
    )
    return join_groups(shingle_counts, weights, ["shingle"])


def _build_candidate_windows(
    matched_shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate windows, each with its matched ``shingles`` and their hash as ``window``.

    Unmatched shingles have full weight, so at least a ``threshold`` fraction of a window's positions must match.
    A window whose matched shingles are all contained in an earlier window cannot score higher and is skipped.
    Each group spans at most three window lengths, regardless of document length.
    """
    size, neighbours = F.col("size"), F.col("near")
    bucket = F.floor(F.col("position") / size)
    replicated = matched_shingles.withColumn(
        "stretch", F.explode(F.sequence(bucket - 1, bucket + 1))
    )
    sorted_shingles = F.sort_array(
        F.collect_set(F.struct("position", "shingle", "weight"))
    )
    buckets = aggregate(
        replicated, [*DOCUMENT_KEY, "size", "stretch"], near=sorted_shingles
    )
    min_matches = F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1)).cast("int")

    def is_window_start(first: Column, index: Column) -> Column:
        end = first.position + size
        prev_end = F.coalesce(
            F.get(neighbours, index - 1).position + size, first.position
        )
        return (
            (F.floor(first.position / size) == F.col("stretch"))
            & (F.get(neighbours, index + min_matches - 1).position < end).eqNullSafe(
                True
            )
            & F.exists(
                neighbours,
                lambda other: (other.position >= prev_end) & (other.position < end),
            )
        )

    start = F.col("first_word")
    window_entries = F.filter(
        neighbours, lambda entry: entry.position.between(start, start + size - 1)
    )
    shingles = F.transform(window_entries, lambda entry: entry.dropFields("position"))
    window_starts = buckets.withColumn(
        "first_word", F.explode(F.filter(neighbours, is_window_start).position)
    )
    windows = window_starts.select(
        *DOCUMENT_KEY, "size", "first_word", shingles.alias("shingles")
    )
    return windows.withColumn("window", F.xxhash64("size", "shingles"))


def _compute_fingerprints(shingles: DataFrame, key: str) -> DataFrame:
    """Compute the weighted SimHash per ``key``, and the total weight of all its positions as ``<key>_weight``."""
    bit_sums = (
        f"sum((2 * getbit(shingle, {bit}) - 1) * weight * repeats)" for bit in range(64)
    )
    fingerprint = F.expr(
        " | ".join(
            f"if({bit_sum} > 0, shiftleft(1L, {bit}), 0L)"
            for bit, bit_sum in enumerate(bit_sums)
        )
    )
    total_weight = F.col("size").cast("long") * FULL_WEIGHT - F.sum(
        (FULL_WEIGHT - F.col("weight")) * F.col("repeats")
    )
    return materialize(
        aggregate(
            shingles,
            [key, "size"],
            fingerprint=fingerprint,
            **{f"{key}_weight": total_weight},
        )
    )


def _compute_similarities(
    candidates: DataFrame, windows: DataFrame, items: DataFrame
) -> DataFrame:
    item_shingles = items.select("item", "shingle", F.col("repeats").alias("wanted"))
    shared_shingles = candidates.join(windows.drop("size"), "window").join(
        item_shingles, ["item", "shingle"]
    )
    similarity = F.sum(F.col("weight") * F.least("repeats", "wanted")) / F.max(
        F.greatest("window_weight", "item_weight")
    )
    return aggregate(
        shared_shingles, ["window", "item", "distance"], similarity=similarity
    )
