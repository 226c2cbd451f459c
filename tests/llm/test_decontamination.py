"""Tests for benchmark decontamination against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter
from math import ceil, log2

import pytest

from rollbook.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    join_within_hamming_radius,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns, words
from tests.support import assert_same_rows, collect_tuples

INSTRUCTION = "which of the following answers is the best one for this question"
BENCHMARK_ITEMS = {
    item_id: generate_text(size, f"item {item_id}")
    for item_id, size in enumerate([5, 15, 30, 30, 60, 400])
}
BENCHMARK_ITEMS |= {10 + i: f"{INSTRUCTION} {generate_text(6, i)}" for i in range(8)}


def benchmark(spark, items=BENCHMARK_ITEMS.items()):
    return spark.createDataFrame(list(items), "item_id long, text string")


def shingles(text: str) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]


def reference_max_similarities(texts: list[str]) -> list[tuple]:
    items = {
        item_id: Counter(shingles(text)) for item_id, text in BENCHMARK_ITEMS.items()
    }
    item_freq = Counter(shingle for counts in items.values() for shingle in counts)

    def total_weight(counts: Counter) -> int:
        return sum(
            count * ceil(1000 / (1 + log2(max(item_freq[shingle], 1))))
            for shingle, count in counts.items()
        )

    similarities = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item in items.items():
            if not item.keys().isdisjoint(doc_shingles):
                padded = [None] * item.total() + doc_shingles + [None] * item.total()
                windows = (
                    Counter(padded[start : start + item.total()])
                    for start in range(len(padded) - item.total())
                )
                max_similarity = max(
                    total_weight(window & item)
                    / max(total_weight(window), total_weight(item))
                    for window in windows
                )
                similarities.append((doc_id, item_id, max_similarity))
    return similarities


def test_edited_and_truncated_items_match_according_to_similarity_threshold(
    spark, no_python
):
    rng = random.Random(0)
    texts = [
        f"{generate_text(20, 1)} {INSTRUCTION} {generate_text(20, 2)}",
        f"{BENCHMARK_ITEMS[2]} " * 3 + BENCHMARK_ITEMS[3],
    ]
    for seed in range(120):
        item_words = rng.choice(list(BENCHMARK_ITEMS.values())).split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(item_words) - 1, rng.randrange(len(item_words))])
            item_words[pos : pos + rng.randint(0, 2)] = words(rng.randint(0, 2), seed)
        texts.append(
            " ".join(
                words(rng.choice([0, 3, 70]), seed)
                + item_words
                + words(rng.choice([0, 40]), -seed)
            )
        )

    similarities = reference_max_similarities(texts)
    assert (
        sum(0.8 <= value < 1 for *_, value in similarities)
        > 10
        < sum(0.5 < value < 0.8 for *_, value in similarities)
    )
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark)
    )
    assert_same_rows(
        collect_tuples(matches_df, "doc_id", "item_id", "similarity"),
        [row for row in similarities if row[2] >= 0.8],
    )


@pytest.mark.parametrize("radius", [0, 7, 17])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), radius + extra_bits))
        for item in items
        for extra_bits in (0, 1)
    ]

    def create_fingerprint_df(values, id_col):
        rows = [(i, 9, value - (value >> 63 << 64)) for i, value in enumerate(values)]
        return spark.createDataFrame(rows, f"{id_col} long, size int, fingerprint long")

    pairs = [
        (p, i, (probe ^ item).bit_count())
        for p, probe in enumerate(probes + items)
        for i, item in enumerate(items)
    ]
    joined_df = join_within_hamming_radius(
        create_fingerprint_df(probes + items, "probe"),
        create_fingerprint_df(items, "item"),
        radius,
    )
    assert collect_tuples(joined_df, "probe", "item", "distance") == [
        pair for pair in pairs if pair[2] <= radius
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_documents_and_items(spark):
    reformatted_item = BENCHMARK_ITEMS[1].upper().replace(" ", ",\n")
    clean = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, generate_text(50, 4)),
    ]
    contaminated = [
        (4, reformatted_item),
        (4, reformatted_item),
        (None, BENCHMARK_ITEMS[0]),
        (5, f"{generate_text(100_000, 5)} {BENCHMARK_ITEMS[1]}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean + contaminated), "row size words item_id text_hash"
    )
    items_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEMS[1]),
            (1, BENCHMARK_ITEMS[1]),
            (None, BENCHMARK_ITEMS[0]),
            (2, None),
            (3, "too short"),
        ],
    )
    matches_df = find_benchmark_matches(
        docs_df, with_conflicting_columns(items_df, "doc_id item")
    )
    assert collect_tuples(matches_df) == [
        (None, None, 1, 0, 0),
        (4, 1, 1, 0, 0),
        (5, 1, 1, 0, 100_000),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert (
        clean_df.columns == docs_df.columns
        and collect_tuples(clean_df, "doc_id", "text") == clean
    )


def test_empty_tables(spark):
    assert find_benchmark_matches(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark(spark, [])
        ).count()
        == 1
    )
