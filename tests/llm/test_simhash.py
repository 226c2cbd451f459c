"""Tests for SimHash clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm.queries import simhash_duplicates
from rollbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_hamming_edges,
    cluster_by_simhash,
)
from tests.llm.support import (
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_tuples

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints: dict, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\x0b",
        "One",
        "two  WORDS",
        "a b c d",
        "É é\u00a0x \x1c y\r\nz",
        "la " * 50,
        generate_text(70_000, 0),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 3) & ALL_BITS == reference_fingerprint(text)


def test_clusters_match_brute_force_on_sample_data(spark, samples):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(samples / "sf0.001", "documents")
    }
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    assert len(set(components.values())) < len(components)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_tuples(simhash_duplicates(spark, str(samples / "sf0.001"))) == expected
    )


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(3, 50_000), (3, 40), (4, 50_000), (1, 50_000)]
)
def test_hamming_edges_yield_exact_components_even_with_split_buckets(
    spark, radius, bucket_rows
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    values = {0, ALL_BITS, 1 << 63} | {
        flip_random_bits(centre, rng.randint(1, 4)) for _ in range(80)
    }
    for n_bits in [*range(1, 7)] * 10:
        values |= {base := rng.getrandbits(64), flip_random_bits(base, n_bits)}
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    edges = collect_tuples(
        find_hamming_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"),
            radius,
            bucket_rows,
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


EDGE_CASE_ROWS = [
    (5, None),
    (3, " "),
    (None, ""),
    (7, generate_text(40, 1)),
    (7, generate_text(40, 1)),
    (8, generate_text(40, 1).upper()),
]
EDGE_CASE_ROWS += [(8, generate_text(40, 2)), (None, generate_text(40, 3))]


def test_clusters_edge_case_rows(spark):
    clusters_df = cluster_by_simhash(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "fingerprint component_id"
        )
    )
    expected = [(None, None), (None, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 7), (8, 8)]
    assert collect_tuples(clusters_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "row text_hash leader"
    ).withColumn("tags", F.create_map("row", "row"))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, generate_text(40, 3)),
        (3, " "),
        (7, generate_text(40, 1)),
        (8, generate_text(40, 2)),
    ]


def test_null_and_empty_text_with_same_id_are_duplicates(spark):
    assert drop_near_duplicates(documents(spark, [(1, None), (1, "")])).count() == 1


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_by_simhash(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )
