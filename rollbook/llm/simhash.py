"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some variant is within ``ceil(r / 2)`` bits of one
and ``floor(r / 2)`` bits of the other. Each distinct fingerprint therefore emits its Hamming ball of half the radius,
and equal variants collide. For ``r = 3`` a ball has 2,081 variants, too many to shuffle individually. Variants that
share their low bits are shuffled as one row keyed on those bits, and the receiving task enumerates the rest.
Oversized buckets are split by fixing more bits; with all 64 fixed, the bucket size is bounded by the size of a ball.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm.batches import as_bytes, find_sorted, map_texts, union_components
from rollbook.llm.corpus import (
    DOCUMENT_KEY,
    filter_documents,
    pack_with_document_key,
    document_key_columns,
    unpack_row,
    text_or_empty,
)
from rollbook.operators.graph import connected_components
from rollbook.operators.keyed import (
    aggregate,
    join_groups,
    union_all,
    with_group_aggregates,
)
from rollbook.scratch import materialize

HASH_SEED = 42
BITS_PER_SPLIT = 10
VALUES_PER_STEP = 1 << 16


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest doc_id in its cluster).

    Fingerprints within Hamming distance ``radius`` are connected. A text shorter than a shingle counts as one shingle.
    Null and blank texts have fingerprint 0 and are clustered like any other. Duplicate rows are preserved. A null
    doc_id sorts last, so ``component_id`` is null only if the cluster has no other id. Other columns are ignored.
    ``bucket_rows`` limits the rows a task holds in memory at once and does not affect the result.
    """
    members = _assign_duplicate_groups(docs, shingle_words, radius, bucket_rows)
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each ``cluster_by_simhash`` cluster, preserving all columns.

    Ties are broken by the smallest text hash, and exact duplicates are reduced to one row.
    """
    members = _assign_duplicate_groups(docs, shingle_words, radius, bucket_rows)
    is_leader = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("text_hash") == F.col("leader.text_hash")
    )
    key_counts = aggregate(
        members, [*DOCUMENT_KEY, is_leader.alias("leads")], rows=F.count("*")
    )
    duplicate_keys = materialize(
        key_counts.where(~F.col("leads") | (F.col("rows") > 1))
    )
    unique_docs = filter_documents(docs, duplicate_keys, keep=False)
    if (duplicate_leader_keys := duplicate_keys.where("leads")).isEmpty():
        return unique_docs
    leader_copies = pack_with_document_key(
        filter_documents(docs, duplicate_leader_keys, keep=True)
    )
    return unique_docs.union(
        unpack_row(leader_copies.dropDuplicates(list(DOCUMENT_KEY)))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VALUES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + VALUES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connected components as all pairs within ``radius``."""
    variants = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("variant")
    )
    fixed_bits = 0
    edges = []
    while True:
        stop_bit = min(fixed_bits + BITS_PER_SPLIT, 64)
        variants = _expand_variants(variants, fixed_bits, stop_bit, (radius + 1) // 2)
        fixed_bits = stop_bit
        bucket_sizes = aggregate(variants, ["variant"], rows=F.count("*"))
        if (
            fixed_bits == 64
            or (
                skewed_keys := bucket_sizes.where(F.col("rows") > bucket_rows)
            ).isEmpty()
        ):
            return union_all(
                *edges, _link_bucket_collisions(variants, fixed_bits, radius)
            )
        skewed_keys = materialize(skewed_keys)
        edges.append(
            _link_bucket_collisions(
                variants.join(skewed_keys, "variant", "anti"), fixed_bits, radius
            )
        )
        variants = variants.join(skewed_keys, "variant", "semi")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each row's document key and fingerprint, with the smallest key in its cluster as ``leader``."""

    def hash_texts(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in as_bytes(texts)]]

    hashed = materialize(
        map_texts(
            docs.select(*document_key_columns(), text_or_empty()),
            hash_texts,
            "fingerprint long",
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    nodes = aggregate(hashed, ["fingerprint"], first=F.min(sort_key))
    roots = connected_components(
        find_hamming_edges(nodes, radius, bucket_rows)
    ).withColumnRenamed("node", "fingerprint")
    clustered = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders = with_group_aggregates(clustered, ["root"], leader=F.min("first")).select(
        "fingerprint", "leader"
    )
    return join_groups(hashed, leaders, ["fingerprint"])


def _expand_variants(
    variants: DataFrame, start: int, stop: int, radius: int
) -> DataFrame:
    """Extend each ``variant`` with every value of bits ``start`` to ``stop`` that keeps it within ``radius`` flips."""
    simhash = F.col("fingerprint")
    distance = F.bit_count(
        simhash.bitwiseAND(_to_signed_int64((1 << start) - 1)).bitwiseXOR(
            F.col("variant")
        )
    )
    masks = [
        [_to_signed_int64(mask) for mask in _bit_flip_masks(start, stop, radius - used)]
        for used in range(radius + 1)
    ]
    exploded = variants.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<array<long>>")[distance])
    )
    new_bits = simhash.bitwiseAND(
        _to_signed_int64((1 << stop) - (1 << start))
    ).bitwiseXOR(F.col("mask"))
    return exploded.select(
        "fingerprint", F.col("variant").bitwiseOR(new_bits).alias("variant")
    )


def _link_bucket_collisions(
    partial_variants: DataFrame, fixed_bits: int, radius: int
) -> DataFrame:
    """Enumerate the full variants in each bucket and return a spanning forest of the verified collisions.

    Every fingerprint in a variant's inner ball is within ``radius`` of every fingerprint in its outer ball. Linking
    to one representative of the inner ball is therefore enough, and avoids enumerating all pairs.
    """
    inner_radius = radius // 2
    outer_radius = (radius + 1) // 2
    masks = [
        np.array(_bit_flip_masks(fixed_bits, 64, flips), np.uint64)
        for flips in range(outer_radius + 1)
    ]
    low_bits_mask = np.uint64((1 << fixed_bits) - 1)

    def link_bucket(bucket: pa.Table) -> pa.Table:
        hashes = np.sort(bucket["fingerprint"].to_numpy()).view(np.uint64)
        base_variants = hashes & ~low_bits_mask | bucket["variant"].to_numpy().view(
            np.uint64
        )
        distances = np.bitwise_count(hashes ^ base_variants)
        roots = np.arange(len(hashes))

        def iter_hamming_ball(
            ball_radius: int,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for used in range(ball_radius + 1):
                flips = masks[ball_radius - used]
                for batch in batched(
                    np.flatnonzero(distances == used).tolist(),
                    VALUES_PER_STEP // len(flips) + 1,
                ):
                    yield (base_variants[list(batch), None] ^ flips).ravel(), np.repeat(
                        batch, len(flips)
                    )

        if distances.min() <= inner_radius:
            variants, inner_ids = map(
                np.concatenate, zip(*iter_hamming_ball(inner_radius), strict=True)
            )
            centres, first_idx = np.unique(variants, return_index=True)
            for variants, outer_ids in iter_hamming_ball(outer_radius):
                matches = find_sorted(centres, variants)
                pairs = np.unique(
                    outer_ids[matches >= 0] * len(hashes)
                    + inner_ids[first_idx[matches[matches >= 0]]]
                )
                left, right = np.divmod(pairs, len(hashes))
                within_radius = np.bitwise_count(hashes[left] ^ hashes[right]) <= radius
                union_components(roots, left[within_radius], right[within_radius])
        non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
        return pa.table(
            {
                "node": hashes[non_roots].view(np.int64),
                "root": hashes[roots[non_roots]].view(np.int64),
            }
        )

    return partial_variants.groupBy("variant").applyInArrow(
        link_bucket, "node long, root long"
    )


def _bit_flip_masks(start: int, stop: int, max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_flips`` bits in the range ``[start, stop)``."""
    bits = [1 << position for position in range(start, stop)]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _to_signed_int64(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
