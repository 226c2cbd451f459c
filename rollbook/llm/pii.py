"""Replace PII in a corpus with realistic surrogates while preserving referential integrity.

A surrogate is a keyed function of the entity, so mentions are consistent across documents without a lookup. That alone
could map two entities to the same surrogate, or map one to another real entity in the corpus. Joins over the distinct
entities detect these collisions, and the affected surrogates are regenerated. Only documents with such an entity, or
with a name whose gender is resolved from other texts, need overrides, so the texts are usually not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts
from rollbook.llm.corpus import materialize_for_join, unpack_row, text_or_empty
from rollbook.llm.entities import (
    FEMALE_NAME,
    GIVEN_NAME,
    MALE_NAME,
    EntityDetector,
    Mention,
    load_default_names,
)
from rollbook.llm.surrogates import generate_surrogate, match_mention_format
from rollbook.operators.keyed import (
    aggregate,
    join_groups,
    collect_aggregates,
    union_all,
)
from rollbook.scratch import materialize

ENTITY_KEY = ["kind", "value"]
ATTEMPTS_PER_ROUND = 8
MAX_ROUNDS = 16
ENTITIES_PER_STEP = 2048

# Fallback for inferring a given name's gender: final letters typical of female names in each packaged script.
FEMALE_ENDING = "[aeаяαηाीة]$"


def pseudonymize(
    docs: DataFrame,
    key: str | None,
    *,
    names: Mapping | None = None,
    spans: str | None = "surrogates",
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, listing their kind, start and end in the column named by ``spans``.

    Distinct entities get distinct surrogates, none of which is an entity detected in ``docs``. If ``key`` is None,
    it is derived from all original texts that contain PII: runs are reproducible, but other corpora get unrelated
    surrogates, and anyone who has nearly all of these texts can guess the rest. ``names`` overrides the packaged
    name lists. Entities are written to the scratch directory, so protect it like the input.

    Null texts and texts without PII are unchanged. ``n_chars``, if present, is updated for rewritten texts, and an
    existing ``spans`` column is replaced. Other columns and all rows, including duplicates, are kept. Ids are not used.
    """
    detector = EntityDetector(names or load_default_names())
    text_cols = [text_or_empty(), F.xxhash64(text_or_empty()).alias("text_hash")]

    def extract_entities(texts: pa.Array) -> list[list]:
        return [
            [
                sorted({(m.kind, m.value) for m in mentions})
                for mentions in _detect(detector, texts)
            ]
        ]

    detected = map_texts(
        docs.select(*text_cols),
        extract_entities,
        "entities array<struct<kind string, value string>>",
    )
    mentions = materialize(
        detected.select("text_hash", F.inline("entities")).distinct()
    )
    secret = (_derive_key(mentions) if key is None else key).encode()
    resolved = _resolve_ambiguous_kinds(mentions)
    assigned = resolved.join(
        assign_surrogates(resolved.select(*ENTITY_KEY), secret, detector), ENTITY_KEY
    )
    non_default = assigned.where(
        (F.col("attempt") > 0) | (F.col("kind") != F.col("seen_as"))
    )
    overrides = aggregate(
        non_default,
        ["text_hash"],
        redrawn=F.collect_list(F.struct("seen_as", "value", "surrogate")),
    )

    def rewrite_batch(texts: pa.Array, batch_overrides: pa.Array) -> list:
        detections = _detect(detector, texts)
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for row in (row for row, mentions in enumerate(detections) if mentions):
            lookup = {
                (item["seen_as"], item["value"]): item["surrogate"]
                for item in batch_overrides[row].as_py() or ()
            }
            new_texts[row], spans[row] = _replace_mentions(
                texts[row].as_py(), detections[row], lookup, secret, detector
            )
        return [pc.coalesce(pa.array(new_texts, texts.type), texts), spans]

    # Replace the text inside ``row`` with a not-null flag so that it is sent to Python only once.
    packed = docs.select(
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("row"),
        *text_cols,
    )
    joined = join_groups(
        packed,
        materialize_for_join(overrides, F.octet_length(F.to_json("redrawn")) + 64),
        ["text_hash"],
        "left",
    )
    rewrite_schema = (
        "rewritten string, surrogates array<struct<kind string, start long, end long>>"
    )
    row = F.col("row").withField("text", F.when(F.col("row.text"), F.col("rewritten")))
    if "n_chars" in docs.columns:
        length = F.when(F.size("surrogates") > 0, F.length("rewritten")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    rewritten = map_texts(
        joined, rewrite_batch, rewrite_schema, ["redrawn"]
    ).withColumn("row", row)
    return unpack_row(rewritten, **({spans: F.col("surrogates")} if spans else {}))


def assign_surrogates(
    entities: DataFrame, key: bytes, detector: EntityDetector
) -> DataFrame:
    """Return a ``surrogate`` and its ``attempt`` per distinct entity, colliding with no other surrogate or real value.

    Each round proposes the first unused candidate for every pending entity. Conflicts are resolved by lowest attempt,
    then by smallest value, so the result does not depend on partitioning or task retries.
    """
    pending = originals = materialize(entities.distinct())
    used = [originals.select("kind", F.col("value").alias("surrogate"))]
    assigned, attempts = [], range(1)
    for _ in range(MAX_ROUNDS):
        unused = _candidates(pending, key, attempts, detector).join(
            union_all(*used), ["kind", "surrogate"], "anti"
        )
        proposals = aggregate(
            unused, ENTITY_KEY, wish=F.min(F.struct("attempt", "surrogate"))
        ).select(*ENTITY_KEY, "wish.*")
        accepted = aggregate(
            proposals, ["kind", "surrogate"], winner=F.min(F.struct("attempt", "value"))
        )
        assigned.append(
            materialize(
                accepted.select("kind", "winner.value", "surrogate", "winner.attempt")
            )
        )
        used.append(assigned[-1].select("kind", "surrogate"))
        if assigned[-1].count() == pending.count():
            return union_all(*assigned)
        pending = materialize(pending.join(assigned[-1], ENTITY_KEY, "anti"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_ROUND)
    raise ValueError(
        f"The corpus leaves too few unused values of the kind {pending.first().kind}."
    )


def _resolve_ambiguous_kinds(mentions: DataFrame) -> DataFrame:
    """Assign each ambiguous name its most frequent ``kind`` in other texts, keeping the original in ``seen_as``."""
    detected = mentions.withColumn("seen_as", F.col("kind"))
    is_ambiguous = F.col("kind") == GIVEN_NAME
    counts = aggregate(
        mentions.where(F.col("kind").endswith("_name") & ~is_ambiguous),
        ENTITY_KEY,
        texts=F.count("*"),
    )
    most_frequent_kinds = aggregate(
        counts, ["value"], usual=F.max_by("kind", F.struct("texts", "kind"))
    )
    fallback_kind = F.when(F.col("value").rlike(FEMALE_ENDING), FEMALE_NAME).otherwise(
        MALE_NAME
    )
    ambiguous = join_groups(
        detected.where(is_ambiguous), most_frequent_kinds, ["value"], "left"
    )
    return union_all(
        detected.where(~is_ambiguous),
        ambiguous.withColumn("kind", F.coalesce("usual", fallback_kind)).drop("usual"),
    )


def _candidates(
    entities: DataFrame, key: bytes, attempts: range, detector: EntityDetector
) -> DataFrame:
    names = detector.scripts

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ENTITIES_PER_STEP):
                yield pa.RecordBatch.from_pylist(
                    [
                        entity
                        | {
                            "attempt": attempt,
                            "surrogate": generate_surrogate(
                                key, *entity.values(), attempt, names
                            ),
                        }
                        for entity in batch.slice(start, ENTITIES_PER_STEP).to_pylist()
                        for attempt in attempts
                    ]
                )

    return entities.select(*ENTITY_KEY).mapInArrow(
        generate, "kind string, value string, attempt long, surrogate string"
    )


def _detect(detector: EntityDetector, texts: pa.Array) -> list[list[Mention]]:
    """Return the mentions in each text. A linear-time regex prefilter skips the many texts that cannot have any."""
    prefilter_pattern = "|".join(f"(?:{hint})" for hint in detector.hints.values())
    rows = np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern))
    candidates = texts.take(rows)
    hint_masks = {
        kind: pc.match_substring_regex(candidates, hint).to_pylist()
        for kind, hint in detector.hints.items()
    }
    mentions = [[]] * len(texts)
    for index, (row, text) in enumerate(zip(rows, candidates.to_pylist(), strict=True)):
        mentions[row] = detector.mentions(
            text, [kind for kind, mask in hint_masks.items() if mask[index]]
        )
    return mentions


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    overrides: Mapping[tuple[str, str], str],
    key: bytes,
    detector: EntityDetector,
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = overrides.get((kind, value)) or generate_surrogate(
            key, kind, value, 0, detector.scripts
        )
        replacement = match_mention_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _derive_key(mentions: DataFrame) -> str:
    checksums = {
        f"half_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "text_hash", *ENTITY_KEY))
        for seed in range(2)
    }
    return ":".join(map(str, collect_aggregates(mentions, **checksums).values()))
