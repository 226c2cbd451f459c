"""Detect license statements in documents.

Each template's word trigrams are winnowed to a few fingerprints (Schleimer et al., 2003), which form an inverted
index. Every document trigram is looked up, so any six consecutive words shared with a template produce a hit. Hits on
nearby diagonals form a candidate, and a banded Smith-Waterman alignment gives its coverage and span. The index is
broadcast, so the scan needs no shuffle.
"""

from __future__ import annotations

import re
import tomllib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts, mix_hash_bits
from rollbook.llm.corpus import BROADCAST_BYTES, text_or_empty

WORD = re.compile(r"[^\W_]+")
GRAM_WORDS, WINNOW_GRAMS = 3, 4
MATCH, MISMATCH, GAP = 2, -1, -1

# Shorter templates must match exactly, because a single different word can mean a different license.
MIN_INEXACT_WORDS = 20

MATCH_SCHEMA = "license string, coverage double, matched_words long, template_words long, start long, end long"


class Alignment(NamedTuple):
    score: int
    matched: int
    start: int
    stop: int


@dataclass(frozen=True)
class TemplateIndex:
    """Templates encoded as word ids, with an inverted index from fingerprint to (template, position) pairs."""

    licenses: list[str]
    templates: list[np.ndarray]
    numbers: dict[str, int]
    postings: dict[int, list[tuple[int, int]]]
    fingerprint_counts: list[int]

    @classmethod
    def of(cls, templates: Iterable[tuple[str, str]]) -> TemplateIndex:
        index = cls([], [], {}, {}, [])
        for license_id, text in templates:
            word_ids = [
                index.numbers.setdefault(word.lower(), len(index.numbers) + 1)
                for word in WORD.findall(text)
            ]
            if len(word_ids) < GRAM_WORDS:
                raise ValueError(
                    f"A template of {license_id} has fewer than {GRAM_WORDS} words."
                )
            _, hashes = _find_known_trigrams(np.array(word_ids))
            for position in (fingerprint_positions := winnow(hashes)):
                index.postings.setdefault(hashes[position].item(), []).append(
                    (len(index.templates), position)
                )
            index.licenses.append(license_id)
            index.templates.append(np.array(word_ids))
            index.fingerprint_counts.append(len(fingerprint_positions))
        return index

    def scan(self, text: str, min_coverage: float, band: int) -> list[tuple]:
        """Return the license matches in ``text``, resolving overlaps by highest alignment score."""
        word_ids = np.fromiter(
            map(self.numbers.get, map(str.lower, WORD.findall(text)), repeat(0)),
            np.int64,
        )
        candidates = []
        for template_id, diagonal, radius in self._candidates(word_ids, band):
            size = len(self.templates[template_id])
            alignment = align(self.templates[template_id], word_ids, diagonal, radius)
            if alignment.matched >= (
                min_coverage * size if size >= MIN_INEXACT_WORDS else size
            ):
                candidates.append(
                    (-alignment.score, size, self.licenses[template_id], alignment)
                )
        if not candidates:
            return []
        spans = [word.span() for word in WORD.finditer(text)]
        covered = np.zeros(len(word_ids), bool)
        matches = []
        for _, size, license_id, (_, matched, start, stop) in sorted(candidates):
            if not covered[start:stop].any():
                covered[start:stop] = True
                matches.append(
                    (
                        license_id,
                        matched / size,
                        matched,
                        size,
                        spans[start][0],
                        spans[stop - 1][1],
                    )
                )
        return matches

    def _candidates(
        self, word_ids: np.ndarray, band: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, diagonal, band radius). Short templates must match all fingerprints, others 10%."""
        hits = defaultdict(Counter)
        for doc_position, trigram in zip(
            *(values.tolist() for values in _find_known_trigrams(word_ids)), strict=True
        ):
            for template_id, template_position in self.postings.get(trigram, ()):
                hits[template_id][doc_position - template_position] += 1
        for template_id, diagonals in hits.items():
            size = len(self.templates[template_id])
            min_hits = self.fingerprint_counts[template_id]
            radius, min_hits = (
                (min(band, size // 2), min_hits / 10)
                if size >= MIN_INEXACT_WORDS
                else (0, min_hits)
            )
            for diagonal, _ in diagonals.most_common():
                neighbors = range(diagonal - radius // 2, diagonal + radius // 2 + 1)
                if (
                    diagonal in diagonals
                    and sum(diagonals.pop(neighbor, 0) for neighbor in neighbors)
                    >= min_hits
                ):
                    yield template_id, diagonal, radius


def load_default_templates() -> list[tuple[str, str]]:
    """Load the packaged templates as (license id, text) pairs."""
    config = tomllib.loads(
        files(__package__).joinpath("licenses.toml").read_text(encoding="utf-8")
    )
    aliases = (
        (license_id, name)
        for license_id, names in config["names"].items()
        for name in names
    )
    statements = [
        (license_id, f"{prefix} {name}")
        for license_id, name in aliases
        for prefix in config["leads"]
    ]
    return [*config["notices"].items(), *statements]


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    *,
    min_coverage: float = 0.5,
    band: int = 32,
) -> DataFrame:
    """Return one row per license statement: ``doc_id``, ``license``, ``coverage`` and the ``start``/``end`` span.

    Coverage is ``matched_words / template_words``. Spans are zero-based, end-exclusive code point offsets.
    An alignment may drift by ``band`` words. Null and empty texts give no rows, duplicate rows give duplicate results,
    and other columns are ignored. Ties are broken by shorter template, then by lowest license id.
    """
    templates = load_default_templates() if templates is None else list(templates)
    if sum(len(text) for _, text in templates) > BROADCAST_BYTES:
        raise ValueError(
            "The templates are too large to send to every task; scan with a part of them at a time."
        )
    index_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(TemplateIndex.of(templates))
    )

    def scan_batch(texts: pa.Array) -> list[list]:
        index = TemplateIndex(**index_broadcast.value)
        return [[index.scan(text, min_coverage, band) for text in texts.to_pylist()]]

    scanned = map_texts(
        docs.select("doc_id", text_or_empty()),
        scan_batch,
        f"matches array<struct<{MATCH_SCHEMA}>>",
    )
    return scanned.select("doc_id", F.inline("matches"))


def winnow(hashes: np.ndarray) -> list[int]:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    window_size = min(WINNOW_GRAMS, len(hashes))
    offsets_from_right = sliding_window_view(hashes, window_size)[:, ::-1].argmin(
        axis=1
    )
    return np.unique(
        np.arange(window_size - 1, len(hashes)) - offsets_from_right
    ).tolist()


def align(
    template: np.ndarray, word_ids: np.ndarray, diagonal: int, radius: int
) -> Alignment:
    """Return the best banded local alignment, keeping template word ``i`` within ``radius`` of ``i + diagonal``."""
    band_cols = np.arange(2 * radius + 1)
    indices = np.arange(len(template))[:, None] + diagonal - radius + band_cols
    is_match = (
        (word_ids.take(indices, mode="clip") == template[:, None])
        & (indices >= 0)
        & (indices < len(word_ids))
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    scores = np.zeros((len(template) + 1, len(band_cols) + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best - GAP * band_cols) + GAP * band_cols
        )

    row, col = divmod(int(scores.argmax()), scores.shape[1])
    score = int(scores[row, col])
    stop = row + diagonal - radius + col
    matched = 0
    while scores[row, col] > 0:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row, matched = row - 1, matched + int(is_match[row - 1, col])
        elif scores[row, col] == scores[row - 1, col + 1] + GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(score, matched, row + diagonal - radius + col, stop)


def _find_known_trigrams(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of trigrams made only of template words; no others can be in the index."""
    known = np.flatnonzero(word_ids)
    last_offset = GRAM_WORDS - 1
    positions = known[:-last_offset][
        known[last_offset:] - known[:-last_offset] == last_offset
    ]
    return positions, mix_hash_bits(
        sum(word_ids[positions + offset] << 21 * offset for offset in range(GRAM_WORDS))
    )
