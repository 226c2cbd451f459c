"""Tests for license detection: the winnowing guarantee, banded alignment and reported match spans."""

from textwrap import fill

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    WINNOW_GRAMS,
    align,
    scan_licenses,
    load_default_templates,
    winnow,
)
from rollbook.llm.queries import license_statements
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import read_rows, collect_tuples

NOTICES = dict(sorted(load_default_templates(), key=lambda template: len(template[1])))
SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=14)


@given(SEQUENCES)
def test_winnow_selects_minimum_hash_in_every_window(hashes):
    selected = winnow(np.array(hashes))
    for start in range(max(len(hashes) - WINNOW_GRAMS, 0) + 1):
        window = range(start, min(start + WINNOW_GRAMS, len(hashes)))
        assert min(hashes[pos] for pos in selected if pos in window) == min(
            hashes[pos] for pos in window
        )


@given(SEQUENCES, SEQUENCES, st.integers(-4, 4), st.integers(0, 15))
def test_alignment_score_matches_reference_banded_smith_waterman(
    template, text, diagonal, band_radius
):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(template), len(text)):
        if abs(column - row - diagonal) <= band_radius:
            pair_score = scores[row, column] + (
                MATCH if template[row] == text[column] else MISMATCH
            )
            scores[row + 1, column + 1] = max(
                0,
                pair_score,
                scores[row, column + 1] + GAP,
                scores[row + 1, column] + GAP,
            )
    alignment = align(np.array(template), np.array(text), diagonal, band_radius)
    assert alignment.score == scores.max()
    assert (
        not alignment.score
        or 0
        <= alignment.start
        <= alignment.stop - alignment.matched
        < alignment.stop
        <= len(text)
    )


def test_each_template_matches_only_its_own_license(spark):
    templates = load_default_templates()
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(9, n)}\n{text}\n{generate_text(9, -n)}")
            for n, (_, text) in enumerate(templates)
        ],
    )
    expected = [
        (doc_id, license_id, 1) for doc_id, (license_id, _) in enumerate(templates)
    ]
    assert (
        collect_tuples(scan_licenses(docs_df), "doc_id", "license", "coverage")
        == expected
    )


def test_detects_known_license_statements_in_sample_data(spark, samples):
    statements = {
        "MIT": "Released under the MIT License",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(samples / "sf0.01", "documents")
    }
    matches = collect_tuples(
        license_statements(spark, str(samples / "sf0.01")),
        "doc_id",
        "license",
        "start",
        "end",
    )
    spans = {
        (doc_id, license_id, texts[doc_id][start:end])
        for doc_id, license_id, start, end in matches
    }
    expected = {
        (doc_id, *entry)
        for doc_id, text in texts.items()
        for entry in statements.items()
        if entry[1] in text
    }
    assert expected and expected <= spans


def test_handles_edited_truncated_repeated_and_edge_case_texts(spark):
    edited = (
        NOTICES["MIT"]
        .replace("THE AUTHORS", "ACME, ITS STAFF AND ALL THEIR FRIENDS")
        .replace("free of charge,", "")
    )
    comment_block = fill(edited, 60, initial_indent=" * ", subsequent_indent=" * ")
    texts = {
        1: f"😀 İ\n{comment_block}\n{generate_text(50, 0)}",
        2: " ".join(NOTICES["Apache-2.0"].split()[:50]),
        3: "All rights reserved. " * 3 + NOTICES["ISC"] + NOTICES["ISC"],
        4: "Under the ACME License, not under the GNU General Public License, version 4. Some rights reserved.",
        5: f"{generate_text(200_000, 0)} under CC BY-NC-SA 4.0",
        6: "",
        7: None,
        None: "under the GPLv2",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*texts.items(), (None, texts[None])]), "license matches start"
    )
    matches = collect_tuples(
        scan_licenses(docs_df), "doc_id", "license", "coverage", "start", "end"
    )
    assert [
        (doc_id, license_id, round(coverage, 2))
        for doc_id, license_id, coverage, *_ in matches
    ] == [
        *[(None, "GPL-2.0", 1)] * 2,
        (1, "MIT", 0.97),
        (2, "Apache-2.0", round(58 / 86, 2)),
        *[(3, "ISC", 1)] * 2,
        *[(3, "LicenseRef-All-Rights-Reserved", 1)] * 3,
        (5, "CC-BY-NC-SA-4.0", 1),
    ]
    assert texts[1][slice(*matches[2][3:])] == comment_block.strip(" *.")


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert (
        scan_licenses(documents(spark, [])).count()
        == scan_licenses(documents(spark, [(1, "a b c")]), []).count()
        == 0
    )
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [("Mine", "hands off")])
