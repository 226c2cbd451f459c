"""Tests that each corpus pipeline stage removes only the expected content. The test documents are synthetic."""

import pytest

import corpus_pipeline
from rollbook.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import read_rows, collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(samples):
    return str(samples / "sf0.001")


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder):
    clean_ids = {
        row["doc_id"] for row in read_rows(folder, "labels") if row["toxic"] == 0
    }
    toxic_ids = {
        row["doc_id"] for row in read_rows(folder, "labels") if row["toxic"] == 1
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    clean_words = [
        word
        for doc_id in sorted(clean_ids)
        for word in texts[doc_id].split()
        if word.isalpha()
    ][::-1]
    first, second, third = (
        " ".join(clean_words[start : start + 400]) for start in (0, 400, 800)
    )
    input_texts = {
        1: first,
        2: next(
            texts[doc_id] for doc_id in sorted(toxic_ids) if "idiot" in texts[doc_id]
        ),
        3: first.replace(" ", "\n"),
        4: f"{second} {read_rows(folder, 'benchmark')[0]['text']}",
        5: f"{third} jo@example.org",
        6: None,
        7: "",
        None: "of the",
    }
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*input_texts.items(), (1, first)]
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "row score fingerprint surrogates topic"
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]
    assert ids_by_stage == {
        "toxicity": [None, 1, 1, 3, 4, 5, 6, 7],
        "simhash_near_dedup": [None, 1, 4, 5, 6],
        "benchmark_decontamination": [None, 1, 5, 6],
        "pii": [None, 1, 5, 6],
    }
    assert [
        doc_id
        for doc_id, text in collect_tuples(docs_df, "doc_id", "text")
        if text != input_texts[doc_id]
    ] == [5]
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    assert set(collect_tuples(mixed_df, "doc_id", "text")) <= set(
        collect_tuples(docs_df, "doc_id", "text")
    )


def test_full_pipeline_returns_deduplicated_and_decontaminated_sample(spark, folder):
    rows = collect_tuples(corpus_pipeline.run(spark, folder), "text", "probability")
    assert 60 < len(dict(rows)) == len(rows) < 140 and all(
        0 < probability <= 1 for _, probability in rows
    )
    assert not any(
        item["text"] in text
        for item in read_rows(folder, "benchmark")
        for text, _ in rows
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for table, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
