"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, pseudonymize and sample.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes all of ``docs``.
All stages except the last preserve the input columns. See the operators in ``rollbook.llm`` for edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_corpus
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.mixing import sample_training_mix, tag_topics
from rollbook.llm.pii import pseudonymize
from rollbook.llm.queries import (
    MIX_TARGETS,
    MIX_TOKEN_SHARE,
    SURROGATE_SECRET,
    toxicity_model,
)
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.toxicity import drop_toxic
from rollbook.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null or blank texts and non-toxic duplicates are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and very short texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with surrogates. All rows are kept, and null texts stay null."""
    return pseudonymize(docs, spark.conf.get(SURROGATE_SECRET, None), spans=None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the mix and set ``topic``, ``n_tokens`` and ``probability``. Null counts as a source or language."""
    return sample_training_mix(tag_topics(docs), MIX_TARGETS, MIX_TOKEN_SHARE)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
