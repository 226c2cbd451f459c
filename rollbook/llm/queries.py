"""Queries that run each operator on its full table in ``data_dir`` with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import held_out, read_corpus
from rollbook.llm.decontamination import find_benchmark_matches
from rollbook.llm.embeddings import cluster_embeddings
from rollbook.llm.extraction import extract_main_text
from rollbook.llm.language_model import score_documents, train_language_model
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.mixing import sample_training_mix, tag_topics
from rollbook.llm.pii import pseudonymize
from rollbook.llm.simhash import cluster_by_simhash
from rollbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from rollbook.llm.urls import label_pages_by_content, classify_urls

SURROGATE_SECRET = "spark.rollbook.surrogate_secret"

# Exponents that flatten the current shares, downweighting large sources, languages and topics relative to small ones.
MIX_TARGETS = {"source": 0.5, "lang": 0.8, "topic": 0.95}
MIX_TOKEN_SHARE = 0.6

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for a more balanced mix of sources, languages and topics."""
    return sample_training_mix(
        tag_topics(read_corpus(spark, data_dir, "documents")),
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(10)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license statement in the documents, with its coverage and span."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with surrogates, keyed by the ``SURROGATE_SECRET`` config value if set."""
    return pseudonymize(
        read_corpus(spark, data_dir, "documents"),
        spark.conf.get(SURROGATE_SECRET, None),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents, with one row per document and matching benchmark item."""
    return find_benchmark_matches(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(read_corpus(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to how many of its host's pages are junk."""
    pages = read_corpus(spark, data_dir, "pages")
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return classify_urls(pages, label_pages_by_content(pages), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predicted label at a threshold of 0.5."""
    scores = score_toxicity(
        read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(5), "score", predicted, "first_word")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").where(~held_out(5))
    return train_toxicity_model(read_corpus(spark, data_dir, "documents"), labels)
