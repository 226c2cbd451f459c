"""Tests for URL filtering rules and host reputation estimates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.queries import URL_RULES, url_verdicts
from rollbook.llm.urls import (
    beta_lower_bound,
    label_pages_by_content,
    estimate_host_reputation,
    classify_urls,
)
from tests.llm.support import generate_text, run_sql_statement, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def run_judge_urls(spark, pages, labels=(), rules=URL_RULES):
    return classify_urls(
        with_conflicting_columns(
            spark.createDataFrame(list(pages), "page_id long, url string"),
            "host path rule verdict bad",
        ),
        spark.createDataFrame(list(labels), "page_id long, bad boolean"),
        spark.createDataFrame(list(rules), "host string, path string, verdict string"),
    )


def test_rule_verdicts_match_reference_sql_on_sample_data(spark, samples, no_python):
    verdicts_df = url_verdicts(spark, str(samples / "sf0.01"))
    rule_verdicts_df = verdicts_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), F.col("verdict")),
    )
    assert_same_rows(
        collect_tuples(rule_verdicts_df),
        run_sql_statement(samples / "sf0.01", "pages", "url_rules"),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 5000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        "HTTP://A.WWW.Example.COM/en/X?y#z": (
            "a.www.example.com",
            "/en/X",
            "www.example.com/en/",
            "allow",
        ),
        "http://xwww.example.com/en/": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://x.net/fr/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, "allow"),
        f"x://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "http://tie.org/": ("tie.org", "/", "tie.org", "block"),
    }
    rules = [
        *URL_RULES,
        *URL_RULES,
        ("tie.org", None, "allow"),
        ("Tie.org", "", "block"),
        (None, "/", "block"),
    ]
    pages = [*enumerate(cases), (None, None), (None, None)]
    expected = [(page_id, *cases[url]) for page_id, url in pages]
    verdicts_df = run_judge_urls(
        spark, pages, [(None, True), (0, None)], [*rules, ("com", "/en/longer", None)]
    )
    assert_same_rows(
        collect_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict"),
        expected,
    )


def test_reputation_is_pooled_by_domain_and_single_bad_page_does_not_block_host(spark):
    counts = {f"s{n}.spam.co.uk": (20, 19) for n in range(6)} | {
        "new.spam.co.uk": (0, 0),
        "one.site0.co.uk": (1, 1),
    }
    counts |= {f"h{n}.site{n % 8}.co.uk": (20, n % 3) for n in range(24)}
    counts |= {
        "user@s0.spam.co.uk:8080": (0, 0),
        "new.other.co.uk": (0, 0),
        "10.0.0.1": (0, 0),
    }
    observations = [
        (host, i < bad) for host, (total, bad) in counts.items() for i in range(total)
    ]
    observations += [(host, None) for host in counts]
    pages = [
        (page_id, f"https://{host}/") for page_id, (host, _) in enumerate(observations)
    ]
    labels = [(page_id, bad) for page_id, (_, bad) in enumerate(observations)]
    verdicts_df = run_judge_urls(
        spark, pages, labels, [("s1.spam.co.uk", "/", "allow")]
    )
    results_by_host = {
        host: rest
        for host, *rest in collect_tuples(verdicts_df, "host", "domain", "verdict")
    }
    blocked_hosts = {
        host for host, (_, verdict) in results_by_host.items() if verdict == "block"
    }
    assert blocked_hosts == {host for host in counts if "spam" in host} - {
        "s1.spam.co.uk"
    }
    assert (
        results_by_host["10.0.0.1"][0] == "10.0.0.1"
        and results_by_host["new.other.co.uk"][0] == "other.co.uk"
    )


def test_shrinkage_reduces_error_and_intervals_cover_true_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 5, 60)
    true_rates = {
        f"h{n}.d{d}.org": rng.beta(30 * p, 30 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(10)
    }
    observations = [
        (host, bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(rng.integers(1, 30))
    ]
    reputation_df = estimate_host_reputation(
        spark.createDataFrame(observations, "host string, bad boolean")
    )
    hosts, *metrics = zip(
        *collect_tuples(
            reputation_df,
            "host",
            "pages",
            "bad",
            "bad_rate",
            "bad_rate_low",
            "bad_rate_high",
        )
    )
    rates, (pages, bad, estimate, low, high) = np.array(
        [true_rates[host] for host in hosts]
    ), np.array(metrics)
    assert np.mean((estimate - rates) ** 2) < 0.35 * np.mean((bad / pages - rates) ** 2)
    assert 0.85 < np.mean((low <= rates) & (rates <= high)) < 0.96


@pytest.mark.parametrize("confidence", [0.9, 0.95])
def test_beta_lower_bound_matches_quantiles_of_skewed_posteriors(spark, confidence):
    shapes = [0.001, 0.3, 1.0, 2.0, 5.0, 40.0, 100_000.0]
    posteriors = [
        (alpha, beta) for alpha in shapes for beta in shapes if alpha + beta >= 2
    ]
    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    rng = np.random.default_rng(0)
    for alpha, beta, low in collect_tuples(
        spark.createDataFrame(posteriors, ["alpha", "beta"]).withColumn(
            "low", lower_bound
        )
    ):
        assert low == pytest.approx(
            np.quantile(rng.beta(alpha, beta, 100_000), 1 - confidence), abs=0.02
        )


def test_labels_pages_by_content(spark):
    htmls = [
        f"<p>{generate_text(80, 0)}&nbsp;</p>",
        f"<script>{generate_text(80, 0)}",
        generate_text(80, 0).replace(" ", "### "),
        "",
        None,
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(htmls)), "page_id long, html string"
    )
    assert [bad for _, bad in collect_tuples(label_pages_by_content(pages_df))] == [
        False,
        True,
        True,
        True,
        None,
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert run_judge_urls(spark, [], rules=[]).count() == 0
