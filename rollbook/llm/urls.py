"""URL classification by explicit rules and host reputation, using only built-in DataFrame functions.

A host's reputation is its bad-page rate under a hierarchical beta-binomial model. A host's prior mean comes from the
other hosts in its registered domain, a domain's from the other domains under its suffix, and a suffix's from all
other suffixes. Each level's prior strength (a pseudo-count of pages) is estimated from the variance among its members.
"""

from __future__ import annotations

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import ascii_lower, materialize_for_join
from rollbook.operators.keyed import aggregate, join_groups, collect_aggregates
from rollbook.scratch import materialize

# Common multi-label public suffixes. Pass the full Public Suffix List for a crawl of the open web.
COMPOUND_SUFFIXES = (
    "ac.in ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au github.io gov.in gov.uk org.au org.uk"
).split()

LEVELS = ("suffix", "domain", "site")
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

# Floor on the shape used for the relative variance: below it, a gamma variable's cube root is far from normal.
MIN_BETA_SHAPE = 0.2

# The DNS limit on labels per name, which also bounds rules and suffixes.
MAX_LABELS = 127


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"://([^/?#]*)", 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), r"://[^/?#]*([^?#]*)", 1
    )


def label_pages_by_content(
    pages: DataFrame, *, min_letters: int = 200, min_letter_share: float = 0.85
) -> DataFrame:
    """Label a page ``bad`` if its visible text has too few letters or too high a share of non-letters.

    Use this when no manual labels are available. A page with null ``html`` was not fetched and gets a null label.
    """
    strip_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w{1,32};|\s+"
    visible = pages.select(
        "page_id",
        F.regexp_replace(F.col("html").cast("string"), strip_pattern, "").alias(
            "shown"
        ),
    )
    char_counts = visible.withColumns(
        {"signs": F.length("shown"), "other": F.regexp_count("shown", F.lit(r"\PL"))}
    )
    required_letters = F.greatest(F.lit(min_letters), min_letter_share * F.col("signs"))
    return char_counts.select(
        "page_id", (F.col("signs") - F.col("other") < required_letters).alias("bad")
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: DataFrame,
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation.

    ``labels`` (page_id, bad) covers a subset of the pages. A row of ``rules`` (host, path, verdict) matches pages on
    its host and all subdomains by path prefix. The longest matching rule applies, and ties resolve to 'block'. If no
    rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.

    URLs that are null or lack ``://`` have an empty host and path, and share one reputation. Null labels and labels
    with null ids are ignored; conflicting labels resolve to bad. Duplicate pages are preserved in the output but count
    once as evidence. Without labels, only rules can block. A null rule path is treated as empty, and rules without a
    host or verdict never match. Other columns are ignored.
    """
    url = F.col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    page_labels = aggregate(
        labels, ["page_id"], bad=F.max(F.col("bad").cast("boolean"))
    )
    evidence = (
        parsed_urls.select("page_id", "host")
        .distinct()
        .join(page_labels, "page_id", "left")
    )
    hosts = materialize(
        estimate_host_reputation(evidence, confidence=confidence, suffixes=suffixes)
    )
    hosts_with_rules = hosts.join(_rules_by_host(hosts, rules), "host", "left")
    row_bytes = (
        2 * F.octet_length("host")
        + F.zeroifnull(F.octet_length(F.to_json("rules")))
        + 96
    )
    joined = join_groups(
        parsed_urls, materialize_for_join(hosts_with_rules, row_bytes), ["host"]
    )

    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.startswith(F.col("path"), rule.path))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    decision = [
        best_rule.rule.alias("rule"),
        F.coalesce(best_rule.verdict, reputation_verdict).alias("verdict"),
    ]
    return joined.select(
        "page_id",
        "host",
        "path",
        *decision,
        "domain",
        "bad_rate",
        "bad_rate_low",
        "bad_rate_high",
    )


def estimate_host_reputation(
    evidence: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate each host's posterior ``bad_rate`` and bounds from rows of ``host`` and ``bad`` (null if unlabelled).

    Each bound is one-sided at the given ``confidence``; see ``beta_lower_bound``. Hosts that differ only in userinfo,
    port or a trailing dot are treated as one site. Each IP address is its own domain, and all share one suffix.
    """
    host_counts = aggregate(
        evidence, ["host"], pages=F.count("bad"), bad=F.count_if("bad")
    )
    hosts = base_hosts = materialize(_with_domain_levels(host_counts, suffixes))
    totals = collect_aggregates(
        base_hosts, pages=F.zeroifnull(F.sum("pages")), bad=F.zeroifnull(F.sum("bad"))
    )
    for level in LEVELS:
        aggs = {
            f"{level}_pages": F.sum("pages"),
            f"{level}_bad": F.sum("bad"),
            f"{level}_first": F.min("host"),
        }
        hosts = join_groups(hosts, aggregate(base_hosts, [level], **aggs), [level])
    hosts = materialize(hosts)

    # The parent level's beta parameters, as bad and total page counts. The root uses a uniform prior.
    alpha = F.lit(totals["bad"] + 1.0)
    concentration = F.lit(totals["pages"] + 2.0)
    for level in LEVELS:
        pages = F.col(f"{level}_pages").cast("double")
        bad = F.col(f"{level}_bad")
        prior = (alpha - bad) / (concentration - pages)
        strength = _estimate_prior_strength(
            hosts.where(F.col("host") == F.col(f"{level}_first")), pages, bad, prior
        )
        alpha = strength * prior + bad
        concentration = strength + pages

    posteriors = hosts.withColumns({"alpha": alpha, "beta": concentration - alpha})
    alpha, beta = F.col("alpha"), F.col("beta")
    rates = {
        "bad_rate": alpha / (alpha + beta),
        "bad_rate_low": beta_lower_bound(alpha, beta, confidence),
        "bad_rate_high": 1 - beta_lower_bound(beta, alpha, confidence),
    }
    return posteriors.withColumns(rates).select(
        "host", "domain", "suffix", "pages", "bad", *rates
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of a beta distribution at ``confidence``, which must be in [0.5, 1).

    The odds of a beta variable are a ratio of two gamma variables, whose cube roots are nearly normal (Paulson, 1942).
    Unlike a normal approximation of the rate itself, this captures the skew of small-sample posteriors.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and below 1.")
    z = NormalDist().inv_cdf(confidence)
    # Variances of the two cube roots; their means are 1 - a and 1 - b.
    a, b = (
        1 / (9 * F.greatest(shape, F.lit(MIN_BETA_SHAPE))) for shape in (alpha, beta)
    )
    numerator = F.greatest((1 - a) ** 2 - z * z * a, F.lit(0.0))
    root = numerator / (
        (1 - a) * (1 - b) + z * F.sqrt(numerator * b + (1 - b) ** 2 * a)
    )
    return 1 - F.zeroifnull(F.try_divide(beta, beta + alpha * root**3))


def _estimate_prior_strength(
    members: DataFrame, pages: Column, bad: Column, prior: Column
) -> float:
    """Estimate the prior strength by the method of moments.

    A beta-binomial count has variance ``n p (1 - p) (1 + (n - 1) / (strength + 1))``.
    """
    variance = prior * (1 - prior)
    moments = collect_aggregates(
        members.where(pages > 1),
        excess=F.sum((bad - pages * prior) ** 2 / pages - variance),
        scale=F.sum((pages - 1) * variance),
    )
    if not moments["scale"]:
        return WEAKEST_PRIOR
    correlation = max(moments["excess"] / moments["scale"], 1 / (STRONGEST_PRIOR + 1))
    return round(max(1 / correlation - 1, WEAKEST_PRIOR), 6)


def _with_domain_levels(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    site = F.col("site")
    host_suffixes = F.col("tails")
    normalized_host = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    sites = hosts.withColumn("site", normalized_host).withColumn(
        "tails", _host_suffixes(site)
    )
    match_indices = F.transform(
        host_suffixes, lambda suffix, index: F.when(suffix.isin(*suffixes), index)
    )
    suffix_idx = F.zeroifnull(F.array_max(match_indices))
    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)$")
    return sites.withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                F.coalesce(F.get(host_suffixes, suffix_idx + 1), site)
            ),
            "suffix": F.when(is_ip_address, "[address]").otherwise(
                F.get(host_suffixes, suffix_idx)
            ),
        }
    ).drop("tails")


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that sort by precedence."""
    rule_host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(rule_host, path)
    rule = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        path.alias("path"),
    )
    keyed_rules = rules.dropna(subset="verdict").select(
        rule_host.alias("tail"), rule.alias("rule")
    )
    matches = hosts.select(
        "host", F.explode(_host_suffixes(F.col("host"))).alias("tail")
    ).join(keyed_rules, "tail")
    return aggregate(matches, ["host"], rules=F.collect_set("rule"))


def _host_suffixes(host: Column) -> Column:
    """Return the host's suffixes, shortest first: ``a.b.c`` gives ``c``, ``b.c`` and ``a.b.c``."""
    depth = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), depth),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
