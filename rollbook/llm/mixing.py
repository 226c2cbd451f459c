"""Sample a corpus to target shares of sources, languages and topics, using only DataFrame functions.

Tokens are counted per cell, a combination of the margins' values. Iterative proportional fitting (Deming and
Stephan, 1940) rescales the cell weights to each margin in turn until all targets are met. A cell's weight, capped
at 1, is the sampling probability of its documents.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.nested import lookup
from rollbook.llm.corpus import (
    materialize_for_join,
    unpack_row,
    text_or_empty,
    tokenize_words,
)
from rollbook.operators.keyed import (
    aggregate,
    join_groups,
    collect_aggregates,
    union_all,
    with_group_aggregates,
)
from rollbook.scratch import IterationCheckpointer, materialize

logger = logging.getLogger(__name__)

# Relative shares by value, or an exponent applied to the current shares: 1 preserves them, 0 makes them uniform.
Target = Mapping[str | None, float] | float

GENERAL_TOPIC = "general"
TOPIC_KEYWORDS = {
    "business": "market price company revenue customer investment tax profit".split(),
    "health": "patient disease treatment doctor symptoms clinical therapy hospital".split(),
    "law": "license licensed rights copyright court contract liability statute".split(),
    "science": "experiment hypothesis theorem molecule species equation physics research".split(),
    "software": "password token server compiler database software function api".split(),
}

SWEEPS_PER_JOB = 5
CELLS_PER_TASK = 200_000


def tag_topics(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Set ``n_tokens`` to the word count and ``topic`` to the topic with the most distinct keywords in the text.

    Ties go to the topic listed first. Null texts and texts without keywords get ``GENERAL_TOPIC``.
    """
    all_keywords = sorted({word for words in keywords.values() for word in words})
    tokenized = docs.select(
        F.struct("*").alias("row"), tokenize_words(text_or_empty()).alias("words")
    )
    matched_keywords = F.array_intersect(
        "words", F.lit(all_keywords).cast("array<string>")
    )
    counted = tokenized.select(
        "row",
        F.size("words").cast("long").alias("n_tokens"),
        matched_keywords.alias("found"),
    )
    hits = F.array(
        F.lit(0),
        *(
            F.size(F.array_intersect("found", F.lit(list(words))))
            for words in keywords.values()
        ),
    )
    topic = F.element_at(
        F.lit([GENERAL_TOPIC, *keywords]),
        F.array_position(hits, F.array_max(hits)).cast("int"),
    )
    return unpack_row(counted, topic=topic, n_tokens=F.col("n_tokens"))


def sample_training_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    *,
    seed: int = 0,
    **rake_options: float,
) -> DataFrame:
    """Sample about ``token_share`` of the total ``n_tokens``, matching each column's distribution in ``targets``.

    Sampled rows keep their columns and gain ``probability``, which replaces any column of that name. Sampling hashes
    only ``seed`` and doc_id (or the text if doc_id is null), so duplicate rows are kept or dropped together and task
    retries are deterministic. See ``rake`` for targets, nulls and ``rake_options``. Empty input gives empty output.
    """
    cells = rake(docs, targets, token_share, **rake_options)
    keys = _margin_keys(targets)
    rates = cells.select(*_margin_columns(targets), "probability")
    key_bytes = F.octet_length(F.concat_ws("", *keys))
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), text_or_empty())
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), sampling_key), 11) / (
        1 << 53
    )
    packed = docs.select(
        F.struct("*").alias("row"),
        *_margin_columns(targets),
        uniform_draw.alias("draw"),
    )
    with_rates = join_groups(packed, materialize_for_join(rates, key_bytes + 64), keys)
    return unpack_row(
        with_rates.where(F.col("draw") < F.col("probability")),
        probability=F.col("probability"),
    )


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    *,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> DataFrame:
    """Return one row per cell with its margin values as strings, ``n_tokens`` and calibrated ``probability``.

    Null is a regular margin value, and null ``n_tokens`` count as 0. Values omitted from explicit shares are not
    sampled, and shares of values absent from the data are redistributed. Sampling is without replacement, so a value
    with too few tokens is included in full and the others cover the shortfall. Fitting converges when every target is
    within ``tolerance``, as a fraction of the sample. Conflicting targets stop it with a warning once progress stalls.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs at least one margin and a token share above 0 and up to 1."
        )
    keys = _margin_keys(targets)
    cells = materialize(
        aggregate(
            docs,
            _margin_columns(targets),
            n_tokens=F.sum(F.greatest("n_tokens", F.lit(0))),
        )
    )
    marginals = materialize(
        union_all(
            *(
                _compute_margin_weights(cells, *margin)
                for margin in zip(keys, targets.values(), strict=True)
            )
        )
    )
    stats = collect_aggregates(
        marginals,
        cells=F.zeroifnull(F.sum(_when_margin(keys[0], F.col("cells")))),
        tokens=F.zeroifnull(F.sum(_when_margin(keys[0], F.col("supply")))),
        **{key: F.zeroifnull(F.max(_when_margin(key, F.col("cells")))) for key in keys},
    )
    budget = token_share * stats["tokens"]
    num_partitions = stats["cells"] // CELLS_PER_TASK + 1
    checkpointer = IterationCheckpointer(docs.sparkSession)
    probability = F.least("weight", F.lit(1.0))

    def with_expected_tokens(df: DataFrame, key: str) -> DataFrame:
        """Add ``drawn``, the expected sampled tokens per ``key``. Use a window only if every group fits in one task."""
        expected_tokens = F.sum(probability * F.col("n_tokens"))
        if stats[key] <= CELLS_PER_TASK:
            return df.withColumn("drawn", expected_tokens.over(Window.partitionBy(key)))
        return with_group_aggregates(
            checkpointer.materialize(df.drop("drawn")), [key], drawn=expected_tokens
        )

    fitted = cells.withColumn("weight", F.lit(float(token_share)))
    quotas = _allocate_quotas(marginals, keys, budget)
    for key in keys:
        key_quotas = (
            quotas.where(F.col("margin") == key)
            .select("value", "quota", "claim")
            .toDF(key, f"{key}_quota", "claim")
        )
        fitted = (
            join_groups(fitted, key_quotas, [key])
            .withColumn("weight", F.col("weight") * F.signum("claim"))
            .drop("claim")
        )

    max_error = float("inf")
    for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
        fitted = fitted.coalesce(num_partitions).withColumn("gap", F.lit(0.0))
        for key in keys * SWEEPS_PER_JOB:
            factor = F.coalesce(F.try_divide(f"{key}_quota", "drawn"), F.lit(1.0))
            fitted = with_expected_tokens(fitted, key).withColumn(
                "weight", F.col("weight") * factor
            )
        for key in keys:
            error = F.abs(F.col("drawn") - F.col(f"{key}_quota")) / max(budget, 1)
            fitted = with_expected_tokens(fitted, key).withColumn(
                "gap", F.greatest("gap", error)
            )
        fitted = checkpointer.materialize(fitted)
        previous_error = max_error
        max_error = collect_aggregates(fitted, gap=F.zeroifnull(F.max("gap")))["gap"]
        if max_error <= tolerance or previous_error - max_error < tolerance / 10:
            break
    if max_error > tolerance:
        logger.warning(
            "The mixing targets are missed by up to %.2f%% of the sample.",
            100 * max_error,
        )
    margin_cols = (
        F.col(key).alias(name) for key, name in zip(keys, targets, strict=True)
    )
    return fitted.select(
        *margin_cols, "n_tokens", F.round(probability, 12).alias("probability")
    )


def _compute_margin_weights(cells: DataFrame, key: str, target: Target) -> DataFrame:
    """Return each margin value's cell count (``cells``), token count (``supply``) and target weight (``claim``)."""
    value = F.col("value")
    if isinstance(target, Mapping):
        shares = {
            str(name): float(share)
            for name, share in target.items()
            if name is not None
        }
        share_map = F.map_from_arrays(
            F.lit(list(shares)).cast("array<string>"), F.lit(list(shares.values()))
        )
        explicit_share = F.when(value.isNull(), target.get(None)).otherwise(
            F.try_element_at(share_map, value)
        )
        weight = F.coalesce(explicit_share, F.lit(0.0))
    else:
        weight = F.pow(F.greatest("supply", F.lit(1)), target)
    marginals = aggregate(
        cells, [F.col(key).alias("value")], cells=F.count("*"), supply=F.sum("n_tokens")
    )
    return marginals.withColumns({"margin": F.lit(key), "claim": weight})


def _allocate_quotas(
    marginals: DataFrame, keys: Sequence[str], budget: float
) -> DataFrame:
    """Add ``quota`` by water-filling: split the budget by weight in each margin, capped at each value's token count.

    The level (tokens per unit weight) starts at 0. Each iteration splits the budget left by capped values among the
    rest, which may cap more. This is Newton's method on a concave function, so it converges exactly in a few steps.
    """
    supply, weight, levels = F.col("supply"), F.col("claim"), dict.fromkeys(keys, 0.0)
    while True:
        demand = weight * lookup(levels, F.col("margin"))
        capped_tokens, uncapped_weight = F.when(supply <= demand, supply).otherwise(
            0
        ), F.when(supply > demand, weight)
        level_exprs = {
            key: F.try_divide(
                budget - F.sum(_when_margin(key, capped_tokens)),
                F.sum(_when_margin(key, uncapped_weight)),
            )
            for key in keys
        }
        new_levels = collect_aggregates(marginals, **level_exprs)
        if not (
            updates := {
                key: new_levels[key]
                for key in keys
                if (new_levels[key] or 0) > levels[key] * (1 + 1e-12)
            }
        ):
            return marginals.withColumn("quota", F.least(supply, demand))
        levels |= updates


def _when_margin(key: str, value: Column) -> Column:
    return F.when(F.col("margin") == key, value)


def _margin_keys(targets: Mapping[str, Target]) -> list[str]:
    return [f"margin_{index}" for index in range(len(targets))]


def _margin_columns(targets: Mapping[str, Target]) -> list[Column]:
    return [
        F.col(name).cast("string").alias(key)
        for name, key in zip(targets, _margin_keys(targets), strict=True)
    ]
