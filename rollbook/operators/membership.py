"""Skew-safe semi joins for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import collect_aggregates
from rollbook.scratch import materialize

BROADCAST_BYTES = 16 << 20
NUM_SALTS = 64


def skew_safe_semi_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Keep the rows whose join key exists in ``lookup_table``, handling skewed keys.

    AQE splits skewed keys in batch jobs, but not in stateful streams. For streams, the lookup keys are broadcast if
    their measured size allows; otherwise the join is salted into ``NUM_SALTS`` buckets by hashing ``salt_columns``.
    """
    if not rows.isStreaming:
        return rows.join(lookup_table, list(keys), "semi")
    lookup_keys = materialize(lookup_table.select(*keys))
    size_bytes = collect_aggregates(
        lookup_keys,
        size=F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", *keys)) + 32)),
    )["size"]
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_keys), list(keys), "semi")
    replicated_keys = lookup_keys.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_columns), NUM_SALTS))
    return salted.join(replicated_keys, [*keys, "_salt"], "semi").drop("_salt")
