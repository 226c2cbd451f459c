"""Tests for the subspace join against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.llm.embeddings import cluster_embeddings
from rollbook.llm.queries import embedding_duplicates
from tests.llm.support import (
    reference_connected_components,
    run_sql_statement,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def generate_vectors(dim: int) -> np.ndarray:
    """Generate random vectors with many pairs near the threshold; a third are exact or near duplicates of one vector."""
    rng = np.random.default_rng(dim)
    base = rng.standard_normal((200, dim))
    borderline = base + 0.48 * rng.standard_normal((200, dim))
    near_duplicates = base[0] + 0.3 * rng.standard_normal((150, dim))
    return np.vstack(
        [base, 7 * borderline, near_duplicates, np.tile(base[0], (50, 1))]
    ).astype(np.float32)


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (64, {"cell_rows": 40}),
        (10, {"cell_rows": 16, "block_dimensions": 3}),
        (64, {"min_cosine": 0.4}),
    ],
)
def test_edge_counts_and_clusters_match_brute_force_for_any_grid(
    spark, length, options
):
    vectors = generate_vectors(length)
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= options.get("min_cosine", 0.9)) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component, vec_id == component)
        for vec_id, component in components.items()
    ]
    assert collect_tuples(cluster_embeddings(df, **options)) == expected


def test_embedding_duplicates_matches_reference_sql(spark, tmp_path):
    vectors = pa.array(
        [*generate_vectors(64)[::2].tolist(), None, [0.0] * 64], pa.list_(pa.float32())
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    expected = run_sql_statement(tmp_path, "embeddings", "embedding_duplicates")
    assert_same_rows(
        collect_tuples(embedding_duplicates(spark, str(tmp_path))), expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-310, 2e-310]),
    ]
    valid_rows += [(22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0]), (None, [5.0])]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows],
        "vec_id long, embedding array<double>",
    )
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 22, 23, None)
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_same_rows(
        collect_tuples(
            cluster_embeddings(with_conflicting_columns(df, "vector node kept n_links"))
        ),
        expected,
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_embeddings(
            spark.createDataFrame([], "vec_id long, embedding array<float>")
        ).count()
        == 0
    )
