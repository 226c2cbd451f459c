"""Find near-duplicate vectors with an exact similarity join, using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity of at least ``c`` are within squared distance ``2 - 2c``. If their dimensions are
split into blocks, at least one block is within its proportional share of that bound. A random rotation first spreads
the variance evenly across blocks. Each block is then range-joined on a grid: a vector is assigned to one home cell and
replicated to the higher-numbered cells within range. Candidate pairs are verified against the original vectors and
counted only in the first block that finds them.

Pairs are never shuffled: each task returns link counts and a spanning forest. Skewed cells are tiled across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from rollbook.llm.batches import byte_buffer, union_components
from rollbook.llm.corpus import materialize_for_join
from rollbook.operators.graph import connected_components
from rollbook.operators.keyed import aggregate, join_groups, with_group_aggregates
from rollbook.scratch import materialize

# Rotated unit vectors are scaled by this factor and rounded. Their squared distances are then integers that float32
# represents exactly, so all tasks agree on which block finds a pair first.
QUANTIZATION_SCALE = 2000
ROWS_PER_STEP = 512
TARGETS_PER_BOX = 256

# Above this fraction of candidates, verifying all pairs by matrix multiplication is faster than selecting candidates.
DENSITY_THRESHOLD = 0.05
CELL_KEY = ("length", "block", "cell")

# Maps (vector length, block index) to the cell boundaries along each axis.
Grids = Mapping[tuple[int, int], list[np.ndarray]]


@dataclass(frozen=True)
class Subspaces:
    """The split of vector dimensions into blocks, and the distance threshold for each block."""

    min_cosine: float
    block_dimensions: int

    def blocks(self, length: int) -> list[slice]:
        step = self.block_dimensions
        return [
            slice(start, min(start + step, length)) for start in range(0, length, step)
        ]

    def budgets(self, length: int) -> np.ndarray:
        """Return the squared distance threshold for each block, allowing for worst-case quantization error."""
        distance = QUANTIZATION_SCALE * sqrt(2 - 2 * self.min_cosine) + sqrt(length)
        return np.array(
            [
                ceil(distance**2 * (block.stop - block.start) / length)
                for block in self.blocks(length)
            ]
        )


def cluster_embeddings(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    block_dimensions: int = 8,
    cell_rows: int = 16_384,
    grid_sample: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Reads ``vec_id`` and ``embedding``, ignoring other columns, and returns ``vec_id``, ``n_links``, ``component_id``
    and ``kept`` for each row. ``n_links`` counts the other rows whose double-precision cosine similarity is at least
    ``min_cosine``. ``component_id`` is the smallest vec_id in the connected component, and ``kept`` is true if that is
    the row's own vec_id.

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links. Vectors of different
    lengths are never linked. Duplicate rows link to each other and are all returned. ``component_id`` is null only if
    the component has no non-null vec_id. The grid is fitted on about ``grid_sample`` vectors; ``grid_sample``,
    ``cell_rows`` and ``seed`` affect only performance.
    """
    subspaces = Subspaces(min_cosine, block_dimensions)
    digest = F.struct(*(F.xxhash64(F.lit(salt), "vector") for salt in range(2)))
    hashed = vectors.select(
        "vec_id", _valid_embedding(vectors).alias("vector")
    ).withColumn("digest", digest)
    dedup_aggs = {"first": F.min("vec_id"), "copies": F.count("*")}
    deduplicated = aggregate(
        hashed.dropna(subset="vector"), ["digest", "vector"], **dedup_aggs
    )
    indexed = deduplicated.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
    )
    nodes = materialize(_rotate_and_quantize(indexed, seed))

    grids = _fit_grids(nodes, subspaces, cell_rows, grid_sample)
    cell_assignments = materialize(
        _assign_cells(nodes.drop("first", "digest"), subspaces, grids)
    )
    tiles = _assign_tiles(cell_assignments, cell_rows).groupBy(*CELL_KEY, "tile")
    forest = materialize(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, subspaces), "node long, root long, links long"
        )
    )

    counts = aggregate(forest, ["node"], links=F.sum("links"))
    roots = connected_components(forest.select("node", "root"))
    linked = (
        nodes.select("node", "digest", "first", "copies")
        .join(counts, "node", "left")
        .join(roots, "node", "left")
    )
    with_roots = linked.withColumn("root", F.coalesce("root", "node"))
    components = with_group_aggregates(with_roots, ["root"], smallest=F.min("first"))
    component_id = F.coalesce("smallest", "vec_id")
    return join_groups(hashed, components, ["digest"], "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _valid_embedding(vectors: DataFrame) -> Column:
    """Return the embedding if it is finite and non-zero, otherwise null."""
    data_type = vectors.select("embedding").schema[0].dataType
    is_float32 = (
        isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _split_by_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for length in pc.unique(batch["length"]).to_pylist():
            yield length, batch.filter(pc.equal(batch["length"], length))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _unpack_points(packed: pa.Array) -> np.ndarray:
    return (
        byte_buffer(packed)[0].view("<i2").reshape(len(packed), -1).astype(np.float32)
    )


def _rotate_and_quantize(nodes: DataFrame, seed: int) -> DataFrame:
    """Add a ``point`` column: the vector normalized, rotated, scaled and packed as int16 values."""

    def rotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_rotation(length: int) -> np.ndarray:
            return np.linalg.qr(
                np.random.default_rng(seed).standard_normal((length, length))
            ).Q

        for length, batch in _split_by_length(batches):
            values = _to_scaled_matrix(batch["vector"])
            points = np.rint(
                QUANTIZATION_SCALE
                * values
                / np.linalg.norm(values, axis=1, keepdims=True)
                @ get_rotation(length)
            )
            yield batch.append_column(
                "point", pa.array([row.tobytes() for row in points.astype("<i2")])
            )

    return nodes.mapInArrow(
        rotate_batches,
        StructType(nodes.schema.fields + StructType.fromDDL("point binary").fields),
    )


def _fit_grids(
    nodes: DataFrame, subspaces: Subspaces, cell_rows: int, sample_rows: int
) -> Grids:
    """Fit quantile grids on a sample, bisecting axes in turn until the expected cell size is at most ``cell_rows``."""
    sampling_interval = nodes.count() // sample_rows + 1
    grids = {}
    sample = (
        nodes.where(F.xxhash64("digest") % sampling_interval == 0)
        .select("length", "point")
        .toArrow()
    )
    for length, batch in _split_by_length(sample.combine_chunks().to_batches()):
        num_splits = max(0, ceil(log2(len(batch) * sampling_interval / cell_rows)))
        for block_index, block in enumerate(subspaces.blocks(length)):
            axes = _unpack_points(batch["point"])[:, block].T
            bins_per_axis = (
                2 ** len(range(axis, num_splits, len(axes)))
                for axis in range(len(axes))
            )
            grids[length, block_index] = [
                np.unique(
                    np.quantile(
                        values, np.arange(1, num_bins) / num_bins, method="lower"
                    )
                )
                for values, num_bins in zip(axes, bins_per_axis, strict=True)
            ]
    return grids


def _assign_cells(nodes: DataFrame, subspaces: Subspaces, grids: Grids) -> DataFrame:
    """Add a ``cells`` column: for each block, the vector's home cell followed by the higher-numbered cells in range."""

    def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _split_by_length(batches):
            for start in range(0, len(batch), ROWS_PER_STEP):
                chunk = batch.slice(start, ROWS_PER_STEP)
                points, thresholds = _unpack_points(chunk["point"]), subspaces.budgets(
                    length
                )
                neighbour_cells = (
                    _find_neighbour_cells(
                        points[:, block], grids.get((length, i), []), thresholds[i]
                    )
                    for i, block in enumerate(subspaces.blocks(length))
                )
                cells = [
                    list(per_block) for per_block in zip(*neighbour_cells, strict=True)
                ]
                yield chunk.append_column(
                    "cells", pa.array(cells, pa.list_(pa.list_(pa.int64())))
                )

    cells_schema = StructType.fromDDL("cells array<array<long>>")
    return nodes.mapInArrow(
        add_cells, StructType(nodes.schema.fields + cells_schema.fields)
    )


def _find_neighbour_cells(
    points: np.ndarray, grid: list[np.ndarray], threshold: int
) -> list[np.ndarray]:
    rows = np.arange(len(points))
    partial_distances = np.zeros(len(points))
    cells = home_cells = np.zeros(len(points), np.int64)
    for values, edges in zip(points.T, grid, strict=False):
        position = values[rows, None]
        gaps = np.maximum(
            np.r_[-np.inf, edges] - position, position - np.r_[edges, np.inf]
        ).clip(min=0)
        distances = partial_distances[:, None] + gaps**2
        hits, bins = np.nonzero(distances <= threshold)
        rows = rows[hits]
        partial_distances = distances[hits, bins]
        cells = cells[hits] * (len(edges) + 1) + bins
        home_cells = home_cells * (len(edges) + 1) + edges.searchsorted(values)
    forward_mask = cells >= home_cells[rows]
    return np.split(
        cells[forward_mask], np.flatnonzero(np.diff(rows[forward_mask])) + 1
    )


def _assign_tiles(cell_assignments: DataFrame, cell_rows: int) -> DataFrame:
    """Split each cell's join into tiles to limit skew.

    All vectors in a cell are hash-partitioned into rows (probes), and those for which it is the home cell also into
    columns (targets). Each ``tile`` joins one row with one column.
    """
    block_entries = cell_assignments.select(
        "*", F.posexplode("cells").alias("block", "reached")
    )
    entries = block_entries.select("*", F.posexplode("reached").alias("step", "cell"))
    entries = entries.withColumn("resides", F.col("step") == 0)
    tile_counts = aggregate(
        entries,
        CELL_KEY,
        columns=F.ceil(F.count_if("resides") / cell_rows),
        rows=F.ceil(F.count("*") / (2 * cell_rows)),
    )
    with_tile_counts = join_groups(
        entries, materialize_for_join(tile_counts.where("columns > 0"), 48), CELL_KEY
    )
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("node"), num_rows)
    column = F.pmod(F.xxhash64("node"), num_columns)
    probe_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    all_tiles = F.array_union(
        probe_tiles, F.sequence(column, num_rows * num_columns - 1, num_columns)
    )
    tiled = with_tile_counts.withColumn(
        "tile", F.explode(F.when(F.col("resides"), all_tiles).otherwise(probe_tiles))
    )
    role_flags = [
        (F.floor(tile / num_columns) == row).alias("probe"),
        (F.col("resides") & (tile % num_columns == column)).alias("target"),
    ]
    return tiled.select(
        *CELL_KEY, "tile", "node", "copies", "vector", "point", "resides", *role_flags
    )


def _link_tile(tile: pa.Table, subspaces: Subspaces) -> pa.Table:
    """Return the tile-local link count and union-find root of each vector that has a link in the tile."""
    length = tile["length"][0].as_py()
    block_index = tile["block"][0].as_py()
    tile = tile.sort_by("node")
    nodes, copies, in_home_cell = (
        tile[name].to_numpy() for name in ("node", "copies", "resides")
    )
    probes, targets = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("probe", "target")
    )
    points = _unpack_points(tile["point"].combine_chunks())
    values = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(values, axis=1)
    blocks = subspaces.blocks(length)
    thresholds = subspaces.budgets(length)

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    projections = [
        np.ascontiguousarray(points[:, block]) for block in blocks[: block_index + 1]
    ]
    sq_norms = [np.vecdot(projection, projection) for projection in projections]
    for left, right, is_match in _range_join(
        projections[block_index], probes, targets, thresholds[block_index]
    ):
        is_match &= ~in_home_cell[left] | (left < right)
        is_match &= (
            _dot_products(values, left, right) / (norms[left] * norms[right])
            >= subspaces.min_cosine
        )
        for projection, sq_norm, threshold in zip(
            projections[:block_index], sq_norms, thresholds, strict=False
        ):
            if is_match.any():
                is_match &= (
                    sq_norm[left]
                    + sq_norm[right]
                    - 2 * _dot_products(projection, left, right)
                    > threshold
                )
        left, right = (side[is_match] for side in np.broadcast_arrays(left, right))
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_components(roots, left, right)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _range_join(
    points: np.ndarray, probes: np.ndarray, targets: np.ndarray, threshold: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe indices, target indices and a mask of the pairs within squared distance ``threshold``.

    The indices are parallel arrays for sparse results, or a broadcastable column and row for dense ones. Targets are
    recursively bisected into small bounding boxes, and each box is compared only with the probes in range of it.
    """
    target_points = points.take(targets, axis=0)
    probe_points = points.take(probes, axis=0)
    low = target_points.min(axis=0, initial=np.inf)
    high = target_points.max(axis=0, initial=-np.inf)
    gaps = probe_points - probe_points.clip(low, high)
    probes = probes[np.vecdot(gaps, gaps) <= threshold]
    if len(targets) > TARGETS_PER_BOX:
        for half in np.array_split(
            targets[np.argsort(target_points[:, np.argmax(high - low)])], 2
        ):
            yield from _range_join(points, probes, half, threshold)
        return
    weights = np.vstack([-2 * target_points.T, np.vecdot(target_points, target_points)])
    for start in range(0, len(probes), ROWS_PER_STEP):
        chunk = probes[start : start + ROWS_PER_STEP]
        chunk_points = points.take(chunk, axis=0)
        slack = np.float32(threshold) - np.vecdot(chunk_points, chunk_points)
        in_range = (
            np.hstack([chunk_points, np.ones((len(chunk_points), 1), np.float32)])
            @ weights
            <= slack[:, None]
        )
        if np.count_nonzero(in_range) > DENSITY_THRESHOLD * in_range.size:
            yield chunk[:, None], targets, in_range
        else:
            left, right = np.divmod(np.flatnonzero(in_range), len(targets))
            yield chunk[left], targets[right], in_range[left, right]


def _dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left_rows = matrix.take(left.ravel(), axis=0)
    right_rows = matrix.take(right, axis=0)
    return (
        left_rows @ right_rows.T if left.ndim == 2 else np.vecdot(left_rows, right_rows)
    )
