"""Iterative graph algorithms that handle paths of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import aggregate, join_groups, with_group_aggregates
from rollbook.scratch import IterationCheckpointer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the smallest id in its component as ``root``.

    Root nodes are excluded. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the path
    length, the edge count never grows, and a node's neighbours are only ever aggregated to their minimum.
    """
    oriented_edges = edge_list.dropna().select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    checkpointer = IterationCheckpointer(edge_list.sparkSession)
    edges = checkpointer.materialize(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.materialize(_small_star(_large_star(edges)))
    return edges


def ancestors(parents: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of each id and its distance in ``steps``, given rows of ``id`` and ``parent``.

    Each id is its own ancestor at 0 steps. Traversal stops at an unknown parent or a cycle.
    Each iteration doubles the distance covered.
    """
    self_paths = parents.select(
        "id", F.col("id").alias("ancestor"), F.lit(0).alias("steps")
    )
    parent_paths = parents.select(
        "id", F.col("parent").alias("ancestor"), F.lit(1).alias("steps")
    )
    checkpointer = IterationCheckpointer(parents.sparkSession)
    distance = 1
    paths = _keep_shortest_paths(
        self_paths.unionByName(
            parent_paths.join(self_paths.select("ancestor"), "ancestor", "left_semi")
        ),
        checkpointer,
    )
    while not (frontier := paths.where(F.col("steps") == distance)).isEmpty():
        midpoints = frontier.select("id", F.col("ancestor").alias("via"))
        extended_paths = midpoints.join(paths.withColumnRenamed("id", "via"), "via")
        paths = _keep_shortest_paths(
            paths.unionByName(
                extended_paths.drop("via").withColumn(
                    "steps", F.col("steps") + distance
                )
            ),
            checkpointer,
        )
        distance *= 2
    return paths


def _keep_shortest_paths(
    paths: DataFrame, checkpointer: IterationCheckpointer
) -> DataFrame:
    return checkpointer.materialize(
        aggregate(paths, ["id", "ancestor"], steps=F.min("steps"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = aggregate(
        edges, [F.col("node").alias("root")], smallest=F.min("root")
    )
    return join_groups(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min_neighbour = with_group_aggregates(edges, ["node"], smallest=F.min("root"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_neighbour.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has exactly one edge, which points to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_up", "id")
    )
    degrees = aggregate(
        endpoints, ["id"], edges=F.count("*"), upward=F.sum("points_up")
    )
    return degrees.where((F.col("upward") > 0) & (F.col("edges") > 1)).isEmpty()
