"""Compute each vertex's neighbours as adjacency lists or ranked rows.

Each edge row adds a neighbour entry for both endpoints, so a self-loop counts twice. The three list
operators use a distributed sort for hubs, but return one array per vertex, which must fit in a
single Spark row (2 GB). For graphs with larger hubs, :func:`ranked_neighbors` and
:func:`neighbor_chunks` return the same data without collecting a hub's neighbours in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.edges import symmetrize_edges
from edgeframe.plans.checkpoints import materialize
from edgeframe.plans.ranking import (
    collect_sorted_chunks,
    repeat_rows,
    running_totals,
    collect_sorted_lists,
)
from edgeframe.plans.skew import find_hubs


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``(node, neighbors, n_entries)``, keeping duplicates. Order is not guaranteed."""
    return sorted_neighbor_lists(edges).withColumn(
        "n_entries", F.size("neighbors").cast("long")
    )


def sorted_neighbor_lists(edges: DataFrame) -> DataFrame:
    """Return ``(node, neighbors)`` with neighbours in ascending order, keeping duplicates."""
    lists = collect_sorted_lists(
        symmetrize_edges(edges), "node", "nbr", find_hubs(edges)
    )
    return lists.toDF("node", "neighbors")


def sorted_neighbor_sets(edges: DataFrame) -> DataFrame:
    """Return ``(node, neighbors)`` with distinct neighbours in ascending order."""
    lists = collect_sorted_lists(
        symmetrize_edges(edges), "node", "nbr", find_hubs(edges), distinct=True
    )
    return lists.toDF("node", "neighbors")


def ranked_neighbors(edges: DataFrame) -> DataFrame:
    """Return ``(node, nbr, position)``, numbering each vertex's neighbours from 1 by ascending id.

    Non-hub vertices use a single window. To avoid skew, a hub's entries are counted per neighbour
    and numbered in ranges distributed across the cluster.
    """
    adjacency = symmetrize_edges(edges)
    hubs = find_hubs(edges)
    position = (
        F.row_number().over(Window.partitionBy("node").orderBy("nbr")).cast("long")
    )
    non_hub_ranks = adjacency.filter(~hubs.contains("node")).withColumn(
        "position", position
    )
    if not hubs:
        return non_hub_ranks
    hub_counts = materialize(
        adjacency.filter(hubs.contains("node")).groupBy("node", "nbr").count()
    )
    hub_offsets = running_totals(
        hub_counts, "node", ["nbr"], {"n_before": F.col("count")}, hubs
    )
    hub_ranks = repeat_rows(hub_offsets, "count").select(
        "node", "nbr", (F.col("n_before") + F.col("copy_no")).alias("position")
    )
    return non_hub_ranks.unionByName(hub_ranks)


def neighbor_chunks(edges: DataFrame, chunk_size: int = 1_000) -> DataFrame:
    """Return ``(node, chunk_no, neighbors)``: sorted lists in chunks of at most ``chunk_size``."""
    chunks = collect_sorted_chunks(
        ranked_neighbors(edges), "node", "nbr", F.col("position") - 1, chunk_size
    )
    return chunks.withColumnRenamed("values", "neighbors")


def min_neighbor(edges: DataFrame) -> DataFrame:
    """Return ``(node, min_nbr)`` with each vertex's smallest neighbour."""
    return symmetrize_edges(edges).groupBy("node").agg(F.min("nbr").alias("min_nbr"))


def active_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(node, min_nbr)`` for vertices that have a neighbour with a smaller id.

    An edge can only qualify its larger endpoint, so the edges do not need to be symmetrized.
    """
    return (
        edges.filter(is_non_loop_edge())
        .groupBy(F.greatest("src", "dst").alias("node"))
        .agg(F.min(F.least("src", "dst")).alias("min_nbr"))
    )
