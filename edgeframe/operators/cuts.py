"""Bridges and cut vertices (articulation points), whose removal disconnects a component.

Depth-first search is hard to parallelize, so this follows Tarjan and Vishkin, "An Efficient
Parallel Biconnectivity Algorithm", 1985. A spanning tree is numbered in preorder, so each subtree
is a contiguous range. The minimum and maximum numbers that a subtree reaches through *chords*
(non-tree edges) then show whether it has another connection to the rest of the graph. Edge
direction, duplicates and self-loops are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_both_directions, explode_endpoints
from edgeframe.operators.components import label_vertices, with_isolated_nodes
from edgeframe.operators.edges import as_edges, orient_edges, simple_edges
from edgeframe.operators.traversal import spanning_forest
from edgeframe.operators.trees import Forest
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.skew import find_hot_keys, find_hubs, lookup


@dataclass(frozen=True)
class _NumberedGraph:
    forest: Forest
    chords: DataFrame
    ranges: DataFrame
    """``(node, first, size)``: the preorder range of each vertex's subtree."""
    reach: DataFrame
    """``(node, lowest, highest)``: min and max preorder numbers a subtree's chords reach, if any."""


@keeps_only_result
def bridge_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, src_side, dst_side)`` for each bridge, with ``src < dst``.

    A bridge is an edge that lies on no cycle. ``src_side`` and ``dst_side`` are the sizes of the
    endpoints' components after the edge is removed.
    """
    graph = _build_numbered_graph(edges)
    forest = graph.forest
    bridges = (
        forest.rows.dropna(subset="parent")
        .join(graph.ranges, "node")
        .join(graph.reach, "node", "left")
        .filter(F.col("lowest").isNull() | ~_has_chord_outside_subtree())
    )
    component_sizes = graph.ranges.filter(F.col("first") == 0).select("node", "size")
    hot_keys = find_hot_keys(forest.rows, "component", n_rows=forest.n_nodes)
    child_side = F.struct("node", "size")
    parent_side = F.struct(
        F.col("parent").alias("node"), (F.col("total") - F.col("size")).alias("size")
    )
    src_side = F.least(child_side, parent_side)
    dst_side = F.greatest(child_side, parent_side)
    return lookup(
        bridges, component_sizes.toDF("component", "total"), "component", hot=hot_keys
    ).select(
        src_side["node"].alias("src"),
        dst_side["node"].alias("dst"),
        src_side["size"].alias("src_side"),
        dst_side["size"].alias("dst_side"),
    )


@keeps_only_result
def cut_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, n_pieces)`` for each vertex whose removal splits its component.

    Tree edges, keyed by their child vertex, are grouped into biconnected components (blocks).
    Removing a vertex leaves one connected component for each block that it belongs to.
    """
    graph = _build_numbered_graph(edges)
    forest = graph.forest
    # A tree edge shares a cycle with its parent edge if a chord from its subtree leaves the
    # parent's subtree.
    parent_ranges = graph.ranges.withColumnRenamed("node", "parent")
    child_reach = forest.links.join(graph.reach, "node")
    with_parent_ranges = lookup(
        child_reach, parent_ranges, "parent", hot=forest.busy_parents
    )
    parent_links = as_edges(
        with_parent_ranges.filter(_has_chord_outside_subtree()), "node", "parent"
    )
    # In a BFS tree no chord leads to an ancestor, so each chord links its endpoints' parent edges.
    blocks = label_vertices(
        with_isolated_nodes(graph.chords.unionByName(parent_links), forest.links)
    )

    tree_edges = forest.rows.join(blocks.toDF("node", "block"), "node")
    return (
        as_edges(tree_edges, "node", "parent", "component", "block")
        .select(explode_endpoints(), "component", "block")
        .groupBy("node", "component")
        .agg(F.count_distinct("block").alias("n_pieces"))
        .filter(F.col("n_pieces") > 1)
    )


def _build_numbered_graph(edges: DataFrame) -> _NumberedGraph:
    simple_graph = materialize(simple_edges(edges))
    forest = Forest(spanning_forest(simple_graph))
    tree_edges = orient_edges(as_edges(forest.links, "node", "parent"))
    chords = checkpoint(simple_graph.join(tree_edges, ["src", "dst"], "left_anti"))
    ranges = forest.preorder()

    chord_adjacency = chords.frame.select(explode_both_directions())
    neighbor_preorder = ranges.select(F.col("node").alias("nbr"), "first")
    vertex_reach = (
        lookup(
            chord_adjacency,
            neighbor_preorder,
            "nbr",
            hot=find_hubs(chords.frame, chords.rows),
        )
        .groupBy("node")
        .agg(F.min("first").alias("lowest"), F.max("first").alias("highest"))
    )
    subtree_reach = forest.over_subtrees(vertex_reach, lowest=F.min, highest=F.max)
    return _NumberedGraph(forest, chords.frame, ranges, subtree_reach)


def _has_chord_outside_subtree() -> Column:
    range_start = F.col("first")
    return (F.col("lowest") < range_start) | (
        F.col("highest") >= range_start + F.col("size")
    )
