"""Connected components of graphs derived by grouping, duplicating or tagging vertices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.components import (
    component_sizes,
    label_vertices,
    with_isolated_nodes,
    with_component_sizes,
)
from edgeframe.operators.edges import as_edges, mutual_edges
from edgeframe.plans.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_values,
    find_hubs,
    lookup,
    lookup_ends,
)


def mutual_link_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, n_nodes)`` using only edges present in both directions."""
    return with_component_sizes(label_vertices(mutual_edges(edges)))


def group_components(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(group, component, n_groups)`` after contracting each group to a single vertex.

    ``groups`` is ``(node, group)`` with unique nodes. Vertices without a group are ignored.
    """
    groups = groups.dropna(subset="group")
    group_edges = as_edges(
        lookup_ends(edges.filter(is_non_loop_edge()), groups), "src_group", "dst_group"
    )
    group_nodes = groups.select(F.col("group").alias("node")).distinct()
    labels = label_vertices(
        with_isolated_nodes(group_edges.filter(is_non_loop_edge()), group_nodes)
    )
    return with_component_sizes(labels).toDF("group", "component", "n_groups")


def group_fragmentation(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(group, n_nodes, n_pieces, largest_piece)`` for each group's induced subgraph.

    A piece is a connected component of that subgraph. ``groups`` is ``(node, group)`` with unique
    nodes.
    """
    groups = groups.select("node", "group").dropna(subset="group")
    sizes_by_root = component_sizes(_get_intra_group_edges(edges, groups)).toDF(
        "node", "size"
    )
    size = F.col("size")
    # Count each vertex as its own component, then subtract size - 1 for each component root.
    return (
        groups.join(sizes_by_root, "node", "left")
        .groupBy("group")
        .agg(
            F.count("*").alias("n_nodes"),
            (F.count("*") - F.zeroifnull(F.sum(size - 1))).alias("n_pieces"),
            F.coalesce(F.max(size), F.lit(1)).alias("largest_piece"),
        )
    )


def _get_intra_group_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return intra-group edges, co-located by group so that one task can contract each group.

    Edges are partitioned by the group of their src, and dst membership is checked within the
    partition. Only groups too large for one task use a distributed join on dst.
    """
    edges = edges.filter(is_non_loop_edge()).select("src", "dst")
    src_groups = groups.toDF("src", "group")
    dst_groups = groups.toDF("dst", "group")
    hubs = find_hubs(edges)
    hot_groups = find_hot_values(edges, src_groups, "src", "group")
    large_groups = HotKeys(hot_groups.hashes + find_hot_keys(groups, "group").hashes)
    out_edges = lookup(edges, src_groups, "src", hot=hubs)
    is_large = large_groups.contains("group")

    edges_and_members = out_edges.unionByName(
        dst_groups, allowMissingColumns=True
    ).filter(~is_large)
    dst_in_group = F.bool_or(F.isnull("src")).over(Window.partitionBy("group", "dst"))
    intra_edges = (
        edges_and_members.repartition("group")
        .withColumn("is_inner", dst_in_group)
        .filter("is_inner")
    )
    intra_edges = intra_edges.select("src", "dst").dropna()
    if not large_groups:
        return intra_edges
    large_dst_groups = dst_groups.filter(is_large).toDF("dst", "dst_group")
    large_group_edges = lookup(
        out_edges.filter(is_large), large_dst_groups, "dst", hot=hubs
    )
    return intra_edges.union(
        large_group_edges.filter(F.col("group") == F.col("dst_group")).select(
            "src", "dst"
        )
    )


def two_mode_components(edges: DataFrame) -> DataFrame:
    """Return ``(min_src, n_src, n_dst)`` per component, with src and dst as separate vertex types.

    An id that appears in both columns represents two distinct vertices.
    """
    tagged_edges = edges.dropna(subset=["src", "dst"]).select(
        _tag_with_side("src", 0).alias("src"), _tag_with_side("dst", 1).alias("dst")
    )
    is_src = F.col("node.side") == 0
    return (
        label_vertices(tagged_edges)
        .groupBy("component")
        .agg(
            F.min(F.when(is_src, F.col("node.id"))).alias("min_src"),
            F.count_if(is_src).alias("n_src"),
            F.count_if(~is_src).alias("n_dst"),
        )
        .drop("component")
    )


def bipartite_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(component, n_nodes, is_bipartite, n_root_side)``, ignoring self-loops.

    Uses the bipartite double cover: each vertex has a copy on both sides, and each edge connects
    opposite sides. The side-0 copies of a vertex and its root are connected if and only if an
    even-length walk joins the two. In a component with an odd cycle this holds for all vertices,
    and ``n_root_side`` is null.
    """
    non_loop_edges = edges.filter(is_non_loop_edge())
    tagged_endpoints = [
        _tag_with_side(endpoint, side)
        for endpoint, side in zip(["src", "dst"] * 2, [0, 1, 1, 0])
    ]
    double_cover = non_loop_edges.select(
        *by, F.stack(F.lit(2), *tagged_endpoints).alias("src", "dst")
    )
    is_bipartite = F.col("n_even") < F.col("n_nodes")
    return (
        label_vertices(double_cover, by=by)
        .filter(F.col("node.side") == 0)
        .select(
            *by,
            F.col("component.id").alias("root"),
            F.col("component.side").alias("side"),
        )
        .groupBy(*by, "root")
        .agg(
            F.count("*").alias("n_nodes"),
            F.count_if(F.col("side") == 0).alias("n_even"),
        )
        .select(
            *by,
            F.col("root").alias("component"),
            "n_nodes",
            is_bipartite.alias("is_bipartite"),
            F.when(is_bipartite, F.col("n_even")).alias("n_root_side"),
        )
    )


def _tag_with_side(endpoint: str, side: int) -> Column:
    return F.struct(F.col(endpoint).alias("id"), F.lit(side).alias("side"))
