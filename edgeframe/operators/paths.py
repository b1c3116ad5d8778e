"""Batch shortest paths between many vertex pairs.

A breadth-first search from each component's highest-degree vertex builds a tree that provides a
path for every connected pair. That path is optimal if a shortest path passes through this hub, so
the hub is removed from the graph. The *fringe* of pendant trees, where paths are unique, is removed
too. The remaining core is searched for paths shorter than the tree paths (:mod:`.shortcuts`).

This takes one iteration per one or two hops of the longest shortcut. It suits graphs with a compact
core, such as web crawls and social networks, regardless of fringe depth. On high-diameter meshes
such as road networks it is still exact, but slow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    explode_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from edgeframe.operators.components import label_vertices
from edgeframe.operators.shortcuts import find_shortcuts
from edgeframe.operators.traversal import hops_from
from edgeframe.operators.trees import Forest
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.settings import BLOCK_ROWS, limit, max_tasks
from edgeframe.plans.skew import find_hot_keys, lookup, lookup_ends

_ENDPOINT_COLUMNS = ("src", "dst")


@keeps_only_result
def shortest_paths(
    edges: DataFrame, requests: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return ``(request_id, hops, path)`` for every ``(request_id, src, dst)`` request.

    ``path`` lists the vertices of a shortest path from src to dst, ignoring direction. Identical
    endpoints give a zero-hop path, even if the vertex has no edges. Both columns are null if either
    endpoint is null or the endpoints are not connected.

    Each search iteration processes at most ``max_rows`` rows (one block per task by default),
    regardless of the number of requests. The limit is exceeded only if a single search needs more.
    """
    max_rows = max_rows or limit(edges.sparkSession, BLOCK_ROWS) * max_tasks(
        edges.sparkSession
    )
    non_loop_edges = edges.filter(is_non_loop_edge())
    unique_edges = checkpoint(non_loop_edges.select(canonical_endpoints()).distinct())
    degrees = materialize(
        unique_edges.frame.select(explode_endpoints())
        .groupBy("node")
        .agg(F.count("*").alias("degree"))
    )
    # Contraction works at least as well on edges in input order as on shuffled edges.
    forest = Forest(
        hops_from(unique_edges.frame, _get_max_degree_nodes(non_loop_edges, degrees))
    )
    # The degrees in a k-vertex subtree sum to 2k - 1 if its parent edge is the only one leaving it.
    degree_surplus = degrees.select("node", (F.col("degree") - 2).alias("surplus"))
    fringe = materialize(
        forest.over_subtrees(degree_surplus, surplus=F.sum).filter("surplus = -1")
    )
    core_nodes = (
        forest.links.select("node")
        .join(fringe, "node", "left_anti")
        .join(degrees, "node")
    )
    core_edges = lookup_ends(unique_edges.frame, materialize(core_nodes))

    request_pairs = requests.select("request_id", *_ENDPOINT_COLUMNS)
    hub_paths = _get_paths_to_hub(
        request_pairs.filter(is_non_loop_edge()).select(explode_endpoints()).distinct(),
        forest,
        fringe,
    )
    tree_paths = checkpoint(
        _build_tree_paths(lookup_ends(request_pairs, hub_paths, "left"))
    )
    searches = tree_paths.frame.select("search.*", "to_beat").dropna().distinct()
    search_results = find_shortcuts(core_edges, searches, degrees, max_rows)
    shortcuts = search_results.select(
        F.struct(*_ENDPOINT_COLUMNS).alias("search"), "shortcut"
    )
    hot_keys = find_hot_keys(tree_paths.frame, "search", n_rows=tree_paths.rows)
    shortcut_path = F.concat("src_stem", "shortcut", F.reverse("dst_stem"))
    path = F.coalesce(
        F.when(~is_non_loop_edge(), F.array("src")), shortcut_path, "tree_path"
    )
    return lookup(tree_paths.frame, shortcuts, "search", "left", hot_keys).select(
        "request_id",
        (F.array_size(path) - 1).cast("long").alias("hops"),
        path.alias("path"),
    )


def _get_max_degree_nodes(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    members = label_vertices(edges).join(degrees, "node")
    return members.groupBy("component").agg(
        F.max(F.struct("degree", "node"))["node"].alias("node")
    )


def _get_paths_to_hub(nodes: DataFrame, forest: Forest, fringe: DataFrame) -> DataFrame:
    """Return ``(node, climb, n_stem)``: each node's path to the hub and its fringe vertex count."""
    ancestors = lookup(forest.ancestors(nodes), fringe, "node", "left")
    path = F.sort_array(F.collect_list(F.struct("rise", "node")))["node"]
    hub_paths = ancestors.groupBy("start").agg(path, F.count("surplus"))
    return materialize(hub_paths.toDF("node", "climb", "n_stem"))


def _build_tree_paths(requests_with_paths: DataFrame) -> DataFrame:
    """Build each request's ``tree_path``, fringe segments and ``search`` for a shorter path."""
    n_shared = F.array_size(F.array_intersect("src_climb", "dst_climb"))
    hops_to_lca = {
        end: F.array_size(f"{end}_climb") - n_shared for end in _ENDPOINT_COLUMNS
    }
    src_path = F.slice("src_climb", 1, hops_to_lca["src"] + 1)
    dst_path = F.slice("dst_climb", 1, hops_to_lca["dst"])
    core_hops = [hops_to_lca[end] - F.col(f"{end}_n_stem") for end in _ENDPOINT_COLUMNS]
    core_endpoints = [
        F.get(f"{end}_climb", f"{end}_n_stem").alias(end) for end in _ENDPOINT_COLUMNS
    ]
    return requests_with_paths.select(
        "request_id",
        *_ENDPOINT_COLUMNS,
        *[
            F.slice(f"{end}_climb", 1, f"{end}_n_stem").alias(f"{end}_stem")
            for end in _ENDPOINT_COLUMNS
        ],
        F.when(n_shared > 0, F.concat(src_path, F.reverse(dst_path))).alias(
            "tree_path"
        ),
        # A path whose core segment only ascends or only descends the tree is already optimal.
        F.when(F.least(n_shared, *core_hops) > 0, F.struct(*core_endpoints)).alias(
            "search"
        ),
        (core_hops[0] + core_hops[1]).alias("to_beat"),
    )
