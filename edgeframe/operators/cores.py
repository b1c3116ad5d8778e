"""The k-core: the subgraph left after repeatedly removing vertices with degree below k."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import OutEdgeIndex, distinct, encode
from edgeframe.functions.ends import explode_both_directions, explode_endpoints
from edgeframe.operators.components import label_vertices
from edgeframe.operators.edges import simple_edges
from edgeframe.operators.pieces import split_into_pieces
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result
from edgeframe.plans.skew import HotKeys, RepeatedLookup, find_hubs, lookup_ends

# Removal cascades that reach this many iterations are peeled locally within tasks.
_LONG_CASCADE_THRESHOLD = 24


@keeps_only_result
def k_core_components(edges: DataFrame, k: int) -> DataFrame:
    """Return ``(node, core_degree, component)`` for each vertex in the k-core.

    The edges are checkpointed once. Each iteration removes the vertices with degree below ``k`` and
    updates only their neighbours' degrees, which may in turn drop below ``k``.
    """
    graph = checkpoint(simple_edges(edges))
    hubs = find_hubs(graph.frame, graph.rows)
    is_below_k = F.col("core_degree") < k
    initial_degrees = (
        graph.frame.select(explode_endpoints())
        .groupBy("node")
        .agg(F.count("*").alias("core_degree"))
    )
    degrees = checkpoint(initial_degrees, weak=F.count_if(is_below_k))

    with RepeatedLookup(
        graph.frame.select(explode_both_directions()), "node", hubs
    ) as adjacency:
        for iteration in count(1):
            n_removed = degrees.metrics["weak"]
            if not n_removed:
                break
            removed, remaining = degrees.frame.filter(is_below_k), degrees.frame.filter(
                ~is_below_k
            )
            if iteration % _LONG_CASCADE_THRESHOLD == 0:
                max_degree = k * 2 ** (iteration // _LONG_CASCADE_THRESHOLD)
                cascade = checkpoint(
                    _peel_cascade(graph.frame, degrees.frame, k, max_degree, hubs)
                )
                removed, n_removed = cascade.frame, cascade.rows
                remaining = degrees.frame.join(removed, "node", "left_anti")
            removed_edges = adjacency.join(
                removed.select("node"), n_removed, "left_semi"
            )
            decrements = removed_edges.groupBy(F.col("nbr").alias("node")).count()
            updated_degrees = remaining.join(decrements, "node", "left").select(
                "node",
                (F.col("core_degree") - F.zeroifnull("count")).alias("core_degree"),
            )
            previous, degrees = degrees, checkpoint(
                updated_degrees, weak=F.count_if(is_below_k)
            )
            previous.drop()

    core_edges = lookup_ends(
        graph.frame, degrees.frame.select("node"), "left_semi", hubs
    )
    return degrees.frame.join(label_vertices(core_edges), "node")


def _peel_cascade(
    edges: DataFrame, degrees: DataFrame, k: int, max_degree: int, hubs: HotKeys
) -> DataFrame:
    """Return the vertices with degree below ``k``, plus those removed by the resulting cascade.

    Only vertices with degree at most ``max_degree`` are peeled. Long cascades propagate through
    vertices with degree close to ``k``, which form small components. Assuming that all other
    vertices remain may miss a removal, but never removes a vertex of the k-core.
    """

    def peel(bin_edges: pa.Table) -> pa.Table:
        return _peel_bin(bin_edges, k)

    candidates = degrees.filter(F.col("core_degree") <= float(max_degree))
    subgraphs = split_into_pieces(checkpoint(lookup_ends(edges, candidates, hubs=hubs)))
    below_k = degrees.filter(F.col("core_degree") < k).select("node")
    return (
        subgraphs.finish(subgraphs.small, peel, below_k.schema)
        .frame.union(below_k)
        .distinct()
    )


def _peel_bin(edges: pa.Table, k: int) -> pa.Table:
    (src, dst), ids = encode(edges["src"], edges["dst"])
    degree = np.empty(len(ids), np.int64)
    degree[src], degree[dst] = (
        edges[f"{endpoint}_core_degree"].to_numpy() for endpoint in ("src", "dst")
    )
    edge_index = OutEdgeIndex(np.append(src, dst), len(ids))
    targets = np.append(dst, src)
    frontier = np.flatnonzero(degree < k)
    while len(frontier):
        neighbors = targets[edge_index.leaving(frontier)]
        active_neighbors = neighbors[degree[neighbors] >= k]
        np.subtract.at(degree, active_neighbors, 1)
        frontier = distinct(active_neighbors[degree[active_neighbors] < k])
    return pa.table({"node": ids.filter(degree < k)})
