"""Minimum spanning forests using Boruvka's algorithm."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import encode, min_component_labels
from edgeframe.functions.ends import explode_both_directions, is_non_loop_edge
from edgeframe.operators.components import label_endpoints, label_vertices
from edgeframe.operators.edges import as_edges
from edgeframe.operators.pieces import split_into_pieces
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize


@keeps_only_result
def minimum_spanning_forest(edges: DataFrame, weight: str, edge_id: str) -> DataFrame:
    """Return the rows of ``edges`` that form the minimum spanning forest, ignoring direction.

    ``edge_id`` must be unique. It breaks ties, which makes the forest unique. Self-loops and rows
    with a missing weight are excluded.

    Each iteration selects every vertex's minimum-weight edge and contracts the resulting trees,
    at least halving the vertex count. This repeats on the pieces still too large for one task.
    """
    candidates = edges.filter(is_non_loop_edge()).dropna(subset=weight)
    remaining = candidates.select(
        "src", "dst", F.col(weight).alias("weight"), F.col(edge_id).alias("id")
    )
    forest_parts = []
    while True:
        min_edges = materialize(
            remaining.select(explode_both_directions(("src", "dst")), "weight", "id")
            .groupBy("src")
            .agg(F.min(F.struct("weight", "id", "dst")).alias("edge"))
            .select("src", "edge.dst", "edge.id")
        )
        forest_parts.append(min_edges.select("id"))
        labeled_edges = label_endpoints(remaining, label_vertices(min_edges))
        contracted = as_edges(
            labeled_edges, "src_component", "dst_component", "weight", "id"
        )
        pieces = split_into_pieces(checkpoint(contracted.filter(is_non_loop_edge())))
        forest_parts.append(
            pieces.finish(
                pieces.small, _build_bin_spanning_forest, forest_parts[0].schema
            ).frame
        )
        if pieces.large is None:
            break
        remaining = pieces.large.frame
    forest_edge_ids = reduce(DataFrame.union, forest_parts).toDF(edge_id)
    return candidates.join(forest_edge_ids, edge_id, "left_semi").select(*edges.columns)


def _build_bin_spanning_forest(edges: pa.Table) -> pa.Table:
    """Run Boruvka's algorithm on one bin in memory, comparing edges by their sorted position."""
    edges = edges.sort_by([("weight", "ascending"), ("id", "ascending")])
    (src, dst), ids = encode(edges["src"], edges["dst"])
    in_forest = np.zeros(len(edges), bool)
    while len(remaining := np.flatnonzero(src != dst)):
        min_edges = np.full(len(ids), len(edges))
        for end in (src, dst):
            np.minimum.at(min_edges, end[remaining], remaining)
        selected = min_edges[min_edges < len(edges)]
        in_forest[selected] = True
        labels = min_component_labels(src[selected], dst[selected], len(ids))
        src, dst = labels[src], labels[dst]
    return edges.select(["id"]).filter(in_forest)
