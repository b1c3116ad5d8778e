"""Topological layering of a directed graph, with cycles condensed into groups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import OutEdgeIndex, distinct, encode
from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.edges import as_edges, vertices
from edgeframe.operators.regions import Regions
from edgeframe.operators.strong import strong_components
from edgeframe.plans.checkpoints import (
    checkpoint,
    keeps_only_result,
    materialize,
    read_checkpoints,
)
from edgeframe.plans.skew import find_hubs, lookup, lookup_ends


@keeps_only_result
def dependency_layers(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, group_id, layer)`` per vertex, treating each ``by`` key as a separate graph.

    A group is a strongly connected component, identified by its smallest vertex. Its layer is 0 if
    it has no incoming edges from other groups, and otherwise its predecessors' maximum plus one.
    """
    valid_edges = edges.dropna(subset=["src", "dst", *by])
    endpoint_keys = [
        F.struct(*by, F.col(end).alias("id")).alias(end) for end in ("src", "dst")
    ]
    keyed_edges = valid_edges.select(endpoint_keys)
    vertex_ids = materialize(
        vertices(keyed_edges).withColumn("no", F.monotonically_increasing_id())
    )
    encoded = checkpoint(
        as_edges(lookup_ends(keyed_edges, vertex_ids), "src_no", "dst_no")
    )

    groups = strong_components(encoded.frame).drop("n_nodes").toDF("node", "group")
    labeled_edges = lookup_ends(
        encoded.frame, groups, hubs=find_hubs(encoded.frame, encoded.rows)
    )
    condensed_edges = as_edges(labeled_edges, "src_group", "dst_group").filter(
        is_non_loop_edge()
    )
    members = materialize(vertex_ids.join(groups.toDF("no", "group"), "no"))
    group_ids = members.groupBy("group").agg(F.min("node.id").alias("group_id"))
    group_layers = group_ids.join(
        longest_paths(condensed_edges).toDF("group", "layer"), "group", "left"
    )
    layer = F.zeroifnull("layer").alias("layer")
    vertex_layers = lookup(members, group_layers, "group").select(
        "node.*", "group_id", layer
    )
    return vertex_layers.withColumnRenamed("id", "node")


def longest_paths(arcs: DataFrame) -> DataFrame:
    """Return ``(node, length)``, the length of the longest path to each vertex of a DAG.

    Each region is topologically sorted within one task, and is reprocessed whenever a longer path
    reaches one of its vertices from another region.
    """
    unique_arcs = checkpoint(arcs.distinct())
    hubs = find_hubs(unique_arcs.frame, unique_arcs.rows)
    regions = Regions(unique_arcs, hubs)
    schema = (
        f"node {arcs.schema['src'].dataType.simpleString()}, length long, found_in long"
    )
    starts = regions.doors.withColumns(
        {"length": F.lit(0).cast("long"), "is_new": F.lit(True)}
    )
    results = []
    while True:
        results.append(
            checkpoint(
                regions.run(
                    _topological_sort_bin, schema, starts, starts.filter("is_new")
                )
            )
        )
        longest = F.max(F.struct("length", "found_in")).alias("find")
        candidates = results[-1].frame.groupBy("node").agg(longest)
        is_new = (F.col("find.length") > F.col("length")) & (
            F.col("find.found_in") != F.col("bin")
        )
        updated = lookup(starts, candidates, "node", "left", hubs).withColumns(
            {"length": F.greatest("length", "find.length"), "is_new": is_new}
        )
        next_starts = checkpoint(updated.drop("find"), new=F.count_if("is_new"))
        if not next_starts.metrics["new"]:
            return (
                read_checkpoints(results)
                .groupBy("node")
                .agg(F.max("length").alias("length"))
            )
        starts = next_starts.frame


def _topological_sort_bin(arcs: pa.Table, starts: pa.Table) -> pa.Table:
    """Compute longest path lengths within one bin in topological order (Kahn's algorithm)."""
    (src, dst, start_nodes), ids = encode(arcs["src"], arcs["dst"], starts["node"])
    length = np.zeros(len(ids), np.int64)
    length[start_nodes] = starts["length"].to_numpy()
    edge_index = OutEdgeIndex(src, len(ids))
    in_degree = np.bincount(dst, minlength=len(ids))
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        out_edges = edge_index.leaving(frontier)
        successors = dst[out_edges]
        np.maximum.at(length, successors, length[src[out_edges]] + 1)
        np.subtract.at(in_degree, successors, 1)
        frontier = distinct(successors[in_degree[successors] == 0])
    bin_ids = pa.repeat(starts["bin"][0], len(ids))
    return pa.table({"node": ids, "length": length, "found_in": bin_ids})
