"""Bow-tie decomposition of a directed graph (Broder et al., "Graph Structure in the Web", 2000).

Contracting the core to one vertex splits the rest into subgraphs (pieces) that share only that
vertex. Any path between pieces passes through the core, so it starts in ``in`` and ends in ``out``.
A vertex's region therefore depends only on its own piece. Small pieces are solved in memory within
tasks, in a single step; only pieces too large for a task need a distributed traversal.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import (
    OutEdgeIndex,
    distinct,
    encode,
    min_component_labels,
)
from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.components import label_vertices
from edgeframe.operators.edges import as_edges, reverse_edges
from edgeframe.operators.pieces import (
    contract_core,
    disconnect_pivot,
    split_into_pieces,
)
from edgeframe.operators.strong import strong_components
from edgeframe.operators.traversal import breadth_first
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result
from edgeframe.plans.skew import find_hubs

# Per-vertex reachability flags, stored as a bitmask in the ``facts`` column.
_CORE, _IN, _OUT, _FROM_IN, _TO_OUT, _ATTACHED = (1 << bit for bit in range(6))
# A vertex is assigned to the first region whose flags are all set.
_REGIONS = [
    ("core", _CORE),
    ("in", _IN),
    ("out", _OUT),
    ("tube", _FROM_IN | _TO_OUT),
    ("tendril", _FROM_IN),
    ("tendril", _TO_OUT),
    ("attached", _ATTACHED),
    ("disconnected", 0),
]


@keeps_only_result
def bow_tie_regions(edges: DataFrame) -> DataFrame:
    """Return ``(node, region)`` per vertex, relative to the largest strongly connected component.

    The first matching region applies: ``core``; ``in`` (reaches the core); ``out`` (reachable from
    the core); ``tube`` (on a path from ``in`` to ``out``); ``tendril`` (reachable from ``in`` or
    reaches ``out``); ``attached`` (weakly connected to the core); ``disconnected``. If several
    components tie for largest, the one containing the smallest vertex is the core.
    """
    scc_labels = strong_components(edges)
    largest = scc_labels.orderBy(F.desc("n_nodes"), "strong_component").first()
    if largest is None:
        return scc_labels.select("node", F.lit("core").alias("region"))
    core = largest.strong_component
    core_literal = F.lit(core).cast(scc_labels.schema["node"].dataType)
    is_core = F.col("strong_component") == core_literal

    arcs = edges.filter(is_non_loop_edge())
    non_core_nodes = checkpoint(
        scc_labels.filter(~is_core).select("node", F.lit(True).alias("is_kept"))
    )
    contracted = contract_core(arcs, non_core_nodes, core_literal, find_hubs(arcs))
    pieces = split_into_pieces(checkpoint(disconnect_pivot(contracted, core)))

    def compute_bin_flags(bin_arcs: pa.Table) -> pa.Table:
        return _compute_flags_in_bin(bin_arcs, core)

    initial_flags = scc_labels.select(
        "node", F.when(is_core, _CORE).otherwise(0).alias("facts")
    )
    flag_dfs = [
        initial_flags,
        pieces.finish(pieces.small, compute_bin_flags, initial_flags.schema).frame,
    ]
    if pieces.large:
        flag_dfs += _compute_flags_distributed(
            as_edges(pieces.large.frame, "tail", "head"), core_literal
        )
    flags = F.bit_or("facts")
    region_cases = [
        F.when(flags.bitwiseAND(mask) == mask, region) for region, mask in _REGIONS
    ]
    return (
        reduce(DataFrame.union, flag_dfs)
        .groupBy("node")
        .agg(F.coalesce(*region_cases).alias("region"))
    )


def _compute_flags_distributed(arcs: DataFrame, core: Column) -> list[DataFrame]:
    """Return ``(node, facts)`` DataFrames for materialized pieces of any size."""
    wcc_labels = label_vertices(arcs)
    source = wcc_labels.filter(F.col("node") == core)
    if (core_row := source.first()) is None:
        return []
    upstream = breadth_first(reverse_edges(arcs), source)
    downstream = breadth_first(arcs, source)
    nodes_by_flag = {
        _IN: upstream,
        _OUT: downstream,
        _FROM_IN: breadth_first(arcs, upstream),
        _TO_OUT: breadth_first(reverse_edges(arcs), downstream),
        _ATTACHED: wcc_labels.filter(F.col("component") == core_row.component),
    }
    return [
        nodes.select("node", F.lit(flag).alias("facts"))
        for flag, nodes in nodes_by_flag.items()
    ]


def _compute_flags_in_bin(arcs: pa.Table, core: int | str) -> pa.Table:
    """Compute ``(node, facts)`` in memory for one bin of complete pieces."""
    (tail, head), ids = encode(arcs["tail"], arcs["head"])
    is_core = np.arange(len(ids)) == ids.index(core).as_py()
    upstream = _reachable_mask(head, tail, is_core)
    downstream = _reachable_mask(tail, head, is_core)
    wcc_labels = min_component_labels(tail, head, len(ids))
    masks_by_flag = {
        _IN: upstream,
        _OUT: downstream,
        _FROM_IN: _reachable_mask(tail, head, upstream),
        _TO_OUT: _reachable_mask(head, tail, downstream),
        _ATTACHED: np.isin(wcc_labels, wcc_labels[is_core]),
    }
    flags = sum(flag * mask for flag, mask in masks_by_flag.items())
    return pa.table({"node": ids, "facts": flags.astype(np.int32)})


def _reachable_mask(
    tail: np.ndarray, head: np.ndarray, is_source: np.ndarray
) -> np.ndarray:
    """Return a mask of the encoded vertices reachable from any source, including the sources."""
    out_edges = OutEdgeIndex(tail, len(is_source))
    visited = is_source.copy()
    frontier = np.flatnonzero(is_source)
    while len(frontier):
        successors = head[out_edges.leaving(frontier)]
        frontier = distinct(successors[~visited[successors]])
        visited[frontier] = True
    return visited
