"""Strongly connected components (SCCs) in three phases, each suited to the remaining graph.

1. Real graphs have one giant SCC around their most connected vertex, the *pivot*. Vertices found by
   both a short forward and a short backward search from the pivot are contracted into it. Vertices
   with no incoming or no outgoing arcs cannot be on a cycle, and are trimmed.
2. The rest splits into subgraphs that share only the pivot. Small ones are solved within tasks.
3. Large subgraphs are coloured by random ranks, which resolves many components at once and splits
   the rest into smaller subgraphs for phase 2.

This follows Slota et al., "BFS and Coloring-based Parallel Algorithms for Strongly Connected
Components and Related Problems", 2014.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import distinct, encode
from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.edges import (
    as_edges,
    drop_incomplete_edges,
    reverse_edges,
    vertices,
)
from edgeframe.operators.pieces import (
    contract_core,
    disconnect_pivot,
    split_into_pieces,
)
from edgeframe.operators.traversal import find_mutually_reachable
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.skew import HotKeys, find_hot_keys, find_hubs, lookup, lookup_ends


@keeps_only_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, strong_component, n_nodes)``, labelling each SCC by its smallest vertex."""
    is_arc = is_non_loop_edge().cast("double")
    endpoints = F.stack(F.lit(2), "src", is_arc, F.lit(0.0), "dst", F.lit(0.0), is_arc)
    nodes = checkpoint(
        drop_incomplete_edges(edges)
        .select(endpoints.alias("node", "outgoing", "incoming"))
        .groupBy("node")
        .agg((F.sum("outgoing") * F.sum("incoming")).alias("n_through")),
        pivot=F.max_by("node", "n_through"),
    )
    labels = nodes.frame.select("node", F.col("node").alias("component"))
    if nodes.rows:
        arcs = edges.filter(is_non_loop_edge()).select("src", "dst")
        node_flags = nodes.frame.select(
            "node", (F.col("n_through") > 0).alias("is_kept")
        )
        scc_labels = _find_strong_components(arcs, node_flags, nodes.metrics["pivot"])
        labels = materialize(
            nodes.frame.join(scc_labels, "node", "left").select(
                "node", F.coalesce("component", "node").alias("component")
            )
        )
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("strong_component"), F.count("*").alias("n_nodes")
    )
    hot_components = find_hot_keys(labels, "component", n_rows=nodes.rows)
    return lookup(labels, component_stats, "component", hot=hot_components).drop(
        "component"
    )


def _find_strong_components(
    arcs: DataFrame, node_flags: DataFrame, pivot: int | str
) -> DataFrame:
    """Return ``(node, component)``, labelling each SCC by an arbitrary member.

    A vertex missing from the result is its own label.
    """
    hubs = find_hubs(arcs)
    core = materialize(
        find_mutually_reachable(arcs, pivot, hubs).toDF("node", "component")
    )
    non_core_nodes = checkpoint(node_flags.join(core, "node", "left_anti"))
    contracted = contract_core(
        arcs, non_core_nodes, F.lit(pivot).cast(core.schema["node"].dataType), hubs
    )

    def solve_bin(bin_arcs: pa.Table) -> pa.Table:
        return _find_components_in_bin(bin_arcs, pivot)

    results, unresolved_arcs = [core], contracted
    for seed in count():
        subgraphs = split_into_pieces(
            checkpoint(disconnect_pivot(unresolved_arcs, pivot))
        )
        results.append(subgraphs.finish(subgraphs.small, solve_bin, core.schema).frame)
        if subgraphs.large is None:
            break
        # Rank the pivot first so that it remains the label of its component.
        rank = F.struct(F.col("best") != pivot, F.xxhash64(F.lit(seed), "best"), "best")
        resolved_labels, unresolved_arcs = _color(
            as_edges(subgraphs.large.frame, "tail", "head"), rank
        )
        results.append(resolved_labels)
    return reduce(DataFrame.unionByName, results).filter(F.col("node") != pivot)


def _color(arcs: DataFrame, rank: Column) -> tuple[DataFrame, DataFrame]:
    """Run one colouring round and return resolved ``(node, component)`` rows and unresolved arcs.

    A vertex's colour is the pair of its minimum-rank ancestor and descendant. If both are the same
    vertex, it is in that vertex's component. An arc between different colours cannot be on a cycle.
    """
    hubs = find_hubs(arcs)
    ancestors = _find_min_rank_ancestors(arcs, rank, hubs).toDF("node", "above")
    descendants = _find_min_rank_ancestors(reverse_edges(arcs), rank, hubs).toDF(
        "node", "below"
    )
    colors = materialize(ancestors.join(descendants, "node"))
    is_resolved = F.col("above") == F.col("below")
    unresolved_nodes = colors.filter(~is_resolved).select(
        "node", F.struct("above", "below").alias("color")
    )
    unresolved_arcs = lookup_ends(arcs, unresolved_nodes, hubs=hubs).filter(
        "src_color = dst_color"
    )
    resolved_labels = colors.filter(is_resolved).select(
        "node", F.col("above").alias("component")
    )
    return resolved_labels, unresolved_arcs.select("src", "dst")


def _find_min_rank_ancestors(arcs: DataFrame, rank: Column, hubs: HotKeys) -> DataFrame:
    """Return ``(node, best)``: the minimum-rank ancestor of each vertex, including itself.

    Combines label propagation from predecessors with pointer jumping through the current best
    ancestor, which speeds up convergence on long paths.
    """
    state = checkpoint(
        vertices(arcs).withColumn("best", F.col("node")), changed=F.count("*")
    )
    while state.metrics["changed"]:
        labels = state.frame.select("node", "best")
        predecessor_labels = lookup(
            arcs, labels.toDF("src", "best"), "src", hot=hubs
        ).select("dst", "best")
        hot_labels = find_hot_keys(labels, "best", n_rows=state.rows)
        ancestor_labels = lookup(
            labels, labels.toDF("best", "farther"), "best", hot=hot_labels
        ).drop("best")
        updated_labels = (
            labels.withColumn("held", F.col("best"))
            .unionByName(
                predecessor_labels.union(ancestor_labels).toDF("node", "best"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(F.min_by("best", rank).alias("best"), F.max("held").alias("held"))
        )
        n_changed = F.count_if(F.col("best") != F.col("held"))
        prev_state = state
        state = checkpoint(updated_labels, changed=n_changed)
        prev_state.drop()
    return state.frame.select("node", "best")


def _find_components_in_bin(arcs: pa.Table, pivot: int | str) -> pa.Table:
    """Find a bin's SCCs in memory, recolouring with new ranks until every arc is resolved."""
    (src, dst), ids = encode(arcs["tail"], arcs["head"])
    component = np.arange(len(ids))
    rng = np.random.default_rng(0)
    while len(src):
        nodes_by_rank = rng.permutation(distinct(np.append(src, dst)))
        rank = np.empty(len(ids), np.int64)
        rank[nodes_by_rank] = np.arange(len(nodes_by_rank))
        tail, head = rank[src], rank[dst]
        ancestors = _find_min_ancestor_codes(tail, head, len(nodes_by_rank))
        descendants = _find_min_ancestor_codes(head, tail, len(nodes_by_rank))
        is_resolved = ancestors == descendants
        component[nodes_by_rank[is_resolved]] = nodes_by_rank[ancestors[is_resolved]]
        is_unresolved_arc = (
            ~is_resolved[tail]
            & (ancestors[tail] == ancestors[head])
            & (descendants[tail] == descendants[head])
        )
        src = src[is_unresolved_arc]
        dst = dst[is_unresolved_arc]
    if (pivot_code := ids.index(pivot).as_py()) >= 0:
        component[component == component[pivot_code]] = pivot_code
    return pa.table({"node": ids, "component": ids.take(component)})


def _find_min_ancestor_codes(
    tail: np.ndarray, head: np.ndarray, n_codes: int
) -> np.ndarray:
    """Compute :func:`_find_min_rank_ancestors` on arrays, using each vertex code as its rank."""
    min_ancestor = np.arange(n_codes)
    while (needs_update := min_ancestor[tail] < min_ancestor[head]).any():
        np.minimum.at(
            min_ancestor, head[needs_update], min_ancestor[tail[needs_update]]
        )
        min_ancestor = min_ancestor[min_ancestor]
    return min_ancestor
