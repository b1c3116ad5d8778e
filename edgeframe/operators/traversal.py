"""Unweighted shortest paths using multi-source breadth-first search (BFS).

The search runs in two phases. The first hops, which reach the bulk of the vertices in most graphs,
take one join each. The remaining graph is partitioned into connected regions. Tasks search whole
regions in memory and exchange only boundary distances, so a deep graph needs far fewer iterations
than hops.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import OutEdgeIndex, distinct, encode
from edgeframe.functions.ends import explode_both_directions, is_non_loop_edge
from edgeframe.operators.components import component_sizes
from edgeframe.operators.regions import Regions
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, read_checkpoints
from edgeframe.plans.skew import HotKeys, RepeatedLookup, find_hubs, lookup

# The join phase ends when the frontier shrinks to this fraction of its peak, or at the hop limit.
_EBB_SHARE = 0.25
_MAX_HOPS_PER_WAVE = 12
# Bit flags for forward and backward traversal.
_WAYS = {"ahead": 1, "behind": 2}


def hops_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run :func:`breadth_first`, treating the edges as undirected."""
    return breadth_first(
        edges.filter(is_non_loop_edge()).select(
            explode_both_directions(("src", "dst"))
        ),
        sources,
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return a shortest-path tree for each component as ``(node, component, hops, parent)``.

    ``parent`` is the smallest neighbour one hop closer to the root, or null for a root.
    """
    roots = component_sizes(edges).select(F.col("component").alias("node"))
    reached = hops_from(edges, roots)
    return reached.select("node", F.col("origin").alias("component"), "hops", "parent")


def diameter_bounds(edges: DataFrame) -> DataFrame:
    """Return ``(component, n_nodes, diameter_low, diameter_high)`` for each component.

    The root's eccentricity gives the lower bound, and paths through the root give the upper bound.
    The bounds differ by at most a factor of two.
    """
    return (
        spanning_forest(edges)
        .groupBy("component")
        .agg(F.count("*").alias("n_nodes"), F.max("hops").alias("diameter_low"))
        .withColumn(
            "diameter_high", F.least(2 * F.col("diameter_low"), F.col("n_nodes") - 1)
        )
    )


def breadth_first(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin, parent)`` for every vertex reachable from ``sources.node``.

    ``arcs`` are directed from src to dst and must have no null endpoints. ``origin`` is the
    smallest of the nearest sources and ``parent`` is the smallest predecessor one hop closer.
    Each hop of the join phase scans ``arcs``, so pass a materialized DataFrame.
    """
    hubs = find_hubs(arcs)
    with RepeatedLookup(arcs, "src", hubs) as arcs_by_src:
        frontiers = _expand_frontiers(arcs_by_src, _init_frontier(arcs, sources))
        if not frontiers[-1].rows:
            return read_checkpoints(frontiers)
        remaining_arcs = checkpoint(
            _get_arcs_to_unvisited(arcs_by_src, frontiers, hubs).distinct()
        )
    return read_checkpoints(
        [*frontiers, _search_regions(remaining_arcs, frontiers[-1].frame, hubs)]
    )


def find_mutually_reachable(
    arcs: DataFrame, start: int | str, hubs: HotKeys
) -> DataFrame:
    """Return ``(node, origin)`` for the bulk of the strongly connected component of ``start``.

    The forward and backward searches share one scan per hop. They stop once both frontiers have
    shrunk or the hop limit is reached, so distant vertices may be omitted.
    """
    forward, backward = (F.lit(bit) for bit in _WAYS.values())
    both_directions = F.stack(F.lit(2), "src", "dst", forward, "dst", "src", backward)
    origin = F.lit(start).cast(arcs.schema["src"].dataType)
    directions = F.col("ways")
    size_metrics = {
        name: F.count_if(directions.bitwiseAND(bit) > 0) for name, bit in _WAYS.items()
    }
    seed = arcs.sparkSession.range(1, numPartitions=1).select(
        origin, forward + backward
    )
    frontiers = [checkpoint(seed.toDF("node", "ways"), **size_metrics)]

    def is_active(direction: str) -> bool:
        return frontiers[-1].metrics[direction] > _EBB_SHARE * max(
            f.metrics[direction] for f in frontiers
        )

    new_directions = (
        F.bit_or("ways").bitwiseAND(F.bitwise_not(F.bit_or("before"))).alias("ways")
    )
    with RepeatedLookup(
        arcs.select(both_directions.alias("src", "node", "way")), "src", hubs
    ) as arcs_by_src:
        while len(frontiers) <= _MAX_HOPS_PER_WAVE and any(map(is_active, _WAYS)):
            out_arcs = arcs_by_src.join(
                frontiers[-1].frame.toDF("src", "ways"), frontiers[-1].rows
            )
            candidates = out_arcs.filter("(way & ways) > 0").select(
                "node", "way", F.lit(0)
            )
            visited = read_checkpoints(frontiers).select("node", F.lit(0), directions)
            visits = candidates.union(visited).toDF("node", "ways", "before")
            frontiers.append(
                checkpoint(
                    visits.groupBy("node").agg(new_directions).filter(directions > 0),
                    **size_metrics,
                )
            )
    reached = (
        read_checkpoints(frontiers)
        .groupBy("node")
        .agg(F.bit_or(directions).alias("ways"))
    )
    return reached.filter(directions == forward + backward).select(
        "node", origin.alias("origin")
    )


def _init_frontier(arcs: DataFrame, sources: DataFrame) -> Checkpoint:
    id_type = arcs.schema["src"].dataType
    nodes = sources.select(F.col("node").cast(id_type)).dropna().distinct()
    hops = F.lit(0).cast("long")
    parent = F.lit(None).cast(id_type)
    return checkpoint(
        nodes.withColumns({"hops": hops, "origin": F.col("node"), "parent": parent})
    )


def _expand_frontiers(
    arcs_by_src: RepeatedLookup, frontier: Checkpoint
) -> list[Checkpoint]:
    """Return ``frontier`` and its successors until they shrink or reach the hop limit.

    No arc may point to a vertex visited before ``frontier``.
    """
    frontiers, peak_size = [frontier], frontier.rows
    while (
        len(frontiers) <= _MAX_HOPS_PER_WAVE and frontier.rows > _EBB_SHARE * peak_size
    ):
        candidates = (
            arcs_by_src.join(_frontier_to_sources(frontier.frame), frontier.rows)
            .groupBy(F.col("dst").alias("node"))
            .agg(
                (F.min("hops") + 1).alias("hops"),
                F.min("origin").alias("origin"),
                F.min("src").alias("parent"),
            )
        )
        frontier = checkpoint(
            candidates.join(read_checkpoints(frontiers), "node", "left_anti")
        )
        frontiers.append(frontier)
        peak_size = max(peak_size, frontier.rows)
    return frontiers


def _get_arcs_to_unvisited(
    arcs_by_src: RepeatedLookup, frontiers: list[Checkpoint], hubs: HotKeys
) -> DataFrame:
    """Return arcs into unvisited vertices. Filtering by src first avoids reshuffling most arcs."""
    expanded = read_checkpoints(frontiers[:-1]).select(F.col("node").alias("src"))
    untraversed_arcs = arcs_by_src.last_join(expanded, "left_anti")
    visited = read_checkpoints(frontiers).select(F.col("node").alias("dst"))
    return lookup(untraversed_arcs, visited, "dst", "left_anti", hubs)


def _frontier_to_sources(frontier: DataFrame) -> DataFrame:
    return frontier.select(F.col("node").alias("src"), "hops", "origin")


def _search_regions(arcs: Checkpoint, frontier: DataFrame, hubs: HotKeys) -> Checkpoint:
    """Finish the search from ``frontier`` region by region. No arc may point to a visited vertex."""
    id_type = frontier.schema["node"].dataType.simpleString()
    schema = (
        f"node {id_type}, hops long, origin {id_type}, parent {id_type}, found_in long"
    )
    regions, results = Regions(arcs, hubs), []
    initial_entries = lookup(regions.doors, frontier.drop("parent"), "node", hot=hubs)
    entries = checkpoint(initial_entries.withColumn("is_new", F.lit(True)))
    while not results or entries.metrics["new"]:
        starts = entries.frame.filter("is_new")
        results.append(checkpoint(regions.run(_search_bin, schema, starts, due=starts)))
        improved = _better_entries(
            results[-1].frame, regions.doors, entries.frame, hubs
        )
        previous = entries
        entries = checkpoint(improved, new=F.count_if("is_new"))
        previous.drop()

    shortest_path_aggs = [
        F.min("hops").alias("hops"),
        _min_by_hops("origin"),
        _min_by_hops("parent"),
    ]
    return checkpoint(
        read_checkpoints(results).groupBy("node").agg(*shortest_path_aggs)
    )


def _better_entries(
    found: DataFrame, doors: DataFrame, entered: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Return the best ``(node, bin, hops, origin, is_new)`` so far for each bin entry point.

    ``doors`` lists the entry points. ``is_new`` is true where a path in ``found`` enters another
    bin with a smaller ``(hops, origin)`` than any recorded in ``entered``.
    """
    best_paths = found.groupBy("node").agg(
        F.min(F.struct("hops", "origin", "found_in")).alias("find")
    )
    candidates = lookup(
        doors, best_paths.select("node", "find.*"), "node", hot=hubs
    ).filter("bin <> found_in")
    new_entries = candidates.drop("found_in").withColumn("is_new", F.lit(True))
    entries = entered.withColumn("is_new", F.lit(False)).unionByName(new_entries)
    # On a tie, the existing entry sorts first and is kept.
    best_entry = F.min(F.struct("hops", "origin", "is_new")).alias("winner")
    return (
        entries.groupBy("node", "bin").agg(best_entry).select("node", "bin", "winner.*")
    )


def _min_by_hops(name: str) -> Column:
    return F.min(F.struct("hops", name))[name].alias(name)


def _search_bin(arcs: pa.Table, starts: pa.Table) -> pa.Table:
    """Relax a bin's arcs until convergence. Start vertices may have different initial distances."""
    (src, dst, frontier), node_ids = encode(arcs["src"], arcs["dst"], starts["node"])
    (origin,), origin_ids = encode(starts["origin"])
    # Pack each label into one integer that sorts by hops, then by origin.
    hop_stride = len(origin_ids)
    unreached = np.iinfo(np.int64).max // 2
    labels = np.full(len(node_ids), unreached)
    labels[frontier] = starts["hops"].to_numpy() * hop_stride + origin
    arcs_by_src = OutEdgeIndex(src, len(node_ids))
    while len(frontier):
        out_arcs = arcs_by_src.leaving(frontier)
        targets = dst[out_arcs]
        candidate_labels = labels[src[out_arcs]] + hop_stride
        frontier = distinct(targets[candidate_labels < labels[targets]])
        np.minimum.at(labels, targets, candidate_labels)

    hops, origin = np.divmod(labels, hop_stride)
    on_shortest_path = hops[src] + 1 == hops[dst]
    parent = np.full(len(node_ids), len(node_ids))
    np.minimum.at(parent, dst[on_shortest_path], src[on_shortest_path])
    reached = np.flatnonzero(parent < len(node_ids))
    return pa.table(
        {
            "node": node_ids.take(reached),
            "hops": hops[reached],
            "origin": origin_ids.take(origin[reached]),
            "parent": node_ids.take(parent[reached]),
            "found_in": pa.repeat(starts["bin"][0], len(reached)),
        }
    )
