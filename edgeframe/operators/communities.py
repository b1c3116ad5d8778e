"""Community detection: partition a graph into dense, internally connected communities.

The objective is modularity: the fraction of edges within communities minus the fraction expected
if edges were placed at random. A community's *volume* is the sum of its vertices' degrees.

1. Coarsen. Each community selects the neighbour with the highest merge gain, and the selected
   edges are contracted. This repeats on the smaller graph while modularity improves.
2. Refine. Individual vertices move to the neighbouring community with the highest gain, again
   while modularity improves.
3. Split any communities that refinement has disconnected.

Hashing is used in place of randomness, so results are deterministic for a given graph.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    explode_both_directions,
    explode_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from edgeframe.operators.components import (
    label_endpoints,
    label_vertices,
    with_component_sizes,
)
from edgeframe.operators.edges import as_edges, simple_edges
from edgeframe.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    keeps_only_result,
    materialize,
)
from edgeframe.plans.skew import (
    HotKeys,
    RepeatedLookup,
    find_hot_keys,
    find_hubs,
    lookup,
    lookup_ends,
)

# Each refinement sweep skips one in this many vertices to keep neighbours from oscillating.
_SKIP_MOVE_ONE_IN = 5


@dataclass(frozen=True)
class _Quotient:
    """The quotient graph of communities: ``(src, dst, weight)`` edges and ``(node, volume)``."""

    links: Checkpoint
    volumes: Checkpoint
    hubs: HotKeys

    @classmethod
    def of(cls, links: Checkpoint, volumes: DataFrame) -> "_Quotient":
        volumes_checkpoint = checkpoint(volumes, squares=F.sum(F.pow("volume", 2)))
        return cls(links, volumes_checkpoint, find_hubs(links.frame, links.rows))

    def modularity(self, total_volume: int) -> float:
        cut_fraction = 2 * self.links.metrics["weight"] / total_volume
        return 1 - cut_fraction - self.volumes.metrics["squares"] / total_volume**2


@keeps_only_result
def communities(edges: DataFrame, *, min_gain: float = 0.001) -> DataFrame:
    """Return ``(node, community, n_nodes)``, where a community's id is its smallest vertex.

    Edge direction, duplicates and self-loops are ignored. Coarsening and refinement each stop at
    the first step whose measured modularity gain is at most ``min_gain``.
    """
    links = _checkpoint_links(simple_edges(edges).withColumn("weight", F.lit(1)))
    degrees = (
        links.frame.select(explode_endpoints())
        .groupBy("node")
        .agg(F.count("*").alias("volume"))
    )
    graph = _Quotient.of(links, degrees)
    total_volume = 2 * links.rows

    assignments = checkpoint(_coarsen(graph, total_volume, min_gain))
    # Zero-weight self-loops keep each vertex's current community among its candidates.
    self_loops = graph.volumes.frame.select("node", "node", F.lit(0))
    adjacency = links.frame.select(explode_both_directions(), "weight").union(
        self_loops
    )
    with RepeatedLookup(adjacency, "nbr", graph.hubs) as neighbor_lookup:
        assignments = _refine(
            neighbor_lookup, assignments, graph.hubs, total_volume, min_gain
        )

    return with_component_sizes(
        _split_disconnected_communities(graph, assignments)
    ).withColumnRenamed("component", "community")


def _checkpoint_links(links: DataFrame) -> Checkpoint:
    return checkpoint(links, weight=F.zeroifnull(F.sum("weight")))


def _coarsen(graph: _Quotient, total_volume: int, min_gain: float) -> DataFrame:
    """Coarsen ``graph`` recursively and return ``(node, volume, community)`` for its vertices."""
    singletons = graph.volumes.frame.withColumn("community", F.col("node"))
    if not graph.links.rows:
        return singletons

    merged_labels = label_vertices(_find_best_merge_partners(graph, total_volume))
    assignments = graph.volumes.frame.join(merged_labels, "node", "left").select(
        "node", "volume", F.coalesce("component", "node").alias("community")
    )
    relabelled = label_endpoints(graph.links.frame, merged_labels, graph.hubs)
    cut_edges = as_edges(relabelled, "src_component", "dst_component", "weight").filter(
        is_non_loop_edge()
    )
    coarse_graph = _Quotient.of(
        _checkpoint_links(
            cut_edges.groupBy(*canonical_endpoints()).agg(
                F.sum("weight").alias("weight")
            )
        ),
        assignments.groupBy(F.col("community").alias("node")).agg(
            F.sum("volume").alias("volume")
        ),
    )
    gain = coarse_graph.modularity(total_volume) - graph.modularity(total_volume)
    if gain <= 0:
        return singletons
    if gain <= min_gain:
        return assignments

    coarse_labels = _coarsen(coarse_graph, total_volume, min_gain).select(
        "node", "community"
    )
    hot_keys = find_hot_keys(merged_labels, "component", n_rows=graph.volumes.rows)
    final_assignments = lookup(
        assignments, coarse_labels.toDF("community", "final"), "community", hot=hot_keys
    )
    return final_assignments.select("node", "volume", F.col("final").alias("community"))


def _find_best_merge_partners(graph: _Quotient, total_volume: int) -> DataFrame:
    gain = (
        F.col("weight")
        - F.col("src_volume").cast("double") * F.col("dst_volume") / total_volume
    )
    return (
        lookup_ends(graph.links.frame, graph.volumes.frame, hubs=graph.hubs)
        .filter(gain > 0)
        .select(explode_both_directions(("src", "dst")), gain.alias("gain"))
        .groupBy("src")
        .agg(_argmax_by_gain(F.col("gain"), "dst").alias("dst"))
    )


def _refine(
    neighbor_lookup: RepeatedLookup,
    assignments: Checkpoint,
    hubs: HotKeys,
    total_volume: int,
    min_gain: float,
) -> Checkpoint:
    """Return the best assignments found by local moves. Each sweep also scores its input."""
    prev_assignments = None
    prev_modularity = -math.inf
    for sweep in count():
        next_assignments = checkpoint(
            _move_vertices(neighbor_lookup, assignments, hubs, total_volume, sweep),
            held=F.zeroifnull(F.sum("held")),
        )
        modularity = next_assignments.metrics["held"] / max(total_volume, 1)
        if modularity - prev_modularity <= min_gain:
            return assignments if modularity >= prev_modularity else prev_assignments
        if prev_assignments is not None:
            prev_assignments.drop()
        prev_assignments = assignments
        assignments = next_assignments
        prev_modularity = modularity


def _move_vertices(
    neighbor_lookup: RepeatedLookup,
    assignments: Checkpoint,
    hubs: HotKeys,
    total_volume: int,
    sweep: int,
) -> DataFrame:
    """Return each vertex's next ``community`` and its gain in the current one (``held``)."""
    community_volumes = assignments.frame.groupBy("community").agg(
        F.sum("volume").alias("community_volume")
    )
    hot_keys = find_hot_keys(assignments.frame, "community", n_rows=assignments.rows)
    neighbor_communities = lookup(
        assignments.frame, community_volumes, "community", hot=hot_keys
    ).select(
        F.col("node").alias("nbr"),
        F.col("community").alias("option"),
        "community_volume",
    )
    candidates = (
        neighbor_lookup.join(neighbor_communities, assignments.rows)
        .groupBy("node", "option", "community_volume")
        .agg(F.sum("weight").alias("weight"))
    )

    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("community_volume") - F.when(
        is_current, F.col("volume")
    ).otherwise(0)
    gain = (
        F.col("weight")
        - F.col("volume").cast("double") * volume_without_node / total_volume
    )
    may_move = F.pmod(F.xxhash64(F.lit(sweep), "node"), F.lit(_SKIP_MOVE_ONE_IN)) > 0
    return (
        lookup(candidates, assignments.frame, "node", hot=hubs)
        .filter(is_current | may_move)
        .groupBy("node", "volume")
        .agg(
            _argmax_by_gain(gain, "option").alias("community"),
            F.max(F.when(is_current, gain)).alias("held"),
        )
    )


def _split_disconnected_communities(
    graph: _Quotient, assignments: Checkpoint
) -> DataFrame:
    """Label the connected components of the intra-community edges.

    A vertex with no such edge is assigned to the component of its smallest neighbour.
    """
    labels = assignments.frame.select("node", "community")
    is_internal = (F.col("src_community") == F.col("dst_community")).alias("is_inside")
    flagged_edges = materialize(
        lookup_ends(graph.links.frame, labels, hubs=graph.hubs).select(
            "src", "dst", is_internal
        )
    )
    fallback_edges = (
        flagged_edges.select(explode_both_directions(("src", "dst")), "is_inside")
        .groupBy("src")
        .agg(F.min("dst").alias("dst"), F.bool_or("is_inside").alias("is_inside"))
        .filter(~F.col("is_inside"))
    )
    return label_vertices(flagged_edges.filter("is_inside").unionByName(fallback_edges))


def _argmax_by_gain(gain: Column, candidate_col: str) -> Column:
    """Select the candidate with the highest gain, breaking ties by hash.

    Breaking ties by id would merge an entire path of ascending ids into one community.
    """
    return F.max(F.struct(gain, F.xxhash64(candidate_col), candidate_col))[
        candidate_col
    ]
