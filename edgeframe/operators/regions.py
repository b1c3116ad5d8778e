"""Graph partitioning into connected regions that are small enough for one task.

The diameter of a path or grid is far too large for one Spark job per hop, and the graph may not fit
in one task. After partitioning, a traversal takes one step per region that it crosses.

Partitioning uses multilevel coarsening: every low-weight (*light*) region merges with a random
neighbour, and merges that exceed the weight limit are reverted. Each level repeats this locally
within tasks, then runs one merge step across tasks. Any resulting partitioning is valid; its
quality only affects the number of traversal steps.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import encode, iter_blocks, min_component_labels
from edgeframe.operators.components import label_endpoints, label_vertices
from edgeframe.operators.edges import as_edges
from edgeframe.operators.pieces import get_bin_count
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, materialize
from edgeframe.plans.settings import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    PIECE_ROWS,
    limit,
    max_tasks,
    get_task_count,
)
from edgeframe.plans.skew import HotKeys, find_hot_keys, fits_broadcast, lookup

# Regions stop initiating merges above this fraction of the weight limit, since merges overshoot.
_LIGHT_REGION_FRACTION = 1 / 8
# Coarsening has stalled when more than this fraction of the light regions remains after a step.
_STALL_RATIO = 0.9


class Regions:
    """Materialized ``(src, dst)`` arcs, binned by the region of their source vertex.

    A hub belongs to no region: its outgoing arcs are binned by destination instead. ``doors`` is an
    index with a ``(node, bin)`` row for every bin that contains outgoing arcs of a vertex.
    """

    def __init__(self, arcs: Checkpoint, hubs: HotKeys):
        src, dst = F.col("src"), F.col("dst")
        owner = F.when(hubs.contains("src"), dst).otherwise(src)
        neighbor = F.when(hubs.contains("dst"), owner).otherwise(dst)
        weighted_edges = arcs.frame.select(owner, neighbor, F.lit(1)).toDF(
            "src", "dst", "weight"
        )
        regions = _assign_regions(weighted_edges, arcs.rows).toDF("owner", "region")
        arcs_with_region = lookup(
            arcs.frame.withColumn("owner", owner), regions, "owner", "left", hubs
        )
        self._n_bins = get_bin_count(arcs)
        bin_id = F.pmod(F.xxhash64(F.coalesce("region", "owner")), F.lit(self._n_bins))
        self._arcs = materialize(
            arcs_with_region.select("src", "dst", bin_id.alias("bin"))
        )
        self.doors = materialize(self._arcs.select(src.alias("node"), "bin").distinct())

    def run(
        self,
        solve: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        start_nodes: DataFrame,
        due: DataFrame,
    ) -> DataFrame:
        """Apply ``solve(arcs, start_nodes)`` to each bin listed in ``due``.

        Both ``start_nodes`` and ``due`` contain rows of the ``doors`` index.
        """
        n_tasks = min(self._n_bins, max_tasks(start_nodes.sparkSession))
        active_bins = due.select("bin").distinct()
        if fits_broadcast(active_bins, self._n_bins):
            active_bins = F.broadcast(active_bins)
        grouped_arcs, grouped_start_nodes = (
            df.join(active_bins, "bin", "left_semi")
            .repartition(n_tasks, "bin")
            .groupBy("bin")
            for df in (self._arcs, start_nodes)
        )
        return grouped_arcs.cogroup(grouped_start_nodes).applyInArrow(solve, schema)


def _assign_regions(
    edges: DataFrame, n_edges: int, prev_n_light: float = np.inf
) -> DataFrame:
    """Return the region assignments as ``(node, component)``.

    A vertex's weight is the total weight of its outgoing edges. Vertices missing from the result
    are singleton regions.
    """
    spark = edges.sparkSession
    max_weight = limit(spark, PIECE_ROWS)
    block_rows = limit(spark, BLOCK_ROWS)
    n_tasks = get_task_count(spark, n_edges, at_least=max_weight, at_most=block_rows)
    schema = (
        f"{edges.select('src', 'dst').schema.toDDL()}, weight long, is_light boolean"
    )
    block_bytes = limit(spark, BLOCK_BYTES)
    coarsen_partition = partial(
        _grow_regions,
        heaviest=max_weight,
        block_rows=block_rows,
        block_bytes=block_bytes,
    )
    merge_edges = checkpoint(
        edges.repartition(n_tasks, "src")
        .sortWithinPartitions("src")
        .mapInArrow(coarsen_partition, schema),
        light=F.count_if("is_light"),
    )
    n_light = merge_edges.metrics["light"]
    if not n_light:
        return merge_edges.frame.groupBy(F.col("src").alias("node")).agg(
            F.min("dst").alias("component")
        )

    labels = label_vertices(merge_edges.frame)
    by_component = merge_edges.frame.join(
        labels.toDF("src", "component"), "src"
    ).groupBy("component")
    valid_components = by_component.agg(F.sum("weight").alias("total")).filter(
        F.col("total") <= max_weight
    )
    hot_components = find_hot_keys(labels, "component", n_rows=merge_edges.rows)
    merged = materialize(
        lookup(labels, valid_components, "component", "left_semi", hot_components)
    )
    if n_light > _STALL_RATIO * prev_n_light:
        return merged.select("node", "component")

    relabelled = label_endpoints(edges, merged, HotKeys())
    region_edges = as_edges(relabelled, "src_component", "dst_component", "weight")
    coarse_edges = checkpoint(
        region_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    parent_regions = _assign_regions(
        coarse_edges.frame, coarse_edges.rows, n_light
    ).toDF("component", "region")
    return merged.join(parent_regions, "component", "full").select(
        F.coalesce("node", "component").alias("node"),
        F.coalesce("region", "component").alias("component"),
    )


def _grow_regions(
    batches: Iterable[pa.RecordBatch], heaviest: int, block_rows: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge each block's vertices into regions and yield the resulting merge edges.

    The edges link each vertex to its region, and each remaining light region to a neighbour outside
    the block, if it has one.
    """
    for block in iter_blocks(batches, block_rows, block_bytes):
        (src, dst), ids = encode(block["src"], block["dst"])
        weight = np.bincount(src, block["weight"].to_numpy(), len(ids)).astype(np.int64)
        rng = np.random.default_rng(len(block))
        region = np.arange(len(ids))
        is_internal = weight[dst] > 0
        prev_n_light = np.inf
        internal_src = src[is_internal]
        internal_dst = dst[is_internal]
        while True:
            light_regions, targets = _pick_merge_targets(
                internal_src, internal_dst, region, weight, heaviest, rng
            )
            if not 0 < len(light_regions) <= _STALL_RATIO * prev_n_light:
                break
            merged = min_component_labels(light_regions, targets, len(ids))[region]
            region = np.where(
                np.bincount(merged, weight)[merged] <= heaviest, merged, region
            )
            is_cross_region = region[internal_src] != region[internal_dst]
            prev_n_light = len(light_regions)
            internal_src = internal_src[is_cross_region]
            internal_dst = internal_dst[is_cross_region]

        light_regions, targets = _pick_merge_targets(
            src[~is_internal], dst[~is_internal], region, weight, heaviest, rng
        )
        local_nodes = np.flatnonzero(weight)
        yield pa.record_batch(
            {
                "src": ids.take(np.append(local_nodes, light_regions)),
                "dst": ids.take(np.append(region[local_nodes], targets)),
                "weight": np.append(weight[local_nodes], np.zeros_like(light_regions)),
                "is_light": np.arange(len(local_nodes) + len(light_regions))
                >= len(local_nodes),
            }
        )


def _pick_merge_targets(
    src: np.ndarray,
    dst: np.ndarray,
    region: np.ndarray,
    weight: np.ndarray,
    heaviest: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the light regions that have an outgoing arc, and a random adjacent region for each."""
    src_region, dst_region = region[src], region[dst]
    is_light = np.bincount(region, weight) <= max(2, _LIGHT_REGION_FRACTION * heaviest)
    arc_indices = rng.permutation(
        np.flatnonzero(is_light[src_region] & (src_region != dst_region))
    )
    targets = np.full(len(region), -1)
    targets[src_region[arc_indices]] = dst_region[arc_indices]
    light_regions = np.flatnonzero(targets >= 0)
    return light_regions, targets[light_regions]
