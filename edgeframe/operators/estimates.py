"""Low-cost graph statistics, mostly from mergeable sketches, for sizing and planning a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    explode_both_directions,
    explode_endpoints,
    is_non_loop_edge,
)
from edgeframe.operators.edges import drop_incomplete_edges, orient_edges, to_undirected
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.ranking import running_totals
from edgeframe.plans.skew import find_hubs, lookup

# A HyperLogLog sketch of 2^b buckets has a standard error of about 1.04 / sqrt(2^b).
_GRAPH_SKETCH_BITS = 15
_VERTEX_SKETCH_BITS = 10
_SKETCH_MERGE_GROUPS = 512
# A frequent-items sketch that tracks t items has an error below 3.5 / t of the total row count.
_TRACKED_ITEMS_FACTOR = 20
# When exact bounds are within this ratio, their midpoint is within 5% of the true reach.
_TIGHT_BOUNDS_RATIO = 1.1


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row of exact ``n_edges``, ``approx_nodes`` and ``approx_undirected`` in one scan."""
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), _GRAPH_SKETCH_BITS).alias(name)
        for name, columns in {
            "low": ["src"],
            "high": ["dst"],
            "pairs": ["src", "dst"],
        }.items()
    ]
    node_sketch = F.hll_union(F.hll_union_agg("low"), F.hll_union_agg("high"))
    return _aggregate_by_task_group(
        orient_edges(edges), F.count("*").alias("n_edges"), *sketches
    ).agg(
        F.zeroifnull(F.sum("n_edges")).alias("n_edges"),
        F.hll_sketch_estimate(node_sketch).alias("approx_nodes"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("approx_undirected"),
    )


def degree_quantiles(edges: DataFrame, per_milles: Sequence[int]) -> DataFrame:
    """Return ``(per_mille, degree)``, where degree counts a vertex's occurrences as an endpoint.

    There are so few distinct degrees that an exact histogram is smaller than a quantile sketch.
    """
    degrees = (
        drop_incomplete_edges(edges).select(explode_endpoints()).groupBy("node").count()
    )
    histogram = checkpoint(
        degrees.groupBy(F.col("count").alias("degree")).agg(
            F.count("*").alias("n_nodes")
        ),
        total=F.zeroifnull(F.sum("n_nodes")),
    )
    cumulative_count = F.col("n_below") + F.col("n_nodes")
    return (
        running_totals(histogram.frame, None, ["degree"], {"n_below": F.col("n_nodes")})
        .withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .filter(
            1000 * cumulative_count
            >= F.col("per_mille").cast("long") * histogram.metrics["total"]
        )
        .groupBy("per_mille")
        .agg(F.min("degree").alias("degree"))
    )


def approx_heavy_vertices(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Return ``(node, approx_count)`` for heavy hitters with at least ``share`` of all endpoints.

    Scans the input once and shuffles only sketches. The count error is below ``share / 5`` of all
    endpoints, and no vertex with a frequency below ``share / 2`` is reported.
    """
    max_heavy_hitters = int(1 / share) + 1
    n_returned = F.lit(2 * max_heavy_hitters)
    n_tracked = F.lit(_TRACKED_ITEMS_FACTOR * max_heavy_hitters)
    sketch = F.call_function("approx_top_k_accumulate", F.col("node"), n_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_tracked)
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), n_returned)
    endpoints = drop_incomplete_edges(edges).select(explode_endpoints())
    return (
        _aggregate_by_task_group(
            endpoints, sketch.alias("sketch"), F.count("*").alias("n_ends")
        )
        # Group by a constant so that empty input yields no rows; an empty sketch cannot be read.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("n_ends").alias("n_ends"))
        .select(F.inline(top_k).alias("node", "approx_count"), "n_ends")
        .filter(F.col("approx_count") >= 0.75 * share * F.col("n_ends"))
        .drop("n_ends")
    )


@keeps_only_result
def approx_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return one- and two-hop neighbourhood sizes as ``(node, reach_1, approx_reach_2)``.

    Both sizes include the vertex itself. The two-hop reach is bounded below by the neighbours'
    maximum one-hop reach and above by their sum. For vertices adjacent to a hub, these bounds are
    usually tight enough to use directly, so the largest sketches are rarely replicated. All other
    vertices merge their neighbours' sketches.
    """
    undirected = checkpoint(to_undirected(edges))
    hubs = find_hubs(undirected.frame, undirected.rows)
    adjacency = undirected.frame.filter(is_non_loop_edge()).select(
        explode_both_directions()
    )
    vertex_stats = materialize(
        undirected.frame.select(explode_both_directions())
        .groupBy("node")
        .agg(
            F.count_if(F.col("node") != F.col("nbr")).alias("degree"),
            F.hll_sketch_agg(F.xxhash64("nbr"), _VERTEX_SKETCH_BITS).alias("sketch"),
        )
    )
    neighbor_stats = vertex_stats.withColumnRenamed("node", "nbr")

    neighbor_degrees = (
        lookup(adjacency, neighbor_stats.drop("sketch"), "nbr", hot=hubs)
        .groupBy("node")
        .agg(F.max("degree").alias("largest"), F.sum("degree").alias("total"))
    )
    bounds = materialize(
        vertex_stats.join(neighbor_degrees, "node", "left").select(
            "node",
            (F.col("degree") + 1).alias("reach_1"),
            (F.greatest("degree", "largest") + 1).alias("low"),
            (F.zeroifnull("total") + 1).alias("high"),
        )
    )

    unresolved_nodes = bounds.filter(
        F.col("high") > _TIGHT_BOUNDS_RATIO * F.col("low")
    ).select("node")
    unresolved_edges = lookup(adjacency, unresolved_nodes, "node", "left_semi", hubs)
    unresolved_edges = unresolved_edges.unionByName(
        unresolved_nodes.withColumn("nbr", F.col("node"))
    )
    sketch_estimates = (
        lookup(unresolved_edges, neighbor_stats.drop("degree"), "nbr", hot=hubs)
        .groupBy("node")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )
    estimate = F.coalesce("estimate", ((F.col("low") + F.col("high")) / 2).cast("long"))
    return bounds.join(sketch_estimates, "node", "left").select(
        "node",
        "reach_1",
        F.least(F.greatest(estimate, "low"), "high").alias("approx_reach_2"),
    )


def _aggregate_by_task_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Pre-aggregate groups of partitions so that no single task has to merge every sketch."""
    return df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(*aggregates)
