"""Entity resolution by clustering records from scored candidate pairs.

``pairs`` has the record keys in ``src`` and ``dst`` and a ``score``. Keys are compared exactly and
ordered by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    explode_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from edgeframe.operators.components import (
    label_vertices,
    with_isolated_nodes,
    with_component_sizes,
)
from edgeframe.operators.edges import as_edges, simple_edges
from edgeframe.operators.growth import cumulative_growth
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.skew import find_hubs, lookup, lookup_ends


def record_clusters(pairs: DataFrame, accepted: Column) -> DataFrame:
    """Return ``(record_key, cluster_key, n_records)`` per key, clustered by ``accepted`` pairs."""
    is_match = F.coalesce(accepted & is_non_loop_edge(), F.lit(False))
    rejected_pair_keys = pairs.filter(~is_match).select(explode_endpoints())
    labels = label_vertices(
        with_isolated_nodes(pairs.filter(is_match), rejected_pair_keys)
    )
    return with_component_sizes(labels).toDF("record_key", "cluster_key", "n_records")


def clusters_without_hubs(pairs: DataFrame, max_neighbors: int) -> DataFrame:
    """Return ``(record_key, is_hub, cluster_key)``, isolating keys with too many neighbours.

    Placeholders such as "unknown" match many unrelated records and would merge their clusters.
    """
    edges = checkpoint(simple_edges(pairs))
    is_hub = (F.count("*") > max_neighbors).alias("is_hub")
    keys = materialize(
        edges.frame.select(explode_endpoints()).groupBy("node").agg(is_hub)
    )
    hubs = keys.filter("is_hub").select("node")
    non_hub_edges = lookup_ends(
        edges.frame, hubs, "left_anti", find_hubs(edges.frame, edges.rows)
    )
    return keys.join(label_vertices(non_hub_edges), "node", "left").select(
        F.col("node").alias("record_key"),
        "is_hub",
        F.coalesce("component", "node").alias("cluster_key"),
    )


@keeps_only_result
def split_oversized(pairs: DataFrame, least_score: int, max_records: int) -> DataFrame:
    """Split clusters until none has more than ``max_records`` records.

    Returns ``(record_key, threshold, cluster_key, n_records)``. A key's ``threshold`` is the
    smallest integer score cutoff, at least ``least_score``, that leaves its cluster within the size
    limit. Clusters already within the limit need only one connected components run. Keys in the
    other clusters are mapped to numeric surrogate ids for the threshold search.
    """
    matches = pairs.filter(is_non_loop_edge() & (F.col("score") >= least_score))
    edges = checkpoint(
        matches.groupBy(*canonical_endpoints()).agg(
            F.max(F.floor("score")).alias("score")
        )
    )
    keys = pairs.select(explode_endpoints()).dropna()
    clusters = materialize(
        with_component_sizes(label_vertices(with_isolated_nodes(matches, keys)))
    )
    is_small = F.col("n_nodes") <= max_records
    min_threshold = F.lit(least_score).cast("long")
    small_clusters = clusters.filter(is_small).select(
        "node", min_threshold, "component", "n_nodes"
    )

    surrogate_id = F.monotonically_increasing_id().alias("number")
    id_mapping = materialize(clusters.filter(~is_small).select("node", surrogate_id))
    encoded_edges = lookup_ends(
        edges.frame, id_mapping, hubs=find_hubs(edges.frame, edges.rows)
    )
    encoded_edges = as_edges(encoded_edges, "src_number", "dst_number", "score")
    initial_thresholds = id_mapping.select("number", min_threshold).toDF(
        "node", "threshold"
    )
    split_labels = _search_split_thresholds(
        encoded_edges, initial_thresholds, least_score, max_records
    )
    split_labels = materialize(
        split_labels.join(id_mapping.toDF("key", "node"), "node").drop("node")
    )
    cluster_stats = split_labels.groupBy("component").agg(
        F.min("key").alias("name"), F.count("*").alias("size")
    )
    split_clusters = lookup(split_labels, cluster_stats, "component").select(
        "key", "threshold", "name", "size"
    )
    return small_clusters.union(split_clusters).toDF(
        "record_key", "threshold", "cluster_key", "n_records"
    )


def _search_split_thresholds(
    scored_edges: DataFrame, thresholds: DataFrame, least_score: int, max_records: int
) -> DataFrame:
    """Return ``(node, threshold, component)``, given ``thresholds`` initialized to ``least_score``.

    Binary searches the thresholds of all keys at once, one bit per iteration, so the number of
    connected components runs is logarithmic in the score range.
    """
    edges = checkpoint(
        scored_edges, span=F.zeroifnull(F.max("score") - (least_score - 1))
    )
    hubs = find_hubs(edges.frame, edges.rows)
    current_threshold = F.col("threshold")
    for bit in reversed(range(edges.metrics["span"].bit_length())):
        src_threshold = F.col("src_threshold")
        dst_threshold = F.col("dst_threshold")
        eligible_edges = edges.frame.filter(
            F.col("score") >= least_score + (2**bit - 1)
        )
        candidate_edges = lookup_ends(eligible_edges, thresholds, hubs=hubs).filter(
            F.col("score") >= F.least(src_threshold, dst_threshold) + (2**bit - 1)
        )
        increments = _still_oversized(
            materialize(candidate_edges), max_records
        ).withColumn("step", F.lit(2**bit))
        next_threshold = (current_threshold + F.zeroifnull("step")).alias("threshold")
        thresholds = materialize(
            thresholds.join(increments, "node", "left").select("node", next_threshold)
        )

    edges_with_threshold = lookup(
        edges.frame, thresholds.toDF("src", "threshold"), "src", hot=hubs
    )
    labelled = thresholds.join(
        label_vertices(
            edges_with_threshold.filter(F.col("score") >= current_threshold)
        ),
        "node",
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _still_oversized(tried: DataFrame, max_records: int) -> DataFrame:
    """Return the keys whose cluster still exceeds ``max_records`` under the edges in ``tried``.

    When an edge's endpoints have different thresholds, the higher one is already known to be in an
    oversized cluster, so every key connected to it is too.
    """
    src_threshold = F.col("src_threshold")
    dst_threshold = F.col("dst_threshold")
    lower_endpoint = (
        F.when(src_threshold < dst_threshold, F.col("src"))
        .otherwise(F.col("dst"))
        .alias("node")
    )
    boundary_nodes = (
        tried.filter(src_threshold != dst_threshold).select(lower_endpoint).distinct()
    )
    labels = label_vertices(
        with_isolated_nodes(
            tried.filter(src_threshold == dst_threshold), boundary_nodes
        )
    )
    oversized = (
        labels.join(
            boundary_nodes.withColumn("is_attached", F.lit(True)), "node", "left"
        )
        .groupBy("component")
        .agg(
            (F.bool_or("is_attached") | (F.count("*") > max_records)).alias(
                "is_oversized"
            )
        )
        .filter("is_oversized")
    )
    return lookup(labels, oversized, "component", "left_semi").select("node")


def threshold_sweep(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return ``(threshold, n_records, n_clusters, largest_size)`` for each minimum match score."""
    # Lowering the threshold only adds edges, so this is a graph that grows as -score rises.
    edges = pairs.select("src", "dst", (-F.col("score").cast("double")).alias("since"))
    return cumulative_growth(edges, [-threshold for threshold in thresholds]).select(
        (-F.col("cutoff")).cast("int").alias("threshold"),
        F.col("n_nodes").alias("n_records"),
        F.col("n_components").alias("n_clusters"),
        "largest_size",
    )
