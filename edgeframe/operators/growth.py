"""Track how connected components grow and merge as edges are added."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.functions.times import utc_day_number
from edgeframe.operators.components import (
    label_endpoints,
    label_vertices,
    count_component_nodes,
    drop_roots,
)
from edgeframe.operators.edges import as_edges, drop_incomplete_edges
from edgeframe.plans.checkpoints import checkpoint
from edgeframe.sources.tables import literal_table

# Cutoffs batched into one connected components run. Each edge is replicated at most this many times.
CUTOFFS_PER_RUN = 16

_SCHEMA = "cutoff long, n_nodes long, n_components long, largest_size long"


def daily_growth(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``(event_date, n_nodes, n_components, largest_size)`` per UTC day with new edges.

    Statistics are as of the end of each day. ``labels`` holds the initial graph's component labels,
    including roots, and ``new_edges`` must have an ``event_time`` column.
    """
    valid_edges = drop_incomplete_edges(new_edges).dropna(subset="event_time")
    edges = valid_edges.select(
        "src", "dst", utc_day_number("event_time").alias("since")
    )
    # Safe to collect: there is one value per calendar day, regardless of the edge count.
    days = [row.since for row in edges.select("since").distinct().collect()]
    growth = cumulative_growth(edges, days, labels)
    event_date = F.date_from_unix_date(F.col("cutoff").cast("int")).alias("event_date")
    return growth.select(event_date, "n_nodes", "n_components", "largest_size")


def cumulative_growth(
    edges: DataFrame, cutoffs: Sequence[int], labels: DataFrame | None = None
) -> DataFrame:
    """Compute component statistics at each cutoff, using the edges with ``since <= cutoff``.

    ``labels`` holds the component labels of an optional initial graph. Each of its components is
    contracted to one weighted vertex, so the cost per cutoff depends only on the new edges.
    Singleton components are excluded.
    """
    cutoffs = sorted(set(cutoffs))
    remaining = edges.filter(is_non_loop_edge())
    results = [literal_table(edges.sparkSession, [], _SCHEMA)]
    while cutoffs:
        batch_cutoffs = cutoffs[:CUTOFFS_PER_RUN]
        cutoffs = cutoffs[CUTOFFS_PER_RUN:]
        in_batch = F.col("since") <= batch_cutoffs[-1]
        batch_edges = remaining.filter(in_batch)
        remaining = edges.filter(is_non_loop_edge() & ~in_batch)
        results.append(_compute_growth_stats(batch_edges, batch_cutoffs, labels))
        if cutoffs:
            cumulative_edges = batch_edges.select("src", "dst")
            if labels is not None:
                cumulative_edges = cumulative_edges.unionByName(
                    as_edges(labels, "node", "component")
                )
            labels = label_vertices(cumulative_edges)
    return reduce(DataFrame.unionByName, results)


def _compute_growth_stats(
    edges: DataFrame, cutoffs: Sequence[int], labels: DataFrame | None
) -> DataFrame:
    if labels is None:
        initial_stats = (0, 0, 0)
        merged_labels = _label_at_cutoffs(edges, cutoffs).withColumn(
            "n_nodes", F.lit(None).cast("long")
        )
    else:
        initial_sizes = checkpoint(
            count_component_nodes(labels)
            .filter(F.col("n_nodes") > 1)
            .withColumnRenamed("component", "node"),
            n_nodes=F.zeroifnull(F.sum("n_nodes")),
            largest=F.zeroifnull(F.max("n_nodes")),
        )
        initial_stats = (
            initial_sizes.metrics["n_nodes"],
            initial_sizes.rows,
            initial_sizes.metrics["largest"],
        )
        component_edges = as_edges(
            label_endpoints(edges, labels), "src_component", "dst_component", "since"
        )
        merged_labels = _label_at_cutoffs(component_edges, cutoffs).join(
            initial_sizes.frame, "node", "left"
        )

    # Each merged component adds its new vertices and replaces the existing components it contains.
    deltas = merged_labels.groupBy("cutoff", "component").agg(
        F.count_if(F.col("n_nodes").isNull()).alias("n_nodes"),
        (1 - F.count("n_nodes")).alias("n_components"),
        F.sum(F.coalesce("n_nodes", F.lit(1))).alias("largest_size"),
    )
    return (
        literal_table(
            edges.sparkSession,
            [(cutoff, *initial_stats) for cutoff in cutoffs],
            _SCHEMA,
        )
        .unionByName(deltas.drop("component"))
        .groupBy("cutoff")
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            F.sum("n_components").alias("n_components"),
            F.max("largest_size").alias("largest_size"),
        )
    )


def _label_at_cutoffs(edges: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Label the vertices at each cutoff.

    Edges are bucketed by the earliest cutoff that includes them. Each bucket is contracted to one
    edge per vertex before it is replicated to later cutoffs.
    """
    active_cutoffs = F.filter(
        F.lit(list(cutoffs)), lambda cutoff: cutoff >= F.col("since")
    )
    bucketed_edges = edges.filter(is_non_loop_edge()).withColumn(
        "since", F.array_min(active_cutoffs)
    )
    bucket_labels = drop_roots(label_vertices(bucketed_edges, by=["since"]))
    replicated = as_edges(bucket_labels, "node", "component", "since").withColumn(
        "cutoff", F.explode(active_cutoffs)
    )
    return label_vertices(replicated, by=["cutoff"])
