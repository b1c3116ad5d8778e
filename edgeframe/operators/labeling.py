"""Apply a component mapping to vertices, edges and connectivity requests.

``labels`` is a materialized ``(node, component)`` table that includes the roots, as returned by
``label_vertices``. An id missing from it is treated as a singleton component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.components import (
    label_endpoints,
    count_component_nodes,
    with_component_sizes,
)
from edgeframe.operators.edges import drop_incomplete_edges
from edgeframe.plans.checkpoints import checkpoint, materialize
from edgeframe.plans.ranking import running_totals
from edgeframe.plans.skew import find_hot_keys, lookup


def label_vertex_table(df: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Add ``component`` and its ``n_nodes`` to every row of a table with unique vertex ids."""
    sized_labels = with_component_sizes(labels).withColumnRenamed("node", id_column)
    return df.join(sized_labels, id_column, "left").select(
        *df.columns,
        F.coalesce("component", id_column).alias("component"),
        F.coalesce("n_nodes", F.lit(1)).alias("n_nodes"),
    )


def label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``labels`` columns to every edge. Both endpoints share them, so join on src only."""
    label_columns = [name for name in labels.columns if name != "node"]
    labeled_edges = lookup(
        drop_incomplete_edges(edges), labels.withColumnRenamed("node", "src"), "src"
    )
    return labeled_edges.select(*edges.columns, *label_columns)


def giant_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the edges of the component with the most vertices, breaking ties by smallest id."""
    sizes = count_component_nodes(labels).filter(F.col("n_nodes") > 1)
    largest_component = sizes.orderBy(F.desc("n_nodes"), "component").limit(1)
    members = labels.join(F.broadcast(largest_component), "component").select(
        F.col("node").alias("src")
    )
    return lookup(drop_incomplete_edges(edges), members, "src", "left_semi").select(
        *edges.columns
    )


def check_pair_connectivity(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each endpoint's component and a ``connected`` flag to ``(src, dst)`` rows.

    ``connected`` is null if either endpoint is null.
    """
    connected = F.col("src_component") == F.col("dst_component")
    return label_endpoints(requests, labels).select(
        *requests.columns,
        "src_component",
        "dst_component",
        connected.alias("connected"),
    )


def dense_vertex_ids(labels: DataFrame) -> DataFrame:
    """Number components (``component_no``) and vertices (``dense_id``) consecutively from 0.

    Vertices are ordered by component and then by id, so each component occupies a contiguous
    range of dense ids.
    """
    offsets = running_totals(
        materialize(count_component_nodes(labels)),
        None,
        ["component"],
        {"component_no": F.lit(1), "first_id": F.col("n_nodes")},
    )
    hot_keys = find_hot_keys(labels, "component")
    indexed = running_totals(
        labels, "component", ["node"], {"index": F.lit(1)}, hot_keys
    )
    return lookup(indexed, offsets, "component", hot=hot_keys).select(
        "node",
        "component",
        "component_no",
        (F.col("first_id") + F.col("index")).alias("dense_id"),
    )


def assign_shards(edges: DataFrame, labels: DataFrame, n_shards: int) -> DataFrame:
    """Assign whole components to shards with similar edge counts.

    Returns ``(component, n_edges, shard)``. Components are ordered by id, and each is assigned to
    the shard containing its cumulative edge offset. A shard therefore exceeds the average size by
    less than the edge count of its last component.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    out_degrees = (
        drop_incomplete_edges(edges).groupBy(F.col("src").alias("node")).count()
    )
    edge_counts = checkpoint(
        labels.join(out_degrees, "node")
        .groupBy("component")
        .agg(F.sum("count").alias("n_edges")),
        total=F.sum("n_edges"),
    )
    offsets = running_totals(
        edge_counts.frame, None, ["component"], {"start": F.col("n_edges")}
    )
    total_edges = F.lit(edge_counts.metrics["total"]).cast("long")
    shard = F.call_function("div", F.col("start") * n_shards, total_edges).cast("int")
    return offsets.select("component", "n_edges", shard.alias("shard"))
