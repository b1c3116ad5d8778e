"""Summary reports on connected components.

``labels`` is a materialized ``(node, component)`` table that includes the roots, as returned by
``label_vertices``, and ``sizes`` is the result of ``component_sizes``. Compute the labels once and
reuse them across reports. A vertex with only self-loops does not count as a component here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_endpoints
from edgeframe.operators.components import drop_roots
from edgeframe.operators.edges import simple_edges
from edgeframe.plans.checkpoints import checkpoint
from edgeframe.plans.ranking import (
    collect_sorted_chunks,
    running_totals,
    collect_sorted_lists,
)
from edgeframe.plans.skew import find_hot_keys


def component_count(sizes: DataFrame) -> DataFrame:
    """Return a single row with ``n_components``."""
    return sizes.agg(F.count("*").alias("n_components"))


def size_histogram(sizes: DataFrame) -> DataFrame:
    """Return ``(n_nodes, n_components, node_share)``: each size's frequency and vertex share."""
    nodes_per_size = F.col("n_nodes") * F.col("n_components")
    size_counts = sizes.groupBy("n_nodes").agg(F.count("*").alias("n_components"))
    histogram = checkpoint(size_counts, total=F.sum(nodes_per_size))
    total_nodes = F.lit(histogram.metrics["total"]).cast("long")
    return histogram.frame.withColumn("node_share", nodes_per_size / total_nodes)


def component_members(labels: DataFrame) -> DataFrame:
    """Return ``(component, members)`` with members in ascending order, excluding the root.

    A list has to fit in one Spark row (2 GB). Export larger components with :func:`member_chunks`.
    """
    hot_components = find_hot_keys(labels, "component")
    member_lists = collect_sorted_lists(
        drop_roots(labels), "component", "node", hot_components, distinct=True
    )
    return member_lists.toDF("component", "members")


def member_chunks(labels: DataFrame, chunk_size: int = 1_000) -> DataFrame:
    """Return ``(component, chunk_no, members)`` with at most ``chunk_size`` members per row."""
    indexed_members = running_totals(
        drop_roots(labels), "component", ["node"], {"index": F.lit(1)}
    )
    chunks = collect_sorted_chunks(
        indexed_members, "component", "node", F.col("index"), chunk_size
    )
    return chunks.withColumnRenamed("values", "members")


def largest_components(edges: DataFrame, labels: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` components by size, each with its highest-degree vertex.

    Degree counts distinct neighbours. Ties are broken by smallest id for components and vertices.
    """
    degrees = simple_edges(edges).select(explode_endpoints()).groupBy("node").count()
    top_node = F.min(F.struct((-F.col("count")).alias("minus_degree"), "node"))
    size_order = [F.desc("n_nodes"), "component"]
    return (
        labels.join(degrees, "node")
        .groupBy("component")
        .agg(F.count("*").alias("n_nodes"), top_node.alias("best"))
        .orderBy(*size_order)
        .limit(top)
        .select(
            F.row_number()
            .over(Window.orderBy(*size_order))
            .cast("long")
            .alias("size_rank"),
            "component",
            "n_nodes",
            F.col("best.node").alias("top_node"),
            (-F.col("best.minus_degree")).alias("top_degree"),
        )
    )


def component_edge_stats(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute edge statistics for each component.

    Returns ``n_nodes``, distinct ``n_edges``, independent ``n_cycles`` and ``density``. Edges are
    pre-aggregated by their smaller endpoint, so only vertices are joined to the labels.
    """
    edge_counts = simple_edges(edges).groupBy(F.col("src").alias("node")).count()
    n_nodes = F.col("n_nodes")
    n_edges = F.col("n_edges")
    return (
        labels.join(edge_counts, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("n_nodes"), F.sum("count").alias("n_edges"))
        .filter(n_nodes > 1)
        .withColumn("n_cycles", n_edges - n_nodes + 1)
        .withColumn("density", 2.0 * n_edges / (n_nodes.cast("double") * (n_nodes - 1)))
    )


def page_rollup(labels: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate the listed page count, site count and spam share of each component.

    ``pages`` has a unique ``node_id``, a ``site_id``, and ``is_spam``, null for unreviewed pages.
    """
    site_stats = (
        labels.join(pages, F.col("node") == F.col("node_id"), "left")
        .groupBy("component", "site_id")
        .agg(
            F.count("*").alias("n_nodes"),
            F.count("node_id").alias("n_listed"),
            F.count("is_spam").alias("n_reviewed"),
            F.count_if("is_spam").alias("n_spam"),
        )
    )
    return (
        site_stats.groupBy("component")
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            F.sum("n_listed").alias("n_listed"),
            F.count("site_id").alias("n_sites"),
            F.sum("n_reviewed").alias("n_reviewed"),
            F.try_divide(F.sum("n_spam"), F.sum("n_reviewed")).alias("spam_share"),
        )
        .filter(F.col("n_nodes") > 1)
    )
