"""Profile an edge table's contents and storage convention before a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    has_both_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from edgeframe.operators.edges import direction_counts, vertices
from edgeframe.plans.checkpoints import checkpoint


def graph_nature(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_edges``, ``n_missing_reverse`` and ``nature``, overall or per ``by`` group.

    Both counts include duplicates. A single reverse edge matches every duplicate of an edge, and a
    self-loop is its own reverse. A graph whose rows all have a null endpoint is reported as empty.
    """
    pair_counts = direction_counts(edges, by).select(*by, *symmetry_count_columns())
    if by:
        incomplete_keys = edges.filter(~has_both_endpoints()).select(*by)
        pair_counts = pair_counts.unionByName(incomplete_keys, allowMissingColumns=True)
    return classify_directedness(pair_counts, by)


def symmetry_count_columns() -> list[Column]:
    """Return the ``n_edges`` and ``n_missing_reverse`` columns for a ``direction_counts`` row."""
    n_rows = F.col("n_forward") + F.col("n_backward")
    is_one_way = is_non_loop_edge() & (F.least("n_forward", "n_backward") == 0)
    n_missing = F.when(is_one_way, n_rows).otherwise(0)
    return [n_rows.alias("n_edges"), n_missing.alias("n_missing_reverse")]


def classify_directedness(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the per-pair counts and classify the edge storage convention.

    The result is ``undirected_once`` if no edge has a reverse, ``undirected_both`` if every edge
    does, and ``directed`` otherwise. This describes storage, not semantics: a directed tree is
    classified as ``undirected_once``.
    """
    n_missing = F.col("n_missing_reverse")
    directedness = (
        F.when(n_missing == F.col("n_edges"), "undirected_once")
        .when(n_missing == 0, "undirected_both")
        .otherwise("directed")
    )
    totals = pair_counts.groupBy(*by).agg(*_sum_columns("n_edges", "n_missing_reverse"))
    return totals.withColumn("nature", directedness)


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a single-row profile of the edge table.

    It has exact counts of rows, incomplete rows, self-loops, duplicates, vertices and pairs.
    """
    # Group incomplete rows under a (null, null) key so that one scan produces all counts.
    min_endpoint, max_endpoint = (
        F.when(has_both_endpoints(), endpoint) for endpoint in canonical_endpoints()
    )
    pair_counts = edges.groupBy(
        min_endpoint.alias("src"), max_endpoint.alias("dst")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("src") > F.col("dst")).alias("n_backward"),
    )
    n_rows = F.col("n_rows")
    is_mutual = F.col("n_backward").between(1, n_rows - 1)
    metric_exprs = {
        "n_rows": n_rows,
        "n_incomplete": F.when(~has_both_endpoints(), n_rows),
        "n_self_loops": F.when(~is_non_loop_edge(), n_rows),
        "n_repeats": F.when(
            has_both_endpoints(), n_rows - F.when(is_mutual, 2).otherwise(1)
        ),
        "n_undirected": has_both_endpoints().cast("int"),
        "n_mutual": is_mutual.cast("int"),
    }
    checkpointed = checkpoint(
        pair_counts, **{name: F.sum(expr) for name, expr in metric_exprs.items()}
    )
    totals = [
        F.lit(checkpointed.metrics[name] or 0).cast("long").alias(name)
        for name in metric_exprs
    ]
    return vertices(checkpointed.frame).agg(
        *totals[:4], F.count("*").alias("n_nodes"), *totals[4:]
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's out-, in- and undirected degree, ignoring duplicates and self-loops."""
    pair_directions = direction_counts(edges).select(
        "src",
        "dst",
        (is_non_loop_edge() & (F.col("n_forward") > 0)).alias("up"),
        (F.col("n_backward") > 0).alias("down"),
    )
    stacked_endpoints = F.stack(F.lit(2), "src", "up", "down", "dst", "down", "up")
    return (
        pair_directions.select(stacked_endpoints.alias("node", "outgoing", "incoming"))
        .groupBy("node")
        .agg(
            F.count_if("outgoing").alias("out_degree"),
            F.count_if("incoming").alias("in_degree"),
            F.count_if(F.col("outgoing") | F.col("incoming")).alias("degree"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in names]
