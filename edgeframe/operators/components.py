"""Connected components, ignoring edge direction.

A component's id is its smallest vertex, the *root*. Ids may be numbers, strings or structs of
them. ``by`` lists grouping columns that split a table into separate graphs, all labelled in one
run. These functions run their Spark jobs eagerly and return DataFrames that are cheap to reuse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.contraction import (
    MAX_LEVELS,
    contract,
    get_component_sizes,
    get_vertex_labels,
)
from edgeframe.plans.checkpoints import keeps_only_result, materialize
from edgeframe.plans.skew import HotKeys, lookup, lookup_ends


def connected_components(
    edges: DataFrame,
    *,
    by: Sequence[str] = (),
    include_roots: bool = False,
    max_iterations: int = MAX_LEVELS,
) -> DataFrame:
    """Return ``(node, component)`` for each vertex, omitting roots unless ``include_roots`` is set.

    A vertex with only self-loops counts as a root. Raises ``NotConvergedError`` instead of
    returning a partial mapping.
    """
    labels = label_vertices(edges, by=by, max_iterations=max_iterations)
    return labels if include_roots else drop_roots(labels)


def label_vertices(
    edges: DataFrame, *, by: Sequence[str] = (), max_iterations: int = MAX_LEVELS
) -> DataFrame:
    """Return ``(node, component)`` for every vertex on an edge; roots map to themselves."""
    levels = contract(_qualify_node_ids(edges, by), max_levels=max_iterations)
    labels = get_vertex_labels(levels)
    if by:
        group_cols = [F.col("node")[name].alias(name) for name in by]
        labels = labels.select(
            *group_cols, *[F.col(name)["_id"].alias(name) for name in labels.columns]
        )
    if len(levels) > 1:
        labels = materialize(labels)
        for level in levels:
            level.drop()
    return labels


@keeps_only_result
def component_sizes(edges: DataFrame) -> DataFrame:
    """Return ``(component, n_nodes)`` for components of two or more vertices, counting the root.

    Cheaper than labelling: counts are aggregated per group without labelling individual vertices.
    """
    return get_component_sizes(
        contract(_qualify_node_ids(edges.filter(is_non_loop_edge()), ()))
    )


def drop_roots(labels: DataFrame) -> DataFrame:
    """Drop the rows that map a vertex to itself."""
    return labels.filter(F.col("node") != F.col("component"))


def count_component_nodes(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(component, n_nodes)`` for a mapping that includes its roots."""
    return labels.groupBy(*by, "component").agg(F.count("*").alias("n_nodes"))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add each component's ``n_nodes`` to a materialized mapping that includes its roots."""
    return lookup(labels, count_component_nodes(labels), "component").select(
        *labels.columns, "n_nodes"
    )


def with_isolated_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop for each ``node`` row so that isolated vertices are labelled too."""
    self_loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    return edges.select("src", "dst").unionByName(self_loops)


def label_endpoints(
    edges: DataFrame, labels: DataFrame, hubs: HotKeys | None = None
) -> DataFrame:
    """Add ``src_component`` and ``dst_component``, defaulting to the vertex id if unlabelled."""
    return lookup_ends(
        edges, labels.select("node", "component"), "left", hubs
    ).withColumns(
        {
            f"{endpoint}_component": F.coalesce(f"{endpoint}_component", endpoint)
            for endpoint in ("src", "dst")
        }
    )


def _qualify_node_ids(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop edges with null keys, cast ids to a common type and make them unique across graphs."""
    id_type = edges.select(F.coalesce("src", "dst")).schema[0].dataType
    endpoints = {name: F.col(name).cast(id_type) for name in ("src", "dst")}
    if by:
        endpoints = {
            name: F.struct(column.alias("_id"), *by)
            for name, column in endpoints.items()
        }
    valid_edges = edges.dropna(subset=["src", "dst", *by])
    return valid_edges.select(
        [column.alias(name) for name, column in endpoints.items()]
    )
