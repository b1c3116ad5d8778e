"""Export a graph's edges by component for downstream jobs."""

from pyspark.sql import DataFrame

from edgeframe.operators.components import label_vertices, with_component_sizes
from edgeframe.operators.edges import distinct_edges
from edgeframe.operators.labeling import (
    assign_shards,
    giant_component_edges,
    label_edges,
)
from edgeframe.plans.checkpoints import materialize, temporary_checkpoints
from edgeframe.plans.skew import lookup
from edgeframe.sources.published import publish


def export_giant_component(edges: DataFrame, output: str) -> DataFrame:
    """Publish the distinct directed edges of the largest component."""
    with temporary_checkpoints():
        component_edges = giant_component_edges(
            edges.select("src", "dst"), label_vertices(edges)
        )
        return publish(distinct_edges(materialize(component_edges)), output)


def export_labelled_edges(edges: DataFrame, output: str) -> DataFrame:
    """Publish every edge row with its ``component`` and that component's ``n_nodes``."""
    return publish(
        label_edges(edges, with_component_sizes(label_vertices(edges))), output
    )


def export_shards(edges: DataFrame, output: str, n_shards: int) -> DataFrame:
    """Publish edges in ``shard=N`` partitions of whole components; return the shard assignment.

    Multiple tasks write to each partition, so a giant component does not skew a single task.
    """
    labels = label_vertices(edges)
    assignment = materialize(assign_shards(edges, labels, n_shards))
    vertex_shards = lookup(labels, assignment.select("component", "shard"), "component")
    publish(label_edges(edges, vertex_shards), output, partition_by=["shard"])
    return assignment
