"""Publish a road network as a junction graph for downstream routing and analysis."""

from pyspark.sql import DataFrame

from edgeframe.operators.stretches import assign_stretches, stretch_edges
from edgeframe.plans.checkpoints import temporary_checkpoints
from edgeframe.sources.published import publish


def simplify_network(
    segments: DataFrame, output_path: str, membership_path: str
) -> DataFrame:
    """Publish the stretch edge table and the ``(segment_id, stretch_id)`` membership table."""
    with temporary_checkpoints():
        assigned_segments = assign_stretches(segments)
        publish(assigned_segments.select("segment_id", "stretch_id"), membership_path)
        return publish(stretch_edges(assigned_segments), output_path)
