"""A persistent component mapping, updated incrementally as edges are added and removed."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators.changes import relabeled_vertices
from edgeframe.operators.components import label_vertices
from edgeframe.operators.edges import vertices
from edgeframe.plans.checkpoints import checkpoint, materialize, temporary_checkpoints
from edgeframe.plans.skew import lookup
from edgeframe.sources.versioned import KeyedTable

# Above this fraction of affected vertices, a full recompute is cheaper than filtering their edges.
_FULL_RELABEL_FRACTION = 0.5


class MappingTable:
    """Table of ``(node, component)`` for every vertex with an edge, including roots."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, "node long, component long", ["node"])

    def labels(self) -> DataFrame:
        return self._table.read()

    def load(self, edges: DataFrame) -> None:
        """Overwrite the mapping with a full recompute from ``edges``."""
        with temporary_checkpoints():
            self._table.replace(label_vertices(edges))

    def add_edges(self, new_edges: DataFrame, version: int | None = None) -> DataFrame:
        """Apply new edges incrementally, without reading the existing ones.

        Returns ``(node, old_component, component)`` for the upserted rows, so reapplying the same
        edges returns no rows.
        """
        updates = materialize(
            relabeled_vertices(self._table.read(before=version), new_edges)
        )
        self._table.merge(updates, version)
        return updates

    def refresh(self, edges: DataFrame, changed_edges: DataFrame) -> int:
        """Sync the mapping with ``edges``, the graph after ``changed_edges`` were added or removed.

        A removal can split a component, which can only be detected from its edges. Affected
        components are therefore recomputed, and the diff is merged as inserts, updates and
        deletes. Returns the number of changed rows.
        """
        with temporary_checkpoints():
            existing = self._table.read()
            endpoints = vertices(changed_edges)
            affected_components = (
                self._table.rows_for(endpoints).select("component").distinct()
            )
            stale = checkpoint(
                lookup(existing, affected_components, "component", "left_semi")
            )
            if stale.rows > _FULL_RELABEL_FRACTION * existing.count():
                return self._table.revise(existing, label_vertices(edges))
            affected_vertices = (
                stale.frame.select("node").union(endpoints).distinct().toDF("src")
            )
            affected_edges = lookup(edges, affected_vertices, "src", "left_semi")
            return self._table.revise(stale.frame, label_vertices(affected_edges))
