"""Streaming jobs that maintain edge and vertex tables. Batches upsert without reading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_both_directions
from edgeframe.operators.changes import added_links
from edgeframe.operators.edges import orient_edges
from edgeframe.plans.checkpoints import Checkpoint
from edgeframe.plans.settings import small_file_settings
from edgeframe.sources.edge_lines import parse_lines
from edgeframe.streaming.base import EDGE_SCHEMA, StreamJob

_EDGE_KEYS = ["src", "dst"]


class UndirectedEdges(StreamJob):
    """Count streamed text lines per undirected edge as ``(src, dst, n_lines)``, smaller id first."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = self._table("edges", f"{EDGE_SCHEMA}, n_lines long", _EDGE_KEYS)

    def catch_up(self, stream: DataFrame) -> None:
        with small_file_settings(self.spark):
            super().catch_up(stream)

    def updates(self, stream: DataFrame) -> DataFrame:
        return (
            orient_edges(parse_lines(stream))
            .groupBy(_EDGE_KEYS)
            .agg(F.count("*").alias("n_lines"))
        )

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        self._edges.merge(batch.frame, batch_id)

    def result(self) -> DataFrame:
        return self._edges.read()


class VertexNeighbors(StreamJob):
    """Maintain ``(node, n_neighbors, min_nbr, last_seen)`` over all link add events.

    Each distinct edge has its own state key, so a high-degree vertex's neighbours are never
    collected into a single state value.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._vertices = self._table(
            "vertices",
            "node long, n_neighbors long, min_nbr long, last_seen timestamp",
            ["node"],
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        add_events = added_links(stream)
        # Deduplicate the endpoints so that a self-loop adds one neighbour, not two.
        distinct_endpoints = F.explode(F.array_distinct(F.array(*_EDGE_KEYS))).alias(
            "node"
        )
        neighbor_increments = (
            orient_edges(add_events)
            .dropDuplicates()
            .select(distinct_endpoints, F.lit(1).alias("gain"))
        )
        return (
            add_events.select(explode_both_directions(), "event_time")
            .unionByName(neighbor_increments, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.count("gain").alias("n_neighbors"),
                F.min("nbr").alias("min_nbr"),
                F.max("event_time").alias("last_seen"),
            )
        )

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        self._vertices.merge(batch.frame, batch_id)

    def result(self) -> DataFrame:
        return self._vertices.read()
