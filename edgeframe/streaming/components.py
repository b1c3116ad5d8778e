"""Streaming jobs that maintain connected components from link events. Removals are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.functions.times import utc_day_number
from edgeframe.operators.changes import added_links
from edgeframe.plans.checkpoints import Checkpoint
from edgeframe.streaming.base import StreamJob
from edgeframe.streaming.forest import ComponentStore


class IncrementalComponents(StreamJob):
    """Maintain ``(node, component)`` labels for all links added so far, including roots."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._forest = ComponentStore(spark, f"{folder}/forest")
        self._tables += [self._forest.vertices, self._forest.groups]

    def updates(self, stream: DataFrame) -> DataFrame:
        return added_links(stream).select("src", "dst")

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        self._forest.add_edges(batch, batch_id)

    def result(self) -> DataFrame:
        return self._forest.labels()


class DailyComponents(StreamJob):
    """Maintain ``(event_date, component, n_nodes, n_events)`` with a separate graph per UTC day.

    However late a link arrives, it updates only its endpoints' components for its own event date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._forest = ComponentStore(spark, f"{folder}/forest", by=["day"])
        self._tables += [self._forest.vertices, self._forest.groups]
        self._days = self._table(
            "days",
            "event_date date, component long, n_nodes long, n_events long",
            ["event_date", "component"],
            partition_by=["event_date"],
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        valid_links = (
            added_links(stream).filter(is_non_loop_edge()).dropna(subset="event_time")
        )
        day = utc_day_number("event_time").cast("long").alias("day")
        return valid_links.select("event_id", "src", "dst", day).dropDuplicates(
            ["event_id"]
        )

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        changes = self._forest.add_edges(batch, batch_id).withColumnRenamed(
            "n_edges", "n_events"
        )
        event_date = F.date_from_unix_date(F.col("day").cast("int"))
        self._days.merge(changes.withColumn("event_date", event_date), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()
