"""Persistent edge tables that are repaired or updated in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import reversed_endpoints
from edgeframe.operators.changes import event_order, latest_changes
from edgeframe.operators.edges import distinct_edges, one_way_edges
from edgeframe.plans.checkpoints import materialize, temporary_checkpoints
from edgeframe.sources.versioned import KeyedTable

_KEY = ["src", "dst"]


class SymmetricEdgeTable:
    """A table that should contain both directions of every edge."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, "src long, dst long, is_added boolean", _KEY
        )

    def load(self, edges: DataFrame) -> None:
        """Overwrite the table with the deduplicated ``edges``."""
        self._table.replace(distinct_edges(edges).withColumn("is_added", F.lit(False)))

    def repair(self) -> int:
        """Insert missing reverse edges, flagged ``is_added``, and return their count."""
        missing_edges = one_way_edges(self._table.read()).select(reversed_endpoints())
        return self._table.merge(missing_edges.withColumn("is_added", F.lit(True)))

    def edges(self) -> DataFrame:
        return self._table.read()


class LinkTable:
    """Directed links maintained from a change log of ``add`` and ``remove`` events.

    Each link stores the last event applied to it, and only a newer event can overwrite it. Removed
    links are kept as tombstones so that a late-arriving older add cannot restore them. Merges are
    therefore idempotent and independent of arrival order and batching.
    """

    _SCHEMA = (
        "src long, dst long, event_time timestamp, event_id long, is_present boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self._SCHEMA, _KEY)

    def load(self, edges: DataFrame) -> None:
        """Overwrite the table with the deduplicated ``edges``."""
        defaults = {
            "event_time": F.lit(None),
            "event_id": F.lit(None),
            "is_present": F.lit(True),
        }
        self._table.replace(distinct_edges(edges).withColumns(defaults))

    def merge(self, events: DataFrame) -> int:
        """Apply one batch of events and return the number of link records that changed."""
        with temporary_checkpoints():
            changes = materialize(latest_changes(events))
            existing = self._table.rows_for(changes).select(
                *_KEY, event_order().alias("decided")
            )
            is_newer = F.col("decided").isNull() | (event_order() > F.col("decided"))
            return self._table.merge(
                changes.join(existing, _KEY, "left").filter(is_newer)
            )

    def merge_log(self, events: DataFrame, n_batches: int) -> None:
        """Apply a log in ``n_batches`` equal ``logged_at`` intervals, each committed separately."""
        logged_micros = F.unix_micros("logged_at")
        min_micros, max_micros = events.agg(
            F.min(logged_micros), F.max(logged_micros)
        ).first()
        if min_micros is None:
            return
        span = (max_micros - min_micros) // n_batches + 1
        for start in range(min_micros, max_micros + 1, span):
            bounds = [
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + span - 1)
            ]
            self.merge(events.filter(F.col("logged_at").between(*bounds)))

    def links(self) -> DataFrame:
        """Return active links as ``(src, dst, last_event_id)``; the id is null without an event."""
        active_links = self._table.read().filter("is_present")
        return active_links.select(*_KEY, F.col("event_id").alias("last_event_id"))
