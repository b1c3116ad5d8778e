"""Streaming jobs that monitor a growing graph for symmetry, new edges and unreciprocated links.

A streaming aggregation emits a key's current value but not its previous one. Each query therefore
emits the incoming rows alongside the aggregate, and the batch handler computes the delta.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    is_non_loop_edge,
    canonical_endpoints,
    reversed_endpoints,
)
from edgeframe.functions.times import MICROS_PER_HOUR, period_number
from edgeframe.operators.changes import added_links
from edgeframe.operators.diagnosis import classify_directedness, symmetry_count_columns
from edgeframe.operators.edges import (
    drop_incomplete_edges,
    direction_counts,
    orient_edges,
)
from edgeframe.plans.checkpoints import Checkpoint
from edgeframe.plans.skew import find_hot_keys, lookup
from edgeframe.sources.tables import literal_table
from edgeframe.sources.versioned import DELETED_COLUMN, CommitLog
from edgeframe.streaming.base import EDGE_SCHEMA, StreamJob, edge_stream

_EDGE_KEYS = ["src", "dst"]
_EDGE_HOUR_KEYS = [*_EDGE_KEYS, "hour"]
_MIN_HOUR_SENTINEL = -(2**62)


class SymmetryMonitor(StreamJob):
    """Publish the ``graph_nature`` of all edges streamed so far after each batch.

    Totals are updated incrementally: for each vertex pair in the batch, its previous contribution
    is retracted and its current one is added.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._diagnoses = CommitLog(spark, f"{folder}/diagnosis")

    def updates(self, stream: DataFrame) -> DataFrame:
        incoming_edges = drop_incomplete_edges(stream).select(_EDGE_KEYS)
        return direction_counts(stream).unionByName(
            incoming_edges, allowMissingColumns=True
        )

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        current_counts = batch.frame.dropna()
        count_columns = ["n_forward", "n_backward"]
        batch_counts = direction_counts(batch.frame.filter(F.isnull("n_forward")))
        signed_counts = current_counts.union(
            batch_counts.select(*_EDGE_KEYS, *[-F.col(name) for name in count_columns])
        )
        previous_counts = signed_counts.groupBy(_EDGE_KEYS).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        retractions = previous_counts.select(
            [-column for column in symmetry_count_columns()]
        )
        deltas = current_counts.select(symmetry_count_columns()).union(retractions)
        partial_counts = self._diagnosis(batch_id).drop("nature").union(deltas)
        self._diagnoses.write(classify_directedness(partial_counts), version=batch_id)

    def result(self) -> DataFrame:
        return self._diagnosis()

    def _diagnosis(self, before_version: int | None = None) -> DataFrame:
        if commits := self._diagnoses.commits(before_version):
            return commits[-1].frame
        empty_counts = literal_table(
            self.spark, [], "n_edges long, n_missing_reverse long"
        )
        return classify_directedness(empty_counts)


class NewEdgesPerHour(StreamJob):
    """Maintain ``(hour_start, n_new_edges)`` from link events for undirected edges not in ``graph``.

    Each edge is counted once, in the UTC hour of its earliest add event, so a late event can move
    it to an earlier hour. The state per edge is the set of hours in which it was added. The first
    batch seeds the state with the edges of ``graph``, using a sentinel that precedes all real
    hours. Later batches do not read them again.
    """

    def __init__(self, spark: SparkSession, folder: str, graph: DataFrame):
        super().__init__(spark, folder)
        self._graph = graph
        self._hours = self._table(
            "hours", "hour_start timestamp, n_new_edges long", ["hour_start"]
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        hour = period_number("event_time", MICROS_PER_HOUR).alias("hour")
        add_events = (
            added_links(stream)
            .dropna(subset="event_time")
            .select(*canonical_endpoints(), hour)
        )
        baseline_edges = orient_edges(self._graph).select(
            [F.col(key).cast("long") for key in _EDGE_KEYS]
        )
        baseline_commit = CommitLog(self.spark, f"{self.folder}/graph").write(
            baseline_edges, version=0
        )
        baseline_stream = edge_stream(self.spark, baseline_commit.folder).withColumn(
            "hour", F.lit(_MIN_HOUR_SENTINEL)
        )
        edge_hours = (
            add_events.union(baseline_stream)
            .groupBy(_EDGE_KEYS)
            .agg(F.collect_set("hour").alias("hours"))
        )
        new_edge_hours = edge_hours.filter(
            ~F.array_contains("hours", _MIN_HOUR_SENTINEL)
        )
        return new_edge_hours.unionByName(
            add_events.dropDuplicates(), allowMissingColumns=True
        )

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        hours = F.max("hours")
        earliest_hours = batch.frame.groupBy(_EDGE_KEYS).agg(
            F.array_min(hours).alias("now"),
            F.array_min(F.array_except(hours, F.collect_set("hour"))).alias("was"),
        )
        edge_deltas = F.stack(F.lit(2), "now", F.lit(1), "was", F.lit(-1)).alias(
            "hour", "step"
        )
        hourly_deltas = (
            earliest_hours.select(edge_deltas)
            .dropna()
            .groupBy(
                F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start")
            )
            .agg(F.sum("step").alias("n_new_edges"))
            .filter("n_new_edges <> 0")
        )
        counts = self._hours.combined_with(hourly_deltas, batch_id, n_new_edges=F.sum)
        self._hours.merge(
            counts.withColumn(DELETED_COLUMN, F.col("n_new_edges") == 0), batch_id
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class UnreciprocatedLinks(StreamJob):
    """Track link add events whose reverse link is not added within an hour before or after.

    This avoids a self-join of the events, which would be quadratic for a hot key. Instead, each
    link has one state row per clock hour recording which event times are reciprocated: those up to
    ``until``, set by the latest earlier reverse event, and those from ``since``, set by the
    earliest later one. Events outside both ranges are flagged. A late reverse event retracts any
    number of flags with a single row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        flag_schema = f"event_id long, {EDGE_SCHEMA}, event_time timestamp, hour long"
        bounds_schema = f"{EDGE_SCHEMA}, hour long, until long, since long"
        self._flags = self._table("flags", flag_schema, ["event_id"])
        self._answers = self._table("answers", bounds_schema, _EDGE_HOUR_KEYS)

    def updates(self, stream: DataFrame) -> DataFrame:
        valid_events = (
            added_links(stream).filter(is_non_loop_edge()).dropna(subset="event_time")
        )
        hour = period_number("event_time", MICROS_PER_HOUR).alias("hour")
        add_events = valid_events.select(*_EDGE_KEYS, hour, "event_id", "event_time")
        event_micros = F.unix_micros("event_time")
        hour_offset = F.col("shift")
        # An add event can reciprocate its reverse link in the same hour or either adjacent hour.
        bounds = add_events.withColumn("shift", F.explode(F.lit([-1, 0, 1]))).select(
            *reversed_endpoints(),
            (F.col("hour") + hour_offset).alias("hour"),
            F.when(hour_offset >= 0, event_micros + MICROS_PER_HOUR).alias("until"),
            F.when(hour_offset <= 0, event_micros - MICROS_PER_HOUR).alias("since"),
        )
        hourly_state = (
            bounds.unionByName(add_events, allowMissingColumns=True)
            .groupBy(_EDGE_HOUR_KEYS)
            .agg(F.max("until"), F.min("since"), F.count("event_time"))
            .toDF(*bounds.columns, "n_adds")
        )
        return hourly_state.filter("n_adds > 0").unionByName(
            add_events, allowMissingColumns=True
        )

    def apply_batch(self, batch: Checkpoint, batch_id: int) -> None:
        is_add_event = F.isnull("n_adds")
        add_events = (
            batch.frame.filter(is_add_event)
            .select(*_EDGE_HOUR_KEYS, "event_id", "event_time")
            .distinct()
        )
        hourly_state = batch.frame.filter(~is_add_event).select(
            *_EDGE_HOUR_KEYS, "until", "since"
        )
        bounds = hourly_state.dropna(how="all", subset=["until", "since"])
        self._flags.merge(
            _find_unreciprocated_links(add_events, bounds, batch.rows), batch_id
        )
        self._answers.merge(bounds, batch_id)

    def result(self) -> DataFrame:
        unreciprocated = _find_unreciprocated_links(
            self._flags.read(), self._answers.read()
        )
        return unreciprocated.select("event_id", *_EDGE_KEYS, "event_time")


def _find_unreciprocated_links(
    add_events: DataFrame, bounds: DataFrame, n_events: int | None = None
) -> DataFrame:
    event_micros = F.unix_micros("event_time")
    hot_keys = find_hot_keys(add_events, *_EDGE_HOUR_KEYS, n_rows=n_events)
    is_reciprocated = (event_micros <= F.col("until")) | (
        event_micros >= F.col("since")
    )
    return lookup(add_events, bounds, _EDGE_HOUR_KEYS, "left", hot_keys).filter(
        ~is_reciprocated.eqNullSafe(True)
    )
