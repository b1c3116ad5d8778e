"""Apply an edge change log to a graph and track its effect on connected components.

``events`` has ``event_id``, ``src``, ``dst``, ``kind`` and ``event_time``. Only ``add`` and
``remove`` events are used, and rows with the same id are duplicates. ``labels`` is a
``(node, component)`` table that includes the roots.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import is_non_loop_edge, canonical_endpoints
from edgeframe.operators.components import label_endpoints, label_vertices, drop_roots
from edgeframe.operators.edges import as_edges, drop_incomplete_edges, vertices
from edgeframe.plans.checkpoints import checkpoint, materialize
from edgeframe.plans.sieve import lookup_with_bloom_filter
from edgeframe.plans.skew import find_hot_keys, find_hubs, lookup


def added_links(events: DataFrame) -> DataFrame:
    """Return the ``add`` events with both endpoints set. Supports streaming DataFrames."""
    return drop_incomplete_edges(events).filter(F.col("kind") == "add")


def event_order(time_col: str = "event_time", id_col: str = "event_id") -> Column:
    """Return a sort key that orders events by time (nulls first), then by position in the log."""
    return F.struct(
        F.col(time_col).alias("event_time"), F.col(id_col).alias("event_id")
    )


def latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest event per edge as ``(src, dst, event_time, event_id, is_present)``."""
    valid_events = drop_incomplete_edges(events).filter(
        F.col("kind").isin("add", "remove")
    )
    edge_state = event_order().withField("is_present", F.col("kind") == "add")
    latest = valid_events.groupBy("src", "dst").agg(F.max(edge_state).alias("latest"))
    return latest.select("src", "dst", "latest.*")


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply materialized ``latest_changes`` to the edges, keeping duplicates of unchanged edges.

    Nearly all unchanged edges avoid a shuffle, which preserves the data locality of neighbours.
    """
    valid_edges = drop_incomplete_edges(edges).select("src", "dst")
    changed_keys = changes.select("src", "dst")
    unchanged = lookup_with_bloom_filter(
        valid_edges, changed_keys, changes.count(), "left_anti"
    )
    return unchanged.unionByName(changes.filter("is_present").select("src", "dst"))


def iter_snapshots(
    edges: DataFrame, events: DataFrame, n_periods: int
) -> Iterator[DataFrame]:
    """Split the log's time range into ``n_periods`` equal periods and yield a snapshot after each.

    Period ends are inclusive and events with a null time belong to the first period, so the last
    snapshot has all events applied. Only the min and max timestamps are collected to the driver.
    """
    if n_periods < 1:
        raise ValueError(f"there must be at least one period, not {n_periods}")
    event_ts = F.unix_micros(F.col("event_time").cast("timestamp"))
    min_ts, max_ts = events.agg(
        F.zeroifnull(F.min(event_ts)), F.zeroifnull(F.max(event_ts))
    ).first()

    def build_snapshot(period: int) -> DataFrame:
        period_end = min_ts + (max_ts - min_ts) * period // n_periods
        snapshot_events = events.filter(event_ts.isNull() | (event_ts <= period_end))
        return apply_changes(edges, materialize(latest_changes(snapshot_events)))

    return map(build_snapshot, range(1, n_periods + 1))


def bridging_links(labels: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the pairs of components directly connected by ``additions``.

    Each row has ``low_component``, ``high_component``, the number of distinct edges between them
    (``n_links``) and the smallest event id among those edges (``first_event_id``).
    """
    distinct_edges = (
        drop_incomplete_edges(additions)
        .groupBy(*canonical_endpoints())
        .agg(F.min("event_id").alias("event_id"))
    )
    labelled = label_endpoints(distinct_edges, labels, find_hubs(additions))
    return (
        as_edges(labelled, "src_component", "dst_component", "event_id")
        .filter(is_non_loop_edge())
        .groupBy(*canonical_endpoints())
        .agg(F.count("*"), F.min("event_id"))
        .toDF("low_component", "high_component", "n_links", "first_event_id")
    )


def relabeled_vertices(labels: DataFrame, additions: DataFrame) -> DataFrame:
    """Return ``(node, old_component, component)`` for vertices added or relabelled by new edges.

    The old edges are not needed: components are computed only over the additions and the edges
    from their endpoints to their old roots. ``old_component`` is null for a new vertex.
    """
    affected_labels = labels.join(vertices(additions), "node")
    root_edges = materialize(as_edges(affected_labels, "node", "component"))
    merged_labels = label_vertices(
        additions.select("src", "dst").unionByName(root_edges)
    )

    new_roots = drop_roots(merged_labels).withColumnRenamed("node", "old_component")
    old_labels = labels.withColumnRenamed("component", "old_component")
    relabelled = lookup(old_labels, new_roots, "old_component")
    new_vertices = merged_labels.join(vertices(root_edges), "node", "left_anti")
    return relabelled.select("node", "old_component", "component").unionByName(
        new_vertices, allowMissingColumns=True
    )


def component_lineage(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Summarize how vertices moved between the components of two snapshots.

    Returns one row per ``(old_component, new_component)`` pair with its ``n_nodes``. A component is
    null if the vertices have no edges in that snapshot. ``is_split`` flags an old component that
    split into several new ones, and ``is_merge`` a new one formed from several old ones.
    """
    old_labels, new_labels = (
        label_vertices(edges.filter(is_non_loop_edge())).withColumnRenamed(
            "component", name
        )
        for edges, name in [(old_edges, "old_component"), (new_edges, "new_component")]
    )
    transitions = checkpoint(
        old_labels.join(new_labels, "node", "full")
        .groupBy("old_component", "new_component")
        .agg(F.count("*").alias("n_nodes"))
    )
    lineage = transitions.frame
    for join_key, flag in [
        ("old_component", "is_split"),
        ("new_component", "is_merge"),
    ]:
        flags = (
            transitions.frame.dropna()
            .groupBy(join_key)
            .agg((F.count("*") > 1).alias(flag))
        )
        hot_keys = find_hot_keys(transitions.frame, join_key, n_rows=transitions.rows)
        lineage = lookup(lineage, flags, join_key, "left", hot_keys).fillna(
            {flag: False}
        )
    return lineage.select(*transitions.frame.columns, "is_split", "is_merge")
