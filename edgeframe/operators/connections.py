"""Find when pairs of vertices first became connected, for any number of pairs at once.

The added edge that first connects two vertices is the latest edge on their path in the minimum
spanning forest weighted by time. Borůvka's algorithm builds that forest in a logarithmic number of
levels: each component selects its earliest incident edge and merges along it. The result is the
latest edge selected by any component containing either vertex before the two are merged (King, "A
Simpler Minimum Spanning Tree Verification Algorithm", 1997). Requests are therefore updated at each
level, with no path traversal.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import (
    explode_endpoints,
    has_both_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from edgeframe.operators.changes import event_order
from edgeframe.operators.components import label_endpoints, label_vertices
from edgeframe.operators.edges import as_edges, drop_incomplete_edges
from edgeframe.plans.checkpoints import checkpoint, keeps_only_result, materialize
from edgeframe.plans.skew import find_hubs, lookup_ends


@keeps_only_result
def connection_times(
    labels: DataFrame, additions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``(request_id, status, event_id, connected_at)`` per ``(request_id, src, dst)`` row.

    ``labels`` is the initial graph's component mapping, including roots. ``additions`` are edges
    ordered by ``event_time`` and then ``event_id``; those with a null time are ignored. The status
    is ``incomplete`` if an endpoint is null, ``before`` if the initial graph connects the
    endpoints, ``joined`` if an added edge connects them (identified by ``event_id`` and
    ``connected_at``), and ``never`` otherwise.
    """
    valid_additions = drop_incomplete_edges(additions).dropna(subset="event_time")
    links = _earliest_cross_component_links(
        valid_additions.select("src", "dst", event_order().alias("event")), labels
    )
    null_event = F.lit(None).cast(links.schema["event"].dataType)
    initial_requests = _to_component_edges(
        label_endpoints(requests, labels), "request_id"
    ).withColumn("event", null_event)
    levels = [checkpoint(initial_requests, apart=F.count_if(is_non_loop_edge()))]
    while levels[-1].metrics["apart"]:
        links = materialize(links)
        min_edges = materialize(
            links.select(
                explode_endpoints(), F.struct("event", "src", "dst").alias("pick")
            )
            .groupBy("node")
            .agg(F.min("pick").alias("pick"))
        )
        merged_labels = label_vertices(min_edges.select("pick.*"))
        merge_events = materialize(
            min_edges.select("node", "pick.event").join(merged_labels, "node")
        )
        pending_requests = levels[-1].frame.filter(is_non_loop_edge())
        # A component with no incident edge can never merge, so its requests get a null endpoint.
        relabelled = lookup_ends(
            pending_requests,
            merge_events,
            "left",
            find_hubs(pending_requests, levels[-1].metrics["apart"]),
        )
        with_latest_event = relabelled.withColumn(
            "event", F.greatest("event", "src_event", "dst_event")
        )
        next_requests = _to_component_edges(with_latest_event, "request_id", "event")
        levels.append(checkpoint(next_requests, apart=F.count_if(is_non_loop_edge())))
        links = _earliest_cross_component_links(links, merged_labels)

    def select_resolved(
        level: DataFrame, connected_status: str, fallback_status: str
    ) -> DataFrame:
        event = F.when(has_both_endpoints(), F.col("event"))
        return level.filter(~is_non_loop_edge().eqNullSafe(True)).select(
            "request_id",
            F.when(has_both_endpoints(), connected_status)
            .otherwise(fallback_status)
            .alias("status"),
            event["event_id"].alias("event_id"),
            event["event_time"].alias("connected_at"),
        )

    level_results = [
        select_resolved(level.frame, "joined", "never") for level in levels[1:]
    ]
    return reduce(
        DataFrame.union,
        level_results,
        select_resolved(levels[0].frame, "before", "incomplete"),
    )


def _to_component_edges(labelled: DataFrame, *extra_cols: str) -> DataFrame:
    return as_edges(labelled, "src_component", "dst_component", *extra_cols)


def _earliest_cross_component_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the earliest edge between each pair of components."""
    cut_edges = _to_component_edges(label_endpoints(links, labels), "event").filter(
        is_non_loop_edge()
    )
    return cut_edges.groupBy(*canonical_endpoints()).agg(F.min("event").alias("event"))
