"""Estimate the component count and the giant component's share of vertices by sampling.

The values ``1 / size`` sum to one over each component's vertices, so summing them over a random
sample estimates the component count (Chazelle et al., "Approximating the Minimum Spanning Tree
Weight in Sublinear Time", 2005). Breadth-first searches from all sampled vertices advance together,
with one edge scan per hop, and merge when they overlap. The largest search is paused to avoid
traversing a giant component.

Search state is a ``(node, search, is_open)`` table, and the driver collects only one row of totals
per scan. The edges are not shuffled as long as the frontier is small enough to broadcast.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_both_directions, is_non_loop_edge
from edgeframe.operators.components import label_vertices
from edgeframe.operators.contraction import get_merge_task_count
from edgeframe.operators.edges import as_edges
from edgeframe.plans.checkpoints import (
    checkpoint,
    keeps_only_result,
    temporary_checkpoints,
)
from edgeframe.plans.skew import lookup_with_size_hint
from edgeframe.sources.tables import literal_table

# Error tolerance for the component count: a relative term plus a per-vertex term.
_COUNT_ERROR, _COUNT_ERROR_PER_VERTEX = 0.1, 0.001
_SHARE_ERROR = 0.03
_STANDARD_ERRORS = 3.3
# Restart with a higher sampling rate if the searches neither finish nor merge in this many scans.
_SCANS_PER_SAMPLE, _SAMPLE_GROWTH = 12, 16


def estimate_component_stats(edges: DataFrame, n_starts: int = 40_000) -> DataFrame:
    """Return one row with estimated ``n_components`` and ``giant_share``, excluding singletons.

    Searches start from about ``n_starts`` vertices and run until the count is within 10% plus 0.1%
    of the vertex count and the share is within 0.03, each at three or more standard errors. Smaller
    graphs are sampled in full, giving exact results after one scan. Results are deterministic, and
    empty input returns zeros.
    """
    if n_starts < 1:
        raise ValueError(f"the searches need at least one start, not {n_starts}")
    hashed = edges.filter(is_non_loop_edge()).select(
        [F.xxhash64(end).alias(end) for end in ("src", "dst")]
    )
    entries = hashed.select(explode_both_directions())
    (n_nodes,) = entries.agg(F.approx_count_distinct("node")).first()
    rate = min(1.0, n_starts / max(n_nodes, 1))
    while not (estimates := _explore(entries, rate)):
        rate = min(1.0, rate * _SAMPLE_GROWTH)
    return literal_table(
        edges.sparkSession, [estimates], "n_components long, giant_share double"
    )


def _explore(entries: DataFrame, rate: float) -> tuple[int, float] | None:
    """Estimate the count and share at sampling rate ``rate``, or return None if not converged."""
    is_sampled = F.col("node") / 2.0**64 + 0.5 <= rate
    seeds = entries.filter(is_sampled).select("node").distinct()
    with temporary_checkpoints():
        initial = checkpoint(
            seeds.withColumns({"search": F.col("node"), "is_open": F.lit(True)})
        )
        visited, frontier_size, is_due = initial.frame, initial.rows, F.col("is_open")
        for _ in range(_SCANS_PER_SAMPLE):
            visited = _expand_searches(visited, is_due, frontier_size, entries)
            totals = _aggregate_search_totals(visited, is_sampled)
            if (
                estimates := _estimate_if_converged(totals, rate)
            ) or totals.n_open == totals.n_resting:
                return estimates
            frontier_size = totals.n_open - totals.n_resting
            is_due = F.col("is_open") & (F.col("search") != totals.largest)
    return None


@keeps_only_result
def _expand_searches(
    visited: DataFrame, is_due: Column, n_due: int, entries: DataFrame
) -> DataFrame:
    """Expand the ``is_due`` vertices by one hop, mark them closed, and merge overlapping searches.

    Connected components are computed only over the reached vertices and their search ids, so the
    many vertices of the paused largest search are at most relabeled.
    """
    frontier = visited.filter(is_due).select("node", "search")
    reached = checkpoint(
        as_edges(
            lookup_with_size_hint(entries, frontier, n_due, "node"), "nbr", "search"
        )
    )
    memberships = as_edges(visited, "node", "search")
    overlaps = lookup_with_size_hint(
        memberships, reached.frame.select("src"), reached.rows, "src", "left_semi"
    )
    n_tasks = get_merge_task_count(entries.sparkSession, reached.rows)
    merged = label_vertices(reached.frame.union(overlaps).coalesce(n_tasks))

    # Each reached row yields up to three ids: the vertex, its new search and its existing search.
    search_mapping = merged.toDF("search", "merged")
    relabeled = lookup_with_size_hint(
        visited, search_mapping, 3 * reached.rows, "search", "left"
    )
    existing = relabeled.select(
        "node", F.coalesce("merged", "search"), F.col("is_open") & ~is_due
    )
    combined = existing.union(merged.select("*", F.lit(True))).toDF(
        "node", "search", "is_open"
    )
    return combined.groupBy("node", "search").agg(
        F.bool_and("is_open").alias("is_open")
    )


def _aggregate_search_totals(visited: DataFrame, is_sampled: Column) -> Row:
    n_starts = F.col("n_starts")
    size = F.col("size")
    is_open = F.col("n_open") > 0
    searches = visited.groupBy("search").agg(
        F.count_if(is_sampled).alias("n_starts"),
        F.count("*").alias("size"),
        F.count_if("is_open").alias("n_open"),
    )
    largest = F.max(F.struct(n_starts, "search", "n_open"))
    aggregations = {
        "n_starts": F.sum(n_starts),
        "n_open": F.sum("n_open"),
        "largest": largest["search"],
        "n_resting": largest["n_open"],
        "starts_in_largest": largest["n_starts"],
        "starts_in_open": F.sum(F.when(is_open, n_starts)),
        "closed_weight": F.sum(F.when(~is_open, n_starts / size)),
        "open_weight": F.sum(F.when(is_open, n_starts / size)),
        "squared_weight": F.sum(n_starts / size / size),
    }
    return searches.agg(
        *[F.zeroifnull(x).alias(name) for name, x in aggregations.items()]
    ).first()


def _estimate_if_converged(totals: Row, rate: float) -> tuple[int, float] | None:
    """Return midpoint estimates if open-search margin plus sampling error is within tolerance."""
    n_starts = max(totals.n_starts, 1)
    # An open search may belong to a component of any size, and all may belong to the same one.
    min_count = totals.closed_weight / rate
    count_margin = totals.open_weight / rate / 2
    min_share = totals.starts_in_largest / n_starts
    share_margin = max(0, totals.starts_in_open / n_starts - min_share) / 2

    count_sampling_error = (
        _STANDARD_ERRORS * math.sqrt((1 - rate) * totals.squared_weight) / rate
    )
    share_sampling_error = _STANDARD_ERRORS * math.sqrt((1 - rate) / n_starts) / 2
    tolerance = _COUNT_ERROR * min_count + _COUNT_ERROR_PER_VERTEX * n_starts / rate
    if (
        count_margin + count_sampling_error > tolerance
        or share_margin + share_sampling_error > _SHARE_ERROR
    ):
        return None
    return (
        max(round(min_count + count_margin), min(totals.n_starts, 1)),
        min_share + share_margin,
    )
