"""Bidirectional breadth-first search (BFS) for many vertex pairs, within a row budget.

Each endpoint has one BFS tree, shared by all searches with that endpoint. A search expands the
cheaper of its two trees until they meet. A step only needs a tree's last two layers (the *frontier*
and the layer before it), since no edge leads further back. Each visited vertex stores only its
parent, and paths are reconstructed once, for the searches that succeed.

Most searches fail, and their last layer would be by far their largest, so no tree is expanded for
the last hop that could still yield a shorter path. Instead, the search looks for a *bridge*, an
edge between the two frontiers. Bridges are probed from their lower-degree endpoint, which avoids
enumerating the neighbours of high-degree vertices.

The row count of a step is known in advance from the degrees. Searches run in batches, ordered by
the hash column ``turn``. A batch that would exceed the budget defers its last searches to the next.
"""

import math
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_endpoints
from edgeframe.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    keeps_only_result,
    materialize,
    read_checkpoints,
)
from edgeframe.plans.sieve import KeyBloomFilter, lookup_with_bloom_filter
from edgeframe.plans.skew import (
    HotKeys,
    RepeatedLookup,
    find_hot_keys,
    fits_broadcast,
    lookup,
    lookup_with_size_hint,
)

_ENDS = ["src", "dst"]
_SEARCH = [*_ENDS, "to_beat", "turn"]
_N_TURNS = 2**62
# A search needs at least two start rows, one expanded row and one probe row.
_LEAST_ROWS_PER_SEARCH = 4
# An over-budget batch is reduced to this fraction of what would fit, to leave headroom.
_CUT_SHARE = 0.5
# Both trees of a search expand in the same step if their costs are within this factor.
_EVEN_COSTS = 2
# Estimated number of upward arcs (arcs to a higher-degree neighbour) per vertex.
_UPWARD_ARCS = 4
_JOINS_PER_PLAN = 8


def find_shortcuts(
    edges: DataFrame, searches: DataFrame, degrees: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``(src, dst, shortcut)`` for each distinct pair of different vertices in ``searches``.

    ``shortcut`` is a shortest path of at most the search's ``to_beat`` hops. It is null only if no
    path has fewer than ``to_beat`` hops. ``edges`` are undirected and have a ``src_degree`` and a
    ``dst_degree``. These, like the values in ``degrees``, may be overestimates.
    """
    edge_checkpoint = checkpoint(edges)
    is_upward = F.col("src_degree") <= F.col("dst_degree")
    forward = ["src", "dst", "dst_degree", is_upward]
    backward = ["dst", "src", "src_degree", ~is_upward]
    both_directions = F.stack(F.lit(2), *forward, *backward).alias(
        "node", "nbr", "nbr_degree", "is_upward"
    )
    arcs = edge_checkpoint.frame.select(both_directions)
    turn = F.col("turn")
    queue = materialize(
        searches.withColumn("turn", F.pmod(F.xxhash64(*_ENDS), F.lit(_N_TURNS)))
    )
    max_batch_size = max(1, max_rows // _LEAST_ROWS_PER_SEARCH)
    pending = queue
    batch_size = max_batch_size
    results = []
    hubs = find_hot_keys(arcs, "node", n_rows=2 * edge_checkpoint.rows)
    with RepeatedLookup(arcs, "node", hubs) as by_node:
        while True:
            n_pending, min_turn = pending.agg(
                F.count("*"), F.zeroifnull(F.min(turn))
            ).first()
            range_width = (
                (_N_TURNS - min_turn) * batch_size // max(batch_size, n_pending)
            )
            batch_result = _run_search_batch(
                pending.filter(turn <= min_turn + range_width),
                by_node,
                degrees,
                max_rows,
            )
            results.append(checkpoint(batch_result, last=F.max(turn)))
            if results[-1].rows == n_pending:
                return read_checkpoints(results).drop("turn")
            pending = queue.filter(turn > results[-1].metrics["last"])
            batch_size = min(max_batch_size, 2 * results[-1].rows)


@keeps_only_result
def _run_search_batch(
    searches: DataFrame, by_node: RepeatedLookup, degrees: DataFrame, max_rows: int
) -> DataFrame:
    """Return search results up to the highest ``turn`` that can complete within the row budget."""
    batch = checkpoint(searches)
    origins = batch.frame.select(explode_endpoints()).distinct().join(degrees, "node")
    initial_cols = {
        "origin": F.col("node"),
        "hops": F.lit(0),
        "age": F.lit(0),
        "parent": _null_vertex(),
    }
    layer_history = [checkpoint(origins.withColumns(initial_cols))]
    state_history = []
    turn_cutoff = _N_TURNS
    searches = batch.frame
    n_searches = batch.rows
    n_trees = layer_history[0].rows
    while True:
        states = _compute_search_states(
            _filter_up_to_turn(searches, turn_cutoff),
            n_searches,
            layer_history[-1].frame,
            n_trees,
        )
        state_history.append(checkpoint(states, **_search_state_metrics()))
        searches = state_history[-1].frame.filter("is_open")
        n_searches = state_history[-1].metrics["open"]
        if not n_searches:
            break
        turn_cutoff, trees = _select_within_budget(searches, turn_cutoff, max_rows)
        layer_history.append(checkpoint(_advanced(layer_history[-1], trees, by_node)))
        n_trees = trees.rows

    finished = _filter_up_to_turn(
        read_checkpoints(state_history).filter("NOT is_open"), turn_cutoff
    )
    met = finished.dropna(subset="meeting").select(*_ENDS, "meeting", "meeting")
    met = met.toDF(*_ENDS, "src_last", "dst_last")
    n_met, n_closing, n_probe_nodes, n_probe_arcs = (
        sum(state.metrics[name] for state in state_history)
        for name in ("met", "closing", "listing", "listed")
    )
    n_passes = min(n_closing, max(1, math.ceil(n_probe_arcs / max_rows)))
    for pass_index in range(n_passes):
        closing = finished.filter(
            F.col("is_closing") & (F.col("turn") % n_passes == pass_index)
        )
        bridges = checkpoint(
            _find_frontier_bridges(
                closing, n_closing, n_probe_nodes, layer_history, by_node
            )
        )
        met = met.union(bridges.frame)
        n_met = n_met + bridges.rows
    return finished.select(*_ENDS, "turn").join(
        _reconstruct_paths(met, n_met, layer_history[1:]), _ENDS, "left"
    )


def _search_state_metrics() -> dict[str, Column]:
    """Return metrics counting searches by state, bridge probe vertices and their estimated arcs."""
    n_frontier = F.expr("src_n_outer + dst_n_outer")
    min_cost = F.least("src_cost", "dst_cost")
    n_cheaper_frontier = F.expr("if(src_cost <= dst_cost, src_n_outer, dst_n_outer)")
    probe_counts = {
        "listing": F.when(_should_expand_one_side(), n_cheaper_frontier).otherwise(
            n_frontier
        ),
        "listed": F.least(min_cost, _UPWARD_ARCS * n_frontier),
    }
    return {
        "open": F.count_if("is_open"),
        "met": F.count("meeting"),
        "closing": F.count_if("is_closing"),
        **{
            name: F.zeroifnull(F.sum(F.when(F.col("is_closing"), n_rows)))
            for name, n_rows in probe_counts.items()
        },
    }


def _should_expand_one_side() -> Column:
    """Check that the cheaper frontier has no more arcs than the estimated upward arcs of both."""
    return F.least("src_cost", "dst_cost") <= _UPWARD_ARCS * F.expr(
        "src_n_outer + dst_n_outer"
    )


def _filter_up_to_turn(searches: DataFrame, turn_cutoff: int) -> DataFrame:
    return searches.filter(F.col("turn") <= turn_cutoff)


def _compute_search_states(
    searches: DataFrame, n_searches: int, layers: DataFrame, n_trees: int
) -> DataFrame:
    """Add BFS tree statistics, the ``meeting`` vertex and an ``is_open`` flag to each search.

    A search that can only succeed through a bridge is flagged ``is_closing`` instead of open.
    """
    is_frontier = F.col("age") == 0
    tree_stats = layers.groupBy("origin").agg(
        F.max("hops").alias("radius"),
        F.count("*").alias("n_rim"),
        F.count_if(is_frontier).alias("n_outer"),
        F.sum(F.when(is_frontier, F.col("degree"))).alias("cost"),
    )
    search_stats = searches.select(_SEARCH)
    for endpoint in _ENDS:
        endpoint_stats = tree_stats.toDF(
            endpoint, *[f"{endpoint}_{name}" for name in tree_stats.columns[1:]]
        )
        search_stats = lookup_with_size_hint(
            search_stats, endpoint_stats, n_trees, endpoint
        )

    # When two trees first meet, a shortest path between their roots crosses both frontiers.
    is_src_smaller = F.col("src_n_outer") <= F.col("dst_n_outer")
    sides = F.when(is_src_smaller, F.array(*_ENDS)).otherwise(F.array("dst", "src"))
    probe_sides = search_stats.select(
        *_ENDS, sides[0].alias("origin"), sides[1].alias("other")
    )
    frontier = layers.filter(is_frontier).select("origin", "node")
    if fits_broadcast(probe_sides, n_searches):
        probes = frontier.join(F.broadcast(probe_sides), "origin")
    else:
        probes = lookup(probe_sides, frontier, "origin")
    matches = probes.join(
        layers.withColumnRenamed("origin", "other"), ["other", "node"]
    )
    meeting_nodes = matches.groupBy(_ENDS).agg(
        F.min(F.struct("hops", "node"))["node"].alias("meeting")
    )

    n_remaining_hops = F.col("to_beat") - 1 - F.col("src_radius") - F.col("dst_radius")
    is_unresolved = F.isnull("meeting") & (F.least("src_n_outer", "dst_n_outer") > 0)
    return search_stats.join(meeting_nodes, _ENDS, "left").withColumns(
        {
            "is_open": is_unresolved & (n_remaining_hops > 1),
            "is_closing": is_unresolved & (n_remaining_hops == 1),
        }
    )


def _select_within_budget(
    searches: DataFrame, turn_cutoff: int, max_rows: int
) -> tuple[int, Checkpoint]:
    """Return a ``turn`` cutoff at which the next step fits, and ``(origin, grows)`` up to it."""
    min_cost = F.least("src_cost", "dst_cost")

    def build_side_struct(endpoint: str) -> Column:
        cost = F.col(f"{endpoint}_cost")
        should_expand = (cost <= _EVEN_COSTS * min_cost).alias("grows")
        n_layer_rows = F.col(f"{endpoint}_n_rim").alias("n_rim")
        return F.struct(
            F.col(endpoint).alias("origin"),
            should_expand,
            cost.alias("cost"),
            n_layer_rows,
        )

    # A search's probe rows are bounded by the cost of its cheaper tree; count half per endpoint.
    n_probes = (min_cost / 2).alias("n_probes")
    n_tree_rows = F.col("n_rim") + F.when(F.col("grows"), F.col("cost")).otherwise(0)
    both_sides = F.inline(F.array(*map(build_side_struct, _ENDS)))
    while True:
        sides = _filter_up_to_turn(searches, turn_cutoff).select(
            "turn", n_probes, both_sides
        )
        tree_costs = sides.groupBy("origin").agg(
            F.bool_or("grows").alias("grows"),
            (F.max(n_tree_rows) + F.sum("n_probes")).alias("n_rows"),
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
        )
        trees = checkpoint(
            tree_costs, need=F.sum("n_rows"), first=F.min("first"), last=F.max("last")
        )
        required_rows, min_turn, max_turn = (
            trees.metrics[name] for name in ("need", "first", "last")
        )
        if required_rows <= max_rows or min_turn == max_turn:
            return turn_cutoff, trees
        turn_cutoff = min_turn + int(
            (max_turn - min_turn) * _CUT_SHARE * max_rows / required_rows
        )


def _advanced(
    layers: Checkpoint, trees: Checkpoint, by_node: RepeatedLookup
) -> DataFrame:
    """Return each tree's last two layers after one step. Only new vertices have a ``parent``."""
    active_layers = lookup_with_size_hint(
        layers.frame, trees.frame.select("origin", "grows"), trees.rows, "origin"
    )
    frontier = active_layers.filter("grows AND age = 0").select(
        "origin", "node", "hops"
    )
    age = (F.col("age") + F.col("grows").cast("int")).alias("age")
    visited = active_layers.select(
        "origin", "node", "hops", "degree", age, _null_vertex().alias("parent")
    )
    neighbors = by_node.join(frontier, layers.rows).select(
        "origin", "nbr", F.col("hops") + 1, "nbr_degree", F.lit(0), "node"
    )
    # Existing rows of an expanding tree now have age > 0, so a vertex is new if its max age is 0.
    return (
        visited.union(neighbors)
        .groupBy("origin", "node")
        .agg(
            F.min("hops").alias("hops"),
            F.min("degree").alias("degree"),
            F.max("age").alias("age"),
            F.when(F.max("age") == 0, F.min("parent")).alias("parent"),
        )
        .filter("age < 2")
    )


def _find_frontier_bridges(
    closing: DataFrame,
    n_closing: int,
    n_probe_nodes: int,
    layer_history: list[Checkpoint],
    by_node: RepeatedLookup,
) -> DataFrame:
    """Return ``(src, dst, src_last, dst_last)``: an edge between each search's frontiers, if any.

    A shared tree may have expanded since the search stopped, so its layer is selected by ``hops``.
    """
    visited = layer_history[0].frame.select("origin", "hops", "node")
    if len(layer_history) > 1:
        discovered = read_checkpoints(layer_history[1:]).dropna(subset="parent")
        visited = visited.union(discovered.select(visited.columns))

    src_cols = ["src", "src_radius"]
    dst_cols = ["dst", "dst_radius"]
    both_sides = F.stack(
        F.lit(2), F.lit(True), *src_cols, *dst_cols, F.lit(False), *dst_cols, *src_cols
    )
    sides = closing.select(
        _should_expand_one_side().alias("is_one_sided"),
        (F.col("src_cost") <= F.col("dst_cost")).alias("is_src_cheaper"),
        both_sides.alias("is_src", "origin", "hops", "other", "other_hops"),
    )
    sides = sides.filter("NOT is_one_sided OR is_src = is_src_cheaper").drop(
        "is_src_cheaper"
    )
    if fits_broadcast(sides, 2 * n_closing):
        probe_nodes = visited.join(F.broadcast(sides), ["origin", "hops"])
    else:
        probe_nodes = lookup(sides, visited, ["origin", "hops"])
    one_sided_arcs = by_node.join(probe_nodes.filter("is_one_sided"), n_probe_nodes)
    upward_arcs = by_node.join(
        probe_nodes.filter("NOT is_one_sided"), n_probe_nodes, only="is_upward"
    )

    targets = visited.toDF("other", "other_hops", "nbr")
    n_visited = sum(layers.rows for layers in layer_history)
    matches = lookup_with_bloom_filter(
        one_sided_arcs.unionByName(upward_arcs), targets, n_visited, hot=HotKeys()
    )
    orientation_cols = [
        ("origin", "other"),
        ("other", "origin"),
        ("node", "nbr"),
        ("nbr", "node"),
    ]
    bridges = matches.select(
        [
            F.expr(f"if(is_src, {forward_col}, {backward_col})")
            for forward_col, backward_col in orientation_cols
        ]
    )
    by_search = bridges.toDF(*_ENDS, "src_last", "dst_last").groupBy(_ENDS)
    min_bridge = F.min(F.struct("src_last", "dst_last")).alias("bridge")
    return by_search.agg(min_bridge).select(*_ENDS, "bridge.*")


def _reconstruct_paths(
    met: DataFrame, n_met: int, layer_history: list[Checkpoint]
) -> DataFrame:
    """Return ``(src, dst, shortcut)`` by following parent pointers from each side's last vertex."""
    both_sides = F.stack(
        F.lit(2), "src", F.array("src_last"), "dst", F.array("dst_last")
    )
    partial_paths = met.select(*_ENDS, both_sides.alias("origin", "trail"))
    path = F.col("trail")
    origin_filter = KeyBloomFilter(met.select(explode_endpoints()), 2 * n_met)
    for steps in batched(reversed(layer_history), _JOINS_PER_PLAN):
        for step in steps:
            partial_paths = partial_paths.withColumn("node", path[0])
            parents = step.frame.select("origin", "node", "parent").dropna()
            if not fits_broadcast(parents, step.rows):
                parents = origin_filter.passing(parents, ["origin"])
            hot_keys = find_hot_keys(partial_paths, "origin", "node", n_rows=2 * n_met)
            extended_path = F.array_compact(
                F.array_prepend(path, F.col("parent"))
            ).alias("trail")
            partial_paths = lookup(
                partial_paths, parents, ["origin", "node"], "left", hot_keys
            )
            partial_paths = partial_paths.select(*_ENDS, "origin", extended_path)
        partial_paths = materialize(partial_paths)

    src_path, dst_path = (
        F.max(F.when(F.col("origin") == F.col(endpoint), path)) for endpoint in _ENDS
    )
    return partial_paths.groupBy(_ENDS).agg(
        F.array_union(src_path, F.reverse(dst_path)).alias("shortcut")
    )


def _null_vertex() -> Column:
    return F.when(F.lit(False), F.col("node"))
