import random
from functools import cache, partial
from itertools import pairwise

import pytest

from edgeframe.operators import shortcuts
from edgeframe.operators.paths import shortest_paths
from edgeframe.plans.checkpoints import checkpoint
from edgeframe.plans.settings import BROADCAST_ROWS
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import cycle, make_dirty_graph, grid, path, random_edges
from tests.helpers import create_edge_df, session_settings

# A hub, a grid and a cycle not adjacent to the hub, and pendant trees attached to them.
MIXED_EDGES = (
    make_dirty_graph()
    + random_edges(60, 90, seed=5)
    + [(src + 1000, dst + 1000) for src, dst in grid(3, 4)]
    + cycle([1011, *range(1100, 1104)])
    + path([1102, 1200, 1201, 1202])
    + [(1200, 1210), (400, 1000), (401, 402)]
)


def assert_shortest_paths(spark, edges, pairs, max_rows=None):
    rows = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    requests = literal_table(spark, rows, "request_id long, src long, dst long")
    results = sorted(
        shortest_paths(create_edge_df(spark, edges), requests, max_rows).collect()
    )
    assert [row.request_id for row in results] == list(range(len(pairs)))
    neighbors = brute_force.build_adjacency_lists(edges)
    distances = cache(partial(brute_force.distances, neighbors))
    for (src, dst), (_, hops, path_nodes) in zip(pairs, results):
        assert hops == (None if src is None else distances(src).get(dst))
        if hops is None:
            assert path_nodes is None
        else:
            assert (path_nodes[0], path_nodes[-1], len(path_nodes)) == (
                src,
                dst,
                hops + 1,
            )
            assert all(
                next_node in neighbors[node] for node, next_node in pairwise(path_nodes)
            )


def make_edge_case_requests(edges, count):
    rng = random.Random(0)
    nodes = [*sorted(brute_force.build_adjacency_lists(edges)), None, 123_456]
    pairs = [tuple(rng.choices(nodes, k=2)) for _ in range(count)]
    return [*pairs, *[(1202, 1003)] * 30, (123_456, 123_456), (None, None), (902, 902)]


def test_paths_are_valid_and_shortest(spark):
    assert_shortest_paths(
        spark, MIXED_EDGES, make_edge_case_requests(MIXED_EDGES, 6_000)
    )


@pytest.mark.slow
def test_paths_with_hot_keys_and_without_broadcasts(spark, tiny_limits):
    assert_shortest_paths(
        spark, MIXED_EDGES, make_edge_case_requests(MIXED_EDGES, 300), max_rows=100_000
    )


def test_pendant_trees_are_not_searched(spark, monkeypatch):
    monkeypatch.delattr(shortcuts, "_advanced")
    edges = (
        path(range(60))
        + path([20, *range(100, 130)])
        + [(0, leaf) for leaf in range(-5, 0)]
    )
    assert_shortest_paths(spark, edges, make_edge_case_requests(edges, 200))


def test_no_edges(spark):
    assert_shortest_paths(spark, [], [(1, 1), (1, 2), (None, 1)])


@pytest.fixture
def peak_visits(spark, monkeypatch):
    """Provide a function that verifies dense-graph searches and returns the peak visits per step."""
    edges = sorted(brute_force.to_simple_edges(random_edges(200, 2_500, seed=3)))
    neighbors = brute_force.build_adjacency_lists(edges)
    visit_counts = []
    rows = [(src, dst, len(neighbors[src]), len(neighbors[dst])) for src, dst in edges]
    graph = literal_table(
        spark, rows, "src long, dst long, src_degree long, dst_degree long"
    )
    degree_rows = [(node, len(nbrs)) for node, nbrs in neighbors.items()]
    degrees = literal_table(spark, degree_rows, "node long, degree long")

    def checkpoint_spy(df, **metrics):
        checkpointed = checkpoint(df, **metrics)
        if "parent" in df.columns:
            assert not any(dtype.startswith("array") for _, dtype in df.dtypes)
            visit_counts.append(checkpointed.rows)
        return checkpointed

    def run_searches(index_pairs, max_rows):
        nodes = sorted(neighbors)
        pairs = [(nodes[src], nodes[dst], 99) for src, dst in index_pairs]
        searches = literal_table(spark, pairs, "src long, dst long, to_beat long")
        visit_counts.clear()
        results = sorted(
            shortcuts.find_shortcuts(graph, searches, degrees, max_rows).collect()
        )
        assert [row[:2] for row in results] == sorted(pair[:2] for pair in pairs)
        for src, dst, path_nodes in results:
            hops = brute_force.distances(neighbors, src)[dst]
            assert (path_nodes[0], path_nodes[-1], len(path_nodes)) == (
                src,
                dst,
                hops + 1,
            )
            assert all(
                next_node in neighbors[node] for node, next_node in pairwise(path_nodes)
            )
        return max(visit_counts)

    monkeypatch.setattr(shortcuts, "checkpoint", checkpoint_spy)
    return run_searches


def test_peak_visits_stay_within_max_rows_as_search_count_grows(peak_visits):
    index_pairs = [(i, i + 100) for i in range(100)]
    assert peak_visits(index_pairs[:10], max_rows=4_000) <= 4_000
    assert (
        peak_visits(index_pairs, max_rows=4_000)
        <= 4_000
        < peak_visits(index_pairs, max_rows=10**6)
    )


def test_search_exceeding_max_rows_runs_in_its_own_batch(peak_visits):
    assert 1 < peak_visits([(0, 1), (2, 3)], max_rows=1) <= 2 * 200


def test_searches_with_common_endpoint_share_visited_set(peak_visits):
    all_pairs = [(src, dst) for src in range(20) for dst in range(20) if src != dst]
    assert peak_visits(all_pairs, max_rows=10**6) <= 20 * 200


@pytest.mark.parametrize("broadcast_rows", [750_000, 3])
def test_last_hop_does_not_expand_high_degree_vertices(
    spark, monkeypatch, broadcast_rows
):
    # Three star graphs; only the first two have an edge between their centers.
    edges = [
        (center, center + leaf)
        for center in (0, 1_000, 2_000)
        for leaf in range(1, 300)
    ]
    edges += [(1_000, 0), *path([5, 3_000, 3_001, 3_002])]
    degrees = {
        node: len(nbrs)
        for node, nbrs in brute_force.build_adjacency_lists(edges).items()
    }
    rows = [(src, dst, degrees[src], degrees[dst]) for src, dst in edges]
    expected = {
        (1, 1_001): [1, 0, 1_000, 1_001],
        (1_002, 2): [1_002, 1_000, 0, 2],
        (3_000, 7): [3_000, 5, 0, 7],
        (3_002, 0): [3_002, 3_001, 3_000, 5, 0],
        (1, 2_001): None,
    }
    searches = [
        (*pair, len(path_nodes or range(4))) for pair, path_nodes in expected.items()
    ]
    visit_counts = []

    def checkpoint_spy(df, **metrics):
        checkpointed = checkpoint(df, **metrics)
        visit_counts.append(checkpointed.rows if "parent" in df.columns else 0)
        return checkpointed

    monkeypatch.setattr(shortcuts, "checkpoint", checkpoint_spy)
    with session_settings(spark, {BROADCAST_ROWS: broadcast_rows}):
        actual = shortcuts.find_shortcuts(
            literal_table(
                spark, rows, "src long, dst long, src_degree long, dst_degree long"
            ),
            literal_table(spark, searches, "src long, dst long, to_beat long"),
            literal_table(spark, degrees.items(), "node long, degree long"),
            max_rows=10**6,
        )
    assert {
        (src, dst): path_nodes for src, dst, path_nodes in actual.collect()
    } == expected
    assert max(visit_counts) < 50
