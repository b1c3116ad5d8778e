import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgeframe.functions.ends import explode_both_directions
from edgeframe.operators import estimates, outlook
from edgeframe.operators.outlook import estimate_component_stats
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import EDGE_CASE_ROWS, path
from tests.helpers import bag, create_edge_df


def make_skewed_graph():
    """Build a graph with power-law degrees, two hubs, and some small isolated components."""
    rng = random.Random(0)
    pairs = [
        (rng.randrange(4_000), int(rng.paretovariate(0.3)) % 4_000)
        for _ in range(9_000)
    ]
    pairs += [(rng.randrange(4_000), rng.choice([-1, -2])) for _ in range(4_000)]
    return (
        pairs + [(node, node + 1) for node in range(5_000, 5_400, 2)] + EDGE_CASE_ROWS
    )


PAIRS = make_skewed_graph()
NEIGHBORS = brute_force.build_adjacency_lists(PAIRS)


@pytest.fixture(scope="module")
def edges(spark):
    return create_edge_df(spark, PAIRS)


def test_graph_size(edges):
    size = estimates.approx_graph_size(edges).first()
    non_null_edges = brute_force.drop_null_edges(PAIRS)
    assert size.n_edges == len(non_null_edges)
    assert size.approx_nodes == pytest.approx(len(NEIGHBORS), rel=0.05)
    assert size.approx_undirected == pytest.approx(
        len(set(map(frozenset, non_null_edges))), rel=0.05
    )


def test_degree_quantiles(edges):
    degrees = sorted(map(len, NEIGHBORS.values()))
    rows = sorted(estimates.degree_quantiles(edges, [500, 900, 990, 999]).collect())
    assert [row.per_mille for row in rows] == [500, 900, 990, 999]
    for per_mille, degree in rows:
        target_rank, tolerance = (
            len(degrees) * per_mille / 1000,
            0.0005 * len(degrees) + 1,
        )
        assert degree in [
            d
            for rank, d in enumerate(degrees, 1)
            if abs(rank - target_rank) <= tolerance
        ]


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_heavy_vertices(edges, share):
    counts = Counter({node: len(neighbors) for node, neighbors in NEIGHBORS.items()})
    threshold = share * counts.total()
    reported = dict(estimates.approx_heavy_vertices(edges, share).collect())
    assert {
        node for node, count in counts.items() if count >= threshold
    } <= reported.keys()
    for node, estimate in reported.items():
        assert counts[node] >= threshold / 2
        assert abs(estimate - counts[node]) <= threshold / 2


def test_heavy_vertices_when_cardinality_exceeds_sketch_capacity(spark):
    # Vertex -1 accounts for exactly 0.1% of the endpoints, and -2 for just under half of that.
    dst = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 ELSE id + 1 END AS dst"
    edges = spark.range(0, 500_000, numPartitions=5).selectExpr("id AS src", dst)
    ((node, estimate),) = estimates.approx_heavy_vertices(edges, 0.001).collect()
    assert (node, estimate) == (-1, pytest.approx(1_000, abs=200))


def test_component_stats_are_exact_for_fully_sampled_graph(edges, any_limits):
    n_nodes, n_components, largest_size = brute_force.compute_component_stats(PAIRS)
    assert estimate_component_stats(edges).first() == (
        n_components,
        pytest.approx(largest_size / n_nodes),
    )


def make_graph_with_giant_component(giant_size: int):
    """Build a tree whose low-ID vertices are hubs, plus disjoint paths of two to nine vertices."""
    rng = random.Random(1)
    giant_edges = [
        (node, int(node * rng.random() ** 4)) for node in range(1, giant_size)
    ]
    starts = range(-100_000, 0, 10)
    return giant_edges + [
        edge
        for start in starts
        for edge in path(range(start, start + rng.randint(2, 9)))
    ]


def assert_close(actual, pairs):
    n_nodes, n_components, largest_size = brute_force.compute_component_stats(pairs)
    assert (
        abs(actual.n_components - n_components) <= 0.1 * n_components + 0.001 * n_nodes
    )
    assert actual.giant_share == pytest.approx(largest_size / n_nodes, abs=0.03)


@pytest.fixture
def sample_rates(monkeypatch):
    """Record the fraction of vertices in each seed sample used to estimate component stats."""
    rates, explore = [], outlook._explore
    monkeypatch.setattr(
        outlook, "_explore", lambda *args: rates.append(args[1]) or explore(*args)
    )
    return rates


@pytest.mark.parametrize("n_in_giant", [0, 100_000])
def test_sampled_stats_are_accurate_with_or_without_giant_component(
    spark, sample_rates, n_in_giant
):
    pairs = make_graph_with_giant_component(n_in_giant)
    assert_close(
        estimate_component_stats(create_edge_df(spark, pairs), n_starts=10_000).first(),
        pairs,
    )
    assert max(sample_rates) < 0.25


def test_merge_input_excludes_untouched_vertices_of_paused_search(spark, monkeypatch):
    label_vertices = outlook.label_vertices
    merge_sizes = []
    monkeypatch.setattr(
        outlook,
        "label_vertices",
        lambda df: merge_sizes.append(df.count()) or label_vertices(df),
    )
    # The active search reaches the large paused search and a new vertex whose ID labels both.
    giant_rows = [(node, 0, node % 2 == 1) for node in range(5_000)]
    schema = "node long, search long, is_open boolean"
    visited = literal_table(spark, [*giant_rows, (-1, -1, True)], schema)
    entries = create_edge_df(spark, [(-1, 7), (-1, -9), (7, 9_000)]).select(
        explode_both_directions()
    )
    expanded = outlook._expand_searches(visited, F.col("search") == -1, 1, entries)
    relabeled = [(node, -9, is_open) for node, _, is_open in giant_rows]
    assert bag(expanded) == bag([*relabeled, (-1, -9, False), (-9, -9, True)])
    assert merge_sizes == [3]


def test_sample_rate_increases_when_searches_do_not_converge(
    spark, monkeypatch, sample_rates
):
    monkeypatch.setattr(outlook, "_SCANS_PER_SAMPLE", 2)
    two_paths = path(range(1_500)) + path(range(2_000, 3_500))
    assert_close(
        estimate_component_stats(create_edge_df(spark, two_paths), n_starts=50).first(),
        two_paths,
    )
    assert len(sample_rates) > 1 and sample_rates == sorted(sample_rates)


def test_component_stats_are_zero_with_only_self_loops(spark):
    assert estimate_component_stats(
        create_edge_df(spark, [(1, 1), (None, 2)])
    ).first() == (0, 0.0)


def test_two_hop_reach(edges, any_limits):
    neighborhoods = {node: {node, *neighbors} for node, neighbors in NEIGHBORS.items()}
    rows = estimates.approx_two_hop_reach(edges).collect()
    assert {row.node: row.reach_1 for row in rows} == {
        n: len(nodes) for n, nodes in neighborhoods.items()
    }
    n_close = 0
    for node, reach_1, estimate in rows:
        expected = len(
            set().union(*(neighborhoods[nbr] for nbr in neighborhoods[node]))
        )
        assert reach_1 <= estimate == pytest.approx(expected, rel=0.3, abs=5)
        n_close += abs(estimate - expected) <= max(0.1 * expected, 2)
    assert n_close >= 0.95 * len(rows)
