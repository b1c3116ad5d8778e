import random
from collections import Counter

import pytest

from edgeframe.operators import bow_tie, pieces, traversal
from edgeframe.operators.bow_tie import bow_tie_regions
from edgeframe.operators.communities import communities
from edgeframe.operators.cores import k_core_components
from edgeframe.operators.cuts import bridge_edges, cut_vertices
from edgeframe.operators.derived import bipartite_components
from edgeframe.operators.layers import dependency_layers, longest_paths
from edgeframe.operators.lightest import minimum_spanning_forest
from edgeframe.operators.strong import strong_components
from edgeframe.operators.traversal import diameter_bounds, hops_from, spanning_forest
from edgeframe.plans.settings import BLOCK_ROWS, PIECE_ROWS
from edgeframe.plans.skew import HotKeys, RepeatedLookup
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import (
    EDGE_CASE_ROWS,
    to_string_ids,
    clique,
    cycle,
    make_dirty_graph,
    grid,
    path,
    random_edges,
)
from tests.helpers import bag, create_edge_df, session_settings

# Cycles that share vertices and edges, with trees attached to them.
CYCLIC_EDGES = (
    random_edges(70, 80, seed=3)
    + cycle(range(500, 509))
    + cycle([504, 520, 521, 522])
    + path([521, 530, 531])
    + clique(range(531, 535))
    + [(spoke, 500) for spoke in range(540, 570)]
    + [(540, 541), (550, 569)]
    + EDGE_CASE_ROWS
)


def test_hops_from_breaks_ties_by_smallest_source_id(spark, any_limits):
    pairs = make_dirty_graph() + path(range(474, 510))
    sources = [
        400,
        401,
        401,
        700,
        902,
        123_456,
        *[src for src, _ in random_edges(120, 5, 0)],
    ]
    neighbors = brute_force.build_adjacency_lists(pairs)
    nearest_by_node = {}
    for source in sources:
        for node, hops in brute_force.distances(neighbors, source).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, source)), (hops, source)
            )
    sources_df = literal_table(spark, [(source,) for source in sources], "node long")
    hops_df = hops_from(create_edge_df(spark, pairs), sources_df).select(
        "node", "hops", "origin"
    )
    assert bag(hops_df) == bag(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_spanning_forest_handles_long_path(spark):
    forest_df = spanning_forest(create_edge_df(spark, path(range(4_000))))
    assert bag(forest_df) == bag(
        (node, 0, node, node - 1 if node else None) for node in range(4_000)
    )


@pytest.mark.parametrize(
    "pairs", [path(range(3_000)), grid(8, 300)], ids=["path", "grid"]
)
def test_deep_partitioned_graph_converges_in_few_iterations(spark, monkeypatch, pairs):
    original_better_entries = traversal._better_entries
    calls = []

    def better_entries_spy(*args):
        calls.append(args)
        return original_better_entries(*args)

    monkeypatch.setattr(traversal, "_better_entries", better_entries_spy)
    with session_settings(spark, {PIECE_ROWS: 4_000, BLOCK_ROWS: 2_500}):
        forest_df = spanning_forest(create_edge_df(spark, pairs))
    neighbors = brute_force.build_adjacency_lists(pairs)
    hops = brute_force.distances(neighbors, 0)
    assert bag(forest_df) == bag(
        (
            node,
            0,
            depth,
            min(
                (neighbor for neighbor in neighbors[node] if hops[neighbor] < depth),
                default=None,
            ),
        )
        for node, depth in hops.items()
    )
    assert 1 < len(calls) <= 15


def test_diameter_bounds_hold(spark):
    neighbors = brute_force.build_adjacency_lists(
        brute_force.drop_nulls_and_self_loops(CYCLIC_EDGES)
    )
    diameters = Counter()
    for node, root in brute_force.labels(
        brute_force.drop_nulls_and_self_loops(CYCLIC_EDGES)
    ).items():
        diameters[root] = max(
            diameters[root], *brute_force.distances(neighbors, node).values()
        )
    rows = diameter_bounds(create_edge_df(spark, CYCLIC_EDGES)).collect()
    assert {row.component: row.n_nodes for row in rows} == brute_force.sizes(
        CYCLIC_EDGES
    )
    for root, n_nodes, lower_bound, upper_bound in rows:
        assert (
            1
            <= lower_bound
            <= diameters[root]
            <= upper_bound
            <= min(2 * lower_bound, n_nodes - 1)
        )


def test_strong_components(spark, any_limits):
    # In addition to the giant component, include a long cycle and a long directed chain of triangles.
    triangles = [
        edge
        for start in range(1_000, 1_060, 3)
        for edge in cycle(range(start, start + 3))
    ]
    pairs = (
        random_edges(60, 150, 5) + cycle(range(600, 650)) + triangles + EDGE_CASE_ROWS
    )
    pairs += path(range(1_000, 1_060, 3)) + [(649, 1_000)]
    labels = brute_force.label_strong_components(pairs)
    sizes = Counter(labels.values())
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert bag(strong_components(create_edge_df(spark, pairs))) == bag(expected)


def test_forward_backward_search_waits_for_slower_direction(spark):
    # The backward search reaches all spokes in one hop; the forward search needs three.
    spokes = range(10, 30)
    pairs = (
        path([0, 1, 2])
        + [(2, spoke) for spoke in spokes]
        + [(spoke, 0) for spoke in spokes]
    )
    reachable_df = traversal.find_mutually_reachable(
        create_edge_df(spark, pairs + [(0, 50), (51, 0)]), 0, HotKeys()
    )
    assert bag(reachable_df) == bag((node, 0) for node in [0, 1, 2, *spokes])


BOW_TIE_EDGES = (
    cycle([1, 2, 3])
    + cycle([60, 61, 62])
    + path([10, 11, 1])
    + path([3, 20, 21])
    + path([10, 30, 31, 21])
    + [(11, 40), (41, 20), (50, 40), (63, 63), (None, 64)]
)


def test_bow_tie_regions(spark):
    regions = {
        "core": [1, 2, 3],
        "in": [10, 11],
        "out": [20, 21],
        "tube": [30, 31],
        "tendril": [40, 41],
        "attached": [50],
        "disconnected": [60, 61, 62, 63],
    }
    expected = [(node, region) for region, nodes in regions.items() for node in nodes]
    assert bag(bow_tie_regions(create_edge_df(spark, BOW_TIE_EDGES))) == bag(expected)


def test_bow_tie_with_string_ids_and_long_paths_skips_bfs(spark, monkeypatch):
    pairs = (
        BOW_TIE_EDGES
        + cycle([1, *range(400, 500)])
        + random_edges(150, 170, 4)
        + EDGE_CASE_ROWS
    )
    pairs += path([*range(1_000, 1_500), 1]) + path([1_200, *range(3_000, 3_500), 21])
    expected = brute_force.classify_bow_tie_regions(to_string_ids(pairs))
    assert len(set(expected.values())) == 7
    monkeypatch.delattr(bow_tie, "breadth_first")
    assert bag(bow_tie_regions(create_edge_df(spark, to_string_ids(pairs)))) == bag(
        expected.items()
    )


@pytest.mark.parametrize("crowded", [10, 70], ids=["at_the_core", "disconnected"])
def test_bow_tie_handles_subgraph_exceeding_task_row_limit(spark, crowded):
    pairs = (
        BOW_TIE_EDGES
        + [(80, 2), (2, 81), (82, 81)]
        + [(leaf, crowded) for leaf in range(100, 200)]
    )
    with session_settings(spark, {PIECE_ROWS: 80}):
        regions_df = bow_tie_regions(create_edge_df(spark, pairs))
    assert bag(regions_df) == bag(brute_force.classify_bow_tie_regions(pairs).items())


@pytest.mark.parametrize("others", [[], [(2, 3)]], ids=["alone", "beside_an_arc"])
def test_bow_tie_handles_isolated_core_vertex(spark, others):
    pairs = [(1, 1), *others]
    assert bag(bow_tie_regions(create_edge_df(spark, pairs))) == bag(
        brute_force.classify_bow_tie_regions(pairs).items()
    )


def compute_topological_layers(edges) -> Counter:
    layers = Counter()
    while edges_to_relax := [
        (src, dst) for src, dst in edges if layers[dst] <= layers[src]
    ]:
        layers |= Counter({dst: layers[src] + 1 for src, dst in edges_to_relax})
    return layers


def test_dependency_layers_are_computed_per_group(spark):
    graphs = {1: CYCLIC_EDGES, 2: random_edges(50, 70, 2), 3: [(1, 1)]}
    expected = []
    for owner, pairs in graphs.items():
        labels = brute_force.label_strong_components(pairs)
        layers = compute_topological_layers(
            brute_force.drop_nulls_and_self_loops(
                (labels.get(a), labels.get(b)) for a, b in pairs
            )
        )
        expected += [
            (owner, node, label, layers[label]) for node, label in labels.items()
        ]
    rows = [(owner, *pair) for owner, pairs in graphs.items() for pair in pairs]
    edges_df = literal_table(spark, rows, "owner long, src long, dst long")
    assert bag(dependency_layers(edges_df, by=["owner"])) == bag(expected)


def test_longest_paths_across_graph_partitions(spark):
    pairs = path(range(300)) + [(node, node + 3) for node in range(0, 300, 2)]
    with session_settings(spark, {PIECE_ROWS: 300}):
        lengths_df = longest_paths(create_edge_df(spark, pairs))
    assert bag(lengths_df) == bag([(0, 0), *compute_topological_layers(pairs).items()])


def test_minimum_spanning_forest(spark, any_limits):
    rng = random.Random(1)
    pairs = make_dirty_graph() + random_edges(100, 200, 7)
    weighted_edges = [
        (i, *pair, rng.choice([None, -1, 0, 5, 5, 5, 9]))
        for i, pair in enumerate(pairs)
    ]
    edges_df = literal_table(
        spark, weighted_edges, "id long, src long, dst long, length int"
    )
    forest_df = minimum_spanning_forest(edges_df, weight="length", edge_id="id")
    assert bag(forest_df) == bag(
        brute_force.compute_minimum_spanning_forest(weighted_edges)
    )


def test_k_core(spark, any_limits):
    # K-core peeling removes the triangle strip from both ends, one vertex at a time.
    triangle_strip = path(range(600, 612)) + [
        (node, node + 2) for node in range(600, 610)
    ]
    pairs = CYCLIC_EDGES + random_edges(40, 100, 9) + triangle_strip
    assert bag(k_core_components(create_edge_df(spark, pairs), 3)) == bag(
        brute_force.compute_k_core(pairs, 3)
    )


def test_long_k_core_cascade_passes_exact_row_count_to_join(spark, monkeypatch):
    original_join = RepeatedLookup.join

    def join_with_row_count_check(self, table, n_table_rows, how):
        assert table.count() == n_table_rows
        return original_join(self, table, n_table_rows, how)

    monkeypatch.setattr(RepeatedLookup, "join", join_with_row_count_check)
    pairs = (
        clique(range(5))
        + path(range(3, 600))
        + [(node, node + 2) for node in range(3, 598)]
    )
    assert bag(k_core_components(create_edge_df(spark, pairs), 3)) == bag(
        brute_force.compute_k_core(pairs, 3)
    )


def test_bridge_edges_with_string_ids(spark, tiny_limits):
    pairs = to_string_ids(CYCLIC_EDGES)
    assert bag(bridge_edges(create_edge_df(spark, pairs))) == bag(
        brute_force.find_bridges(pairs)
    )


def test_cut_vertices(spark, tiny_limits):
    assert bag(cut_vertices(create_edge_df(spark, CYCLIC_EDGES))) == bag(
        brute_force.find_cut_vertices(CYCLIC_EDGES)
    )


@pytest.mark.slow
def test_cut_vertices_and_bridges_with_deep_spanning_tree(spark):
    pairs = path(range(300)) + [
        (10, 140),
        (140, 150),
        (148, 290),
        (20, 400),
        (400, 401),
    ]
    pairs += path(range(1_000, 1_300))
    assert bag(cut_vertices(create_edge_df(spark, pairs))) == bag(
        brute_force.find_cut_vertices(pairs)
    )
    assert bag(bridge_edges(create_edge_df(spark, pairs))) == bag(
        brute_force.find_bridges(pairs)
    )


def test_bipartite_components(spark, any_limits):
    pairs = (
        CYCLIC_EDGES + cycle(range(800, 810)) + cycle(range(820, 829)) + [(800, 800)]
    )
    neighbors = brute_force.build_adjacency_lists(
        brute_force.drop_nulls_and_self_loops(pairs)
    )
    expected = []
    for root, n_nodes in brute_force.sizes(pairs).items():
        hops = brute_force.distances(neighbors, root)
        is_bipartite = all(
            hops[node] != hops[neighbor]
            for node in hops
            for neighbor in neighbors[node]
        )
        n_even = sum(distance % 2 == 0 for distance in hops.values())
        expected.append((root, n_nodes, is_bipartite, n_even if is_bipartite else None))
    rows = [(1, *pair) for pair in pairs] + [(2, 820, 821)]
    edges_df = literal_table(spark, rows, "owner long, src long, dst long")
    assert bag(bipartite_components(edges_df, by=["owner"])) == bag(
        [(1, *row) for row in expected] + [(2, 820, 2, True, 1)]
    )


def test_communities_recover_planted_cliques_despite_high_degree_vertex(
    spark, tiny_limits
):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    pairs = [edge for members in cliques for edge in clique(members)]
    pairs += (
        cycle(range(0, 48, 8))
        + [(99, node) for node in range(1, 48, 2)]
        + EDGE_CASE_ROWS
    )
    rows = communities(create_edge_df(spark, pairs)).collect()
    labels = {row.node: row.community for row in rows}

    planted_labels = brute_force.labels(pairs) | {
        node: members[0] for members in cliques for node in members
    }
    planted_modularity = brute_force.modularity(pairs, planted_labels)
    assert brute_force.modularity(pairs, labels) >= 0.95 * planted_modularity
    intra_community_edges = [
        (a, b)
        for a, b in brute_force.drop_nulls_and_self_loops(pairs)
        if labels[a] == labels[b]
    ]
    assert (
        brute_force.labels(intra_community_edges + [(node, node) for node in labels])
        == labels
    )
    assert (
        labels.keys()
        == brute_force.build_adjacency_lists(
            brute_force.drop_nulls_and_self_loops(pairs)
        ).keys()
    )
    assert {row.community: row.n_nodes for row in rows} == Counter(labels.values())


def test_bow_tie_filters_intra_core_edges_before_endpoint_lookup(spark, monkeypatch):
    lookup_row_counts = []
    original_lookup_ends = pieces.lookup_ends

    def lookup_ends_spy(edges_df, *args):
        lookup_row_counts.append(edges_df.count())
        return original_lookup_ends(edges_df, *args)

    monkeypatch.setattr(pieces, "lookup_ends", lookup_ends_spy)
    core = [1, *range(100, 140)]
    pairs = BOW_TIE_EDGES + [(src, dst) for src in core for dst in core]
    assert bag(bow_tie_regions(create_edge_df(spark, pairs))) == bag(
        brute_force.classify_bow_tie_regions(pairs).items()
    )
    assert len(lookup_row_counts) == 2 and max(lookup_row_counts) < len(pairs) / 10
