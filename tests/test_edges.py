from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from edgeframe.operators import adjacency, diagnosis, edges
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import TOY_EDGES, to_string_ids, make_dirty_graph
from tests.helpers import bag, create_edge_df

DIRTY_EDGES = make_dirty_graph()
NON_NULL_EDGES = brute_force.drop_null_edges(DIRTY_EDGES)
REVERSED_EDGES = [(dst, src) for src, dst in NON_NULL_EDGES]
ORIENTED_EDGES = [(min(edge), max(edge)) for edge in NON_NULL_EDGES]
NEIGHBORS = brute_force.build_adjacency_lists(DIRTY_EDGES)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (edges.edge_count, [(len(NON_NULL_EDGES),)]),
        (edges.reverse_edges, REVERSED_EDGES),
        (edges.orient_edges, ORIENTED_EDGES),
        (edges.symmetrize_edges, NON_NULL_EDGES + REVERSED_EDGES),
        (edges.distinct_edges, set(NON_NULL_EDGES)),
        (edges.to_undirected, set(ORIENTED_EDGES)),
        (edges.simple_edges, brute_force.to_simple_edges(DIRTY_EDGES)),
        (
            edges.mutual_edges,
            brute_force.to_simple_edges(set(NON_NULL_EDGES) & set(REVERSED_EDGES)),
        ),
        (
            edges.missing_reverse_edges,
            [edge for edge in REVERSED_EDGES if edge not in NON_NULL_EDGES],
        ),
        (
            adjacency.sorted_neighbor_lists,
            [(node, sorted(nbrs)) for node, nbrs in NEIGHBORS.items()],
        ),
        (
            adjacency.sorted_neighbor_sets,
            [(node, sorted({*nbrs})) for node, nbrs in NEIGHBORS.items()],
        ),
        (
            adjacency.min_neighbor,
            [(node, min(nbrs)) for node, nbrs in NEIGHBORS.items()],
        ),
        (
            adjacency.active_vertices,
            [(n, min(nbrs)) for n, nbrs in NEIGHBORS.items() if min(nbrs) < n],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_operators_on_dirty_graph(spark, operator, expected):
    assert bag(operator(create_edge_df(spark, DIRTY_EDGES))) == bag(expected)


def test_require_complete_raises_on_null_endpoints(spark):
    assert bag(edges.require_complete(create_edge_df(spark, TOY_EDGES))) == bag(
        TOY_EDGES
    )
    with pytest.raises(SparkRuntimeException, match="null end"):
        edges.to_undirected(
            edges.require_complete(create_edge_df(spark, DIRTY_EDGES))
        ).collect()


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (TOY_EDGES, (6, 6, "undirected_once")),
        ([(1, 2), (2, 1)], (2, 0, "undirected_both")),
        ([(1, 2), (1, 2), (2, 1), (3, 4), (3, 4)], (5, 2, "directed")),
        ([*TOY_EDGES, (1, 1)], (7, 6, "directed")),
        ([(1, None)], (0, 0, "undirected_once")),
    ],
)
def test_graph_nature(spark, pairs, expected):
    assert bag(diagnosis.graph_nature(create_edge_df(spark, pairs))) == bag([expected])


def test_graph_nature_classifies_each_group_independently(spark):
    rows = [(1, 1, 2), (2, 2, 1), (3, 1, 2), (3, 2, 1), (4, None, 1)]
    graphs = literal_table(spark, rows, "owner long, src long, dst long")
    assert bag(diagnosis.graph_nature(graphs, by=["owner"])) == bag(
        [
            (1, 1, 1, "undirected_once"),
            (2, 1, 1, "undirected_once"),
            (3, 2, 0, "undirected_both"),
            (4, 0, 0, "undirected_once"),
        ]
    )


def test_adjacency_lists_preserve_duplicates(spark):
    rows = adjacency.adjacency_lists(create_edge_df(spark, DIRTY_EDGES)).collect()
    assert {row.node: (Counter(row.neighbors), row.n_entries) for row in rows} == {
        node: (Counter(neighbors), len(neighbors))
        for node, neighbors in NEIGHBORS.items()
    }


@pytest.mark.parametrize(
    "pairs", [DIRTY_EDGES, to_string_ids(DIRTY_EDGES)], ids=["numbers", "text"]
)
def test_ranked_neighbors(spark, any_limits, pairs):
    expected = [
        (node, nbr, position)
        for node, neighbors in brute_force.build_adjacency_lists(pairs).items()
        for position, nbr in enumerate(sorted(neighbors), start=1)
    ]
    assert bag(adjacency.ranked_neighbors(create_edge_df(spark, pairs))) == bag(
        expected
    )


def test_neighbor_chunks_match_slices_of_sorted_lists(spark, tiny_limits):
    expected = [
        (node, start // 7 + 1, sorted(neighbors)[start : start + 7])
        for node, neighbors in NEIGHBORS.items()
        for start in range(0, len(neighbors), 7)
    ]
    assert bag(
        adjacency.neighbor_chunks(create_edge_df(spark, DIRTY_EDGES), chunk_size=7)
    ) == bag(expected)
