import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeframe.errors import NotConvergedError
from edgeframe.operators.components import (
    component_sizes,
    connected_components,
    label_vertices,
)
from edgeframe.operators.contraction import (
    contract,
    get_component_sizes,
    get_vertex_labels,
)
from edgeframe.plans.settings import BLOCK_ROWS
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import TOY_EDGES, to_string_ids, make_dirty_graph, path, random_edges
from tests.helpers import bag, create_edge_df, session_settings


def test_roots_are_excluded_unless_requested(spark):
    edges = create_edge_df(spark, [*TOY_EDGES, (9, 9)])
    mapping = [(2, 1), (3, 1), (4, 1), (5, 1), (7, 6), (8, 6)]
    assert bag(connected_components(edges)) == bag(mapping)
    with_roots = connected_components(edges, include_roots=True)
    assert bag(with_roots) == bag([*mapping, (1, 1), (6, 6), (9, 9)])


@pytest.mark.parametrize("pairs", [[], [(5, 5)], [(1, None)]])
def test_mapping_is_empty_for_empty_self_loop_or_null_input(spark, pairs):
    assert connected_components(create_edge_df(spark, pairs)).collect() == []
    assert component_sizes(create_edge_df(spark, pairs)).collect() == []


@pytest.mark.parametrize(
    "pairs",
    [make_dirty_graph(), to_string_ids(make_dirty_graph())],
    ids=["numbers", "text"],
)
def test_dirty_graph_matches_brute_force(spark, any_limits, pairs):
    edges = create_edge_df(spark, pairs)
    assert bag(label_vertices(edges)) == bag(brute_force.labels(pairs).items())
    assert bag(component_sizes(edges)) == bag(brute_force.sizes(pairs).items())


@pytest.mark.slow
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    pairs=st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=15, max_size=50
    ),
    block_rows=st.integers(2, 12),
)
def test_mapping_is_independent_of_block_boundaries(spark, pairs, block_rows):
    with_reverse_edges = pairs + [(dst, src) for src, dst in pairs[::2]]
    with session_settings(spark, {BLOCK_ROWS: block_rows}):
        mapping = connected_components(create_edge_df(spark, with_reverse_edges))
    assert bag(mapping) == bag(brute_force.mapping(pairs))


def test_connected_components_is_idempotent(spark, tiny_limits):
    mapping = brute_force.mapping(make_dirty_graph())
    assert bag(connected_components(create_edge_df(spark, mapping))) == bag(mapping)


def test_long_ascending_paths_shrink_geometrically(spark, tiny_limits):
    pairs = path(range(3_000)) + path(range(5_000, 5_100))
    random.Random(0).shuffle(pairs)
    levels = contract(create_edge_df(spark, pairs))
    open_counts = [level.metrics["open"] for level in levels]
    assert open_counts == sorted(open_counts, reverse=True)
    assert len(levels) <= 2 * math.log2(len(pairs))
    assert bag(get_vertex_labels(levels)) == bag(brute_force.labels(pairs).items())
    assert bag(get_component_sizes(levels)) == bag([(0, 3_000), (5_000, 100)])


def test_hub_is_reduced_to_one_row_per_block_before_first_shuffle(spark, tiny_limits):
    first_level = contract(
        create_edge_df(spark, [(spoke, 5_000) for spoke in range(1_000)])
    )[0]
    assert (
        first_level.frame.filter("member = 5000").count()
        == first_level.metrics["blocks"]
        < 100
    )


def test_components_are_computed_independently_per_group(spark, tiny_limits):
    graphs = {
        "a": random_edges(60, 50, 1),
        "b": random_edges(60, 70, 1)[50:],
        "": [(1, None)],
    }
    rows = [(name, *edge) for name, pairs in graphs.items() for edge in pairs]
    edges = literal_table(spark, rows, "owner string, src long, dst long")
    expected = [
        (name, *row) for name in graphs for row in brute_force.mapping(graphs[name])
    ]
    assert bag(connected_components(edges, by=["owner"])) == bag(expected)


def test_int_and_long_endpoints_share_id_space(spark):
    edges = literal_table(spark, [(1, 2**40), (2, 1)], "src int, dst long")
    assert bag(connected_components(edges)) == bag([(2, 1), (2**40, 1)])


def test_raises_when_not_converged(spark, tiny_limits):
    with pytest.raises(NotConvergedError):
        connected_components(
            create_edge_df(spark, make_dirty_graph()), max_iterations=1
        )


@pytest.mark.parametrize(
    "pairs",
    [make_dirty_graph(), to_string_ids(make_dirty_graph())],
    ids=["numbers", "text"],
)
def test_contraction_respects_configured_block_byte_limit(spark, pairs):
    small_block_conf = {
        "spark.edgeframe.blockBytes": 800,
        "spark.sql.execution.arrow.maxBytesPerBatch": 100,
    }
    with session_settings(spark, small_block_conf):
        levels = contract(
            create_edge_df(spark, brute_force.drop_null_edges(pairs)).coalesce(1)
        )
        assert all(level.metrics["blocks"] >= 3 for level in levels[:2])
        assert bag(get_vertex_labels(levels)) == bag(brute_force.labels(pairs).items())
