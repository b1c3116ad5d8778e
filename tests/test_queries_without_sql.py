"""Test built-in queries that have no SQL equivalent against brute force on small edge-case tables."""

from collections import Counter

import pytest

from edgeframe.queries import changes, labeling, lines, structure
from tests import brute_force
from tests.helpers import bag
from tests.tables import make_edge_case_tables

ROWS = {name: rows for name, (_, rows) in make_edge_case_tables().items()}


def strong_components():
    labels = brute_force.label_strong_components(ROWS["web_links"])
    sizes = Counter(labels.values())
    return [(node, label, sizes[label]) for node, label in labels.items()]


def minimum_spanning_forest():
    return brute_force.compute_minimum_spanning_forest(ROWS["road_segments"])


def k_core_components():
    return brute_force.compute_k_core(ROWS["friendships"], 3)


def bridge_edges():
    return brute_force.find_bridges(
        row[1:3] for row in ROWS["record_matches"] if (row[3] or 0) >= 70
    )


def cut_vertices():
    return brute_force.find_cut_vertices(ROWS["friendships"])


def daily_component_growth():
    timestamped_events = [
        event for event in brute_force.get_add_events(ROWS["link_events"]) if event[3]
    ]
    for day in {event[3].date() for event in timestamped_events}:
        cumulative_edges = [
            (src, dst)
            for _, src, dst, event_time in timestamped_events
            if event_time.date() <= day
        ]
        yield day, *brute_force.compute_component_stats(
            ROWS["web_links"] + cumulative_edges
        )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (structure.strong_components, strong_components),
        (structure.minimum_spanning_forest, minimum_spanning_forest),
        (structure.k_core_components, k_core_components),
        (structure.bridge_edges, bridge_edges),
        (structure.cut_vertices, cut_vertices),
        (changes.daily_component_growth, daily_component_growth),
    ],
)
def test_query_matches_brute_force(spark, odd_dir, query, expected):
    assert bag(query(spark, odd_dir)) == bag(expected())


def test_component_row_counts_per_stage(spark, odd_dir):
    # The valid lines correspond to the web_links rows with no null endpoint.
    parsed = brute_force.drop_null_edges(ROWS["web_links"])
    roots = brute_force.labels(parsed)
    undirected = {(min(edge), max(edge)) for edge in parsed}
    stages = [parsed, undirected, brute_force.drop_nulls_and_self_loops(roots.items())]
    counts = [Counter(roots[row[0]] for row in rows) for rows in stages]
    expected = [
        (root, *(count[root] for count in counts)) for root in set(roots.values())
    ]
    assert bag(lines.components_in_stages(spark, odd_dir)) == bag(expected)


def test_shards_cover_all_segments_with_non_null_endpoints(spark, odd_dir):
    edges = brute_force.drop_null_edges(row[1:3] for row in ROWS["road_segments"])
    roots = brute_force.labels(edges)
    assignment = labeling.shard_components(spark, odd_dir).select(
        "component", "n_segments"
    )
    assert bag(assignment) == bag(Counter(roots[src] for src, _ in edges).items())


def test_giant_component_communities_are_connected_with_high_modularity(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    edges = brute_force.to_simple_edges(
        spark.read.parquet(f"{data_dir}/friendships.parquet").collect()
    )
    roots = brute_force.labels(edges)
    ((giant_root, _),) = Counter(roots.values()).most_common(1)
    edges = [edge for edge in edges if roots[edge[0]] == giant_root]

    communities_df = structure.giant_component_communities(spark, data_dir)
    community_by_node = dict(communities_df.select("node", "community").collect())
    internal_edges = [
        (src, dst)
        for src, dst in edges
        if community_by_node[src] == community_by_node[dst]
    ]
    assert brute_force.labels(internal_edges) == community_by_node
    assert brute_force.modularity(edges, community_by_node) > 0.6
