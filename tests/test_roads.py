from collections import defaultdict

import pytest

from edgeframe.jobs.roads import simplify_network
from edgeframe.sources.tables import literal_table
from tests.graphs import cycle, make_dirty_graph, grid, path
from tests.helpers import bag

MAX_SEGMENT_LENGTH = 2**31 - 1


def compute_expected_stretches(segments):
    """Yield each stretch's expected row and segment IDs by traversing degree-2 nodes."""
    rows = {row[0]: row for row in segments if None not in row[1:3]}
    segments_by_node = defaultdict(list)
    for segment_id, src, dst, _ in rows.values():
        segments_by_node[src].append(segment_id)
        segments_by_node[dst].append(segment_id)
    unvisited = set(rows)
    while unvisited:
        ids = [min(unvisited)]
        for member_id in ids:
            interior_nodes = [
                node
                for node in rows[member_id][1:3]
                if len(segments_by_node[node]) == 2
            ]
            ids += {
                adjacent_id
                for node in interior_nodes
                for adjacent_id in segments_by_node[node]
            } - set(ids)
        unvisited -= set(ids)
        nodes, lengths = [x for member_id in ids for x in rows[member_id][1:3]], [
            rows[member_id][3] for member_id in ids
        ]
        endpoints = [node for node in nodes if len(segments_by_node[node]) != 2] or [
            min(nodes)
        ]
        length = None if None in lengths else sum(lengths)
        yield (ids[0], min(endpoints), max(endpoints), len(ids), length), ids


@pytest.fixture
def simplified(spark, tmp_path):
    def run(segments):
        segments_df = literal_table(
            spark, segments, "segment_id long, src long, dst long, length_m int"
        )
        output_dirs = f"{tmp_path}/stretches", f"{tmp_path}/segments"
        simplify_network(segments_df, *output_dirs)
        return [bag(spark.read.parquet(output_dir)) for output_dir in output_dirs]

    return run


def test_stretches_match_reference_traversal(simplified, any_limits):
    grid_edges = [(src + 2_000, dst + 2_000) for src, dst in grid(4, 4)]
    edges = (
        make_dirty_graph()
        + grid_edges
        + path(range(2_015, 2_300))
        + cycle(range(3_000, 3_020))
    )
    segments = [
        (500 - n, *edge, n % 9 - 2 if n % 97 else None) for n, edge in enumerate(edges)
    ]
    stretches, membership = simplified(segments)
    expected = list(compute_expected_stretches(segments))
    assert stretches == bag(row for row, _ in expected)
    assert membership == bag(
        (segment_id, row[0]) for row, ids in expected for segment_id in ids
    )


def test_handles_cycles_self_loops_and_parallel_segments(simplified):
    self_loop = [(1, 7, 7, 3)]
    two_node_cycle = [(2, 9, 8, MAX_SEGMENT_LENGTH), (3, 9, 8, MAX_SEGMENT_LENGTH)]
    cycle_with_tail = [(4, 20, 21, 1), (5, 21, 22, 0), (6, 22, 21, -4)]
    parallel_paths = [
        (7, 30, 31, 1),
        (8, 31, 30, 2),
        (9, 30, 32, None),
        (10, 32, 31, 5),
        (11, 32, None, 1),
    ]
    stretches, _ = simplified(
        self_loop + two_node_cycle + cycle_with_tail + parallel_paths
    )
    assert stretches == bag(
        [
            (1, 7, 7, 1, 3),
            (2, 8, 8, 2, 2 * MAX_SEGMENT_LENGTH),
            (4, 20, 21, 1, 1),
            (5, 21, 21, 2, -4),
            (7, 30, 31, 1, 1),
            (8, 30, 31, 1, 2),
            (9, 30, 31, 2, None),
        ]
    )
