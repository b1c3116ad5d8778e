from collections import Counter

import pytest

from edgeframe.jobs.registry import ComponentRegistry
from edgeframe.operators.changes import iter_snapshots
from edgeframe.plans.checkpoints import materialize
from edgeframe.plans.settings import BLOCK_BYTES, BROADCAST_ROWS
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import make_dirty_graph, path, random_edges
from tests.helpers import TINY_LIMITS, bag, create_edge_df, session_settings


def compute_expected_id_update(ids, edges, last_id):
    """Return the updated stable IDs, the retired IDs with their successors, and the last assigned ID."""
    roots = brute_force.labels(brute_force.drop_nulls_and_self_loops(edges))
    overlap = Counter((ids[node], roots[node]) for node in ids.keys() & roots.keys())
    min_node_by_id = {
        stable_id: node for node, stable_id in sorted(ids.items(), reverse=True)
    }
    best_root_by_id, id_by_root = {}, {}
    for stable_id, root in sorted(overlap, key=lambda pair: (-overlap[pair], pair[1])):
        best_root_by_id.setdefault(stable_id, root)
    for stable_id, root in sorted(
        best_root_by_id.items(),
        key=lambda pair: (-overlap[pair], min_node_by_id[pair[0]]),
    ):
        id_by_root.setdefault(root, stable_id)
    retired = {
        x: id_by_root.get(best_root_by_id.get(x))
        for x in min_node_by_id.keys() - id_by_root.values()
    }
    unassigned_roots = sorted(set(roots.values()) - id_by_root.keys())
    id_by_root |= {
        root: stable_id for stable_id, root in enumerate(unassigned_roots, last_id + 1)
    }
    updated_ids = {node: id_by_root[root] for node, root in roots.items()}
    return updated_ids, retired, last_id + len(unassigned_roots)


@pytest.fixture
def registry(spark, tmp_path):
    return ComponentRegistry(spark, str(tmp_path))


def test_updates_match_python_reference(spark, registry, any_limits):
    ids, retired, last_id = {}, [], 0
    second_graph = make_dirty_graph()[40:] + random_edges(60, 25, seed=1)
    for version, edges in enumerate(
        [make_dirty_graph(), second_graph, make_dirty_graph(seed=2) + second_graph[::3]]
    ):
        previous_ids, (ids, newly_retired, last_id) = ids, compute_expected_id_update(
            ids, edges, last_id
        )
        retired += [(*pair, version) for pair in newly_retired.items()]
        transitions = [
            (node, previous_ids.get(node), ids.get(node)) for node in previous_ids | ids
        ]
        assert bag(registry.update(create_edge_df(spark, edges))) == bag(transitions)
    assert bag(registry.ids()) == bag(ids.items())
    assert bag(registry.ids(before=2)) == bag(previous_ids.items())
    assert retired and bag(registry.retired()) == bag(retired)


def test_retired_ids_are_forwarded_and_never_reused(spark, registry, capsys):
    large_component = path(range(30, 40))
    snapshots = [
        [(1, 2), *path([10, 11, 12]), *large_component, (50, 51)],
        [*path([1, 2, 10, 11, 12]), *large_component],
        [*path([2, 10, 11, 12, 30]), *large_component, (50, 51)],
    ]
    for edges in snapshots:
        registry.update(create_edge_df(spark, edges))
    assert bag(registry.ids().filter("node IN (2, 30, 50)")) == bag(
        [(2, 3), (30, 3), (50, 5)]
    )
    assert bag(registry.retired()) == bag([(1, 2, 1), (4, None, 1), (2, 3, 2)])
    assert bag(registry.forwarding()) == bag([(1, 3), (2, 3), (4, None)])

    current_ids = {1: 3, 2: 3, 3: 3, 4: None, 5: 5, 99: 99, None: None}
    rows = [(stable_id, "row", False, 4) for stable_id in [*current_ids, *[1] * 300]]
    schema = "owner int, row string, is_retired boolean, stable_id long"
    input_df = materialize(literal_table(spark, rows, schema))
    for limits in ({}, {**TINY_LIMITS, BROADCAST_ROWS: 1}):
        with session_settings(spark, limits):
            result_df = registry.forwarded(input_df, "owner")
            assert result_df.columns == input_df.columns
            result_df.explain("extended")
            assert ("strategy=broadcast" in capsys.readouterr().out) == (not limits)
            assert bag(result_df) == bag(
                (current_ids[stable_id], *rest) for stable_id, *rest in rows
            )


def test_snapshots_split_event_log_into_equal_periods(spark):
    rows = [
        (0, 1, 2, "remove", 100),
        (1, 3, 4, "add", None),
        (2, 5, 6, "add", 110),
        (3, 7, 8, "add", 111),
        (3, 7, 8, "add", 111),
        (4, 5, 6, "remove", 121),
        (5, 1, 2, "add", 130),
    ]
    event_log = literal_table(
        spark, rows, "event_id long, src long, dst long, kind string, at long"
    )
    events = materialize(
        event_log.selectExpr("*", "timestamp_seconds(at) AS event_time")
    )
    edges = create_edge_df(spark, [(1, 2)])
    expected = [[(3, 4), (5, 6)], [(3, 4), (5, 6), (7, 8)], [(1, 2), (3, 4), (7, 8)]]
    assert list(map(bag, iter_snapshots(edges, events, 3))) == list(map(bag, expected))
    (null_time_snapshot,) = iter_snapshots(
        edges, events.filter("event_time IS NULL"), 1
    )
    assert bag(null_time_snapshot) == bag([(1, 2), (3, 4)])
    with pytest.raises(ValueError, match="at least one period"):
        iter_snapshots(edges, events, 0)


def test_update_is_atomic_and_idempotent(spark, registry, tmp_path, failing_commit):
    assert registry.update(create_edge_df(spark, [(1, 1)])).collect() == []
    registry.update(create_edge_df(spark, path(range(4))))
    split_edges = create_edge_df(spark, [(0, 1), (2, 3)])
    with failing_commit(1), pytest.raises(OSError):
        registry.update(split_edges)
    assert bag(registry.ids()) == bag((node, 1) for node in range(4))

    assert bag(registry.update(split_edges)) == bag(
        [(0, 1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 2)]
    )
    files = set(tmp_path.rglob("*"))
    assert bag(registry.update(split_edges)) == bag(
        [(0, 1, 1), (1, 1, 1), (2, 2, 2), (3, 2, 2)]
    )
    assert set(tmp_path.rglob("*")) == files


def test_block_count_scales_with_graph_size(spark, registry, edge_blocks):
    with session_settings(spark, {BLOCK_BYTES: 4_200}):
        for n_nodes in (501, 2_001):
            registry.update(
                spark.range(1, n_nodes, 1, 1).selectExpr("id src", "0L dst")
            )
    assert bag(registry.ids()) == bag((node, 1) for node in range(2_001))
    assert edge_blocks == [2, 8]
