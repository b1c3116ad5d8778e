from itertools import islice, pairwise

import pytest

from edgeframe.errors import NotConvergedError, StrategyMismatchError
from edgeframe.jobs.strategies import compare_strategies, require_same_mapping
from edgeframe.operators import propagation
from edgeframe.operators.propagation import (
    STRATEGIES,
    new_pair_counts,
    propagate_labels,
    propagate_once,
    propagated_components,
    settled_vertices,
)
from edgeframe.plans.settings import BLOCK_ROWS, PIECE_ROWS
from edgeframe.sources.tables import load_table
from tests import brute_force
from tests.graphs import (
    EDGE_CASE_ROWS,
    TOY_EDGES,
    to_string_ids,
    make_dirty_graph,
    path,
    random_edges,
)
from tests.helpers import (
    bag,
    create_edge_df,
    get_max_partition_rows,
    get_physical_plan,
    session_settings,
)


def test_compare_strategies_on_toy_graph(spark):
    comparison = compare_strategies(create_edge_df(spark, TOY_EDGES))
    assert bag(comparison.summary()) == bag(
        [(name, 4, [4, 9, 4, 0], 2) for name in STRATEGIES]
    )
    assert all(comparison.seconds[name] > 0 for name in STRATEGIES)
    for run in comparison.runs:
        assert bag(run.mapping) == bag([(2, 1), (3, 1), (4, 1), (5, 1), (7, 6), (8, 6)])
        assert bag(run.history()) == bag([(1, 4), (2, 9), (3, 4), (4, 0)])


@pytest.mark.parametrize(
    ("pairs", "naive_history", "sorted_history"),
    [
        ([], [0], [0]),
        ([(5, 5)], [0], [0]),
        ([(1, 2), (2, 1), (1, 1), (5, 5)], [0], [0]),
        ([(1, 2), (2, 3), (3, 2)], [2, 2, 0], [1, 2, 0]),
        ([(1, 2), (2, 2)], [2, 0], [1, 0]),
        ([(9, 1), (9, 2), (9, 3)], [2, 0], [2, 0]),
        ([(-5, 0), (0, 2**32)], [1, 2, 0], [1, 2, 0]),
    ],
)
def test_new_pair_history_per_strategy(spark, pairs, naive_history, sorted_history):
    for strategy, history in [("naive", naive_history), ("sorted", sorted_history)]:
        run = propagate_labels(create_edge_df(spark, pairs), strategy)
        assert run.new_pairs == history
        assert bag(run.mapping) == bag(brute_force.mapping(pairs))


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize(
    "pairs",
    [make_dirty_graph(), to_string_ids(make_dirty_graph())],
    ids=["numbers", "text"],
)
def test_single_iteration_matches_brute_force(spark, any_limits, strategy, pairs):
    expected = [
        (*pair, count) for pair, count in brute_force.propagate(pairs, strategy).items()
    ]
    assert bag(propagate_once(create_edge_df(spark, pairs), strategy)) == bag(expected)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_full_run_with_hubs_matches_brute_force(spark, tiny_limits, strategy):
    pairs, history = make_dirty_graph(), []
    while not history or history[-1]:
        pairs = brute_force.propagate(pairs, strategy)
        history.append(sum(pairs.values()))
    run = propagate_labels(create_edge_df(spark, make_dirty_graph()), strategy)
    assert run.new_pairs == history
    assert bag(run.mapping) == bag(brute_force.mapping(make_dirty_graph()))


def test_lineitem_graph_matches_known_histories(spark, data_root):
    lineitem_df = load_table(spark, f"{data_root}/sf0.01", "lineitem").filter(
        "l_quantity <= 2"
    )
    edges = lineitem_df.selectExpr(
        "l_partkey src", "l_partkey - l_partkey % 10 + l_suppkey % 10 dst"
    )
    history_tail = [1682, 972, 288, 8, 0]
    assert bag(compare_strategies(edges).summary()) == bag(
        [
            ("naive", 6, [1868, *history_tail], 258),
            ("sorted", 6, [1588, *history_tail], 258),
        ]
    )


@pytest.mark.parametrize(
    "pairs", [make_dirty_graph(), brute_force.mapping(make_dirty_graph()), []]
)
def test_new_pair_counts_match_single_iteration(spark, pairs):
    expected = [
        (name, sum(brute_force.propagate(pairs, name).values())) for name in STRATEGIES
    ]
    assert bag(new_pair_counts(create_edge_df(spark, pairs))) == bag(expected)


def test_settled_vertices(spark):
    expected = [(1, 10, 2), (2, 8, 4), (3, 6, 6), (4, 6, 6)]
    assert bag(settled_vertices(create_edge_df(spark, TOY_EDGES))) == bag(expected)
    assert bag(settled_vertices(create_edge_df(spark, []))) == bag([(1, 0, 0)])


def test_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        propagate_labels(create_edge_df(spark, TOY_EDGES), max_iterations=3)


def test_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="strategy"):
        propagate_labels(create_edge_df(spark, TOY_EDGES), "fastest")


def test_raises_on_mapping_mismatch(spark):
    mappings = [
        create_edge_df(spark, rows).toDF("node", "component")
        for rows in ([(3, 1)], [(3, 2)])
    ]
    with pytest.raises(StrategyMismatchError):
        require_same_mapping(mappings)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_iteration_plan_has_no_python_udfs_or_collect_aggregates(
    spark, tiny_limits, capsys, strategy
):
    plan = get_physical_plan(
        propagate_once(create_edge_df(spark, make_dirty_graph()), strategy), capsys
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "collect_", "Cartesian")
    )


def test_hashed_order_bounds_pair_count_on_ascending_path(spark, monkeypatch):
    original_iterations = propagation._iterations
    row_counts = []

    def spy_iterations(*args):
        for pairs in original_iterations(*args):
            row_counts.append(pairs.rows)
            yield pairs

    monkeypatch.setattr(propagation, "_iterations", spy_iterations)
    pairs = path(range(4_000)) + EDGE_CASE_ROWS
    assert bag(propagated_components(create_edge_df(spark, pairs))) == bag(
        brute_force.mapping(pairs)
    )
    assert max(row_counts) < 3 * len(pairs)


def test_hashed_order_supports_string_ids(spark):
    pairs = to_string_ids(TOY_EDGES + EDGE_CASE_ROWS)
    mapping = propagated_components(create_edge_df(spark, pairs), "naive")
    assert bag(mapping) == bag(brute_force.mapping(pairs))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_partition_size_stays_bounded_on_large_input(spark, strategy):
    edges = spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst")
    with session_settings(spark, {BLOCK_ROWS: 2_000}):
        assert get_max_partition_rows(propagate_once(edges, strategy)) < 1_500


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_second_iteration_shuffles_one_entry_per_pair_and_vertex(
    spark, monkeypatch, strategy
):
    original_active = propagation._Iteration._active
    entry_counts = []

    def spy_active(iteration, entries, **kwargs):
        entry_counts.append(entries.count())
        return original_active(iteration, entries, **kwargs)

    monkeypatch.setattr(propagation._Iteration, "_active", spy_active)
    edges = random_edges(200, 800, seed=1)
    first = brute_force.propagate(edges, strategy)
    _, second = islice(
        propagation._iterations(create_edge_df(spark, edges), strategy, 2), 2
    )
    expected = [
        (*pair, count) for pair, count in brute_force.propagate(first, strategy).items()
    ]
    assert bag(second.frame.select("src", "dst", "new_pairs")) == bag(expected)
    assert (
        entry_counts[1]
        == len(first) + len({src for src, _ in first})
        < 1.3 * len(first)
    )


def test_hashed_order_stores_original_ids(spark, monkeypatch):
    original_iterations = propagation._iterations
    stored_ids = set()

    def spy_iterations(*args):
        for pairs in original_iterations(*args):
            stored_ids.update(
                node for row in pairs.frame.collect() for node in (row.src, row.dst)
            )
            yield pairs

    monkeypatch.setattr(propagation, "_iterations", spy_iterations)
    assert bag(propagated_components(create_edge_df(spark, TOY_EDGES))) == bag(
        brute_force.mapping(TOY_EDGES)
    )
    assert stored_ids == set(range(1, 9))


# Star graphs whose centres lie on a path, so their leaves keep being relabelled until convergence.
STAR_EDGES = path([1, 9, 8, 7, 6, 5, 4, 3]) + [
    (leaf, 3 + leaf % 2) for leaf in range(100, 400)
]


def compute_expected_history(pairs, strategy):
    history = []
    while not history or history[-1]:
        pairs = brute_force.propagate(pairs, strategy)
        history.append(sum(pairs.values()))
    return history


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record each iteration's stored pair count, forcing small graphs onto the large-graph code path."""
    original_iterations = propagation._iterations
    row_counts = []

    def spy_iterations(*args):
        for pairs in original_iterations(*args):
            row_counts.append(pairs.rows)
            yield pairs

    monkeypatch.setattr(propagation, "_iterations", spy_iterations)
    with session_settings(spark, {PIECE_ROWS: 10}):
        yield row_counts


def test_pruned_leaves_are_counted_but_not_stored(spark, tiny_limits, stored_rows):
    run = propagate_labels(create_edge_df(spark, STAR_EDGES + EDGE_CASE_ROWS), "naive")
    assert run.new_pairs == compute_expected_history(
        STAR_EDGES + EDGE_CASE_ROWS, "naive"
    )
    assert bag(run.mapping) == bag(brute_force.mapping(STAR_EDGES + EDGE_CASE_ROWS))
    assert max(stored_rows[2:]) < 40 < 300 < max(run.new_pairs[2:])


def test_strategies_agree_after_leaf_pruning(spark, stored_rows):
    pairs = STAR_EDGES + [(500, leaf) for leaf in range(501, 510)] + [(600, 601)]
    history = compute_expected_history(pairs, "naive")
    comparison = compare_strategies(create_edge_df(spark, pairs))
    assert bag(comparison.summary()) == bag(
        (name, len(history), history, 3) for name in STRATEGIES
    )
    assert bag(comparison.runs[0].mapping) == bag(brute_force.mapping(pairs))
    assert stored_rows[len(history) - 1] == stored_rows[-1] < 20


def test_duplicate_and_reversed_leaf_edges_are_counted_per_strategy(spark, stored_rows):
    pairs = (
        STAR_EDGES
        + STAR_EDGES[::3]
        + [(dst, src) for src, dst in STAR_EDGES[::2]]
        + [(100, 100), (4, 4)]
    )
    histories = {name: compute_expected_history(pairs, name) for name in STRATEGIES}
    expected = [(name, len(history), history, 1) for name, history in histories.items()]
    assert bag(compare_strategies(create_edge_df(spark, pairs)).summary()) == bag(
        expected
    )
    assert histories["naive"] != histories["sorted"] and stored_rows[-1] < 20


@pytest.mark.parametrize(
    "pairs", [STAR_EDGES, to_string_ids(STAR_EDGES)], ids=["numbers", "text"]
)
def test_hashed_order_labels_pruned_leaves(spark, stored_rows, pairs):
    assert bag(propagated_components(create_edge_df(spark, pairs))) == bag(
        brute_force.mapping(pairs)
    )
    assert stored_rows[-1] < 40


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_shuffle_input_is_sorted_and_omits_unit_weights(
    spark, monkeypatch, capsys, strategy
):
    original_checkpoint = propagation.checkpoint
    plans = []

    def spy_checkpoint(df, **metrics):
        plans.append(get_physical_plan(df, capsys).splitlines())
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(propagation, "checkpoint", spy_checkpoint)
    assert propagate_labels(create_edge_df(spark, TOY_EDGES), strategy).new_pairs == [
        4,
        9,
        4,
        0,
    ]
    for plan in plans:
        shuffle_inputs = [
            child for line, child in pairwise(plan) if "REPARTITION_BY_NUM" in line
        ]
        assert len(shuffle_inputs) >= 2 and all(
            "+- Sort [" in line for line in shuffle_inputs
        )
        assert not any("weight" in line for line in plan if "FileScan" in line)


# Dense enough for many pairs per vertex, with an attached path that converges long after the rest.
DENSE_EDGES = random_edges(150, 900, seed=2) + path([149, *range(200, 212)])


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_idle_pairs_are_counted_but_not_shuffled(
    spark, monkeypatch, stored_rows, strategy
):
    iteration_cls = propagation._Iteration
    input_row_counts = []

    def spy_iteration(rows, n_rows, *args, **kwargs):
        input_row_counts.append(n_rows)
        return iteration_cls(rows, n_rows, *args, **kwargs)

    monkeypatch.setattr(propagation, "_Iteration", spy_iteration)
    run = propagate_labels(create_edge_df(spark, DENSE_EDGES), strategy)
    assert run.new_pairs == compute_expected_history(DENSE_EDGES, strategy)
    assert bag(run.mapping) == bag(brute_force.mapping(DENSE_EDGES))
    assert input_row_counts[2] < 300 < stored_rows[1]


@pytest.mark.parametrize(
    "pairs", [STAR_EDGES, to_string_ids(make_dirty_graph())], ids=["stand-ins", "text"]
)
def test_skipping_idle_pairs_preserves_results(spark, monkeypatch, tiny_limits, pairs):
    monkeypatch.setattr(propagation, "is_mostly_idle", lambda pairs: True)
    with session_settings(spark, {PIECE_ROWS: 1}):
        run = propagate_labels(create_edge_df(spark, pairs), "naive")
    assert run.new_pairs == compute_expected_history(pairs, "naive")
    assert bag(run.mapping) == bag(brute_force.mapping(pairs))


def test_hashed_order_does_not_recompute_leaf_lookup(spark, stored_rows, capsys):
    mapping = propagated_components(create_edge_df(spark, STAR_EDGES))
    assert stored_rows[-1] < 40 and "stand_in" not in get_physical_plan(mapping, capsys)
    assert bag(mapping) == bag(brute_force.mapping(STAR_EDGES))
