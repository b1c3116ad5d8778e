"""Tests for entity resolution with match verdicts. All matches and verdicts are synthetic."""

import random
from collections import Counter

import pytest

from edgeframe.jobs.entities import resolve_entities
from edgeframe.operators import verdicts
from edgeframe.plans.checkpoints import checkpoint
from edgeframe.plans.settings import PIECE_ROWS
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import to_string_ids, make_dirty_graph, random_edges
from tests.helpers import bag, session_settings


def make_conflicting_matches():
    """Build matches linking a placeholder to many records, with rejected pairs among those records."""
    rng = random.Random(0)
    edges = make_dirty_graph() + random_edges(25, 70, seed=4)
    verdict_choices = [None] * 4 + [True, False]
    rows = [
        (*edge, rng.choice([None, 69, 70, 80, 90]), rng.choice(verdict_choices))
        for edge in edges
    ]
    rows += [(spoke, spoke + 1, 99, False) for spoke in range(400, 450)]
    rows += [(800, 801, 0, True), (801, 802, None, True), (802, 800, 5, False)]
    key_pairs = to_string_ids(row[:2] for row in rows)
    return [
        (match_id, *pair, *row[2:])
        for match_id, (pair, row) in enumerate(zip(key_pairs, rows))
    ]


@pytest.fixture
def resolve(spark, tmp_path):
    def run(rows):
        schema = "match_id long, src string, dst string, score int, verdict boolean"
        output_dirs = f"{tmp_path}/entities", f"{tmp_path}/overruled"
        resolve_entities(literal_table(spark, rows, schema), 70, *output_dirs)
        return [spark.read.parquet(output_dir).collect() for output_dir in output_dirs]

    return run


def assert_verdicts_respected(rows, clusters, overruled):
    self_loops = [(key, key) for row in rows for key in row[1:3] if key is not None]
    rows = [row for row in rows if None not in row[1:3] and row[1] != row[2]]
    confirmed_pairs = [row[1:3] for row in rows if row[4]]
    candidate_pairs = [
        row[1:3] for row in rows if row[4] is None and (row[3] or 0) >= 70
    ]
    rejected_matches = [row[:3] for row in rows if row[4] is False]

    confirmed_labels = brute_force.labels(self_loops + confirmed_pairs)
    labels = {row.record_key: row.cluster_key for row in clusters}
    sizes = Counter(labels.values())
    assert bag(clusters) == bag(
        (key, confirmed_labels[key], labels[key], sizes[labels[key]])
        for key in confirmed_labels
    )
    accepted_pairs = [
        (src, dst) for src, dst in candidate_pairs if labels[src] == labels[dst]
    ]
    assert labels == brute_force.labels(self_loops + confirmed_pairs + accepted_pairs)

    violations = [
        (*row, confirmed_labels[row[1]])
        for row in rejected_matches
        if labels[row[1]] == labels[row[2]]
    ]
    assert all(
        confirmed_labels[src] == confirmed_labels[dst] for _, src, dst, _ in violations
    )
    assert bag(overruled) == bag(violations)
    cannot_link_pairs = {
        frozenset((labels[src], labels[dst])) for _, src, dst in rejected_matches
    }
    assert all(
        labels[src] == labels[dst] or {labels[src], labels[dst]} in cannot_link_pairs
        for src, dst in candidate_pairs
    )


def test_verdicts_are_respected_regardless_of_row_order(resolve):
    rows = make_conflicting_matches()
    clusters, overruled = resolve(rows)
    assert_verdicts_respected(rows, clusters, overruled)
    assert overruled and bag(resolve(rows[::-1])[0]) == bag(clusters)


def test_resolves_conflicting_cluster_exceeding_task_row_limit(
    spark, resolve, tiny_limits, monkeypatch
):
    calls = []
    original_safe_choices = verdicts._safe_choices
    monkeypatch.setattr(
        verdicts,
        "_safe_choices",
        lambda *args: calls.append(1) or original_safe_choices(*args),
    )
    with session_settings(spark, {PIECE_ROWS: 25}):
        assert_verdicts_respected(
            make_conflicting_matches(), *resolve(make_conflicting_matches())
        )
    assert calls


@pytest.mark.parametrize("rejected_share", [0.05, 0.6])
def test_parallel_merges_keep_rejected_pairs_in_separate_clusters(
    spark, rejected_share
):
    rng = random.Random(1)
    edges = sorted(brute_force.to_simple_edges(random_edges(300, 2_000, seed=1)))
    rows = [(*edge, rng.randrange(3), rng.random() < rejected_share) for edge in edges]
    hubs = range(1_000, 1_006)
    rows += [(node, hubs[node % 6], 2, False) for node in range(-300, 300)]
    rows += [(hub, 2_000, 0, True) for hub in hubs]
    pairs_df = literal_table(
        spark, rows, "src long, dst long, score int, is_rejected boolean"
    )
    selected_pairs = verdicts._safe_choices(checkpoint(pairs_df), step=0).collect()
    labels = brute_force.labels(selected_pairs)
    assert len(selected_pairs) > 300
    assert not any(
        labels.get(src, src) == labels.get(dst, dst)
        for src, dst, _, is_rejected in rows
        if is_rejected
    )


def test_chain_is_split_at_lowest_scoring_candidate_match(resolve):
    chain = [(0, "a", "b", 95, None), (1, "b", "c", 71, None), (2, "c", "d", 90, None)]
    clusters, overruled = resolve(
        [*chain, (3, "d", "e", 1, True), (4, "e", "a", 99, False)]
    )
    expected = {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c"}
    assert {row.record_key: row.cluster_key for row in clusters} == expected
    assert overruled == []
