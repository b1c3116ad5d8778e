"""Tests for operators that find the score threshold or event at which connectivity changes."""

import random
from collections import Counter

from edgeframe.operators import records
from edgeframe.operators.changes import added_links
from edgeframe.operators.components import label_vertices
from edgeframe.operators.connections import connection_times
from edgeframe.operators.records import split_oversized
from edgeframe.sources.tables import literal_table
from edgeframe.streaming.base import EVENT_SCHEMA
from tests import brute_force
from tests.graphs import EDGE_CASE_ROWS, to_string_ids, link_events, path, random_edges
from tests.helpers import bag, create_edge_df


def test_oversized_clusters_are_split_at_per_cluster_thresholds(spark):
    rng = random.Random(0)
    scores = [None, 49, *range(50, 57)]
    pairs = [
        (*pair, rng.choice(scores))
        for pair in to_string_ids(random_edges(150, 190, 4) + EDGE_CASE_ROWS)
    ]
    pairs += [(*pair, 56) for pair in to_string_ids(path(range(400, 410)))]
    self_loops = [(key, key) for pair in pairs for key in pair[:2]]
    expected = {}
    for threshold in range(50, 58):
        labels = brute_force.labels(
            [pair[:2] for pair in pairs if (pair[2] or 0) >= threshold] + self_loops
        )
        sizes = Counter(labels.values())
        for key, root in labels.items():
            if sizes[root] <= 5:
                expected.setdefault(key, (key, threshold, root, sizes[root]))
    matches_df = literal_table(spark, pairs, "src string, dst string, score int")
    assert bag(split_oversized(matches_df, least_score=50, max_records=5)) == bag(
        expected.values()
    )


def test_connection_times_returns_first_connecting_event(spark):
    stored_edges = path(range(0, 40, 4)) + [(1, 3), (None, 5)]
    events = link_events(nodes=range(120))
    ids = [None, *range(0, 125, 3)]
    requests = [
        (i * 99 + j, src, dst) for i, src in enumerate(ids) for j, dst in enumerate(ids)
    ]
    add_events = sorted(
        (time, event_id, *endpoints)
        for event_id, *endpoints, time in brute_force.get_add_events(events)
        if time
    )
    expected = {row[0]: ("incomplete", None, None) for row in requests if None in row}
    for n_events, (time, event_id, *_) in enumerate([(None, None), *add_events]):
        labels = brute_force.labels(
            stored_edges + [event[2:] for event in add_events[:n_events]]
        )
        for request_id, src, dst in requests:
            if labels.get(src, src) == labels.get(dst, dst):
                expected.setdefault(
                    request_id, ("joined" if n_events else "before", event_id, time)
                )

    result_df = connection_times(
        label_vertices(create_edge_df(spark, stored_edges)),
        added_links(literal_table(spark, events, EVENT_SCHEMA)),
        literal_table(spark, requests, "request_id long, src long, dst long"),
    )
    assert bag(row.values() for row in result_df.toArrow().to_pylist()) == bag(
        (request_id, *expected.get(request_id, ("never", None, None)))
        for request_id, *_ in requests
    )


def test_threshold_search_runs_only_on_oversized_clusters(spark, monkeypatch):
    original_still_oversized = records._still_oversized
    candidate_counts = []

    def still_oversized_spy(candidates_df, max_records):
        candidate_counts.append(candidates_df.count())
        return original_still_oversized(candidates_df, max_records)

    monkeypatch.setattr(records, "_still_oversized", still_oversized_spy)
    isolated_pairs = [(f"x{number}", f"y{number}", 51) for number in range(50)]
    pairs = [*isolated_pairs, ("a", "b", 51), ("b", "c", 50), ("d", "c", 51)]
    matches_df = literal_table(spark, pairs, "src string, dst string, score int")
    expected = [
        (key, 50, src, 2) for src, dst, _ in isolated_pairs for key in (src, dst)
    ]
    expected += [(key, 51, root, 2) for key, root in zip("abcd", "aacc")]
    assert bag(split_oversized(matches_df, least_score=50, max_records=3)) == bag(
        expected
    )
    assert max(candidate_counts) <= 3
