"""Small synthetic test graphs that cover corner cases."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

TOY_EDGES = [(1, 2), (2, 3), (2, 4), (4, 5), (6, 7), (7, 8)]
EDGE_CASE_ROWS = [
    (None, 900),
    (901, None),
    (None, None),
    (902, 902),
    (902, 902),
    (LONG_MIN, 903),
    (903, LONG_MAX),
    (LONG_MAX, 903),
    (903, 903),
]


def path(ids):
    return list(pairwise(ids))


def cycle(ids):
    ids = list(ids)
    return path([*ids, ids[0]])


def grid(n_rows, n_columns):
    n_nodes = n_rows * n_columns
    horizontal_edges = [(node - 1, node) for node in range(n_nodes) if node % n_columns]
    return horizontal_edges + [
        (node - n_columns, node) for node in range(n_columns, n_nodes)
    ]


def clique(ids):
    return list(combinations(ids, 2))


def random_edges(n_nodes, n_edges, seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-300, 300), n_nodes)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]


def make_dirty_graph(seed=0):
    """Build a graph with small components, a path, many duplicates of one edge and edge-case rows.

    The graph is skewed: a single hub vertex appears in about a third of the rows.
    """
    rng = random.Random(seed)
    sparse_edges = random_edges(120, 90, seed)
    hub_edges = [(src, 50_000) for src, _ in sparse_edges[:12]] + [
        (n, 50_000) for n in range(400, 460)
    ]
    reverse_edges = [(dst, src) for src, dst in sparse_edges[::4]]
    edges = (
        sparse_edges
        + hub_edges
        + reverse_edges
        + path(range(459, 475))
        + [(700, 701)] * 30
        + EDGE_CASE_ROWS
    )
    rng.shuffle(edges)
    return edges


def to_string_ids(edges):
    """Convert vertex ids to strings that sort differently by code point than in UTF-16."""
    prefixes = ["", " ", "A", "a", "\u00e9", "e\u0301", "\uff41", "\U00020bb7"]

    def format_id(node):
        return None if node is None else f"{prefixes[node % len(prefixes)]}{node or ''}"

    return [(format_id(src), format_id(dst)) for src, dst in edges]


def link_events(n_events=240, seed=0, nodes=range(40)):
    """Generate events with late and duplicate rows, nulls, unknown kinds, ties and one hot link.

    Timestamps span the Unix epoch and are multiples of half an hour to hit window boundaries.
    """
    rng = random.Random(seed)
    start = datetime(1969, 12, 30, tzinfo=UTC)
    nodes = list(nodes)
    events = []
    for event_id in range(n_events):
        is_hot_link = rng.random() < 0.3
        endpoints = (
            rng.sample(nodes[:2], 2)
            if is_hot_link
            else rng.choices([*nodes, None], k=2)
        )
        kind = rng.choice(["add"] * 7 + ["remove"] * 3 + ["ADD", "", None])
        logged_at = start + timedelta(minutes=30 * event_id)
        delay = timedelta(minutes=30 * rng.choice([0, 0, 0, 1, 2, rng.randrange(150)]))
        event_time = None if rng.random() < 0.05 else logged_at - delay
        events.append((event_id, *endpoints, kind, event_time, logged_at))
    return events + rng.sample(events, n_events // 10)
