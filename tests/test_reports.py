"""Test report and grouping queries against Python references on edge-case tables, forcing large-input code paths."""

from collections import Counter, defaultdict
from itertools import batched

import pytest

from edgeframe.queries import changes, components, edges, groupings, labeling
from tests import brute_force
from tests.helpers import bag
from tests.tables import make_edge_case_tables

ROWS = {name: rows for name, (_, rows) in make_edge_case_tables().items()}
LINKS = brute_force.drop_null_edges(ROWS["web_links"])
ROOT_BY_NODE = brute_force.labels(LINKS)
COMPONENT_SIZES = Counter(ROOT_BY_NODE.values())
SITE_BY_NODE = {
    node: site for node, site, _, _ in ROWS["web_nodes"] if site is not None
}
MATCHES = [
    (left, right, score) for _, left, right, score, _, _ in ROWS["record_matches"]
]


def groups(pairs, extra_nodes=()) -> dict:
    """Return each component's sorted vertices by root, including ``extra_nodes`` even if isolated."""
    members_by_root = defaultdict(list)
    graph_edges = brute_force.drop_nulls_and_self_loops(pairs) + [
        (node, node) for node in extra_nodes
    ]
    for node, root in sorted(brute_force.labels(graph_edges).items()):
        members_by_root[root].append(node)
    return members_by_root


def labelled(pairs, extra_nodes=()) -> list[tuple]:
    return [
        (node, root, len(members))
        for root, members in groups(pairs, extra_nodes).items()
        for node in members
    ]


def count_degrees(pairs) -> Counter:
    return Counter(node for edge in brute_force.to_simple_edges(pairs) for node in edge)


def get_accepted_matches(threshold: int) -> list[tuple]:
    return [
        (left, right) for left, right, score in MATCHES if (score or 0) >= threshold
    ]


def component_count():
    return [(len(groups(LINKS)),)]


def graph_profile():
    n_rows = len(ROWS["web_links"])
    distinct_links = set(LINKS)
    n_loops = len(LINKS) - len(brute_force.drop_nulls_and_self_loops(LINKS))
    n_pairs = len(set(map(frozenset, LINKS)))
    n_mutual = sum(
        src < dst and (dst, src) in distinct_links for src, dst in distinct_links
    )
    n_duplicates = len(LINKS) - len(distinct_links)
    return [
        (
            n_rows,
            n_rows - len(LINKS),
            n_loops,
            n_duplicates,
            len(ROOT_BY_NODE),
            n_pairs,
            n_mutual,
        )
    ]


def vertex_degrees():
    out_degree, in_degree = map(
        Counter, zip(*set(brute_force.drop_nulls_and_self_loops(LINKS)))
    )
    degree = count_degrees(LINKS)
    return [
        (node, out_degree[node], in_degree[node], degree[node]) for node in ROOT_BY_NODE
    ]


def component_size_histogram():
    sizes = [len(members) for members in groups(LINKS).values()]
    return [
        (size, count, size * count / sum(sizes))
        for size, count in Counter(sizes).items()
    ]


def component_member_chunks():
    for root, members in groups(LINKS).items():
        yield from (
            (root, *chunk) for chunk in enumerate(batched(members[1:], 1_000), 1)
        )


def largest_components():
    degree = count_degrees(LINKS)
    ranked = sorted(
        groups(LINKS).values(), key=lambda members: (-len(members), members[0])
    )
    for rank, members in enumerate(ranked[:20], 1):
        max_degree_node = max(members, key=degree.get)
        yield rank, members[0], len(members), max_degree_node, degree[max_degree_node]


def component_edge_stats():
    degree = count_degrees(ROWS["friendships"])
    for root, members in groups(ROWS["friendships"]).items():
        n_nodes = len(members)
        n_edges = sum(map(degree.get, members)) // 2
        yield root, n_nodes, n_edges, n_edges - n_nodes + 1, 2 * n_edges / n_nodes / (
            n_nodes - 1
        )


def component_attribute_rollup():
    is_spam = {node: label for node, _, _, label in ROWS["web_nodes"]}
    for root, members in groups(LINKS).items():
        labels = [is_spam[node] for node in members if is_spam.get(node) is not None]
        n_sites = len({SITE_BY_NODE[node] for node in members if node in SITE_BY_NODE})
        spam_ratio = sum(labels) / len(labels) if labels else None
        yield root, len(members), len(is_spam.keys() & members), n_sites, len(
            labels
        ), spam_ratio


def label_vertex_table():
    for node, _, url, _ in ROWS["web_nodes"]:
        yield node, url, ROOT_BY_NODE.get(node, node), COMPONENT_SIZES.get(
            ROOT_BY_NODE.get(node), 1
        )


def dense_vertex_ids():
    sorted_nodes = sorted((root, node) for node, root in ROOT_BY_NODE.items())
    roots = sorted(COMPONENT_SIZES)
    return [
        (node, root, roots.index(root), dense_id)
        for dense_id, (root, node) in enumerate(sorted_nodes)
    ]


def same_component_requests():
    for request_id, *endpoints in ROWS["pair_requests"]:
        left, right = (ROOT_BY_NODE.get(node, node) for node in endpoints)
        yield request_id, left, right, None if None in endpoints else left == right


def label_edges():
    return [
        (src, dst, ROOT_BY_NODE[src], COMPONENT_SIZES[ROOT_BY_NODE[src]])
        for src, dst in LINKS
    ]


def mutual_link_components():
    return labelled([(src, dst) for src, dst in LINKS if (dst, src) in LINKS])


def site_graph_components():
    return labelled(
        [(SITE_BY_NODE.get(src), SITE_BY_NODE.get(dst)) for src, dst in LINKS],
        SITE_BY_NODE.values(),
    )


def site_fragmentation():
    for site in set(SITE_BY_NODE.values()):
        pages = {node for node in SITE_BY_NODE if SITE_BY_NODE[node] == site}
        site_components = groups(
            [link for link in LINKS if pages.issuperset(link)], pages
        ).values()
        yield site, len(pages), len(site_components), max(map(len, site_components))


def order_part_components():
    low_quantity_rows = [
        row for row in ROWS["lineitem"] if None not in row and row[2] <= 3
    ]
    for (_, min_order_key), members in groups(
        [(("order", a), ("part", b)) for a, b, _ in low_quantity_rows]
    ).items():
        type_counts = Counter(node_type for node_type, _ in members)
        yield min_order_key, type_counts["order"], type_counts["part"]


def record_clusters():
    return labelled(
        get_accepted_matches(70), [key for match in MATCHES for key in match[:2]]
    )


def clusters_without_hubs():
    pairs = [match[:2] for match in MATCHES]
    degree = count_degrees(pairs)
    non_hub_pairs = [pair for pair in pairs if all(degree[key] <= 8 for key in pair)]
    return [
        (key, degree[key] > 8, root) for key, root, _ in labelled(non_hub_pairs, degree)
    ]


def match_threshold_sweep():
    return [
        (cutoff, *brute_force.compute_component_stats(get_accepted_matches(cutoff)))
        for cutoff in range(50, 100, 10)
    ]


def component_bridging_links():
    bridges = defaultdict(list)
    for event_id, *endpoints, _ in brute_force.get_add_events(ROWS["link_events"]):
        min_root, max_root = sorted(ROOT_BY_NODE.get(node, node) for node in endpoints)
        if min_root != max_root:
            bridges[min_root, max_root].append((event_id, frozenset(endpoints)))
    for pair, add_events in bridges.items():
        yield *pair, len({link for _, link in add_events}), min(
            event_id for event_id, _ in add_events
        )


def component_lineage():
    current_links = brute_force.get_current_links(LINKS, ROWS["link_events"])
    old, new = (
        brute_force.labels(brute_force.drop_nulls_and_self_loops(graph))
        for graph in (LINKS, current_links)
    )
    transitions = Counter((old.get(node), new.get(node)) for node in old | new)
    n_successors, n_predecessors = map(
        Counter, zip(*brute_force.drop_null_edges(transitions))
    )
    return [
        (a, b, n_nodes, n_successors[a] > 1, n_predecessors[b] > 1)
        for (a, b), n_nodes in transitions.items()
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (components.component_count, component_count),
        (edges.graph_profile, graph_profile),
        (edges.vertex_degrees, vertex_degrees),
        (components.component_size_histogram, component_size_histogram),
        (components.component_member_chunks, component_member_chunks),
        (components.largest_components, largest_components),
        (components.component_edge_stats, component_edge_stats),
        (components.component_attribute_rollup, component_attribute_rollup),
        (labeling.label_vertex_table, label_vertex_table),
        (labeling.dense_vertex_ids, dense_vertex_ids),
        (labeling.same_component_requests, same_component_requests),
        (labeling.label_edges, label_edges),
        (groupings.mutual_link_components, mutual_link_components),
        (groupings.site_graph_components, site_graph_components),
        (groupings.site_fragmentation, site_fragmentation),
        (groupings.order_part_components, order_part_components),
        (groupings.record_clusters, record_clusters),
        (groupings.clusters_without_hubs, clusters_without_hubs),
        (groupings.match_threshold_sweep, match_threshold_sweep),
        (changes.component_bridging_links, component_bridging_links),
        (changes.component_lineage, component_lineage),
    ],
)
def test_query_matches_python_reference(spark, odd_dir, tiny_limits, query, expected):
    assert bag(query(spark, odd_dir)) == bag(expected())
