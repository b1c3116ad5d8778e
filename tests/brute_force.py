"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from collections import Counter, defaultdict


def drop_null_edges(edges):
    return [(src, dst) for src, dst in edges if src is not None and dst is not None]


def drop_nulls_and_self_loops(edges):
    return [(src, dst) for src, dst in drop_null_edges(edges) if src != dst]


def to_simple_edges(edges):
    return sorted({(min(edge), max(edge)) for edge in drop_nulls_and_self_loops(edges)})


def build_adjacency_lists(edges):
    adjacency = defaultdict(list)
    for src, dst in drop_null_edges(edges):
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    return dict(adjacency)


def distances(successors, start):
    distance_by_node, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in successors.get(node, []):
            if neighbor not in distance_by_node:
                distance_by_node[neighbor] = distance_by_node[node] + 1
                queue.append(neighbor)
    return distance_by_node


def labels(edges):
    """Map each vertex to the minimum vertex id in its connected component."""
    adjacency = build_adjacency_lists(edges)
    component_by_node = {}
    for root in sorted(adjacency):
        if root not in component_by_node:
            component_by_node.update(dict.fromkeys(distances(adjacency, root), root))
    return component_by_node


def mapping(edges):
    return [(node, root) for node, root in labels(edges).items() if node != root]


def sizes(edges):
    return Counter(labels(drop_nulls_and_self_loops(edges)).values())


def compute_component_stats(edges):
    """Return the vertex count, component count and largest component size."""
    component_sizes = sizes(edges).values()
    return sum(component_sizes), len(component_sizes), max(component_sizes, default=0)


def nature(edges):
    edges = drop_null_edges(edges)
    n_missing = sum((dst, src) not in edges for src, dst in edges)
    if n_missing == len(edges):
        return len(edges), n_missing, "undirected_once"
    return len(edges), n_missing, "directed" if n_missing else "undirected_both"


def propagate(edges, strategy):
    """Run one propagation iteration, mapping each pair to how often it was emitted as new."""
    entries = [
        (node, nbr)
        for node, neighbors in build_adjacency_lists(edges).items()
        for nbr in neighbors
    ]
    min_neighbor = {
        node: min(neighbors) for node, neighbors in build_adjacency_lists(edges).items()
    }
    candidates = set(entries) if strategy == "sorted" else entries
    new_pair_counts = Counter(
        (nbr, min_neighbor[node])
        for node, nbr in candidates
        if min_neighbor[node] < min(node, nbr)
    )
    return {
        (node, min_nbr): 0 for node, min_nbr in min_neighbor.items() if min_nbr < node
    } | new_pair_counts


def label_strong_components(edges):
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    component_by_node = {}
    for src, dst in drop_null_edges(edges):
        successors[src].append(dst)
        predecessors[dst].append(src)
    for node in sorted(build_adjacency_lists(edges)):
        if node not in component_by_node:
            mutually_reachable = (
                distances(successors, node).keys()
                & distances(predecessors, node).keys()
            )
            component_by_node.update(dict.fromkeys(mutually_reachable, node))
    return component_by_node


def classify_bow_tie_regions(edges):
    def find_reachable(sources, arcs):
        successors = defaultdict(list, {None: list(sources)})
        for src, dst in arcs:
            successors[src].append(dst)
        return distances(successors, None).keys() - {None}

    arcs = drop_null_edges(edges)
    scc_labels = label_strong_components(edges)
    reversed_arcs = [(dst, src) for src, dst in arcs]
    scc_sizes = Counter(scc_labels.values())
    core_label = min(scc_sizes, key=lambda label: (-scc_sizes[label], label))
    upstream = find_reachable([core_label], reversed_arcs)
    downstream = find_reachable([core_label], arcs)
    from_in = find_reachable(upstream, arcs)
    to_out = find_reachable(downstream, reversed_arcs)
    regions = {
        "core": upstream & downstream,
        "in": upstream,
        "out": downstream,
        "tube": from_in & to_out,
        "tendril": from_in | to_out,
        "attached": find_reachable([core_label], arcs + reversed_arcs),
        "disconnected": scc_labels.keys(),
    }
    return {
        node: next(region for region in regions if node in regions[region])
        for node in scc_labels
    }


def find_bridges(edges):
    edges, bridges = to_simple_edges(edges), []
    for src, dst in edges:
        remaining_adjacency = build_adjacency_lists(
            edge for edge in edges if edge != (src, dst)
        )
        if dst not in (src_component := distances(remaining_adjacency, src)):
            bridges.append(
                (src, dst, len(src_component), len(distances(remaining_adjacency, dst)))
            )
    return bridges


def find_cut_vertices(edges):
    edges, cut_vertices = to_simple_edges(edges), []
    roots = labels(edges)
    for node, neighbors in build_adjacency_lists(edges).items():
        remaining_labels = labels(edge for edge in edges if node not in edge)
        n_components = len(
            {remaining_labels.get(neighbor, neighbor) for neighbor in neighbors}
        )
        if n_components > 1:
            cut_vertices.append((node, roots[node], n_components))
    return cut_vertices


def compute_k_core(edges, k):
    edges = to_simple_edges(edges)
    while low_degree_nodes := {
        node
        for node, neighbors in build_adjacency_lists(edges).items()
        if len(neighbors) < k
    }:
        edges = [edge for edge in edges if low_degree_nodes.isdisjoint(edge)]
    roots = labels(edges)
    return [
        (node, len(neighbors), roots[node])
        for node, neighbors in build_adjacency_lists(edges).items()
    ]


def compute_minimum_spanning_forest(weighted_edges):
    """Run Kruskal's algorithm on ``(id, src, dst, weight)`` rows."""
    forest_edges, trees = [], {}
    valid_edges = [row for row in weighted_edges if None not in row]
    for row in sorted(valid_edges, key=lambda row: (row[3], row[0])):
        left, right = (trees.setdefault(endpoint, {endpoint}) for endpoint in row[1:3])
        if left is not right:
            forest_edges.append(row)
            left |= right
            trees.update(dict.fromkeys(right, left))
    return forest_edges


def modularity(edges, community_by_node):
    edges = to_simple_edges(edges)
    n_internal_edges = sum(
        community_by_node[src] == community_by_node[dst] for src, dst in edges
    )
    volumes = Counter(
        community_by_node[endpoint] for edge in edges for endpoint in edge
    )
    return n_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def get_add_events(events):
    """Return distinct ``(event_id, src, dst, event_time)`` add events with non-null endpoints."""
    return {
        (event_id, src, dst, event_time)
        for event_id, src, dst, kind, event_time, _ in events
        if kind == "add" and src is not None and dst is not None
    }


def get_added_edges(events):
    return [(src, dst) for _, src, dst, _ in get_add_events(events)]


def get_current_links(edges, events):
    """Replay the events and map each remaining link to the id of its latest add event, if any."""
    links = dict.fromkeys(drop_null_edges(edges))
    sorted_events = sorted(
        events, key=lambda event: (event[4] is not None, event[4], event[0])
    )
    for event_id, src, dst, kind, _, _ in sorted_events:
        if kind == "add" and src is not None and dst is not None:
            links[src, dst] = event_id
        elif kind == "remove":
            links.pop((src, dst), None)
    return links


def compute_roc_auc(predictions):
    """Return the probability that a positive outscores a negative, given ``(score, label)`` pairs."""
    positive_scores = [score for score, label in predictions if label]
    negative_scores = [score for score, label in predictions if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / len(positive_scores) / len(negative_scores)
