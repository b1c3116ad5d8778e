from collections import Counter, defaultdict

from edgeframe.jobs.exports import export_giant_component, export_shards
from edgeframe.sources.published import read_published
from tests import brute_force
from tests.graphs import make_dirty_graph
from tests.helpers import bag, create_edge_df


def test_shards_are_balanced_and_do_not_split_components(spark, any_limits, tmp_path):
    pairs = make_dirty_graph()
    edges = brute_force.drop_null_edges(pairs)
    labels = brute_force.labels(pairs)
    assignment = export_shards(
        create_edge_df(spark, pairs), str(tmp_path), n_shards=16
    ).collect()
    n_edges = Counter(labels[src] for src, _ in edges)
    assert {row.component: row.n_edges for row in assignment} == n_edges

    sizes_by_shard = defaultdict(list)
    for row in assignment:
        sizes_by_shard[row.shard].append(row.n_edges)
    assert set(sizes_by_shard) <= set(range(16))
    assert all(
        sum(sizes) - max(sizes) <= len(edges) / 16 for sizes in sizes_by_shard.values()
    )

    shard_by_component = {row.component: row.shard for row in assignment}
    written = read_published(spark, str(tmp_path)).select("src", "dst", "shard")
    assert bag(written) == bag(
        (src, dst, shard_by_component[labels[dst]]) for src, dst in edges
    )
    assert {path.name for path in tmp_path.glob("shard=*")} == {
        f"shard={n}" for n in sizes_by_shard
    }


def test_giant_component_export_breaks_ties_by_smallest_id(spark, tmp_path):
    pairs = [(8, 9), (9, 8), (2, 1), (2, 1), (2, 2), (0, 0)]
    export_giant_component(create_edge_df(spark, pairs), str(tmp_path))
    assert bag(read_published(spark, str(tmp_path))) == bag([(2, 1), (2, 2)])
