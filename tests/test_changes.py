import random
from datetime import timedelta

import pytest

from edgeframe.jobs.edge_tables import LinkTable, SymmetricEdgeTable
from edgeframe.jobs.mapping_table import MappingTable
from edgeframe.operators.changes import added_links, component_lineage
from edgeframe.operators.growth import CUTOFFS_PER_RUN, daily_growth
from edgeframe.plans.settings import BLOCK_BYTES
from edgeframe.sources.tables import literal_table
from edgeframe.streaming.base import EVENT_SCHEMA
from tests import brute_force
from tests.graphs import make_dirty_graph, link_events, path
from tests.helpers import bag, create_edge_df, session_settings

PAIRS = make_dirty_graph() + path(range(12)) + [(20, 21), (21, 20), (30, 30)]
EVENTS = link_events()


def test_repair_is_idempotent(spark, tmp_path):
    stored = set(brute_force.drop_null_edges(PAIRS))
    missing = {(dst, src) for src, dst in stored} - stored
    table = SymmetricEdgeTable(spark, str(tmp_path))
    table.load(create_edge_df(spark, PAIRS))
    assert table.repair() == len(missing)
    assert SymmetricEdgeTable(spark, str(tmp_path)).repair() == 0
    assert bag(table.edges()) == bag(
        (*edge, edge in missing) for edge in stored | missing
    )


def test_merge_handles_out_of_order_and_replayed_events(spark, tmp_path):
    shuffled = random.Random(1).sample(EVENTS, len(EVENTS))
    batches = [
        literal_table(spark, shuffled[start::3], EVENT_SCHEMA) for start in range(3)
    ]
    table = LinkTable(spark, str(tmp_path))
    table.load(create_edge_df(spark, PAIRS))
    assert all(table.merge(batch) > 0 for batch in batches)
    assert LinkTable(spark, str(tmp_path)).merge(batches[0]) == 0
    expected = brute_force.get_current_links(PAIRS, EVENTS)
    assert bag(table.links()) == bag(
        (*link, event_id) for link, event_id in expected.items()
    )


def test_incremental_edge_additions_match_full_recompute(spark, any_limits, tmp_path):
    additions = [(5, 700), (902, 20), (-999, 450), (2_000, 2_000), (2_001, 2_002)]
    additions += [(3, 4), (1, None)]
    old_labels = brute_force.labels(PAIRS)
    new_labels = brute_force.labels(PAIRS + additions)
    table = MappingTable(spark, str(tmp_path))
    table.load(create_edge_df(spark, PAIRS))

    changed = [
        (node, old_labels.get(node), root)
        for node, root in new_labels.items()
        if old_labels.get(node) != root
    ]
    assert bag(table.add_edges(create_edge_df(spark, additions))) == bag(changed)
    assert table.add_edges(create_edge_df(spark, additions)).collect() == []
    assert bag(table.labels()) == bag(new_labels.items())


@pytest.mark.parametrize(
    ("removed", "added"),
    [
        ([(700, 701), (20, 21), (3_005, 3_006), (30, 30)], [(3_009, 5_000)]),
        ([(459, 460)], []),
    ],
    ids=["small components", "giant component"],
)
def test_removals_split_components_and_delete_vertices(spark, tmp_path, removed, added):
    old_edges = (
        PAIRS
        + path(range(3_000, 3_010))
        + [(spoke, 50_000) for spoke in range(4_000, 4_200)]
    )
    new_edges = [edge for edge in old_edges if edge not in removed] + added
    table = MappingTable(spark, str(tmp_path))
    table.load(create_edge_df(spark, old_edges))
    n_changed = table.refresh(
        create_edge_df(spark, new_edges), create_edge_df(spark, removed + added)
    )

    old_labels = brute_force.labels(old_edges)
    new_labels = brute_force.labels(new_edges)
    assert bag(table.labels()) == bag(new_labels.items())
    assert n_changed == sum(
        old_labels.get(node) != new_labels.get(node) for node in old_labels | new_labels
    )


def test_daily_growth_with_more_days_than_cutoffs_per_run(spark):
    events = [
        (
            event_id,
            src,
            dst,
            kind,
            time and time + timedelta(hours=2 * event_id),
            logged_at,
        )
        for event_id, src, dst, kind, time, logged_at in link_events(nodes=range(300))
    ]
    dated_edges = [
        (time.date(), (src, dst))
        for _, src, dst, time in brute_force.get_add_events(events)
        if time
    ]
    expected = [
        (
            day,
            *brute_force.compute_component_stats(
                PAIRS + [edge for added_on, edge in dated_edges if added_on <= day]
            ),
        )
        for day in {day for day, _ in dated_edges}
    ]
    assert len(expected) > CUTOFFS_PER_RUN

    labels = literal_table(
        spark, brute_force.labels(PAIRS).items(), "node long, component long"
    )
    additions = added_links(literal_table(spark, events, EVENT_SCHEMA))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert bag(daily_growth(labels, additions)) == bag(expected)


def test_lineage_scales_block_count_with_snapshot_size(spark, edge_blocks):
    old_edges, new_edges = (
        spark.range(1, n, 1, 1).selectExpr("id src", "0L dst") for n in (501, 2_001)
    )
    with session_settings(spark, {BLOCK_BYTES: 4_200}):
        lineage = component_lineage(old_edges, new_edges)
    assert bag(lineage) == bag(
        [(0, 0, 501, False, False), (None, 0, 1_500, False, False)]
    )
    assert edge_blocks == [2, 8]
