from edgeframe.operators import components
from edgeframe.operators.derived import group_fragmentation
from edgeframe.sources.tables import literal_table
from tests.graphs import path
from tests.helpers import bag, create_edge_df, session_settings


def test_each_group_is_contracted_in_single_task(spark, monkeypatch):
    original_contract = components.contract
    first_level_row_counts = []

    def contract_spy(*args, **kwargs):
        levels = original_contract(*args, **kwargs)
        first_level_row_counts.append(levels[0].rows)
        return levels

    monkeypatch.setattr(components, "contract", contract_spy)
    cliques = spark.range(40_000).selectExpr(
        "id div 20 AS src", "id div 400 * 20 + id % 20 AS dst"
    )
    groups = spark.range(2_000).selectExpr("id AS node", "id div 40 AS group")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, shuffle_join_conf):
        assert bag(group_fragmentation(cliques, groups)) == bag(
            (n, 40, 2, 20) for n in range(50)
        )
    assert first_level_row_counts == [2_000]


def test_fragmentation_ignores_paths_through_nodes_outside_group(spark, tiny_limits):
    members = [(node, 1) for node in range(60)] + [
        (100, 2),
        (101, 2),
        (102, 2),
        (200, None),
    ]
    pairs = (
        path(range(40))
        + path(range(40, 59))
        + path([39, 100, 40])
        + path([100, 101, 200, 102])
    )
    groups = literal_table(spark, members, "node long, group long")
    actual_df = group_fragmentation(
        create_edge_df(spark, [*pairs, (0, 999), (59, 999), (5, None)]), groups
    )
    assert bag(actual_df) == bag([(1, 60, 3, 40), (2, 3, 2, 2)])
