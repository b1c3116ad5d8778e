from edgeframe.operators.edges import direction_counts, distinct_edges
from edgeframe.plans.settings import BLOCK_ROWS, HOT_KEY_ROWS
from tests.helpers import bag, get_max_partition_rows, session_settings

SMALL_TASK_CONF = {BLOCK_ROWS: 2_000, HOT_KEY_ROWS: 1_000}


def make_path_with_duplicate_edges(spark):
    return spark.range(30_000).selectExpr(
        "least(id, 20000) AS src", "least(id, 20000) + 1 AS dst"
    )


def test_direction_counts_bounds_partition_size(spark):
    with session_settings(spark, SMALL_TASK_CONF):
        counts = direction_counts(make_path_with_duplicate_edges(spark))
        assert get_max_partition_rows(counts) < 1_500
        expected = [
            (src, src + 1, 1 if src < 20_000 else 10_000, 0) for src in range(20_001)
        ]
        assert bag(counts) == bag(expected)


def test_deduplication_bounds_partition_size(spark):
    with session_settings(spark, SMALL_TASK_CONF):
        edges = distinct_edges(make_path_with_duplicate_edges(spark))
        assert get_max_partition_rows(edges) < 1_500
        assert bag(edges) == bag((src, src + 1) for src in range(20_001))
