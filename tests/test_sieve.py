import pytest

from edgeframe.operators.changes import apply_changes
from edgeframe.operators.contraction import contract
from edgeframe.plans.settings import BROADCAST_ROWS
from edgeframe.plans.sieve import KeyBloomFilter, lookup_with_bloom_filter
from edgeframe.sources.tables import literal_table
from tests.helpers import bag, session_settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = KeyBloomFilter(spark.range(5_000), 5_000)
    candidates_df = bloom_filter.passing(
        spark.range(50_000).selectExpr("int(id) AS key"), ["key"]
    )
    keys = {row.key for row in candidates_df.collect()}
    assert keys >= set(range(5_000)) and len(keys) < 6_000


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bloom_filter_lookup_matches_join(spark, tiny_limits, how):
    key_values = ["hot"] * 50 + [None] * 50 + [str(i) for i in range(300)]
    input_df = literal_table(spark, enumerate(key_values), "payload long, key string")
    keys_df = literal_table(spark, [(key,) for key in key_values[::7]], "key string")
    expected = input_df.join(keys_df, "key", how).select(input_df.columns)
    assert bag(
        lookup_with_bloom_filter(input_df, keys_df, len(key_values[::7]), how)
    ) == bag(expected)


def test_apply_changes_preserves_partition_locality_of_unchanged_edges(spark):
    cliques = spark.range(40_000, numPartitions=4).selectExpr(
        "id div 20 AS src", "id div 400 * 20 + id % 20 AS dst"
    )
    removals = cliques.filter("src % 20 = 1 AND dst % 20 < 3").selectExpr(
        "*", "false AS is_present"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, shuffle_join_conf | {BROADCAST_ROWS: 100}):
        updated_edges = apply_changes(cliques, removals)
        assert updated_edges.count() == 40_000 - 300
        assert contract(updated_edges)[0].rows < 2 * 2_000
