import os
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edgeframe.errors import EdgeframeError
from edgeframe.plans import ranking
from edgeframe.plans.checkpoints import (
    CHECKPOINT_DIR,
    checkpoint,
    keeps_only_result,
    new_scratch_path,
    temporary_checkpoints,
)
from edgeframe.plans.ranking import repeat_rows, running_totals, collect_sorted_lists
from edgeframe.plans.settings import BROADCAST_ROWS, HOT_KEY_ROWS, default_settings
from edgeframe.plans.skew import RepeatedLookup, find_hot_keys, fits_broadcast, lookup
from edgeframe.sources.tables import literal_table
from tests.graphs import LONG_MAX, LONG_MIN
from tests.helpers import bag, get_physical_plan, session_settings

STATIC_PLAN_CONF = {
    HOT_KEY_ROWS: 2_000,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_max_partition_fraction(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def create_skewed_df(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 64_000, numPartitions=32).select(key.alias("key"), "id")


def get_local_input_files(df):
    return [path.removeprefix("file://") for path in df.inputFiles()]


def test_checkpoint_writes_to_shared_directory_and_reports_metrics(spark):
    checkpointed = checkpoint(spark.range(10), total=F.sum("id"))
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert (checkpointed.rows, checkpointed.metrics["total"]) == (10, 45)
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in checkpointed.frame.inputFiles()
    )


def test_only_temporary_checkpoints_are_deleted_on_exit(spark):
    retained_files = get_local_input_files(checkpoint(spark.range(3)).frame)
    with temporary_checkpoints():
        temp_files = get_local_input_files(checkpoint(spark.range(3)).frame)
    assert all(map(os.path.exists, retained_files))
    assert temp_files and not any(map(os.path.exists, temp_files))


def test_keeps_only_result_deletes_intermediate_checkpoints(spark):
    intermediate_files = []

    @keeps_only_result
    def double_ids(df):
        intermediate_df = checkpoint(df).frame
        intermediate_files.extend(get_local_input_files(intermediate_df))
        return intermediate_df.selectExpr("2 * id AS id")

    assert bag(double_ids(spark.range(2))) == bag([(0,), (2,)])
    assert intermediate_files and not any(map(os.path.exists, intermediate_files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(EdgeframeError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, tiny_limits, how):
    keys = [1] * 50 + [2] * 50 + [None] * 50 + list(range(3, 20))
    df = literal_table(spark, [(key, "x") for key in keys], "key long, payload string")
    lookup_df = literal_table(
        spark, [(1, "hot"), (4, "cold"), (None, "null")], "key int, value string"
    )
    assert len(find_hot_keys(df, "key").hashes) == 3
    assert bag(lookup(df, lookup_df, "key", how)) == bag(df.join(lookup_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark):
    df = create_skewed_df(spark)
    lookup_df = spark.range(64_000).toDF("key")
    with session_settings(spark, STATIC_PLAN_CONF):
        assert get_max_partition_fraction(df.join(lookup_df, "key")) > 0.5
        assert get_max_partition_fraction(lookup(df, lookup_df, "key")) < 0.25


def test_repeated_lookup_shuffles_input_once(spark, capsys):
    df = create_skewed_df(spark)
    lookup_df = spark.range(64_000).toDF("key")
    with session_settings(spark, STATIC_PLAN_CONF | {BROADCAST_ROWS: 10}):
        with RepeatedLookup(df, "key", find_hot_keys(df, "key")) as repeated_lookup:
            assert "BroadcastHashJoin" in get_physical_plan(
                repeated_lookup.join(lookup_df.limit(5), 5), capsys
            )
            joined = repeated_lookup.join(lookup_df, 64_000)
            assert get_max_partition_fraction(joined) < 0.25
            downstream_plan, cache_scan, _ = get_physical_plan(
                joined, capsys
            ).partition("InMemoryTableScan")
            assert cache_scan and "Exchange" not in downstream_plan


def test_only_small_fixed_width_tables_are_broadcast(spark):
    df = spark.range(5)
    assert fits_broadcast(df, 5)
    assert not fits_broadcast(df, 10**9)
    assert not fits_broadcast(df.selectExpr("string(id)"), 5)


@pytest.mark.parametrize("group", ["team", None])
def test_running_totals(spark, any_limits, group):
    sort_keys = [LONG_MIN, *range(-40, 40), LONG_MAX - 1, LONG_MAX]
    rows = [(key % 7 if key % 3 == 0 else -1, key, key % 5) for key in sort_keys]
    df = literal_table(spark, rows, "team long, place long, weight long")
    by_team = [
        list(team_rows) for _, team_rows in groupby(sorted(rows), lambda row: row[0])
    ]
    partitions = by_team if group else [rows]
    expected = [
        (*row, sum(preceding[2] for preceding in partition[:index]))
        for partition in partitions
        for index, row in enumerate(partition)
    ]
    assert bag(running_totals(df, group, ["place"], {"sum": F.col("weight")})) == bag(
        expected
    )


def test_running_totals_distribute_hot_key_across_partitions(spark):
    with session_settings(spark, STATIC_PLAN_CONF):
        numbered = running_totals(
            create_skewed_df(spark), "key", ["id"], {"index": F.lit(1)}
        )
        assert get_max_partition_fraction(numbered.filter("index >= 0")) < 0.25
        assert numbered.filter("key = 0 AND index * 2 <> id").count() == 0


@pytest.mark.parametrize("distinct", [False, True])
def test_collect_sorted_lists_range_partitions_hot_key(spark, monkeypatch, distinct):
    slice_number = ranking._slice_number
    range_sizes = []

    def slice_number_spy(df, order):
        slice_id = slice_number(df, order)
        range_sizes.extend(
            row["count"] for row in df.groupBy(slice_id).count().collect()
        )
        return slice_id

    monkeypatch.setattr(ranking, "_slice_number", slice_number_spy)
    df = create_skewed_df(spark).withColumn("id", F.least("id", F.lit(40_000)))
    with session_settings(spark, STATIC_PLAN_CONF):
        lists = collect_sorted_lists(
            df, "key", "id", find_hot_keys(df, "key"), distinct=distinct
        )
        actual = dict(lists.filter("key < 2").collect())
    assert actual == {
        0: [*range(0, 40_000, 2), *[40_000] * (1 if distinct else 12_000)],
        1: [1],
    }
    assert max(range_sizes) < 0.1 * sum(range_sizes)


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.minPartitionNum"
    first, second = (default_settings(spark, {conf_key: 3}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key, None) is None


def test_repeat_rows_numbers_every_copy(spark):
    df = literal_table(
        spark, [("a", 0), ("b", 2), ("c", 25_001)], "name string, times long"
    )
    copies = repeat_rows(df, "times").groupBy("name")
    summary = copies.agg(F.count("*"), F.count_distinct("copy_no"), F.max("copy_no"))
    assert bag(summary) == bag([("b", 2, 2, 2), ("c", 25_001, 25_001, 25_001)])
