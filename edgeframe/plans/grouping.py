"""Aggregation on high-cardinality keys with bounded task sizes.

Map-side aggregation does not help when keys are nearly unique, and makes each task hold its entire
input split. Splits and shuffle partitions are sized by compressed bytes, which for edges means
millions of rows. The data is therefore repartitioned first, with a task count based on row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from edgeframe.plans.settings import BLOCK_ROWS, limit, get_task_count
from edgeframe.plans.skew import estimate_size_and_hot_keys

# Maximum task size as a fraction of a block, since a task may hold rows in several hash tables.
_TASK_ROWS_FRACTION = 1 / 2
# Minimum task size as a fraction of a block.
_MIN_TASK_ROWS_FRACTION = 1 / 32


def get_grouping_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count to sort or group ``n_rows``, not capped by shuffle partitions."""
    block_rows = limit(spark, BLOCK_ROWS)
    min_rows, max_rows = (
        math.ceil(block_rows * fraction)
        for fraction in (_MIN_TASK_ROWS_FRACTION, _TASK_ROWS_FRACTION)
    )
    return max(
        get_task_count(spark, n_rows, at_least=min_rows, at_most=max_rows),
        math.ceil(n_rows / max_rows),
    )


def aggregate_by_key(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct key with the given aggregates. Supports streaming DataFrames.

    Batch input is sampled first, which costs one extra scan. Hot keys still use map-side
    aggregation.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*key_cols).agg(*aggregates)
            if aggregates
            else subset.select(*key_cols).distinct()
        )

    if df.isStreaming:
        return aggregate(df)
    n_rows, hot_keys = estimate_size_and_hot_keys(df, *key_cols)
    n_tasks = get_grouping_task_count(df.sparkSession, n_rows)
    is_hot = hot_keys.contains(*key_cols)
    non_hot_df = aggregate(df.filter(~is_hot).repartition(n_tasks, *key_cols))
    return non_hot_df.union(aggregate(df.filter(is_hot))) if hot_keys else non_hot_df
