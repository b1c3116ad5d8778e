"""Running totals and row numbers over groups that may be too large for one task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from edgeframe.plans.checkpoints import materialize
from edgeframe.plans.settings import max_tasks
from edgeframe.plans.skew import HotKeys, find_hot_keys

_SLICE = "_slice"
_UNCUT = -1
_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20
_COPIES_PER_CHUNK = 10_000


def running_totals(
    df: DataFrame,
    group: str | None,
    order: Sequence[str],
    weights: dict[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per weight with its *exclusive* prefix sum within the group.

    Hot groups are range-partitioned on the first ``order`` column. Each range is summed in its own
    task and then offset by the total of the preceding ranges. If ``group`` is None, the whole table
    is one group. ``df`` is read several times, so pass a materialized DataFrame.
    """
    if group is None:
        group_cols, is_hot = [], F.lit(True)
    else:
        hot = find_hot_keys(df, group) if hot is None else hot
        if not hot:
            return df.withColumns(_exclusive_prefix_sums(weights, [group], order))
        group_cols, is_hot = [group], hot.contains(group)

    slice_id = F.when(is_hot, _slice_number(df.filter(is_hot), order[0]))
    return running_totals_by_slice(df, group_cols, slice_id, order, weights)


def running_totals_by_slice(
    df: DataFrame,
    group: Sequence[str],
    slice_id: Column,
    order: Sequence[str],
    weights: dict[str, Column],
) -> DataFrame:
    """Compute :func:`running_totals` over a bounded number of caller-defined slices per group.

    ``slice_id`` must be non-decreasing in ``order``. It is null for groups that are not split.
    """
    partition_cols = [*group, _SLICE]
    sliced_df = df.withColumn(_SLICE, F.coalesce(slice_id, F.lit(_UNCUT)))
    offset_weights = {f"_shift_{name}": F.col(name) for name in weights}
    # This window processes one row per slice, and the number of slices is bounded.
    slice_offsets = (
        sliced_df.filter(F.col(_SLICE) != _UNCUT)
        .groupBy(*partition_cols)
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .withColumns(_exclusive_prefix_sums(offset_weights, group, [_SLICE]))
        .drop(*weights)
    )
    return (
        sliced_df.withColumns(_exclusive_prefix_sums(weights, partition_cols, order))
        .join(slice_offsets, partition_cols, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_shift_{name}") for name in weights}
        )
        .select(*df.columns, *weights)
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices to split a hot group into."""
    return min(_MAX_SLICES, _SLICES_PER_TASK * max_tasks(spark))


def _exclusive_prefix_sums(
    weights: dict[str, Column], group: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        name: F.sum(weight).over(window) - weight for name, weight in weights.items()
    }


def _slice_number(hot_rows: DataFrame, order: str) -> Column:
    """Assign rows to similarly sized ranges of ``order`` by binary search over sampled bounds."""
    n_slices = get_slice_count(hot_rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SLICE * n_slices / max(1, hot_rows.count()))
    samples = sorted(
        row[0] for row in hot_rows.select(order).sample(fraction, seed=0).collect()
    )
    split_points = samples[:: max(1, len(samples) // n_slices)]
    if not split_points:
        return F.lit(0)
    # One JSON string, constant-folded into an array, is far cheaper than thousands of literals.
    bounds = F.from_json(
        F.lit(json.dumps(split_points)), ArrayType(hot_rows.schema[order].dataType)
    )
    steps = F.lit([2**bit for bit in range(len(split_points).bit_length())][::-1])

    def advance(position: Column, step: Column) -> Column:
        can_advance = F.get(bounds, position + step - 1) <= F.col(order)
        return F.when(can_advance, position + step).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def collect_sorted_lists(
    df: DataFrame, group: str, value_col: str, hot: HotKeys, *, distinct: bool = False
) -> DataFrame:
    """Return ``(group, values)`` with one ascending array per group, deduplicated if ``distinct``.

    Values in hot groups are counted and sorted by range across the cluster, so the final task for
    each group only concatenates the sorted ranges.
    """
    collect_fn = F.collect_set if distinct else F.collect_list
    non_hot_groups = df.filter(~hot.contains(group)).groupBy(group)
    non_hot_lists = non_hot_groups.agg(
        F.sort_array(collect_fn(value_col)).alias("values")
    )
    if not hot:
        return non_hot_lists

    def expand_run(run: Column) -> Column:
        return F.array_repeat(run[value_col], run["count"].cast("int"))

    value_counts = materialize(
        df.filter(hot.contains(group)).groupBy(group, value_col).count()
    )
    runs = F.sort_array(F.collect_list(F.struct(value_col, "count")))
    slice_values = (
        runs[value_col] if distinct else F.flatten(F.transform(runs, expand_run))
    )
    slices = value_counts.withColumn(
        _SLICE, _slice_number(value_counts, value_col)
    ).groupBy(group, _SLICE)
    sorted_slices = F.sort_array(F.collect_list(F.struct(_SLICE, "values")))["values"]
    hot_lists = (
        slices.agg(slice_values.alias("values"))
        .groupBy(group)
        .agg(F.flatten(sorted_slices))
    )
    return non_hot_lists.union(hot_lists)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``copy_no``.

    Rows with large counts are first split into chunks and repartitioned across the cluster.
    """
    n_copies = F.col(count_col)
    chunk_start = F.col("_first")
    single_chunk_df = df.filter(n_copies.between(1, _COPIES_PER_CHUNK)).withColumn(
        "_first", F.lit(1)
    )
    multi_chunk_df = (
        df.filter(n_copies > _COPIES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(max_tasks(df.sparkSession), *df.columns, chunk_start)
    )
    chunk_end = F.least(chunk_start + (_COPIES_PER_CHUNK - 1), n_copies)
    copy_no = F.explode(F.sequence(chunk_start, chunk_end)).alias("copy_no")
    return single_chunk_df.unionByName(multi_chunk_df).select(*df.columns, copy_no)


def collect_sorted_chunks(
    df: DataFrame, group: str, value_col: str, index: Column, size: int
) -> DataFrame:
    """Return ``(group, chunk_no, values)`` with sorted arrays of up to ``size`` consecutive values.

    ``index`` is the zero-based row number within the group, in ascending value order. Chunks are
    numbered from 1.
    """
    if size < 1:
        raise ValueError(f"a chunk must hold at least one value, not {size}")
    chunk_no = F.call_function("div", index, F.lit(size)) + 1
    values = F.sort_array(F.collect_list(value_col))
    return df.groupBy(group, chunk_no.alias("chunk_no")).agg(values.alias("values"))
