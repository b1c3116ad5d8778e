"""Connected components by iterative graph contraction, with one shuffle per level.

Each level is a table of ``(member, anchor)`` pairs whose two ids are known to be connected.

* Level 0 needs no shuffle. Each block of edges is contracted in memory to one pair per vertex,
  like a map-side combine. This leaves a high-degree vertex with one row per block, which prevents
  hot keys in later levels.
* Each subsequent level shuffles the open pairs by member and merges anchors that share a member
  into a group. The member is *closed* with one pair that maps it to the group's representative.
  Only the merged anchors stay *open* and become the members of the next level. A component with a
  single anchor left emits no open pairs, and each open pair derives from an input pair, so levels
  do not grow.
* Vertex labels are resolved by joining the closed pairs from the last level back to the first.

A group's representative is its minimum anchor. This converges slowly on long paths of ascending
ids, so once a level stalls, representatives are chosen by a hash salted per level instead, which
takes a logarithmic number of levels on any graph.

Block boundaries are nondeterministic across task retries. Each level is therefore checkpointed
before it is read, and the output of any task attempt is equally valid.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, StructType

from edgeframe.errors import NotConvergedError
from edgeframe.functions.blocks import (
    encode,
    equals_next,
    iter_blocks,
    invert_permutation,
    min_component_labels,
    value_sizes,
)
from edgeframe.plans.checkpoints import checkpoint, materialize
from edgeframe.plans.settings import (
    BLOCK_BYTES,
    BLOCK_ROWS,
    small_input_splits,
    limit,
    get_task_count,
)
from edgeframe.plans.skew import find_hot_keys, fits_broadcast, lookup

MAX_LEVELS = 200

# A level has stalled if it retains more than this fraction of the previous level's open pairs.
_STALL_RATIO = 0.8
# Minimum rows per task, as a fraction of the block size. Fewer, fuller blocks merge more pairs.
_MIN_BLOCK_FRACTION = 0.125
# Target size in bytes of the anchor column in each output batch.
_BATCH_BYTES = 1024 * 1024


class Level(Protocol):
    """A checkpointed contraction level and its :func:`level_metrics` values."""

    frame: DataFrame
    metrics: dict[str, Any]


def level_metrics() -> dict[str, Column]:
    return {"open": F.count_if("is_open"), "blocks": F.count_if("starts_block")}


def contract(
    edges: DataFrame,
    *,
    store: Callable[..., Level] = checkpoint,
    finished: Sequence[Level] = (),
    max_levels: int = MAX_LEVELS,
) -> list[Level]:
    """Contract ``(src, dst)`` edges until convergence. Endpoints must be non-null.

    ``store(frame, **metrics)`` checkpoints a level. To resume, pass the levels that a previous run
    saved for the same edges as ``finished``.
    """
    levels = list(finished)
    while not levels or not _is_final_level(levels[-1]):
        if len(levels) >= max_levels:
            raise NotConvergedError(
                f"components are still merging after {len(levels)} levels"
            )
        next_level = _build_next_level(levels) if levels else _build_first_level(edges)
        with small_input_splits(edges.sparkSession):
            levels.append(store(next_level, **level_metrics()))
    return levels


def get_vertex_labels(levels: Sequence[Level]) -> DataFrame:
    """Return ``(node, component)`` for every vertex of a converged contraction."""
    return _resolve_labels_from(levels, _get_vertex_depth(levels))


def get_component_sizes(levels: Sequence[Level]) -> DataFrame:
    """Return ``(component, n_nodes)``, pre-aggregating by anchor to avoid labelling each vertex."""
    depth = _get_vertex_depth(levels)
    group_sizes = (
        _get_closed_pairs(levels, depth)
        .groupBy("anchor")
        .agg(F.count("*").alias("n_nodes"))
    )
    if depth == len(levels) - 1:
        return group_sizes.withColumnRenamed("anchor", "component")
    anchor_labels = _resolve_labels_from(levels, depth + 1).withColumnRenamed(
        "node", "anchor"
    )
    return (
        group_sizes.join(anchor_labels, "anchor", "left")
        .groupBy(F.coalesce("component", "anchor").alias("component"))
        .agg(F.sum("n_nodes").alias("n_nodes"))
    )


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Relabel each component in a materialized ``(node, component)`` table by its minimum node."""
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(labels, min_nodes, "component").select(
        "node", F.col("smallest").alias("component")
    )


def get_merge_task_count(spark: SparkSession, n_pairs: int) -> int:
    """Return the number of tasks to use for merging ``n_pairs`` pairs."""
    block_rows = limit(spark, BLOCK_ROWS)
    min_rows = max(1, int(block_rows * _MIN_BLOCK_FRACTION))
    return get_task_count(spark, n_pairs, at_least=min_rows, at_most=block_rows)


def _is_final_level(level: Level) -> bool:
    """Return whether no open pairs remain, or all pairs fit in one block and were fully merged."""
    return level.metrics["open"] == 0 or level.metrics["blocks"] == 1


def _get_vertex_depth(levels: Sequence[Level]) -> int:
    """Return the index of the level that has exactly one closed pair per vertex."""
    return min(1, len(levels) - 1)


def _has_stalled_before(levels: Sequence[Level], depth: int) -> bool:
    """Return whether any level before ``depth`` has stalled."""
    open_counts = [level.metrics["open"] for level in levels[:depth]]
    return any(
        curr > _STALL_RATIO * prev for prev, curr in zip(open_counts, open_counts[1:])
    )


def _count_closed_pairs(level: Level) -> int:
    return level.metrics["rows"] - level.metrics["open"]


def _get_closed_pairs(levels: Sequence[Level], depth: int) -> DataFrame:
    pairs = levels[depth].frame
    return (pairs.filter(~F.col("is_open")) if depth else pairs).select(
        "member", "anchor"
    )


def _resolve_labels_from(levels: Sequence[Level], depth: int) -> DataFrame:
    pairs = _get_closed_pairs(levels, depth)
    if depth == len(levels) - 1:
        labels = pairs.toDF("node", "component")
    else:
        anchor_labels = _resolve_labels_from(levels, depth + 1).withColumnRenamed(
            "node", "anchor"
        )
        if fits_broadcast(anchor_labels, _count_closed_pairs(levels[depth + 1])):
            joined = pairs.join(F.broadcast(anchor_labels), "anchor", "left")
        else:
            hot_keys = find_hot_keys(
                pairs, "anchor", n_rows=_count_closed_pairs(levels[depth])
            )
            joined = lookup(pairs, anchor_labels, "anchor", "left", hot_keys)
        labels = joined.select(
            F.col("member").alias("node"),
            F.coalesce("component", "anchor").alias("component"),
        )
    if _has_stalled_before(levels, depth) and not _has_stalled_before(
        levels, depth - 1
    ):
        return relabel_by_min_node(materialize(labels))
    return labels


def _level_schema(id_type: DataType) -> StructType:
    pair_schema = StructType().add("member", id_type).add("anchor", id_type)
    return pair_schema.add("is_open", BooleanType()).add("starts_block", BooleanType())


def _build_first_level(edges: DataFrame) -> DataFrame:
    endpoints = edges.select("src", "dst")
    return _map_blocks(
        endpoints, lambda blocks: chain.from_iterable(map(_merge_edges, blocks))
    )


def _build_next_level(levels: Sequence[Level]) -> DataFrame:
    open_pairs = levels[-1].frame.filter("is_open").select("member", "anchor")
    spark = open_pairs.sparkSession
    id_type = open_pairs.schema["member"].dataType
    n_tasks = get_merge_task_count(spark, levels[-1].metrics["open"])
    # Rows only need to be clustered by member, and hashes sort faster than strings or structs.
    sort_keys = (
        ["member"]
        if isinstance(id_type, IntegralType)
        else [F.xxhash64("member"), "member"]
    )
    sorted_pairs = open_pairs.repartition(n_tasks, "member").sortWithinPartitions(
        *sort_keys
    )
    if _has_stalled_before(levels, len(levels)):
        sorted_pairs = sorted_pairs.withColumn(
            "draw", F.xxhash64(F.lit(len(levels)), "anchor")
        )
    return _map_blocks(sorted_pairs, _merge_anchors)


def _map_blocks(
    pairs: DataFrame, merge_fn: Callable[[Iterable[pa.Table]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Build a level by applying ``merge_fn`` per partition, in row- and byte-limited blocks."""
    block_limits = [
        limit(pairs.sparkSession, setting) for setting in (BLOCK_ROWS, BLOCK_BYTES)
    ]
    schema = _level_schema(pairs.schema[0].dataType)
    return pairs.mapInArrow(
        lambda batches: merge_fn(iter_blocks(batches, *block_limits)), schema
    )


def _merge_edges(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Contract a block of edges to one open pair per vertex."""
    (src, dst), ids = encode(block["src"], block["dst"])
    return _pairs(ids, ids, min_component_labels(src, dst, len(ids)))


def _merge_anchors(blocks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Close the members of a partition sorted by member, and emit merged anchors as open pairs."""
    last_row = None
    for block in blocks:
        # A member may span two blocks. Carry over the previous block's last row to connect them.
        n_carried = 0 if last_row is None else 1
        table = pa.concat_tables([last_row, block]) if n_carried else block
        # Copy the row, since a slice would keep its entire batch in memory.
        last_row = block[-1:].take([0])
        yield from _close_members(table, n_carried)
        del block, table


def _close_members(table: pa.Table, n_carried: int) -> Iterator[pa.RecordBatch]:
    """Merge one block, whose first ``n_carried`` rows belong to an already closed member."""
    (anchor_codes,), ids = encode(table["anchor"])
    if "draw" in table.column_names:
        hashes = np.empty(len(ids), np.int64)
        hashes[anchor_codes] = table["draw"].to_numpy()
        order = np.argsort(hashes)
        anchor_codes = invert_permutation(order)[anchor_codes]
        ids = ids.take(order)

    same_member = equals_next(table["member"])
    labels = min_component_labels(
        anchor_codes[:-1][same_member], anchor_codes[1:][same_member], len(ids)
    )
    member_offsets = np.flatnonzero(np.append(True, ~same_member))[n_carried:]
    members = table["member"].take(member_offsets).combine_chunks()
    merged_anchors = np.flatnonzero(np.bincount(labels)[labels] > 1)
    return _pairs(
        pa.concat_arrays([members, ids.take(merged_anchors)]),
        ids,
        labels[np.append(anchor_codes[member_offsets], merged_anchors)],
        n_closed=len(members),
    )


def _pairs(
    members: pa.Array, ids: pa.Array, anchor_codes: np.ndarray, n_closed: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield the output batches for one block: ``n_closed`` closed pairs, then the open pairs.

    ``anchor_codes`` are indices into ``ids``. A single long id may be the anchor of an entire
    block, so anchors are decoded in small batches to limit memory use.
    """
    cumulative_bytes = value_sizes(ids)[anchor_codes].cumsum()
    start = 0
    while start < len(members):
        end = np.searchsorted(cumulative_bytes, cumulative_bytes[start] + _BATCH_BYTES)
        row_indices = np.arange(start, end)
        yield pa.record_batch(
            {
                "member": members[start:end],
                "anchor": ids.take(anchor_codes[start:end]),
                "is_open": row_indices >= n_closed,
                "starts_block": row_indices == 0,
            }
        )
        start = end
