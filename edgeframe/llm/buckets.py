"""Co-locate rows by bucket, in chunks small enough for a task to compare in memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import iter_blocks
from edgeframe.plans.checkpoints import checkpoint
from edgeframe.plans.skew import fits_broadcast, lookup

_BLOCK_ROWS = 16_384
_SAMPLED_ROWS_PER_FULL_BUCKET = 64


def compare_in_buckets(
    rows: DataFrame,
    member: str,
    compare: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    bucket_rows: int,
) -> DataFrame:
    """Apply ``compare`` to blocks of complete buckets, sorted by the bigint column ``bucket``.

    The ``member`` column identifies a row within its bucket. Buckets much larger than
    ``bucket_rows`` are salted into parts, and each pair of parts becomes a new bucket. This spreads
    a hot bucket across tasks while still comparing every pair of its rows, some more than once.
    ``rows`` is scanned twice.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _iter_complete_buckets(batches))

    salted = _split_hot_buckets(rows, member, bucket_rows)
    return (
        salted.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_partition, schema)
    )


def iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per bucket from a partition sorted by ``bucket``."""
    for table in _iter_complete_buckets(batches):
        buckets = table["bucket"].to_numpy()
        bounds = [0, *np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(table)]
        yield from (table[start:stop] for start, stop in pairwise(bounds))


def _split_hot_buckets(rows: DataFrame, member: str, bucket_rows: int) -> DataFrame:
    sample_modulus = max(1, bucket_rows // _SAMPLED_ROWS_PER_FULL_BUCKET)
    hot_buckets = checkpoint(
        rows.filter(F.xxhash64("bucket", member) % sample_modulus == 0)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * (2 * sample_modulus / bucket_rows)).alias("n_parts"))
        .filter(F.col("n_parts") > 2)
    )
    if not hot_buckets.rows:
        return rows
    if fits_broadcast(hot_buckets.frame, hot_buckets.rows):
        with_part_counts = rows.join(F.broadcast(hot_buckets.frame), "bucket", "left")
    else:
        with_part_counts = lookup(rows, hot_buckets.frame, "bucket", "left")
    part = F.pmod(F.xxhash64(member, "bucket"), "n_parts")
    other_part = F.col("other_part")
    return (
        with_part_counts.withColumn(
            "other_part", F.explode_outer(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        .filter(other_part.isNull() | (other_part != part))
        .withColumn(
            "bucket",
            F.xxhash64(
                "bucket", F.least(part, other_part), F.greatest(part, other_part)
            ),
        )
        .select(*rows.columns)
    )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending: list[pa.Table] = []
    for block in iter_blocks(batches, _BLOCK_ROWS):
        table = pa.concat_tables([*pending, block]).combine_chunks()
        buckets = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield table[:last_bucket_start]
        pending = [table[last_bucket_start:]]
    yield from pending
