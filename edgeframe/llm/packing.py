"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Chunks are hash-partitioned into groups of bounded size, so each group reflects the length
distribution of the corpus. A task packs its group with best-fit decreasing, then improves the
result by swapping chunks between underfull sequences (see :mod:`edgeframe.llm.bins`). Sequences
that remain underfull are reshuffled intact into new groups and repacked for as long as that reduces
the sequence count. These passes shuffle only chunk lengths, not token data.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.errors import InvalidInputError
from edgeframe.llm.bins import best_fit_decreasing, swap_until_stable
from edgeframe.llm.tokens import ID_TYPE, count_token_ids
from edgeframe.plans.checkpoints import Checkpoint, checkpoint
from edgeframe.plans.settings import max_tasks

_PLACEMENT_SCHEMA = (
    "row_no long, length long, sequence_id long, offset long, is_full boolean"
)
# Another pass is not worth the shuffle once a pass saves less than this fraction of the sequences.
_MIN_IMPROVEMENT = 1e-4


def chunk_documents(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split :func:`~.tokens.tokenize` output into ``(doc_id, piece, start, length, ids)`` chunks.

    Only documents longer than ``capacity`` tokens are split, into full chunks plus a remainder.
    """
    n_ids = F.col("n_ids")
    start = F.col("start")
    bytes_per_id = ID_TYPE.itemsize
    starts = F.sequence(F.lit(0), n_ids - 1, F.lit(capacity))
    return (
        tokens.select("doc_id", "ids", count_token_ids("ids").alias("n_ids"))
        .filter(n_ids > 0)
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .select(
            "doc_id",
            "piece",
            "start",
            F.least(n_ids - start, F.lit(capacity)).alias("length"),
            F.substring(
                "ids", start * bytes_per_id + 1, F.lit(capacity * bytes_per_id)
            ).alias("ids"),
        )
    )


def pack(chunks: DataFrame, capacity: int, group_rows: int = 32_768) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Each sequence has an arbitrary id and holds at most ``capacity`` tokens, contiguous from offset
    0. Every row is assigned exactly once, and duplicates are assigned separately. All input columns
    are preserved, including nulls, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Raises ``InvalidInputError`` if a length is null or not between 1 and ``capacity``.
    """
    length = F.col("length").cast("long")
    indexed = checkpoint(
        chunks.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row_no"),
            length,
            F.struct("*").alias("piece"),
        ),
        fitting=F.count_if(length.between(1, capacity)),
        tokens=F.sum(length),
    )
    if indexed.metrics["fitting"] < indexed.rows:
        raise InvalidInputError(f"every piece needs a length between 1 and {capacity}")
    min_sequences = math.ceil((indexed.metrics["tokens"] or 0) / capacity)
    min_improvement = max(1, _MIN_IMPROVEMENT * min_sequences)

    n_groups = math.ceil(indexed.rows / group_rows)
    passes = [
        _pack_groups(indexed.frame.select("row_no", "length"), n_groups, capacity, 0)
    ]
    n_sequences = passes[0].metrics["sequences"]
    improvement = math.inf
    while (
        n_groups > 1
        and min(improvement, n_sequences - min_sequences) >= min_improvement
    ):
        last_pass = passes[-1]
        n_groups = math.ceil(last_pass.metrics["loose_pieces"] / group_rows)
        underfull = last_pass.frame.filter("NOT is_full")
        passes.append(_pack_groups(underfull, n_groups, capacity, len(passes)))
        improvement = (
            last_pass.metrics["loose_sequences"] - passes[-1].metrics["sequences"]
        )
        n_sequences -= improvement
    full_sequences = [
        earlier_pass.frame.filter("is_full") for earlier_pass in passes[:-1]
    ]
    placements = reduce(DataFrame.union, full_sequences, passes[-1].frame)
    return indexed.frame.join(placements, "row_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into ``(sequence_id, ids, doc_ids, offsets)`` rows.

    ``offsets`` holds each document's start position, as needed to build an attention mask.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_groups(
    chunks: DataFrame, n_groups: int, capacity: int, pass_no: int
) -> Checkpoint:
    """Hash-partition chunks (first pass) or whole sequences (later passes) and pack each group."""
    group_hash = F.xxhash64("sequence_id" if pass_no else "row_no", F.lit(pass_no))
    with_group = chunks.withColumn("group", F.pmod(group_hash, F.lit(max(n_groups, 1))))
    groups = with_group.repartition(max_tasks(chunks.sparkSession), "group").groupBy(
        "group"
    )
    is_first = F.col("offset") == 0
    is_underfull = ~F.col("is_full")

    def pack_group(group: pa.Table) -> pa.Table:
        return _compute_placements(group.sort_by("row_no"), capacity)

    return checkpoint(
        groups.applyInArrow(pack_group, _PLACEMENT_SCHEMA),
        sequences=F.count_if(is_first),
        loose_sequences=F.count_if(is_first & is_underfull),
        loose_pieces=F.count_if(is_underfull),
    )


def _compute_placements(group: pa.Table, capacity: int) -> pa.Table:
    row_no = group["row_no"].to_numpy()
    lengths = group["length"].to_numpy()
    if "sequence_id" in group.column_names:
        _, bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)
    else:
        bins = best_fit_decreasing(lengths, capacity)
    bins = swap_until_stable(lengths, bins, capacity)

    order = np.argsort(bins, kind="stable")
    row_no = row_no[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_start_idx = np.searchsorted(bins, bins)
    group_offsets = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "row_no": row_no,
            "length": lengths,
            "sequence_id": row_no[bin_start_idx],
            "offset": group_offsets - group_offsets[bin_start_idx],
            "is_full": np.bincount(bins, lengths)[bins] == capacity,
        }
    )
