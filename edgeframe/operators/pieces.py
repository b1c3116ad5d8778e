"""Solve the small residual subgraphs of an iterative computation in parallel.

Once most of a graph has been processed, the remainder is mainly chains and small components. These
have few edges but would cost one Spark job per hop. The remainder is therefore split into connected
subgraphs (*pieces*), and those within a size limit are packed into bins, each solved by a single
task. Larger pieces return to the distributed loop.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeframe.functions.ends import is_non_loop_edge
from edgeframe.operators.components import label_vertices
from edgeframe.plans.checkpoints import Checkpoint, checkpoint
from edgeframe.plans.settings import PIECE_ROWS, limit, max_tasks
from edgeframe.plans.sieve import KeyBloomFilter
from edgeframe.plans.skew import HotKeys, find_hot_keys, lookup, lookup_ends

# Target size of each hash bin, as a fraction of the maximum piece size.
_BIN_SHARE = 0.25


@dataclass(frozen=True)
class EdgePieces:
    """Edges split into small pieces, with a ``bin`` column, and large pieces, if any."""

    small: DataFrame
    n_bins: int
    large: Checkpoint | None = None

    def finish(
        self, df: DataFrame, solver: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> Checkpoint:
        """Apply ``solver`` to each bin of ``df``, the small-piece edges plus any extra columns."""
        n_tasks = min(self.n_bins, max_tasks(df.sparkSession))
        bins = df.repartition(n_tasks, "bin").groupBy("bin")
        return checkpoint(bins.applyInArrow(solver, schema))


def get_bin_count(edges: Checkpoint) -> int:
    """Return the number of hash bins for the small pieces of the checkpointed edges."""
    max_piece_rows = limit(edges.frame.sparkSession, PIECE_ROWS)
    return max(1, math.ceil(edges.rows / (_BIN_SHARE * max_piece_rows)))


def contract_core(
    arcs: DataFrame, non_core: Checkpoint, core: Column, hubs: HotKeys
) -> DataFrame:
    """Contract all vertices not in ``non_core`` into ``core`` and return the distinct arcs.

    ``non_core`` is ``(node, is_kept)``. Vertices with a false ``is_kept`` are removed with their
    arcs. Most arcs are internal to the core, and a Bloom filter drops nearly all of those before
    any shuffle.
    """
    bloom_filter = KeyBloomFilter(non_core.frame.select("node"), non_core.rows)
    flagged = arcs.select("src", "dst")
    for end in ("src", "dst"):
        flagged = bloom_filter.mark(flagged, [end], f"{end}_passes")
    candidates = flagged.filter("src_passes OR dst_passes").select("src", "dst")

    def remap_endpoint(end: str) -> Column:
        is_kept = F.col(f"{end}_is_kept")
        return F.when(is_kept.isNull(), core).when(is_kept, F.col(end)).alias(end)

    joined = lookup_ends(candidates, non_core.frame, "left", hubs)
    return (
        joined.select(remap_endpoint("src"), remap_endpoint("dst"))
        .filter(is_non_loop_edge())
        .distinct()
    )


def disconnect_pivot(arcs: DataFrame, pivot: int | str) -> DataFrame:
    """Turn arcs incident to ``pivot`` into self-loops, keeping originals as ``(tail, head)``."""
    src, dst = F.col("src"), F.col("dst")
    return arcs.select(
        F.when(src == pivot, dst).otherwise(src).alias("src"),
        F.when(dst == pivot, src).otherwise(dst).alias("dst"),
        src.alias("tail"),
        dst.alias("head"),
    )


def split_into_pieces(remainder: Checkpoint) -> EdgePieces:
    """Split the remaining edges into binned small pieces and large pieces."""
    edges = remainder.frame
    hubs = find_hot_keys(edges, "src", n_rows=remainder.rows)
    piece_labels = label_vertices(edges).toDF("src", "piece")
    return split_labeled_pieces(
        checkpoint(lookup(edges, piece_labels, "src", hot=hubs))
    )


def split_labeled_pieces(remainder: Checkpoint) -> EdgePieces:
    """Split edges that already have a ``piece`` column, as in :func:`split_into_pieces`."""
    labeled_edges = remainder.frame
    max_piece_rows = limit(labeled_edges.sparkSession, PIECE_ROWS)
    oversized = checkpoint(
        labeled_edges.groupBy("piece").count().filter(F.col("count") > max_piece_rows)
    )
    small, large = labeled_edges, None
    if oversized.rows:
        hot_keys = find_hot_keys(labeled_edges, "piece", n_rows=remainder.rows)
        small = lookup(labeled_edges, oversized.frame, "piece", "left_anti", hot_keys)
        large_piece_edges = lookup(
            labeled_edges, oversized.frame, "piece", "left_semi", hot_keys
        )
        large = checkpoint(large_piece_edges.drop("piece"))

    n_bins = get_bin_count(remainder)
    binned = small.withColumn("bin", F.pmod(F.xxhash64("piece"), F.lit(n_bins))).drop(
        "piece"
    )
    return EdgePieces(binned, n_bins, large)
