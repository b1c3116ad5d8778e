"""Connected components by minimum-label propagation, with convergence history.

In each iteration, every vertex k whose smallest neighbor m is less than k emits the pair (k, m) and
propagates m to each of its other neighbors v as a *new pair* (v, m). The distinct pairs are the
next iteration's edges. When no new pair is emitted, the pairs are the component mapping
(Kardes et al., "CCF: Fast and Scalable Connected Component Computation in MapReduce", 2014).

Two strategies emit the same pairs:

``naive``
    Finds m by aggregation and joins it back. Duplicate neighbors are counted each time.
``sorted``
    Sorts the adjacency entries and finds m in the same pass. Duplicates are adjacent and skipped.

The deduplication shuffle partitions pairs by their larger endpoint, which also yields that
endpoint's next m. Since m is stored with the pair, the pair is shuffled only to its smaller
endpoint, which emits for both endpoints and aggregates duplicates. Once most pairs propagate only
known labels, they are just counted (:mod:`.idle_pairs`). Once most vertices are leaves, the leaves
are collapsed (:mod:`.leaves`).

The pair count can grow quadratically on long paths of ascending ids. If the history is not needed,
:func:`propagated_components` avoids this by comparing ids in hash order.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from edgeframe.errors import NotConvergedError
from edgeframe.operators.edges import drop_incomplete_edges, symmetrize_edges
from edgeframe.operators.idle_pairs import is_mostly_idle, drop_idle_pairs
from edgeframe.operators.leaves import (
    CollapsedLeaves,
    collapse_leaves,
    is_min_neighbor_pair,
)
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, materialize
from edgeframe.plans.grouping import get_grouping_task_count
from edgeframe.plans.settings import (
    PIECE_ROWS,
    high_compression_settings,
    small_input_splits,
    limit,
    sorted_shuffle_settings,
)
from edgeframe.plans.skew import find_hubs, lookup
from edgeframe.sources.tables import literal_table

STRATEGIES = ("naive", "sorted")
MAX_ITERATIONS = 100

# At this vertex-to-pair ratio, at least half of the pairs have a unique src.
_FOLDING_SHARE = 0.75
_EMITTED = ("src", "dst", "new_pairs", "weight")

# Sort key for comparing ids. Distinct ids must have distinct ranks.
type Rank = Callable[[str], Column]


@dataclass(frozen=True)
class PropagationRun:
    """The result of a converged run. ``mapping`` is ``(node, component)``, excluding roots."""

    strategy: str
    mapping: DataFrame
    new_pairs: list[int]
    seconds: float

    def history(self) -> DataFrame:
        """Return ``(iteration, new_pairs)`` from iteration 1 through the final zero count."""
        rows = list(enumerate(self.new_pairs, start=1))
        return literal_table(
            self.mapping.sparkSession, rows, "iteration long, new_pairs long"
        )

    def summary(self) -> DataFrame:
        """Return one row with ``strategy``, ``n_iterations``, ``new_pairs`` and ``n_components``."""
        return self.mapping.agg(
            F.lit(self.strategy).alias("strategy"),
            F.lit(len(self.new_pairs)).cast("long").alias("n_iterations"),
            F.lit(self.new_pairs).cast("array<long>").alias("new_pairs"),
            F.count_distinct("component").alias("n_components"),
        )


def propagate_labels(
    edges: DataFrame,
    strategy: str = "sorted",
    max_iterations: int = MAX_ITERATIONS,
    rank: Rank = F.col,
) -> PropagationRun:
    """Iterate until no new pair is emitted; raise ``NotConvergedError`` past ``max_iterations``."""
    start_time = time.monotonic()
    new_pairs, latest, collapsed_leaves = [], None, []
    for pairs in _iterations(edges, strategy, max_iterations, rank, collapsed_leaves):
        if latest is not None:
            latest.drop()
        latest = pairs
        new_pairs.append(pairs.metrics["new_pairs"])
    mapping = latest.frame.select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    )
    mapping = reduce(
        DataFrame.union,
        [leaves.labelled(mapping) for leaves in collapsed_leaves],
        mapping,
    )
    return PropagationRun(strategy, mapping, new_pairs, time.monotonic() - start_time)


def propagated_components(edges: DataFrame, strategy: str = "sorted") -> DataFrame:
    """Return the :func:`propagate_labels` mapping, using hash order to keep the pair count low."""
    id_type = edges.select(F.coalesce("src", "dst")).schema[0].dataType
    typed_edges = drop_incomplete_edges(edges).select(
        [F.col(end).cast(id_type) for end in ("src", "dst")]
    )
    # Hashes do not compress, so they are computed for each comparison and never stored or shuffled.
    mapping = propagate_labels(
        typed_edges, strategy, rank=partial(_scramble_id, id_type=id_type)
    ).mapping
    # The mapping is read three times, so materialize it to avoid repeating the leaf lookups.
    with high_compression_settings(edges.sparkSession):
        mapping = materialize(mapping)

    # Make the smallest member the root, and reuse its row for the former hash-order root.
    node = F.col("node")
    root = F.col("component")
    smallest = F.col("smallest")
    min_ids = mapping.groupBy("component").agg(
        F.least(F.min(node), root).alias("smallest")
    )
    return lookup(mapping, min_ids, "component").select(
        F.when(node == smallest, root).otherwise(node).alias("node"),
        smallest.alias("component"),
    )


def propagate_once(edges: DataFrame, strategy: str) -> DataFrame:
    """Return one iteration's distinct pairs; ``new_pairs`` counts each one's emissions as new."""
    pairs = _Iteration(edges, edges.count(), strategy, F.col).over_edges()
    return pairs.select("src", "dst", "new_pairs")


def new_pair_counts(edges: DataFrame) -> DataFrame:
    """Return ``(strategy, new_pairs)`` counts for one iteration; zero means converged.

    No pairs are generated: each active vertex counts its adjacency entries, excluding those of its
    smallest neighbor.
    """
    entries = symmetrize_edges(edges).groupBy("node", "nbr").count()
    per_vertex = entries.groupBy("node").agg(
        F.min("nbr").alias("min_nbr"),
        (F.sum("count") - F.min_by("count", "nbr")).alias("naive"),
        (F.count("*") - 1).alias("sorted"),
    )
    return (
        per_vertex.filter(F.col("min_nbr") < F.col("node"))
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in STRATEGIES])
        .unpivot([], list(STRATEGIES), "strategy", "new_pairs")
    )


def settled_vertices(
    edges: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return ``(iteration, n_pairs, n_settled)``: the working set size and settled vertex count.

    A vertex is settled when it has exactly one pair and that pair points to its root.
    """
    iterations = list(_iterations(edges, "sorted", max_iterations))
    iteration_dfs = [
        pairs.frame.withColumn("iteration", F.lit(iteration).cast("long"))
        for iteration, pairs in enumerate(iterations, start=1)
    ]
    # The root is the minimum label, so a vertex whose maximum label is the root has no other label.
    settled_counts = (
        reduce(DataFrame.unionByName, iteration_dfs)
        .groupBy("iteration", "src")
        .agg(F.max("dst").alias("dst"))
        .join(iterations[-1].frame.hint("merge"), ["src", "dst"], "left_semi")
        .groupBy("iteration")
        .count()
    )
    pair_counts = [
        (iteration, pairs.rows) for iteration, pairs in enumerate(iterations, start=1)
    ]
    return (
        literal_table(edges.sparkSession, pair_counts, "iteration long, n_pairs long")
        .join(settled_counts, "iteration", "left")
        .select("iteration", "n_pairs", F.zeroifnull("count").alias("n_settled"))
    )


def _scramble_id(name: str, id_type: DataType) -> Column:
    """Return a unique pseudorandom sort key. Integer ids stay integers via two Feistel rounds."""
    node = F.col(name)
    if isinstance(id_type, IntegralType):
        return _mix_high_half(_mix_low_half(node.cast("long")))
    return F.struct(F.xxhash64(node).alias("hash"), node.alias("id"))


def _mix_low_half(number: Column) -> Column:
    return number.bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64(F.shiftright(number, 32)), 32)
    )


def _mix_high_half(number: Column) -> Column:
    return number.bitwiseXOR(F.shiftleft(F.xxhash64(F.shiftleft(number, 32)), 32))


def _iterations(
    edges: DataFrame,
    strategy: str,
    max_iterations: int,
    rank: Rank = F.col,
    folded: list[CollapsedLeaves] | None = None,
) -> Iterator[Checkpoint]:
    """Yield the checkpointed pairs of each iteration.

    Pass a list as ``folded`` if only each iteration's new-pair total is needed. Collapsed leaves are
    then moved from the pairs to that list, and an emission may be attributed to a different pair.
    """
    spark = edges.sparkSession
    next_pairs = _Iteration(edges, edges.count(), strategy, rank).over_edges()
    totals_only = should_collapse = folded is not None
    temp_checkpoints, n_skipped = [], 0
    for _ in range(max_iterations):
        with (
            sorted_shuffle_settings(spark),
            high_compression_settings(spark),
            small_input_splits(spark),
        ):
            n_new, n_sources = F.zeroifnull(F.sum("new_pairs")), F.count_if(
                is_min_neighbor_pair()
            )
            pairs = checkpoint(
                next_pairs,
                new_pairs=n_new + n_skipped,
                sources=n_sources,
                weight=F.sum("weight"),
            )
        while temp_checkpoints:
            temp_checkpoints.pop().drop()
        yield pairs
        if pairs.metrics["new_pairs"] == 0:
            return
        collapse_threshold = pairs.metrics["sources"] / _FOLDING_SHARE
        n_skipped = 0
        with high_compression_settings(spark), small_input_splits(spark):
            is_large = totals_only and pairs.rows > limit(spark, PIECE_ROWS)
            if is_large and pairs.rows > collapse_threshold and is_mostly_idle(pairs):
                pairs, n_skipped = drop_idle_pairs(pairs)
                temp_checkpoints.append(pairs)
            if is_large and should_collapse and pairs.rows <= collapse_threshold:
                retained, leaves = collapse_leaves(pairs.frame)
                temp_checkpoints.append(retained)
                folded.append(leaves)
                should_collapse, pairs = 2 * retained.rows <= pairs.rows, retained
        iteration = _Iteration(
            pairs.frame, pairs.rows, strategy, rank, is_weighted=bool(folded)
        )
        next_pairs = iteration.over_pairs(totals_only)
    raise NotConvergedError(
        f"labels are still spreading after {max_iterations} iterations"
    )


class _Iteration:
    """Builds the next ``(src, dst, new_pairs, weight, min_nbr)`` pairs from ``(src, dst)`` rows.

    ``weight`` is the number of vertices that src represents. ``min_nbr`` is the smallest dst of that
    src, or null for a hub, whose pairs span multiple partitions. Hubs change as labels converge, so
    they are detected again in every iteration.

    Shuffle data compresses best when consecutive rows differ mainly in the last column. Labels are
    therefore placed first and used as sort keys, and weights are shuffled only if ``is_weighted``.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        strategy: str,
        rank: Rank,
        is_weighted: bool = False,
    ):
        if strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
        self._rows = df
        self._strategy = strategy
        self._rank = rank
        self._is_weighted = is_weighted
        self._hubs = find_hubs(df, n_rows)
        self._n_tasks = get_grouping_task_count(df.sparkSession, 2 * n_rows)

    def over_edges(self) -> DataFrame:
        """Build the first iteration, whose input may contain duplicate neighbors."""
        entries = symmetrize_edges(self._rows)
        is_new = F.col("nbr") != F.col("min_nbr")
        src = F.when(is_new, F.col("nbr")).otherwise(F.col("node"))
        pair_columns = [src, "min_nbr", is_new.cast("long"), F.lit(1).cast("long")]
        parts = self._active(entries, skip_repeats=self._strategy == "sorted")
        return self._pairs(
            [part.filter("is_active").select("node", *pair_columns) for part in parts]
        )

    def over_pairs(self, totals_only: bool) -> DataFrame:
        """Build a later iteration, where a vertex needs only the minimum of its smaller neighbors.

        An entry's ``offer`` is the label propagated by its neighbor, or else the vertex itself.
        """
        min_nbr_candidates = self._rows.filter(
            is_min_neighbor_pair() | F.isnull("min_nbr")
        )
        entries = (
            self._rows.select("weight", "dst", F.coalesce("min_nbr", "dst"), "src")
            .union(min_nbr_candidates.select("weight", "src", "src", "dst"))
            .toDF("weight", "node", "offer", "nbr")
        )
        weight, node, incoming_label, nbr, min_nbr = map(
            F.col, [*entries.columns, "min_nbr"]
        )
        if not self._is_weighted:
            entries = entries.drop("weight")
            weight = F.lit(1).cast("long")
        is_new = emits_to_nbr = nbr != min_nbr
        if totals_only:
            # A neighbor with the same minimum emits that pair itself, so only the count is needed.
            emits_to_nbr = is_new & (incoming_label != min_nbr)
        # The weight belongs to the larger endpoint. The smaller is a label, never a representative.
        emits_to_larger = emits_to_nbr == (self._rank("nbr") > self._rank("node"))
        sent = [
            F.col("is_active"),
            F.when(emits_to_nbr, nbr).otherwise(node),
            min_nbr,
            F.when(is_new, weight).otherwise(0),
            F.when(emits_to_larger, weight).otherwise(1),
        ]
        received = [
            incoming_label != node,
            node,
            incoming_label,
            weight,
            F.lit(1).cast("long"),
        ]
        stacked = F.stack(F.lit(2), *sent, *received).alias("is_emitted", *_EMITTED)
        parts = self._active(entries, skip_repeats=False)
        return self._pairs(
            [
                part.select("node", stacked).filter("is_emitted").drop("is_emitted")
                for part in parts
            ]
        )

    def _active(self, entries: DataFrame, skip_repeats: bool) -> list[DataFrame]:
        """Add each vertex's ``min_nbr`` and ``is_active`` to its entries in a single shuffle.

        Partitioning a hub's entries by vertex would skew one task, so its minimum is broadcast
        instead. Hub entries, if any, are returned as a second DataFrame.
        """
        is_hub = self._hubs.contains("node")
        min_nbr = F.min_by("nbr", self._rank("nbr"))

        def get_min_neighbors(df: DataFrame) -> DataFrame:
            return df.groupBy("node").agg(min_nbr.alias("min_nbr"))

        sort_columns = [
            name for name in ("offer", "node", "nbr") if name in entries.columns
        ]
        non_hub_df = entries.filter(~is_hub).sortWithinPartitions(*sort_columns)
        non_hub_df = non_hub_df.repartition(self._n_tasks, "node")
        if self._strategy == "naive":
            # Reference every column, or column pruning would give this join side its own shuffle.
            all_non_null = reduce(and_, map(F.isnotnull, entries.columns))
            min_neighbors = get_min_neighbors(
                non_hub_df.withColumn("nbr", F.when(all_non_null, F.col("nbr")))
            )
            non_hub_df = non_hub_df.join(min_neighbors.hint("shuffle_hash"), "node")
        else:
            node_window = Window.partitionBy("node")
            if skip_repeats:
                previous = F.lag("nbr").over(node_window.orderBy("nbr"))
                non_hub_df = non_hub_df.withColumn("previous", previous).filter(
                    "NOT nbr <=> previous"
                )
            non_hub_df = non_hub_df.select(
                *entries.columns, min_nbr.over(node_window).alias("min_nbr")
            )
        parts = [non_hub_df]
        if self._hubs:
            # Safe to broadcast: there is one row per hub, and the number of hubs is bounded.
            hub_df = entries.filter(is_hub)
            hub_df = hub_df.join(F.broadcast(get_min_neighbors(hub_df)), "node")
            parts.append(hub_df.distinct() if skip_repeats else hub_df)
        is_active = self._rank("min_nbr") < self._rank("node")
        return [part.withColumn("is_active", is_active) for part in parts]

    def _pairs(self, parts: list[DataFrame]) -> DataFrame:
        """Deduplicate the pairs emitted by each ``node`` in ``parts``."""

        def aggregate_pairs(df: DataFrame, *extra_keys: str) -> DataFrame:
            weight = F.max("weight") if self._is_weighted else F.lit(1).cast("long")
            aggregations = F.sum("new_pairs").alias("new_pairs"), weight.alias("weight")
            return (
                df.groupBy(*extra_keys, "src", "dst")
                .agg(*aggregations)
                .drop(*extra_keys)
            )

        non_hub_part, *hub_parts = (part.toDF("node", *_EMITTED) for part in parts)
        # All pairs emitted by a non-hub vertex are in one partition, so this needs no shuffle.
        non_hub_part = aggregate_pairs(non_hub_part, "node")
        emitted = reduce(
            DataFrame.union, [part.drop("node") for part in hub_parts], non_hub_part
        )

        is_hub = self._hubs.contains("src")
        min_nbr = F.min_by("dst", self._rank("dst")).over(Window.partitionBy("src"))
        non_hub_df = (
            emitted.filter(~is_hub)
            .select("weight", "dst", "new_pairs", "src")
            .sortWithinPartitions("new_pairs", "dst", "src")
            .repartition(self._n_tasks, "src")
        )
        non_hub_df = aggregate_pairs(non_hub_df).withColumn("min_nbr", min_nbr)
        if not self._hubs:
            return non_hub_df
        return non_hub_df.unionByName(
            aggregate_pairs(emitted.filter(is_hub)), allowMissingColumns=True
        )
