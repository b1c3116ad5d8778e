"""Mix sources to target weights using a low-discrepancy schedule.

Each source is a stream of documents, reshuffled every epoch and split into fixed-size blocks. The
mix is a sequence of slots holding one block each. Each slot draws the next van der Corput point and
is assigned to the source whose interval of the cumulative targets contains that point; a source's
nth slot holds its nth block. As a result, every contiguous range of the mix, not just the whole,
matches the targets to within a logarithmic number of blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.rows import row_key, replicate_rows, join_source_rows
from edgeframe.llm.texts import null_to_empty
from edgeframe.plans.checkpoints import Checkpoint, checkpoint, materialize
from edgeframe.plans.ranking import (
    repeat_rows,
    running_totals,
    get_slice_count,
    running_totals_by_slice,
)
from edgeframe.plans.skew import find_hot_keys, lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """Result of :func:`mix_sources`.

    ``spans`` holds the mix as ``(slot, offset, source, row_no, doc_id, epoch, first_word,
    n_words)``, with one row per document span within a block. Read it in slot and offset order.
    """

    spans: DataFrame
    _docs: DataFrame
    _sized: Checkpoint
    _targets: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, first_slot)`` per input row.

        ``first_slot`` is the first slot containing the document, or null if it is never sampled.
        """
        hot_keys = find_hot_keys(self._sized.frame, "origin", n_rows=self._sized.rows)
        return lookup(self._taken(), self._targets, "origin", hot=hot_keys).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once for each time they are sampled.

        Texts are never truncated: a source's last document is included if at least half is sampled.
        """
        n_copies = F.round(F.col("taken") / F.col("size"))
        sampled = self._taken().filter(F.col("taken") > 0)
        return replicate_rows(
            self._docs, sampled.groupBy("key").agg(F.sum(n_copies).alias("n_copies"))
        )

    def scheduled_documents(self) -> DataFrame:
        """Return :meth:`documents` as structs with start positions: ``(slot, offset, epoch, row)``.

        When sorted by slot and offset, every contiguous range follows the target weights.
        """
        start_position = F.min(F.struct("slot", "offset")).alias("begins")
        samples = self.spans.groupBy("row_no", "epoch").agg(
            start_position, F.sum("n_words").alias("taken")
        )
        scheduled = samples.join(self._sized.frame, "row_no").filter(
            2 * F.col("taken") >= F.col("size")
        )
        return join_source_rows(
            scheduled.select("key", "begins.*", "epoch"), self._docs
        )

    def _taken(self) -> DataFrame:
        first_slot = F.min("slot").alias("first_slot")
        doc_usage = self.spans.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), first_slot
        )
        return self._sized.frame.join(doc_usage, "row_no", "left").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix ``(doc_id, text, source)`` rows so that word counts follow ``(source, weight)``.

    A budget of ``total`` times the corpus size is allocated to the sources by weight. Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the
    other sources. Each source contributes its target, rounded down to whole words. The result is
    deterministic for the same rows and ``seed`` on any cluster.

    Null is treated as a regular source, and sources without a positive weight are excluded. Texts
    that are null or contain no words have size 0 and are never sampled. Every row counts as a
    document, including duplicates and rows with null ids. Other columns only affect shuffle order.
    """
    if total < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "total must not be negative; max_epochs and block_words must be positive"
        )
    word_count = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    row_no = F.monotonically_increasing_id()
    doc_sizes = checkpoint(
        docs.select(
            row_key(docs),
            _null_safe_source_key(),
            word_count.alias("size"),
            row_no.alias("row_no"),
        ),
        words=F.sum("size"),
    )
    targets = _targets(
        doc_sizes.frame, weights, total * (doc_sizes.metrics["words"] or 0), max_epochs
    )
    doc_blocks = _split_docs_by_block(
        doc_sizes.frame, math.ceil(max_epochs), block_words, seed
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("begin", block_start)
    span_end = F.least(
        F.col("begin") + F.col("size"), block_start + block_words, "quota"
    )
    # Force a sort-merge join: Spark estimates one slot per source and would broadcast the slots.
    slots = _slots(targets, block_words).hint("merge")
    spans = (
        doc_blocks.join(slots, ["origin", "block"])
        .filter(span_start < span_end)
        .select(
            "slot",
            (span_start - block_start).alias("offset"),
            "origin.source",
            "row_no",
            "doc_id",
            "epoch",
            (span_start - F.col("begin")).alias("first_word"),
            (span_end - span_start).alias("n_words"),
        )
    )
    return Mix(spans, docs, doc_sizes, targets)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in source code point order, nulls last."""
    sort_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    sources = materialize(
        docs.select("source").distinct().withColumn("order", sort_key)
    )
    ranked = running_totals(sources, None, ["order"], {"rank": F.lit(1)})
    weight = F.get(
        F.lit([float(weight) for weight in weights]), F.col("rank") % len(weights)
    )
    return ranked.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def _targets(
    doc_sizes: DataFrame, weights: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling and return ``(origin, source_size, target)``."""
    positive_weights = weights.filter(F.col("weight") > 0).groupBy(
        _null_safe_source_key()
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .fillna({"weight": 0})
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= scale
        ):
            target = F.least(weight * scale, cap)
            return sources.select("origin", "source_size", target.alias("target"))
        scale = next_scale


def _split_docs_by_block(
    doc_sizes: DataFrame, n_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Emit a row per ``block`` a document overlaps; ``begin`` is its source stream offset."""
    doc_epochs = doc_sizes.filter(F.col("size") > 0).select(
        "*",
        "key.doc_id",
        F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1))).alias("epoch"),
    )
    shuffled = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "key")
    ).drop("key")
    n_slices = get_slice_count(doc_sizes.sparkSession)
    streams = running_totals_by_slice(
        shuffled,
        ["origin"],
        F.col("epoch") * n_slices + _hash_range_bucket(n_slices),
        ["draw", "doc_id", "row_no"],
        {"begin": F.col("size")},
    )
    first_word = F.col("begin")
    last_word = F.col("begin") + F.col("size") - 1
    blocks = F.sequence(
        *[
            F.call_function("div", pos, F.lit(block_words))
            for pos in (first_word, last_word)
        ]
    )
    return streams.withColumn("block", F.explode(blocks))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """Build the schedule ``(slot, origin, block, quota)``; ``block`` ranks slots within a source.

    Scaled to integers, the van der Corput sequence is a permutation of the integers below a power
    of two. So instead of looking up the source for each point, enumerate the points in each
    source's interval and count how many are drawn before each. Points past the last interval are
    skipped.
    """
    quota = F.floor("target")
    sources = targets.select(
        "origin",
        quota.alias("quota"),
        F.ceil(quota / block_words).alias("n_blocks"),
        F.xxhash64("origin").alias("draw"),
    )
    slice_no = _hash_range_bucket(get_slice_count(targets.sparkSession))
    intervals = checkpoint(
        running_totals_by_slice(
            sources, [], slice_no, ["draw", "origin"], {"low": F.col("n_blocks")}
        ),
        slots=F.sum("n_blocks"),
    )
    n_slots = intervals.metrics["slots"] or 0
    lower_bound = F.col("low")
    point = lower_bound + F.col("copy_no") - 1

    def count_preceding(upper_bound: Column) -> Column:
        """Count the points below ``upper_bound`` that precede ``point`` in bit-reversed order."""

        def add_bit_count(acc: Column, bit: Column) -> Column:
            n_matching = F.call_function(
                "div", upper_bound - point % bit + 2 * bit - 1, 2 * bit
            )
            return acc + F.when(point.bitwiseAND(bit) > 0, n_matching).otherwise(0)

        bits = F.lit([1 << shift for shift in range(n_slots.bit_length())]).cast(
            "array<long>"
        )
        return F.aggregate(bits, F.lit(0).cast("long"), add_bit_count)

    return repeat_rows(intervals.frame, "n_blocks").select(
        count_preceding(F.lit(n_slots)).alias("slot"),
        "origin",
        (
            count_preceding(lower_bound + F.col("n_blocks"))
            - count_preceding(lower_bound)
        ).alias("block"),
        "quota",
    )


def _hash_range_bucket(n_slices: int) -> Column:
    """Map the ``draw`` hash to one of ``n_slices`` equal-width, order-preserving buckets."""
    return F.shiftright((F.shiftright("draw", 32) + 2**31) * n_slices, 32)
