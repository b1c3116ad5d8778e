"""Count redundant pairs in label propagation instead of shuffling them.

A pair is *idle* if both endpoints have the same minimum neighbour m. Each endpoint propagates m to
the other, which counts as two new pairs, but also emits its own pair with m. Dropping idle pairs
therefore leaves the next iteration's pairs unchanged. Most pairs are idle just before convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.leaves import is_min_neighbor_pair
from edgeframe.plans.checkpoints import Checkpoint, checkpoint
from edgeframe.plans.sieve import lookup_with_bloom_filter

# Below this fraction, finding the idle pairs shuffles more data than dropping them saves.
_MIN_IDLE_FRACTION = 0.5
_PAIR_SAMPLE_SIZE = 2_000
_CANDIDATE_LABEL_COLUMNS = ["dst", "min_nbr"]


def is_mostly_idle(pairs: Checkpoint) -> bool:
    """Estimate from a sample, without a shuffle, whether most pairs are idle.

    The estimate affects only performance, never results.
    """
    fraction = min(1.0, _PAIR_SAMPLE_SIZE / pairs.rows)
    sampled = pairs.frame.sample(fraction, seed=0).select(_CANDIDATE_LABEL_COLUMNS)
    n_idle = (
        _get_min_neighbors(pairs.frame)
        .join(F.broadcast(sampled), _CANDIDATE_LABEL_COLUMNS)
        .count()
    )
    return n_idle >= _MIN_IDLE_FRACTION * fraction * pairs.rows


def drop_idle_pairs(pairs: Checkpoint) -> tuple[Checkpoint, int]:
    """Return non-idle ``(src, dst, weight, min_nbr)`` pairs and the idle pairs' new-pair count.

    ``pairs.metrics`` must include the total ``weight``. Only the distinct ``(dst, min_nbr)``
    candidate labels are shuffled, and there are far fewer of these than pairs.
    """
    pairs_df = pairs.frame.select("src", "dst", "weight", "min_nbr")
    may_be_idle = F.isnotnull("min_nbr") & ~is_min_neighbor_pair()
    candidate_labels = pairs_df.filter(may_be_idle).select(
        *_CANDIDATE_LABEL_COLUMNS, F.lit(False).alias("is_known")
    )
    new_labels = checkpoint(
        candidate_labels.union(
            _get_min_neighbors(pairs_df).withColumn("is_known", F.lit(True))
        )
        .groupBy("min_nbr", "dst")
        .agg(F.max("is_known").alias("is_known"))
        .filter("NOT is_known")
        .select(_CANDIDATE_LABEL_COLUMNS)
    )
    new_label_pairs = lookup_with_bloom_filter(
        pairs_df.filter(may_be_idle), new_labels.frame, new_labels.rows
    )
    active_pairs = checkpoint(
        pairs_df.filter(~may_be_idle).union(new_label_pairs), weight=F.sum("weight")
    )
    new_labels.drop()
    return active_pairs, 2 * (pairs.metrics["weight"] - active_pairs.metrics["weight"])


def _get_min_neighbors(pairs: DataFrame) -> DataFrame:
    """Return each vertex's known minimum neighbour, keyed by ``dst`` to match candidate labels."""
    return (
        pairs.filter(is_min_neighbor_pair())
        .select("src", "min_nbr")
        .toDF(*_CANDIDATE_LABEL_COLUMNS)
    )
