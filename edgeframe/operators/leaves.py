"""Collapse leaves during label propagation while preserving the new-pair counts.

A *leaf* is a vertex that has exactly one pair and is not used as a label. It can never become a
label, because new labels come from existing ones. All leaves of a vertex therefore receive and
propagate the same labels from then on, and can be replaced for the rest of the run by a single
representative whose ``weight`` is the leaf count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.plans.checkpoints import Checkpoint, checkpoint
from edgeframe.plans.skew import lookup_with_size_hint


@dataclass(frozen=True)
class CollapsedLeaves:
    """The ``(src, dst)`` leaf pairs and the representative leaf (``stand_in``) for each dst."""

    leaves: DataFrame
    stand_ins: Checkpoint

    def labelled(self, mapping: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for removed leaves, using their representatives' labels."""
        representatives = self.stand_ins.frame.filter(F.col("weight") > 1)
        labels = representatives.join(mapping.toDF("stand_in", "component"), "stand_in")
        labeled_leaves = lookup_with_size_hint(
            self.leaves, labels, self.stand_ins.rows, "dst"
        )
        removed_leaves = labeled_leaves.filter(F.col("src") != F.col("stand_in"))
        return removed_leaves.select(F.col("src").alias("node"), "component")


def is_min_neighbor_pair() -> Column:
    """Return whether a pair's dst is known to be the smallest neighbor of its src."""
    return F.col("dst").eqNullSafe(F.col("min_nbr"))


def collapse_leaves(pairs: DataFrame) -> tuple[Checkpoint, CollapsedLeaves]:
    """Split ``(src, dst, weight, min_nbr)`` pairs into retained pairs and collapsed leaves."""
    pairs = pairs.select("src", "dst", "weight", "min_nbr")
    # Retain existing representatives so that each leaf's component resolves in a single lookup.
    is_candidate = is_min_neighbor_pair() & (F.col("weight") == 1)
    non_candidates = pairs.filter(~is_candidate)
    internal_nodes = non_candidates.select("src").union(pairs.select("dst")).distinct()
    flagged = checkpoint(
        pairs.filter(is_candidate)
        .join(internal_nodes.withColumn("is_inner", F.lit(True)), "src", "left")
        .select("src", "dst", F.isnull("is_inner").alias("is_leaf"))
    ).frame
    leaves = flagged.filter("is_leaf").select("src", "dst")
    representatives = checkpoint(
        leaves.groupBy("dst").agg(
            F.min("src").alias("stand_in"), F.count("*").alias("weight")
        )
    )
    retained = non_candidates.union(
        flagged.filter("NOT is_leaf").select("src", "dst", F.lit(1), "dst")
    )
    retained = retained.union(
        representatives.frame.select("stand_in", "dst", "weight", "dst")
    )
    return checkpoint(retained), CollapsedLeaves(leaves, representatives)
