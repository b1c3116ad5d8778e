"""Stable component ids across graph snapshots.

A component's smallest vertex is a poor key for other tables: one new vertex can change it. A stable
id instead persists as long as the bulk of its component does. Each old component's *successor* is
the new component that shares the most vertices with it. A successor of several old components
inherits the id of the one with the largest overlap. Ties are broken by smallest vertex.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.plans.checkpoints import checkpoint, materialize
from edgeframe.plans.ranking import running_totals
from edgeframe.plans.skew import lookup_with_size_hint


@dataclass(frozen=True)
class StableIdAssignment:
    """The result of :func:`assign_stable_ids`.

    ``vertices`` has ``(node, previous_id, stable_id)``, null where a snapshot lacks the vertex.
    ``retired`` has ``(stable_id, successor_id)``: each id that is no longer in use, with the id of
    its successor component, if any. ``last_id`` is the highest id ever assigned.
    """

    vertices: DataFrame
    retired: DataFrame
    last_id: int


def assign_stable_ids(
    previous_ids: DataFrame, labels: DataFrame, last_id: int
) -> StableIdAssignment:
    """Assign ids to the components in ``labels`` from the prior snapshot's ``(node, stable_id)``.

    Components that inherit no id get sequential ids after ``last_id``, ordered by smallest vertex.
    Vertices are joined once and counted on the map side; all matching is done on those counts.
    """
    previous = previous_ids.select("node", F.col("stable_id").alias("previous_id"))
    transitions = materialize(previous.join(labels, "node", "full"))
    overlap_aggs = (-F.count("*")).alias("rank"), F.min("node").alias("smallest")
    overlaps = materialize(
        transitions.groupBy("previous_id", "component").agg(*overlap_aggs)
    )

    best_successor = F.min(
        F.when(F.isnotnull("component"), F.struct("rank", "component"))
    )
    candidates = (
        overlaps.dropna(subset="previous_id")
        .groupBy("previous_id")
        .agg(best_successor.alias("heir"), F.min("smallest").alias("smallest"))
        .select("previous_id", "heir.*", "smallest")
    )
    best_previous_id = F.min(F.struct("rank", "smallest", "previous_id"))["previous_id"]
    matches = (
        candidates.dropna()
        .groupBy("component")
        .agg(best_previous_id.alias("stable_id"))
    )
    components = overlaps.select("component").dropna().distinct()
    assignments = checkpoint(
        components.join(matches, "component", "left"), kept=F.count("stable_id")
    )

    inherited_ids = assignments.frame.dropna()
    unmatched = assignments.frame.filter(F.isnull("stable_id"))
    indexed_unmatched = running_totals(
        unmatched, None, ["component"], {"n_before": F.lit(1)}
    )
    new_ids = indexed_unmatched.select("component", F.col("n_before") + last_id + 1)
    vertices = lookup_with_size_hint(
        transitions, inherited_ids.union(new_ids), assignments.rows, "component", "left"
    )
    successor_ids = lookup_with_size_hint(
        candidates, inherited_ids, assignments.rows, "component", "left"
    )
    retired = successor_ids.filter(~F.col("previous_id").eqNullSafe(F.col("stable_id")))
    return StableIdAssignment(
        vertices.select("node", "previous_id", "stable_id"),
        retired.select("previous_id", "stable_id").toDF("stable_id", "successor_id"),
        last_id + assignments.rows - assignments.metrics["kept"],
    )
