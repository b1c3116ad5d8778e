"""Entity resolution: cluster records subject to reviewers' verdicts on their matches.

``matches`` has the record keys in ``src`` and ``dst``, a ``score`` and a ``verdict``. A match of
two different keys is a *confirmation* (must-link) if its verdict is true, a *rejection*
(cannot-link) if it is false, and a *proposal* if it is null and the score meets the threshold.

Confirmations are always applied. Proposals are then accepted, higher scores first, unless that
would put a rejected pair in the same cluster. Most connected components of the proposals contain
no rejection and are merged whole. Components with conflicts are resolved within tasks. Those too
large for one task, such as the component around a placeholder key, are first contracted by joins.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.blocks import encode
from edgeframe.functions.ends import (
    explode_both_directions,
    explode_endpoints,
    is_non_loop_edge,
    canonical_endpoints,
)
from edgeframe.operators.components import (
    label_endpoints,
    label_vertices,
    with_isolated_nodes,
    with_component_sizes,
)
from edgeframe.operators.edges import as_edges
from edgeframe.operators.pieces import split_labeled_pieces
from edgeframe.plans.checkpoints import (
    Checkpoint,
    checkpoint,
    keeps_only_result,
    materialize,
)
from edgeframe.plans.skew import find_hot_keys, find_hubs, lookup, lookup_ends


def confirmed_groups(matches: DataFrame) -> DataFrame:
    """Return ``(node, component)``, mapping each key to the smallest key linked by confirmations."""
    keys = matches.select(explode_endpoints())
    return label_vertices(with_isolated_nodes(matches.filter("verdict"), keys))


def find_conflicting_rejections(matches: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return rejections whose keys share a confirmed group, with that group's ``confirmed_key``."""
    rejections = label_endpoints(
        matches.filter(is_non_loop_edge() & ~F.col("verdict")), confirmed
    )
    within_group = rejections.filter(F.col("src_component") == F.col("dst_component"))
    return within_group.select(
        *matches.columns, F.col("src_component").alias("confirmed_key")
    )


@keeps_only_result
def reviewed_clusters(
    matches: DataFrame, confirmed: DataFrame, least_score: float
) -> DataFrame:
    """Return ``(record_key, confirmed_key, cluster_key, n_records)`` for each key in ``confirmed``.

    Rejected pairs end up in different clusters unless confirmations override them. Each cluster is
    connected by its own confirmations and proposals, and two clusters with a proposal between them
    also have a rejection between them. The result is deterministic for the same matches and limits.
    """
    is_rejected = F.col("verdict").eqNullSafe(False)
    is_proposed = F.isnull("verdict") & (F.col("score") >= least_score)
    pairs = matches.filter(is_non_loop_edge() & (is_rejected | is_proposed))
    group_pairs = _contract_pairs(
        pairs.withColumn("is_rejected", is_rejected), confirmed
    )
    merge_edges = reduce(
        DataFrame.union, _iter_cluster_merges(group_pairs), confirmed.toDF("src", "dst")
    )
    clusters = with_component_sizes(label_vertices(merge_edges)).toDF(
        "record_key", "cluster_key", "n_records"
    )
    return confirmed.toDF("record_key", "confirmed_key").join(clusters, "record_key")


def _contract_pairs(pairs: DataFrame, clusters: DataFrame) -> Checkpoint:
    """Aggregate to one row per cluster pair. A rejection overrides all proposals for that pair."""
    labeled_pairs = label_endpoints(pairs, clusters)
    return checkpoint(
        as_edges(
            labeled_pairs, "src_component", "dst_component", "score", "is_rejected"
        )
        .filter(is_non_loop_edge())
        .groupBy(canonical_endpoints())
        .agg(
            F.max("score").alias("score"), F.bool_or("is_rejected").alias("is_rejected")
        )
    )


def _iter_cluster_merges(pairs: Checkpoint) -> Iterator[DataFrame]:
    """Yield DataFrames of key pairs to merge until no more proposals can be accepted."""
    for step in count():
        components = label_vertices(pairs.frame.filter(~F.col("is_rejected"))).toDF(
            "node", "piece"
        )
        labeled_pairs = lookup_ends(
            pairs.frame, components, hubs=find_hubs(pairs.frame, pairs.rows)
        )
        internal_pairs = labeled_pairs.filter(F.col("src_piece") == F.col("dst_piece"))
        internal_pairs = materialize(
            internal_pairs.select(
                *pairs.frame.columns, F.col("src_piece").alias("piece")
            )
        )
        conflict_ids = internal_pairs.filter("is_rejected").select("piece").distinct()
        hot_components = find_hot_keys(internal_pairs, "piece", n_rows=pairs.rows)
        yield lookup(components, conflict_ids, "piece", "left_anti", hot_components)

        conflicts = split_labeled_pieces(
            checkpoint(
                lookup(
                    internal_pairs, conflict_ids, "piece", "left_semi", hot_components
                )
            )
        )
        yield conflicts.finish(
            conflicts.small,
            _greedy_merge_bin,
            internal_pairs.select("src", "dst").schema,
        ).frame
        if conflicts.large is None:
            return
        clusters = label_vertices(_safe_choices(conflicts.large, step))
        yield clusters
        pairs = _contract_pairs(conflicts.large.frame, clusters)


def _safe_choices(pairs: Checkpoint, step: int) -> DataFrame:
    """Select the clusters' top-scoring proposals that can be merged in parallel without conflict.

    A cluster with no rejections always accepts its best proposal. Constrained clusters are split
    pseudo-randomly into *sources* and *targets*: a source may merge into a target, which initiates
    no merge itself. The only constrained clusters that merge are therefore a target and its
    sources. If two of those sources have a rejection between them, the lower-ranked is skipped.
    """

    def is_target(cluster_col: str) -> Column:
        return F.xxhash64(F.lit(step), cluster_col) < 0

    priority = F.struct(
        "score", F.xxhash64(F.lit(step), "node", "nbr").alias("draw"), "nbr"
    )
    best_proposals = materialize(
        pairs.frame.select(explode_both_directions(), "score", "is_rejected")
        .groupBy("node")
        .agg(F.max(F.when(~F.col("is_rejected"), priority)), F.bool_or("is_rejected"))
        .toDF("node", "choice", "is_bound")
        .withColumn("nbr", F.col("choice.nbr"))
    )
    constrained = best_proposals.filter("is_bound")
    hubs = find_hubs(pairs.frame, pairs.rows)
    targets = constrained.filter(is_target("node")).select(F.col("node").alias("nbr"))
    sources = materialize(
        lookup(
            constrained.filter(~is_target("node")), targets, "nbr", "left_semi", hubs
        )
    )
    rejected_pairs = lookup_ends(pairs.frame.filter("is_rejected"), sources, hubs=hubs)
    lower_ranked = F.when(
        F.col("src_choice") < F.col("dst_choice"), F.col("src")
    ).otherwise(F.col("dst"))
    excluded = rejected_pairs.filter(F.col("src_nbr") == F.col("dst_nbr")).select(
        lower_ranked.alias("node")
    )
    accepted = sources.join(excluded, "node", "left_anti")
    return as_edges(
        best_proposals.filter(~F.col("is_bound")).unionByName(accepted), "node", "nbr"
    )


def _greedy_merge_bin(pairs: pa.Table) -> pa.Table:
    """Return the proposals accepted by a constrained union-find pass in descending score order."""
    descending_keys = [(name, "descending") for name in ("is_rejected", "score")]
    pairs = pairs.sort_by(
        [*descending_keys, ("src", "ascending"), ("dst", "ascending")]
    )
    (src, dst), keys = encode(pairs["src"], pairs["dst"])
    parent = list(range(len(keys)))
    cannot_link = defaultdict(set)
    is_accepted = []

    def find_root(key: int) -> int:
        while parent[key] != key:
            parent[key] = key = parent[parent[key]]
        return key

    for *endpoints, is_rejected in zip(
        src.tolist(), dst.tolist(), pairs["is_rejected"].to_pylist()
    ):
        smaller, larger = sorted(
            map(find_root, endpoints), key=lambda root: len(cannot_link[root])
        )
        is_accepted.append(
            not (is_rejected or smaller == larger or smaller in cannot_link[larger])
        )
        if is_rejected:
            cannot_link[smaller].add(larger)
            cannot_link[larger].add(smaller)
        elif is_accepted[-1]:
            parent[smaller] = larger
            for other_root in cannot_link.pop(smaller):
                cannot_link[other_root].remove(smaller)
                cannot_link[other_root].add(larger)
                cannot_link[larger].add(other_root)
    return pairs.select(["src", "dst"]).filter(is_accepted)
