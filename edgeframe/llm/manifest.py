"""Merkle manifests: a root hash that commits to a dataset, with inclusion proofs for its rows.

Each source has a Merkle tree over its rows, and a top tree combines the roots of those trees (the
*subroots*) into the dataset *root*. Digests are lowercase hex SHA-256 strings, and parent nodes
hash that hex text rather than the raw bytes.

Proofs are generated per *part*, a bounded batch of adjacent leaves. Each part determines the few
nodes it cannot compute locally (:mod:`.multiproof`), fetches them in a single join, and expands
them into per-leaf proofs within its task. The number of shuffled nodes therefore scales with the
number of parts rather than with leaf count times tree depth.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe.llm.multiproof import expand_multiproof, required_proof_nodes
from edgeframe.plans.checkpoints import checkpoint, materialize, read_checkpoints
from edgeframe.plans.settings import max_tasks
from edgeframe.plans.skew import find_hot_keys, lookup
from edgeframe.sources import filesystem

TOP_TREE = -1
PART_LEAVES = 2048

_NODE = ["tree", "level", "index"]
_COORDINATES = pa.schema(dict.fromkeys(["part", *_NODE], pa.int64()))
_PROOF = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
# Approximate number of nodes collected into one row, so one shuffle builds several levels.
_BLOCK_NODES = 1024
_HEAD_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """Result of :func:`build_manifest`. ``root`` is None for an empty dataset.

    ``leaves`` has columns ``(doc_id, source, leaf, rank, tree, position, n_leaves)``, giving each
    row's digest, global rank and position in its source's tree, along with that tree's leaf count.
    ``interiors`` has ``(tree, level, index, digest)`` for all other nodes, including ``TOP_TREE``.
    """

    leaves: DataFrame
    interiors: DataFrame
    root: str | None
    n_trees: int
    arity: int
    columns: Sequence[str]

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The metadata file goes last, as a commit marker."""
        metadata = dict(vars(self))
        for table in ("leaves", "interiors"):
            metadata.pop(table).write.parquet(f"{folder}/{table}")
        filesystem.create_file(
            self.leaves.sparkSession, f"{folder}/{_HEAD_FILE}", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        metadata = json.loads(filesystem.read_file(spark, f"{folder}/{_HEAD_FILE}"))
        return cls(
            *[spark.read.parquet(f"{folder}/{x}") for x in ("leaves", "interiors")],
            **metadata,
        )


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash a row, encoding nulls as ``-`` and other values as ``<byte length>:<string value>``."""
    string_cols = [F.col(name).cast("string") for name in columns]
    prefixed = [
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    ]
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("-")) for value in prefixed]), 256)


def build_manifest(docs: DataFrame, columns: Sequence[str], arity: int = 2) -> Manifest:
    """Build a Merkle manifest over ``columns``. ``docs`` must have ``doc_id`` and ``source``.

    Leaves are sorted by id within each source, and subroots by source in byte order, both ascending
    with nulls first. Each level is hashed in groups of ``arity`` nodes (the last may be smaller)
    until one node remains. Every row becomes a leaf, including duplicates, and ties on id are
    broken by digest. Other columns are ignored. The root is independent of input partitioning.
    """
    if arity < 2:
        raise ValueError(f"a node must have at least two children, not {arity}")
    # The row number lets range partitioning split duplicate rows across partitions.
    leaf = leaf_digest(columns).alias("leaf")
    row_no = F.monotonically_increasing_id()
    digests = checkpoint(docs.select("source", "doc_id", leaf, row_no.alias("row_no")))
    ranked = _add_global_rank(digests.frame, "rank").withColumn(
        "origin", F.struct("source")
    )
    digests.drop()

    source_aggs = F.min("rank").alias("first"), F.count("*").alias("n_leaves")
    sources = (
        ranked.groupBy("origin").agg(*source_aggs).select("first", "n_leaves", "origin")
    )
    trees = checkpoint(
        _add_global_rank(materialize(sources), "tree"), widest=F.max("n_leaves")
    )
    hot_keys = find_hot_keys(ranked, "origin", n_rows=trees.metrics["widest"] or 0)
    position = (F.col("rank") - F.col("first")).alias("position")
    leaves = materialize(
        lookup(ranked, trees.frame, "origin", hot=hot_keys).select(
            "doc_id", "source", "leaf", "rank", "tree", position, "n_leaves"
        )
    )

    source_nodes = _build_tree_levels(
        _to_leaf_nodes(leaves), trees.metrics["widest"] or 0, arity
    )
    subroots = source_nodes.filter("width = 1").select(
        F.lit(TOP_TREE).cast("long").alias("tree"),
        F.col("tree").alias("position"),
        F.col("digest").alias("leaf"),
        F.lit(trees.rows).cast("long").alias("n_leaves"),
    )
    top_nodes = _build_tree_levels(
        materialize(_to_leaf_nodes(subroots)), trees.rows, arity
    )
    (root,) = top_nodes.filter("width = 1").agg(F.min("digest")).first()
    interiors = source_nodes.filter("level > 0").union(top_nodes).drop("width")
    return Manifest(leaves, interiors, root, trees.rows, arity, list(columns))


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, part_leaves: int = PART_LEAVES
) -> DataFrame:
    """Return the proof nodes each part requires, as ``(part, tree, level, index, digest)``.

    ``leaves`` can be any subset of the manifest's leaves. Each leaf belongs to part
    ``rank // part_leaves``.
    """
    n_trees, arity = manifest.n_trees, manifest.arity

    def find_required_nodes(part: pa.Table) -> pa.Table:
        positions_by_tree = defaultdict(set)
        for tree, position, n_leaves in _rows(part, "tree", "position", "n_leaves"):
            positions_by_tree[tree, n_leaves].add(position)
            positions_by_tree[TOP_TREE, n_trees].add(tree)
        nodes = [
            {
                "part": part["part"][0].as_py(),
                "tree": tree,
                "level": level,
                "index": index,
            }
            for (tree, n_leaves), positions in positions_by_tree.items()
            for level, index in required_proof_nodes(positions, n_leaves, arity)
        ]
        return pa.Table.from_pylist(nodes, _COORDINATES)

    parts = _group_by_part(
        leaves.select("rank", "tree", "position", "n_leaves"), part_leaves
    )
    required = checkpoint(
        parts.applyInArrow(
            find_required_nodes, "part long, tree long, level long, index long"
        )
    )
    nodes = manifest.interiors.unionByName(
        _to_leaf_nodes(manifest.leaves).drop("width")
    )
    # The join is skewed because almost every part needs the nodes near the root.
    hot_keys = find_hot_keys(required.frame, *_NODE, n_rows=required.rows)
    return lookup(required.frame, nodes, _NODE, hot=hot_keys).select(
        "part", *_NODE, "digest"
    )


def build_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame, part_leaves: int = PART_LEAVES
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to a materialized subset of the manifest's leaves.

    A proof has one ``(before, after)`` step per level up to the root, holding the digests of the
    node's left and right siblings, concatenated in order. Other columns of ``leaves`` pass through.
    """
    n_trees, arity = manifest.n_trees, manifest.arity

    def build_part_proofs(part: pa.Table, proof_nodes: pa.Table) -> pa.Table:
        return _attach_proofs(part.drop_columns("part"), proof_nodes, n_trees, arity)

    leaves = leaves.drop("part", "subroot", "proof")
    proof_ddl = "proof array<struct<before: string, after: string>>"
    proof_nodes = build_multiproofs(manifest, leaves, part_leaves).groupBy("part")
    cogrouped = _group_by_part(leaves, part_leaves).cogroup(proof_nodes)
    return cogrouped.applyInArrow(
        build_part_proofs, f"{leaves.schema.toDDL()}, subroot string, {proof_ddl}"
    )


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """Recompute the root from a leaf digest and its proof. A null digest yields null."""

    def apply_proof_step(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], digest, step["after"]), 256)

    return F.aggregate(proof, leaf, apply_proof_step)


def audit_dataset(
    manifest: Manifest, docs: DataFrame, part_leaves: int = PART_LEAVES
) -> DataFrame:
    """Verify a dataset copy, returning every leaf's proof with ``folded_root`` and ``verified``.

    ``folded_root`` is computed from the row in ``docs`` and the manifest's proof, so a modified row
    fails without affecting the others. A leaf with no exact match falls back to the smallest digest
    among rows with the same id (compared null-safely), or null if there are none. Row counts are
    not checked: one matching row verifies all its duplicates. To detect added rows, use
    :func:`find_unlisted_rows`.
    """
    row_id = F.struct("doc_id").alias("id")
    leaf = leaf_digest(manifest.columns).alias("leaf")
    expected = manifest.leaves.select("*", row_id)
    actual = checkpoint(docs.select(row_id, leaf))
    distinct_digests = actual.frame.distinct().withColumn("is_intact", F.lit(True))
    fallback_digests = actual.frame.groupBy("id").agg(F.min("leaf").alias("other"))
    flagged = lookup(expected, distinct_digests, ["id", "leaf"], "left")
    joined = lookup(
        flagged, fallback_digests, "id", "left", find_hot_keys(expected, "id")
    )
    actual_digest = (
        F.when(F.col("is_intact"), F.col("leaf"))
        .otherwise(F.col("other"))
        .alias("found")
    )
    compared = materialize(joined.select(*manifest.leaves.columns, actual_digest))
    actual.drop()
    return (
        build_inclusion_proofs(manifest, compared, part_leaves)
        .withColumn("folded_root", folded_root("found", "proof"))
        .withColumn("verified", F.col("folded_root").eqNullSafe(manifest.root))
        .drop("found")
    )


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the new or modified rows of ``docs``, whose digests are not in the manifest."""
    hashed_rows = docs.select(
        leaf_digest(manifest.columns).alias("leaf"), F.struct("*").alias("row")
    )
    manifest_digests = manifest.leaves.select("leaf").distinct()
    return lookup(hashed_rows, manifest_digests, "leaf", "left_anti").select("row.*")


def _add_global_rank(df: DataFrame, name: str) -> DataFrame:
    """Add a 0-based rank over all columns of a materialized DataFrame, using range partitioning."""
    sorted_df = df.repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    id_cols = {"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    indexed = materialize(sorted_df.withColumns(id_cols))
    # The unpartitioned window and the broadcast only handle one row per partition.
    partition_stats = indexed.groupBy("task").agg(
        F.count("*").alias("n_rows"), F.min("place").alias("begin")
    )
    n_preceding = F.sum("n_rows").over(Window.orderBy("task")) - F.col("n_rows")
    offsets = F.broadcast(
        partition_stats.select("task", (n_preceding - F.col("begin")).alias("shift"))
    )
    rank = (F.col("place") + F.col("shift")).alias(name)
    return indexed.join(offsets, "task").select(*df.columns, rank)


def _to_leaf_nodes(leaves: DataFrame) -> DataFrame:
    """Convert leaves to level-0 nodes. ``width`` is the node count at that level of the tree."""
    leaf_nodes = leaves.select(
        "tree", F.lit(0).cast("long"), "position", "leaf", "n_leaves"
    )
    return leaf_nodes.toDF(*_NODE, "digest", "width")


def _build_tree_levels(leaf_nodes: DataFrame, widest: int, arity: int) -> DataFrame:
    n_levels = max(1, int(math.log(_BLOCK_NODES, arity)))
    passes = []
    base = leaf_nodes
    while widest > arity ** (n_levels * len(passes)):
        passes.append(checkpoint(_build_next_levels(base, n_levels, arity)))
        base = passes[-1].frame.filter(F.col("level") == n_levels * len(passes))
    return leaf_nodes.union(read_checkpoints(passes)) if passes else leaf_nodes


def _build_next_levels(base: DataFrame, n_levels: int, arity: int) -> DataFrame:
    """Build up to ``n_levels`` levels above ``base``, in blocks that each reduce to one node."""

    def hash_level(digests: Column) -> Column:
        def hash_siblings(start: Column) -> Column:
            return F.sha2(F.array_join(F.slice(digests, start, arity), ""), 256)

        return F.transform(
            F.sequence(F.lit(1), F.size(digests), F.lit(arity)), hash_siblings
        )

    def append_parent_level(levels: Column, _: Column) -> Column:
        return F.array_append(levels, hash_level(F.element_at(levels, -1)))

    block = F.call_function("div", "index", F.lit(arity**n_levels)).alias("block")
    digests = F.sort_array(F.collect_list(F.struct("index", "digest")))["digest"].alias(
        "digests"
    )
    blocks = (
        base.filter("width > 1").groupBy("tree", "level", "width", block).agg(digests)
    )
    initial_levels = F.array("digests").cast("array<array<string>>")
    levels = F.aggregate(
        F.array_repeat(F.lit(0), n_levels), initial_levels, append_parent_level
    )
    # Number of base nodes each node covers. Levels above the tree's root are filtered out.
    subtree_width = F.lit([arity**height for height in range(n_levels + 1)])[
        F.col("rise")
    ]
    return (
        blocks.select(
            "tree", "level", "width", "block", F.posexplode(levels).alias("rise", "row")
        )
        .filter((F.col("rise") > 0) & (F.col("width") * arity > subtree_width))
        .select("*", F.posexplode("row").alias("place", "digest"))
        .select(
            "tree",
            F.col("level") + F.col("rise"),
            F.call_function("div", F.col("block") * arity**n_levels, subtree_width)
            + F.col("place"),
            "digest",
            F.call_function("div", F.col("width") + subtree_width - 1, subtree_width),
        )
        .toDF(*base.columns)
    )


def _group_by_part(leaves: DataFrame, part_leaves: int) -> GroupedData:
    with_part = leaves.withColumn(
        "part", F.call_function("div", "rank", F.lit(part_leaves))
    )
    return with_part.repartition(max_tasks(leaves.sparkSession), "part").groupBy("part")


def _rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _attach_proofs(
    part: pa.Table, proof_nodes: pa.Table, n_trees: int, arity: int
) -> pa.Table:
    leaves_by_tree = defaultdict(dict)
    nodes_by_tree = defaultdict(dict)
    for tree, n_leaves, position, leaf in _rows(
        part, "tree", "n_leaves", "position", "leaf"
    ):
        leaves_by_tree[tree, n_leaves][position] = leaf
    for tree, level, index, digest in _rows(proof_nodes, *_NODE, "digest"):
        nodes_by_tree[tree][level, index] = digest

    subroots, source_proofs = {}, {}
    for (tree, n_leaves), leaves in leaves_by_tree.items():
        subroots[tree], source_proofs[tree] = expand_multiproof(
            leaves, nodes_by_tree[tree], n_leaves, arity
        )
    _, top_proofs = expand_multiproof(subroots, nodes_by_tree[TOP_TREE], n_trees, arity)
    leaf_keys = list(_rows(part, "tree", "position"))
    proofs = pa.array(
        [
            source_proofs[tree][position] + top_proofs[tree]
            for tree, position in leaf_keys
        ],
        _PROOF,
    )
    with_subroots = part.append_column(
        "subroot", pa.array([subroots[tree] for tree, _ in leaf_keys])
    )
    return with_subroots.append_column("proof", proofs)
