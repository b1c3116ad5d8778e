"""Subtree and root-path aggregations in O(log depth) steps, using binary lifting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.plans.checkpoints import checkpoint, materialize, read_checkpoints
from edgeframe.plans.ranking import running_totals
from edgeframe.plans.skew import find_hot_keys, lookup


class Forest:
    """Rooted trees given as ``(node, parent, hops, ...)``, with jump tables of 2**k-th ancestors."""

    def __init__(self, tree_df: DataFrame):
        tree_checkpoint = checkpoint(tree_df, depth=F.zeroifnull(F.max("hops")))
        self.rows = tree_checkpoint.frame
        self.n_nodes = tree_checkpoint.rows
        self.links = self.rows.dropna(subset="parent").select("node", "parent")
        self.busy_parents = find_hot_keys(self.links, "parent", n_rows=self.n_nodes)

        jump_df = self.links.toDF("node", "ancestor")
        hot_keys = self.busy_parents
        self._jumps = [(jump_df, hot_keys)]
        while 2 ** len(self._jumps) <= tree_checkpoint.metrics["depth"]:
            joined = lookup(
                jump_df, jump_df.toDF("ancestor", "farther"), "ancestor", hot=hot_keys
            )
            doubled = checkpoint(
                joined.select("node", F.col("farther").alias("ancestor"))
            )
            jump_df = doubled.frame
            hot_keys = find_hot_keys(doubled.frame, "ancestor", n_rows=doubled.rows)
            self._jumps.append((jump_df, hot_keys))

    def over_subtrees(
        self, values: DataFrame, **aggregates: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate columns of ``(node, ...)`` rows over each vertex and all its descendants.

        Each aggregate must be able to merge its own partial results, as sum, min and max do. Every
        distance is a unique sum of distinct powers of two, so no value is counted twice. Each jump
        propagates only rows that are deep enough, and partial results are merged once at the end.
        """
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        per_node = values.groupBy("node").agg(*agg_exprs)
        partials = [
            checkpoint(per_node.join(self.rows.select("node", "hops"), "node", "left"))
        ]
        for power, (jump_df, _) in enumerate(self._jumps):
            eligible = read_checkpoints(partials).filter(F.col("hops") >= 2**power)
            ancestor_keys = F.col("ancestor").alias("node"), (
                F.col("hops") - 2**power
            ).alias("hops")
            partials.append(
                checkpoint(
                    eligible.join(jump_df, "node")
                    .groupBy(*ancestor_keys)
                    .agg(*agg_exprs)
                )
            )
        return read_checkpoints(partials).groupBy("node").agg(*agg_exprs)

    def sum_from_root(self, values: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` with its cumulative sum from the root. Expects one row per vertex."""
        current = checkpoint(values)
        for jump_df, hot_keys in self._jumps:
            ancestor_sums = current.frame.select("node", column).toDF(
                "ancestor", "above"
            )
            inherited = lookup(jump_df, ancestor_sums, "ancestor", hot=hot_keys).drop(
                "ancestor"
            )
            summed = current.frame.join(inherited, "node", "left")
            summed = summed.withColumn(
                column, F.col(column) + F.zeroifnull("above")
            ).drop("above")
            previous, current = current, checkpoint(summed)
            previous.drop()
        return current.frame

    def ancestors(self, nodes: DataFrame) -> DataFrame:
        """Return ``(start, node, rise)`` for each input ``node`` and all its ancestors.

        Input nodes must be distinct. ``rise`` is the number of levels above ``start``.
        """
        current = checkpoint(
            nodes.select("node", "node", F.lit(0)).toDF("start", "node", "rise")
        )
        for power, (jump_df, _) in enumerate(self._jumps):
            hot_keys = find_hot_keys(current.frame, "node", n_rows=current.rows)
            node_and_ancestor = F.stack(
                F.lit(2), "node", "rise", "ancestor", F.col("rise") + 2**power
            )
            joined = lookup(current.frame, jump_df, "node", "left", hot_keys)
            expanded = joined.select(
                "start", node_and_ancestor.alias("node", "rise")
            ).dropna(subset="node")
            previous, current = current, checkpoint(expanded)
            previous.drop()
        return current.frame

    def preorder(self) -> DataFrame:
        """Return each vertex's preorder index and subtree size as ``(node, first, size)``.

        Each tree is numbered from 0, and a subtree spans the range ``[first, first + size)``.
        """
        unit_sizes = self.rows.select("node", F.lit(1).alias("size"))
        subtree_sizes = materialize(
            self.over_subtrees(unit_sizes, size=F.sum).join(self.links, "node", "left")
        )
        children = subtree_sizes.dropna(subset="parent").withColumn(
            "turn", F.xxhash64("node")
        )
        sibling_totals = running_totals(
            children,
            "parent",
            ["turn", "node"],
            {"skipped": F.col("size")},
            self.busy_parents,
        )
        offsets = sibling_totals.select(
            "node", (F.col("skipped") + 1).alias("first"), "size"
        )
        roots = subtree_sizes.filter(F.isnull("parent")).select(
            "node", F.lit(0).alias("first"), "size"
        )
        return self.sum_from_root(offsets.unionByName(roots), "first")
