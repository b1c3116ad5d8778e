"""Detect link farms using only the structure of the link graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.learning.classifier import is_held_out, fit_probability_column
from edgeframe.operators.components import label_vertices
from edgeframe.operators.diagnosis import vertex_degrees
from edgeframe.plans.checkpoints import checkpoint, materialize
from edgeframe.plans.skew import find_hot_keys, lookup


def compute_link_features(edges: DataFrame) -> DataFrame:
    """Return each vertex's degrees and reciprocal link count, plus its component's totals."""
    n_mutual = F.col("out_degree") + F.col("in_degree") - F.col("degree")
    vertex_stats = checkpoint(
        vertex_degrees(edges)
        .withColumn("n_mutual", n_mutual)
        .join(label_vertices(edges), "node")
    )
    component_stats = vertex_stats.frame.groupBy("component").agg(
        F.count("*").alias("component_size"),
        F.sum("degree").alias("component_degree"),
        F.sum("n_mutual").alias("component_mutual"),
    )
    hot_keys = find_hot_keys(vertex_stats.frame, "component", n_rows=vertex_stats.rows)
    return lookup(vertex_stats.frame, component_stats, "component", hot=hot_keys).drop(
        "component"
    )


def compute_spam_scores(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(node_id, held_out, component_size, spam_score)`` per ``(node_id, is_spam)`` page.

    Link farms are small, dense components of reciprocally linked pages. Held-out labels are
    excluded from training.
    """
    link_features = compute_link_features(edges).withColumnRenamed("node", "node_id")
    page_features = materialize(
        pages.select("node_id", "is_spam")
        .join(link_features, "node_id", "left")
        .fillna({"component_size": 1})
        .fillna(0, subset=link_features.drop("node_id").columns)
    )
    held_out = is_held_out("node_id")
    score = fit_probability_column(
        page_features, _build_features(), F.when(~held_out, F.col("is_spam"))
    )
    return page_features.select(
        "node_id",
        held_out.alias("held_out"),
        "component_size",
        score.alias("spam_score"),
    )


def _build_features() -> list[Column]:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.zeroifnull(F.try_divide(numerator, denominator))

    return [
        *map(F.log1p, ["out_degree", "in_degree", "n_mutual", "component_size"]),
        safe_divide("n_mutual", "degree"),
        safe_divide("component_degree", "component_size"),
        safe_divide("component_mutual", "component_degree"),
        (F.col("component_size") == 1).cast("double"),
    ]
