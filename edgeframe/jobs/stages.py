"""Standalone jobs for the pipeline stages after parsing, each reading a stored edge table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.components import connected_components
from edgeframe.operators.contraction import MAX_LEVELS
from edgeframe.operators.edges import to_undirected
from edgeframe.plans.checkpoints import temporary_checkpoints
from edgeframe.sources.published import publish


def publish_undirected(edges: DataFrame, output_path: str) -> DataFrame:
    """Publish deduplicated undirected edges, with the smaller id first."""
    return publish(to_undirected(edges), output_path)


def publish_mapping(
    edges: DataFrame, output_path: str, max_iterations: int = MAX_LEVELS
) -> DataFrame:
    """Publish the component mapping, excluding roots. Nothing is published unless it converges."""
    with temporary_checkpoints():
        return publish(
            connected_components(edges, max_iterations=max_iterations), output_path
        )


def reconcile(
    parsed: DataFrame, undirected: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return each stage's row counts as ``(component, n_parsed, n_undirected, n_mapped)``."""
    stages = {
        "n_parsed": parsed.select("src"),
        "n_undirected": undirected.select("src"),
        "n_mapped": mapping.select("node"),
    }
    tagged = [
        df.toDF("node").withColumn("step", F.lit(name)) for name, df in stages.items()
    ]
    vertex_counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("node")
        .agg(*[F.count_if(F.col("step") == name).alias(name) for name in stages])
    )
    return (
        vertex_counts.join(mapping, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(*[F.sum(name).alias(name) for name in stages])
    )
