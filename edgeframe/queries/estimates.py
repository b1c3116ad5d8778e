"""Low-cost estimates of a graph's size and structure."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.operators import estimates
from edgeframe.operators.outlook import estimate_component_stats
from edgeframe.operators.traversal import diameter_bounds
from edgeframe.sources.edge_lines import parse_lines
from edgeframe.sources.tables import load_table


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices and undirected edges in the raw lines."""
    return estimates.approx_graph_size(
        parse_lines(load_table(spark, data_dir, "link_lines"))
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the web graph's degree quantiles: p50, p90, p99 and p99.9."""
    links = load_table(spark, data_dir, "web_links")
    return estimates.degree_quantiles(links, per_milles=[500, 900, 990, 999])


def approx_heavy_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: pages that account for at least 0.1% of link endpoints."""
    return estimates.approx_heavy_vertices(
        load_table(spark, data_dir, "web_links"), share=0.001
    )


def approx_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the web graph's component count and giant component share from sampled pages."""
    stats = estimate_component_stats(load_table(spark, data_dir, "web_links"))
    return stats.toDF("approx_components", "approx_giant_share")


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages within two hops of each page."""
    return estimates.approx_two_hop_reach(load_table(spark, data_dir, "web_links"))


def approx_component_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diameter bounds for each component of the social graph."""
    return diameter_bounds(load_table(spark, data_dir, "friendships"))
