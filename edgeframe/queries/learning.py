"""Models trained on the labelled pages and record pairs."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.learning.matching import predict_clusters
from edgeframe.learning.spam import compute_spam_scores
from edgeframe.queries.groupings import load_record_pairs
from edgeframe.sources.tables import load_table


def spam_page_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every page in ``web_nodes`` by how closely its links resemble a link farm's."""
    links, pages = (
        load_table(spark, data_dir, name) for name in ("web_links", "web_nodes")
    )
    return compute_spam_scores(links, pages)


def learned_match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on candidate pairs and cluster records by the predicted matches."""
    return predict_clusters(load_record_pairs(spark, data_dir))
