"""Jobs that read a catalog table of raw edge lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeframe.errors import InvalidInputError
from edgeframe.functions.lines import VALID
from edgeframe.jobs.stages import publish_mapping, publish_undirected
from edgeframe.operators.contraction import MAX_LEVELS
from edgeframe.operators.diagnosis import graph_nature
from edgeframe.plans.checkpoints import checkpoint, materialize, temporary_checkpoints
from edgeframe.sources.edge_lines import (
    classify_lines,
    parse_lines,
    scan_lines,
    count_lines_by_status,
)
from edgeframe.sources.published import publish

logger = logging.getLogger(__name__)


class InvalidLinesError(InvalidInputError):
    """A strict load found invalid lines. ``report`` holds the line counts by status."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class LabelledLines:
    """The published component mapping and diagnostics for the input lines."""

    mapping: DataFrame
    n_skipped: int
    n_edges: int
    n_missing_reverse: int
    nature: str


def load_edges(
    spark: SparkSession, table: str, output: str, quarantine: str
) -> DataFrame:
    """Publish valid lines as typed edges and write invalid lines unchanged to ``quarantine``."""
    with temporary_checkpoints():
        classified = materialize(classify_lines(scan_lines(spark, table)))
        publish(
            classified.filter(F.col("status") != VALID).select("value", "status"),
            quarantine,
        )
        return publish(
            classified.filter(F.col("status") == VALID).select("src", "dst"), output
        )


def load_edges_strictly(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Publish the edges only if every line is valid, and return the ``(status, n_lines)`` report.

    Otherwise, publish nothing and raise :class:`InvalidLinesError` with the report attached.
    """
    lines = scan_lines(spark, table)
    n_invalid = F.sum(F.when(F.col("status") != VALID, F.col("n_lines")))
    report = checkpoint(count_lines_by_status(lines), n_invalid=n_invalid)
    if report.metrics["n_invalid"]:
        message = f"{table} has {report.metrics['n_invalid']} invalid lines; nothing was published"
        raise InvalidLinesError(message, report.frame)
    publish(parse_lines(lines, strict=True), output)
    return report.frame


def diagnose_lines(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``graph_nature`` diagnostics for the valid lines."""
    return graph_nature(parse_lines(scan_lines(spark, table)))


def load_undirected(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Publish the valid lines as canonical undirected edges."""
    return publish_undirected(parse_lines(scan_lines(spark, table)), output)


def components_from_lines(
    spark: SparkSession, table: str, output: str, max_iterations: int = MAX_LEVELS
) -> LabelledLines:
    """Parse the lines, check directedness, and publish the component mapping, excluding roots.

    The components algorithm makes edges undirected as it merges them, so it can read them in
    storage order, where neighbours tend to be co-located. If it does not converge,
    ``NotConvergedError`` is raised and nothing is published.
    """
    scan_metrics = Observation()
    lines = scan_lines(spark, table).observe(
        scan_metrics, F.count("*").alias("n_lines")
    )
    with temporary_checkpoints():
        edges = checkpoint(parse_lines(lines))
        n_skipped = scan_metrics.get["n_lines"] - edges.rows
        diagnostics = graph_nature(edges.frame).first()
        logger.info(
            "%d lines skipped; %d edges, %d without a reverse: %s",
            n_skipped,
            *diagnostics,
        )
        mapping = publish_mapping(edges.frame, output, max_iterations)
    return LabelledLines(mapping, n_skipped, *diagnostics)
