"""Queries that load, validate and label the web graph from raw edge list lines."""

from pyspark.sql import DataFrame, SparkSession

from edgeframe.jobs import lines, stages
from edgeframe.plans.checkpoints import new_scratch_path
from edgeframe.queries.shared_sql import (
    LINE_EDGES,
    fields_sql,
    labels_sql,
    mapping_sql,
    directedness_sql,
    undirected_sql,
)
from edgeframe.sources.edge_lines import scan_lines
from edgeframe.sources.tables import register_table


def scan_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every raw line through the catalog."""
    return scan_lines(spark, register_table(spark, data_dir, "link_lines"))


SCAN_EDGE_TABLE_SQL = "SELECT value FROM link_lines"


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid lines as typed edges and quarantine the rest."""
    table = register_table(spark, data_dir, "link_lines")
    output = new_scratch_path(spark, "edges")
    quarantine = new_scratch_path(spark, "quarantine")
    return lines.load_edges(spark, table, output, quarantine)


PARSE_EDGE_LINES_SQL = LINE_EDGES


def validate_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load and return line counts by status, even if validation fails."""
    table = register_table(spark, data_dir, "link_lines")
    try:
        return lines.load_edges_strictly(spark, table, new_scratch_path(spark, "edges"))
    except lines.InvalidLinesError as exc:
        return exc.report


VALIDATE_EDGE_LINES_SQL = rf"""
SELECT CASE WHEN value IS NULL THEN 'null_line'
            WHEN regexp_full_match(value, '[ \t\n\v\f\r]*') THEN 'blank'
            WHEN starts_with(value, '#') THEN 'header'
            WHEN NOT contains(value, chr(9)) THEN 'one_field'
            WHEN src_text = '' THEN 'not_integer'
            WHEN src IS NULL OR dst IS NULL THEN 'out_of_range'
            ELSE 'valid' END AS status, count(*) AS n_lines
FROM ({fields_sql("link_lines")}) GROUP BY status"""


def graph_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the edge list as directed, or undirected with edges stored once or twice."""
    return lines.diagnose_lines(spark, register_table(spark, data_dir, "link_lines"))


GRAPH_NATURE_SQL = directedness_sql(LINE_EDGES)


def to_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as deduplicated undirected edges, smaller ID first."""
    table = register_table(spark, data_dir, "link_lines")
    return lines.load_undirected(spark, table, new_scratch_path(spark, "undirected"))


TO_UNDIRECTED_SQL = undirected_sql(LINE_EDGES)


def components_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: parse the raw lines and write the vertex-to-component mapping."""
    table = register_table(spark, data_dir, "link_lines")
    return lines.components_from_lines(
        spark, table, new_scratch_path(spark, "mapping")
    ).mapping


COMPONENTS_FROM_LINES_SQL = mapping_sql(LINE_EDGES)


def components_in_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, convert to undirected and label as three jobs; reconcile row counts per component.

    Each job reads the previous job's output as a plain Parquet table.
    """
    table = register_table(spark, data_dir, "link_lines")
    root = new_scratch_path(spark, "stages")
    parsed, undirected, mapped = (
        f"{root}/{name}" for name in ("parsed", "undirected", "mapped")
    )
    lines.load_edges(spark, table, parsed, f"{root}/quarantine")
    stages.publish_undirected(spark.read.parquet(parsed), undirected)
    stages.publish_mapping(spark.read.parquet(undirected), mapped)
    return stages.reconcile(*map(spark.read.parquet, (parsed, undirected, mapped)))


COMPONENTS_IN_STAGES_SQL = f"""
SELECT component, count(*) AS n_parsed,
       count(DISTINCT (least(src, dst), greatest(src, dst))) AS n_undirected,
       n_nodes - 1 AS n_mapped
FROM ({LINE_EDGES}) JOIN ({labels_sql(LINE_EDGES)}) ON node = src GROUP BY component, n_nodes"""
