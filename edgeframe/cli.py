"""The command line: ``python -m edgeframe <job> ...``, or the same through ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from edgeframe.errors import EdgeframeError
from edgeframe.jobs import files, lines, stages
from edgeframe.jobs.entities import resolve_entities
from edgeframe.jobs.registry import ComponentRegistry
from edgeframe.jobs.resume import resumable_components
from edgeframe.jobs.roads import simplify_network
from edgeframe.jobs.strategies import compare_strategies
from edgeframe.operators.edges import as_edges, to_undirected
from edgeframe.operators.propagation import STRATEGIES
from edgeframe.plans.checkpoints import materialize
from edgeframe.sources.edge_lines import parse_lines, scan_lines
from edgeframe.sources.published import register_in_catalog, publish, read_parquet

_ARGUMENTS = {
    "folder": "folder of text files with one tab-separated edge per line",
    "table": "catalog table with one edge line per row, in the column value",
    "input": "catalog table of edge lines, or with --parquet a folder with the columns src and dst",
    "edges": "Parquet table with the columns src and dst",
    "output": "folder for the result, which replaces that of an earlier run",
    "store": "folder that keeps the loaded lines and the ledger of files",
    "progress": "folder that keeps the finished levels",
    "registry": "folder that keeps the components' numbers from run to run",
    "segments": "Parquet table with the columns segment_id, src, dst and length_m",
    "membership": "folder for the stretch of every segment",
    "matches": "Parquet table with the columns match_id, left_key, right_key, score and verdict",
    "report": "folder for the rejections that confirmations overrule",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("edgeframe").setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("edgeframe").getOrCreate(), args)
    except EdgeframeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _components(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label the graph in a folder of text files, and write the mapping as text."""
    files.components_from_files(spark, args.folder, args.output)


def _label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a graph, and write the mapping as Parquet. Lines are diagnosed on the way."""
    if args.parquet:
        stages.publish_mapping(read_parquet(spark, args.input), args.output)
    else:
        lines.components_from_lines(spark, args.input, args.output)
    if args.catalog_name:
        register_in_catalog(spark, args.output, args.catalog_name)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new files of a folder into a catalog table of valid lines."""
    ledger = files.FileIngest(spark, args.table, args.store).run(args.folder)
    ledger.groupBy().sum("n_header", "n_valid", "n_invalid").show()


def _parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a table of lines into typed edges; fails on an invalid line unless quarantined."""
    if args.quarantine:
        lines.load_edges(spark, args.table, args.output, args.quarantine)
        return
    try:
        lines.load_edges_strictly(spark, args.table, args.output).show()
    except lines.InvalidLinesError as refusal:
        refusal.report.show()
        raise


def _diagnose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell whether a table of lines is directed or stores undirected edges once or twice."""
    lines.diagnose_lines(spark, args.table).show()


def _undirected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each edge once, smaller id first."""
    if args.parquet:
        stages.publish_undirected(read_parquet(spark, args.input), args.output)
    else:
        lines.load_undirected(spark, args.input, args.output)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label an edge table, going on from saved progress if there is any."""
    edges = read_parquet(spark, args.edges)
    if resumable_components(edges, args.progress, args.output, args.stop_after) is None:
        print("stopped as asked; run again to go on")


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run label propagation on a table of lines, and report how each strategy converges."""
    edges = parse_lines(scan_lines(spark, args.table))
    graph = materialize(edges if args.raw else to_undirected(edges))
    comparison = compare_strategies(graph, args.strategy or STRATEGIES)
    comparison.summary().show(truncate=False)
    if args.output:
        publish(comparison.runs[0].mapping, args.output)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give an edge table's components numbers that last from one snapshot to the next."""
    registry = ComponentRegistry(spark, args.registry)
    registry.update(read_parquet(spark, args.edges))
    publish(registry.ids(), args.output)
    if args.forwarding:
        publish(registry.forwarding(), args.forwarding)


def _simplify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace every unbranched chain of road segments by one edge with its total length."""
    simplify_network(read_parquet(spark, args.segments), args.output, args.membership)


def _resolve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Group matched records so that confirmed pairs stay together and rejected ones apart."""
    stored = read_parquet(spark, args.matches)
    matches = as_edges(stored, "left_key", "right_key", "match_id", "score", "verdict")
    resolve_entities(matches, args.least_score, args.output, args.report)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeframe", description="Connected components on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        for name in arguments:
            job.add_argument(name, help=_ARGUMENTS[name])
        if "input" in arguments:
            job.add_argument(
                "--parquet", action="store_true", help="the input is stored edges"
            )
        return job

    add(_components, "folder", "output")
    label = add(_label, "input", "output")
    label.add_argument(
        "--catalog-name", help="also make the mapping readable under this name"
    )
    add(_ingest, "folder", "table", "store")
    parse = add(_parse, "table", "output")
    parse.add_argument("--quarantine", help="set invalid lines aside in this folder")
    add(_diagnose, "table")
    add(_undirected, "input", "output")
    resume = add(_resume, "edges", "progress", "output")
    resume.add_argument(
        "--stop-after", type=int, help="stop once this many levels are saved"
    )
    compare = add(_compare, "table")
    compare.add_argument(
        "--raw", action="store_true", help="keep repeated and two-way edges"
    )
    compare.add_argument(
        "--strategy", action="append", choices=STRATEGIES, help="default: both"
    )
    compare.add_argument("--output", help="also write the mapping to this folder")
    register = add(_register, "edges", "registry", "output")
    register.add_argument(
        "--forwarding", help="also write what became of each retired number"
    )
    add(_simplify, "segments", "output", "membership")
    resolve = add(_resolve, "matches", "output", "report")
    resolve.add_argument(
        "--least-score", type=float, default=70, help="of an unreviewed match"
    )
    return parser
