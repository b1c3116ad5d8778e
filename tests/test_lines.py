import pytest
from pyspark.errors import SparkRuntimeException

from edgeframe.errors import NotConvergedError
from edgeframe.functions.lines import line_status
from edgeframe.jobs import lines as jobs
from edgeframe.sources.edge_lines import parse_lines
from edgeframe.sources.published import read_published
from edgeframe.sources.tables import literal_table
from tests import brute_force
from tests.graphs import LONG_MAX, LONG_MIN, make_dirty_graph
from tests.helpers import bag

# Synthetic input lines, many intentionally malformed.
VALID_LINES = {
    "1\t2": (1, 2),
    "1\t2\textra\t": (1, 2),
    "+7\t-007": (7, -7),
    " \x0b3\n\t\f4 \r": (3, 4),
    f"{'0' * 40}5\t-0": (5, 0),
    f"{LONG_MIN}\t{LONG_MAX}": (LONG_MIN, LONG_MAX),
}
INVALID_LINES = {
    None: "null_line",
    "": "blank",
    " \t\r": "blank",
    "# from\tto": "header",
    "#1\t2": "header",
    " # note": "one_field",
    "1": "one_field",
    "1 2": "one_field",
    "\xa0": "one_field",
    "1\t": "not_integer",
    "\t1\t2": "not_integer",
    "1\t\t2": "not_integer",
    "1.0\t2": "not_integer",
    "1e2\t2": "not_integer",
    "1_000\t2": "not_integer",
    "+ 1\t2": "not_integer",
    "1\t2 3": "not_integer",
    "1\t2\n3": "not_integer",
    "\u0661\t2": "not_integer",
    "\x001\t2": "not_integer",
    "1\t2\x1f": "not_integer",
    "1\t2\u2028": "not_integer",
    f"{LONG_MAX + 1}\tx": "not_integer",
    f"{LONG_MAX + 1}\t1": "out_of_range",
    f"1\t{LONG_MIN - 1}": "out_of_range",
    f"{'9' * 60}\t1": "out_of_range",
}


def register_lines_table(spark, values) -> str:
    rows = [(value,) for value in values]
    literal_table(spark, rows, "value string").createOrReplaceTempView("crawl_lines")
    return "crawl_lines"


def test_line_status_classifies_every_line(spark):
    lines = spark.table(register_lines_table(spark, [*VALID_LINES, *INVALID_LINES]))
    statuses = dict(lines.select("value", line_status()).collect())
    assert statuses == dict.fromkeys(VALID_LINES, "valid") | INVALID_LINES


def test_load_splits_input_into_edges_and_quarantine(spark, tmp_path):
    table = register_lines_table(spark, [*VALID_LINES, *INVALID_LINES])
    jobs.load_edges(spark, table, f"{tmp_path}/edges", f"{tmp_path}/quarantine")
    assert bag(read_published(spark, f"{tmp_path}/edges")) == bag(VALID_LINES.values())
    assert bag(read_published(spark, f"{tmp_path}/quarantine")) == bag(
        INVALID_LINES.items()
    )


def test_strict_parsing_fails_on_invalid_line(spark):
    with pytest.raises(SparkRuntimeException, match="one_field"):
        parse_lines(
            spark.table(register_lines_table(spark, ["1\t2", "3"])), strict=True
        ).collect()


def test_strict_load_reports_invalid_lines_without_publishing(spark, tmp_path):
    with pytest.raises(jobs.InvalidLinesError) as exc_info:
        jobs.load_edges_strictly(
            spark, register_lines_table(spark, ["1\t2", "# a", "# a"]), str(tmp_path)
        )
    assert bag(exc_info.value.report) == bag([("valid", 1), ("header", 2)])
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_strict_load_publishes_valid_lines(spark, tmp_path):
    report = jobs.load_edges_strictly(
        spark, register_lines_table(spark, VALID_LINES), str(tmp_path)
    )
    assert bag(report) == bag([("valid", len(VALID_LINES))])
    assert bag(read_published(spark, str(tmp_path))) == bag(VALID_LINES.values())


def test_equivalent_integer_strings_parse_to_same_vertex(spark, tmp_path):
    jobs.load_undirected(
        spark, register_lines_table(spark, ["7\t1", "1\t+007", "2\t2"]), str(tmp_path)
    )
    assert bag(read_published(spark, str(tmp_path))) == bag([(1, 7), (2, 2)])


@pytest.mark.parametrize("pairs", [make_dirty_graph(), [(None, 1)], []])
def test_components_job_publishes_mapping_and_reports_metrics(
    spark, tiny_limits, tmp_path, pairs
):
    table = register_lines_table(spark, [f"{src}\t{dst}" for src, dst in pairs])
    run = jobs.components_from_lines(spark, table, str(tmp_path))
    assert bag(read_published(spark, str(tmp_path))) == bag(brute_force.mapping(pairs))
    assert (run.n_edges, run.n_missing_reverse, run.nature) == brute_force.nature(pairs)
    assert run.n_skipped == len(pairs) - len(brute_force.drop_null_edges(pairs))


def test_components_job_does_not_publish_when_not_converged(
    spark, tiny_limits, tmp_path
):
    table = register_lines_table(
        spark, [f"{src}\t{dst}" for src, dst in make_dirty_graph()]
    )
    with pytest.raises(NotConvergedError):
        jobs.components_from_lines(spark, table, str(tmp_path), max_iterations=1)
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
