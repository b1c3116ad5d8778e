"""Parse edges from text lines stored in a catalog table or a folder of files.

See :mod:`edgeframe.functions.lines` for the validation rules. In files, lines end at LF, CRLF
or CR, and a leading byte-order mark is dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.functions.ends import has_both_endpoints
from edgeframe.functions.lines import (
    VALID,
    has_two_integers,
    line_status,
    parse_endpoints,
)
from edgeframe.sources.published import is_published, read_published


def scan_lines(spark: SparkSession, table: str) -> DataFrame:
    """Read the ``value`` column of a catalog table or view."""
    return spark.table(table).select("value")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files in a folder, or only the job's output if a job published the folder."""
    return (
        read_published(spark, folder)
        if is_published(spark, folder)
        else spark.read.text(folder)
    )


def parse_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each valid line into a ``(src, dst)`` row. Also supports streaming DataFrames.

    Invalid lines are skipped; with ``strict``, evaluating the result fails on the first one.
    """
    if strict:
        error_message = F.concat(F.lit("invalid edge line: "), line_status())
        validated_lines = lines.filter(
            F.assert_true(line_status() == VALID, error_message).isNull()
        )
        return validated_lines.select(parse_endpoints())
    return (
        lines.filter(has_two_integers())
        .select(parse_endpoints())
        .filter(has_both_endpoints())
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return ``(src, dst, value, status)`` per line: the edge if valid, otherwise the raw text."""
    is_valid = F.col("status") == VALID
    src, dst = (F.when(is_valid, endpoint) for endpoint in parse_endpoints())
    with_status = lines.withColumn("status", line_status())
    classified = with_status.select(
        src, dst, F.when(~is_valid, F.col("value")), "status"
    )
    return classified.toDF("src", "dst", "value", "status")


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Return ``(status, n_lines)`` for each status present in the input."""
    return lines.groupBy(line_status().alias("status")).agg(
        F.count("*").alias("n_lines")
    )
