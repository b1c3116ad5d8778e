"""Column expressions that validate and parse edge lines in the string column ``value``.

A line is valid if its first two tab-separated fields are signed 64-bit integers: ASCII digits
with an optional sign and optional surrounding ASCII whitespace. Extra fields are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
HEADER = "header"

_PADDING = r"[ \n\x0B\f\r]*+"
_INTEGER = rf"{_PADDING}[+-]?[0-9]++{_PADDING}"
_TWO_INTEGERS = rf"\A{_INTEGER}\t{_INTEGER}(?:\t|\z)"
_BLANK = r"\A[ \t\n\x0B\f\r]*+\z"


def has_two_integers() -> Column:
    """Check that the line starts with two integers of any size.

    A cast alone is too lenient because it also strips control characters.
    """
    return F.col("value").rlike(_TWO_INTEGERS)


def parse_endpoints() -> list[Column]:
    """Parse the first two fields as ``src`` and ``dst``; null if not a 64-bit integer."""
    first = F.substring_index("value", "\t", 1)
    second = F.substring_index(F.substring_index("value", "\t", 2), "\t", -1)
    return [first.try_cast("long").alias("src"), second.try_cast("long").alias("dst")]


def line_status() -> Column:
    """Return ``valid``, or the reason the line cannot be parsed as an edge."""
    line = F.col("value")
    src, dst = parse_endpoints()
    in_range = src.isNotNull() & dst.isNotNull()
    return (
        F.when(has_two_integers(), F.when(in_range, VALID).otherwise("out_of_range"))
        .when(line.isNull(), "null_line")
        .when(line.rlike(_BLANK), "blank")
        .when(line.startswith("#"), HEADER)
        .when(~line.contains("\t"), "one_field")
        .otherwise("not_integer")
    )


def format_line(first_col: str, second_col: str) -> Column:
    """Format two id columns as a tab-separated line."""
    return F.concat_ws("\t", first_col, second_col).alias("value")
