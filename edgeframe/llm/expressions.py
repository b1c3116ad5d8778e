"""Helpers for array column expressions, using only Spark built-in functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) doubling passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``(start, end, match)`` for the leftmost non-overlapping regex matches.

    Matches must be non-empty. Offsets are zero-based code point positions and ``end`` is exclusive.
    They are computed from the cumulative lengths of the matches and the gaps between them, so only
    texts that contain a match are scanned a second time.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, prefix_scan(segment_lengths, add), build_span)

    wrapped_matches = F.array(F.regexp_extract_all(text, F.lit(pattern), 0))
    return F.flatten(
        F.transform(
            F.filter(wrapped_matches, lambda matches: F.size(matches) > 0),
            compute_spans,
        )
    )
