"""Column expressions over the edge endpoints ``src`` and ``dst``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_both_endpoints() -> Column:
    """Check that both endpoints are non-null."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def is_non_loop_edge() -> Column:
    """Check that the edge is not a self-loop. A null endpoint yields null, which filters drop."""
    return F.col("src") != F.col("dst")


def canonical_endpoints() -> list[Column]:
    """Order the endpoints so that ``src <= dst``. Both must be non-null."""
    return [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]


def reversed_endpoints() -> list[Column]:
    """Swap ``src`` and ``dst``."""
    return [F.col("dst").alias("src"), F.col("src").alias("dst")]


def explode_endpoints() -> Column:
    """Explode each edge into two ``node`` rows."""
    return F.explode(F.array("src", "dst")).alias("node")


def explode_both_directions(aliases: tuple[str, str] = ("node", "nbr")) -> Column:
    """Explode each edge into one row per direction, in a single pass over the input."""
    return F.stack(F.lit(2), "src", "dst", "dst", "src").alias(*aliases)
