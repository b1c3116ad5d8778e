"""UTC calendar expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp_col: str, micros: int) -> Column:
    """Return whole periods since the epoch (negative before it), using integer floor division."""
    epoch_micros = F.unix_micros(timestamp_col)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, F.lit(micros)), F.lit(micros)
    )


def utc_day_number(timestamp_col: str) -> Column:
    """Return the number of days since the epoch."""
    return period_number(timestamp_col, MICROS_PER_DAY).cast("int")
