"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

LATE_AFTER_DAYS = 7


def month_number(timestamp: Column | str) -> Column:
    """Return a month index. Subtracting two gives the calendar months between, ignoring days."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def arrived_late(days: int) -> Column:
    """Check whether the record was received more than ``days`` days after it was reported."""
    return F.col("received_at") - F.col("reported_at") > F.make_dt_interval(F.lit(days))


def received_before(cutoff: datetime) -> Column:
    """Check whether the record was received before ``cutoff``, regardless of its effective time."""
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
