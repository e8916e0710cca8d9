"""Column expressions for packed ``DDHHMM`` timestamps, e.g. 170930 is day 17, 09:30."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

# Valid timestamp range for time windows. Values outside it indicate a clock error.
MIN_TIME = 1
MAX_TIME = 312399
PACKED_DAY = 10000

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440


def is_valid_time(time_column: str = "clickTime") -> Column:
    """Check whether a packed timestamp is within the valid 31-day range."""
    return col(time_column).between(MIN_TIME, MAX_TIME)


def day_of(time_column: str = "clickTime") -> Column:
    """Extract the ``DD`` part using floor division."""
    return floor(col(time_column) / PACKED_DAY).cast("int")


def hour_of(time_column: str = "clickTime") -> Column:
    """Extract the ``DDHH`` part using floor division."""
    return floor(col(time_column) / 100).cast("int")


def elapsed_minutes(time_column: str = "clickTime") -> Column:
    """Return minutes since day 0, 00:00. Fields are not validated, so hour 24 rolls over to the next day."""
    days = day_of(time_column)
    hours = hour_of(time_column) % 100
    minutes = col(time_column) % 100
    return days * MINUTES_PER_DAY + hours * MINUTES_PER_HOUR + minutes
