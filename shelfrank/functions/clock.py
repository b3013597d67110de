"""Time helpers for the event log. ``ts`` is seconds since the start of the log, not Unix time."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY

# A log covers days 0 to 15. Evaluation holds out its last day; production predicts the next one.
LOG_START = date(2019, 7, 5)
LOG_DAYS = 16
HOLDOUT_DAY = LOG_DAYS - 1
SERVING_DAY = LOG_DAYS


def day(seconds_col: str = "ts") -> Column:
    """Convert a column of seconds to whole days, rounding down."""
    return floor(col(seconds_col) / SECONDS_PER_DAY).try_cast("int")


def log_hour(seconds_col: str = "ts") -> Column:
    """Convert a column of seconds to whole hours, rounding down."""
    return floor(col(seconds_col) / SECONDS_PER_HOUR).try_cast("int")


def hour_of_day(seconds_col: str = "ts") -> Column:
    """Return the hour of the day (0 to 23) for a column of seconds."""
    return pmod(log_hour(seconds_col), lit(HOURS_PER_DAY))


def within_days(first_day: int, last_day: int) -> Column:
    """Return a predicate on ``ts`` for an inclusive day range, eligible for filter pushdown."""
    return col("ts").between(
        first_day * SECONDS_PER_DAY, (last_day + 1) * SECONDS_PER_DAY - 1
    )
