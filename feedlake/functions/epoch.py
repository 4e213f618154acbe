"""UTC helpers that use epoch arithmetic so results do not depend on the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def _as_long(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("bigint")


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`, toward negative infinity."""
    long_value = _as_long(value)
    return long_value - F.pmod(long_value, F.lit(step))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide `value` by `divisor`, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def utc_hour(seconds: Column | str) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return (F.pmod(_as_long(seconds), F.lit(DAY)) / HOUR).cast("int")


def epoch_micros(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column in UTC to epoch microseconds."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 MICROSECOND"
    )


def epoch_seconds(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ column in UTC to epoch seconds, rounding down."""
    return floor_div(epoch_micros(column), MICROS_PER_SECOND)


def day_start(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def is_in_days(epoch_column: str, days: Collection[date]) -> Column:
    """Check whether an epoch-seconds column falls on one of the given UTC days."""
    if not days:
        return F.lit(False)
    # The range is redundant with the date filter, but enables predicate pushdown.
    in_range = F.col(epoch_column).between(
        day_start(min(days)), day_start(max(days)) + DAY - 1
    )
    return in_range & utc_date(epoch_column).isin(sorted(days))
