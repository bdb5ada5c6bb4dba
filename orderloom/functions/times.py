"""Timestamp helpers. Days and months use the session time zone, which ``session.configure_session`` sets to UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, substring, trunc, unix_micros, when

from orderloom.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_WHITE_SPACE = " \t\n\r\f\v"


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``text`` as a timestamp, returning null for free text, day-first and invalid dates. Never raises.

    The string must start with a four-digit year and a dash: a plain cast would interpret '202401' as a year,
    and '12:00:00' as noon on the day the job runs.
    """
    text = as_column(text).cast("string")
    starts_with_year = substring(ltrim(text, lit(_WHITE_SPACE)), 5, 1) == "-"
    return when(starts_with_year, text.try_cast("timestamp"))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration in microseconds; negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)
