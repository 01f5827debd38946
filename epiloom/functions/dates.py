"""Date arithmetic that is independent of the session time zone. Weeks end on Sunday."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    lag,
    lit,
    pmod,
    unix_date,
    unix_micros,
    weekday,
    when,
)

SUNDAY = 6
MICROSECONDS_PER_DAY = 86_400_000_000


def is_sunday(date_column: str) -> Column:
    """Check whether the date is a Sunday, the last day of the week."""
    return weekday(date_column) == SUNDAY


def week_start(date_column: str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_column, weekday(date_column))


def week_end(date_column: str) -> Column:
    """Return the Sunday on or after the date."""
    return date_add(date_column, SUNDAY - weekday(date_column))


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp_column)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))


def time_series_window(location_keys: Sequence[str]) -> WindowSpec:
    """Return a date-ordered window per location. List the keys from coarsest to finest."""
    # Sorting is fastest with a high-cardinality leading key, so the finest key goes first.
    return Window.partitionBy(*reversed(location_keys)).orderBy("date")


def date_range_window(location_keys: Sequence[str], start: int, end: int) -> WindowSpec:
    """Return a per-location range frame of `start` to `end` days from each row, allowing gaps."""
    return (
        time_series_window(location_keys)
        .orderBy(unix_date("date"))
        .rangeBetween(start, end)
    )


def change_over_days(
    days: int, total_column: str, location_keys: Sequence[str]
) -> Column:
    """Return the change since the location's previous row; null unless exactly `days` apart."""
    window = time_series_window(location_keys)
    has_expected_gap = datediff("date", lag("date").over(window)) == days
    return when(has_expected_gap, col(total_column) - lag(total_column).over(window))
