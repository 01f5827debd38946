"""Aggregate expressions shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def mean_columns(columns: Iterable[str]) -> list[Column]:
    """Return the mean of each column, aliased to its original name."""
    return [avg(column).alias(column) for column in columns]


def feed_coverage_aggregates() -> list[Column]:
    """Return a group's row count and date range as `feed_rows`, `first_date` and `last_date`."""
    return [
        count("*").alias("feed_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]


def has_multiple_values(column: str) -> Column:
    """Check for multiple distinct values in a group, without the rounding error of a variance."""
    return F.min(column) < F.max(column)
