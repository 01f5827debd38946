"""Parsers for county and state codes, which arrive as inconsistently padded strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def parse_integer_code(column: str) -> Column:
    """Parse an integer code, ignoring surrounding spaces and leading zeros; null if invalid."""
    return _cast_long_if_matches(column, r"\A *[+-]?[0-9]+ *\z")


def parse_positive_code(column: str) -> Column:
    """Parse an unsigned county or state code; null if invalid or 0, which means "unallocated"."""
    return _cast_long_if_matches(column, r"\A *0*[1-9][0-9]* *\z")


def _cast_long_if_matches(column: str, pattern: str) -> Column:
    text = col(column)
    return when(text.rlike(pattern), text.try_cast("long"))
