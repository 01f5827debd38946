"""Strict parsing of CSV lines and values.

Spark's CSV reader is permissive: it accepts stray quotes, drops blank lines and parses
"2020-5-1" as a date. Loads that must account for every input line need these stricter rules.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# An RFC 4180 field. The possessive quantifiers keep matching linear on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNTERMINATED_RECORD_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'

# The accepted format for each type, in the order that type inference tries them.
VALUE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields; null if the line is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_FIELD_PATTERN}),"), 1
    )
    is_simple_line = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    return when(is_simple_line, split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(quoted_fields, _unquote)
    )


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, which indicates a multiline field or a stray quote."""
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line starts a record with a quoted field that continues on the next line."""
    return line.rlike(_UNTERMINATED_RECORD_PATTERN)


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def cast_field(field: Column, type_name: str) -> Column:
    """Cast a field to string, bigint, double or date; null if it is empty or invalid."""
    if type_name == "string":
        return when(field != "", field)
    if type_name not in VALUE_PATTERNS:
        raise ValueError(f"CSV columns of type {type_name} are not supported")
    return when(field.rlike(VALUE_PATTERNS[type_name]), field.try_cast(type_name))


def infer_field_type(field: Column) -> Column:
    """Return the name of the first type that a non-empty field can be cast to."""
    # Numbers and dates start with a character that sorts before ":", so other text skips the casts.
    inferred_type = when(field >= ":", "string")
    for type_name in VALUE_PATTERNS:
        inferred_type = inferred_type.when(
            cast_field(field, type_name).isNotNull(), type_name
        )
    return inferred_type.otherwise("string")
