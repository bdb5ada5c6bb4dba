"""Parse CSV records stored in a string column.

``from_csv`` requires one schema for all rows and does not expose a line's field count. These functions
support headers that vary by row and any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from orderloom.functions.columns import ColumnOrName, as_column

# Matches one field and its trailing comma. A field is either double-quoted (inner quotes doubled) or has no commas.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_blank(line: ColumnOrName) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into raw fields, preserving quotes and empty fields, including trailing ones."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def field_value(field: ColumnOrName) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    field = as_column(field)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def parse_leading_fields(line: ColumnOrName, n_fields: int) -> Column:
    """Return an array starting with the line's first ``n_fields`` fields, unquoted; empty fields are '' or null."""
    line = as_column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    unquoted = transform(F.slice(fields, 1, n_fields), field_value)
    return when(line.contains('"'), unquoted).otherwise(split(line, ",", n_fields + 1))


def parse_header(header: ColumnOrName) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_fields(header), field_value)
