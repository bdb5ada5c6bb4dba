"""Normalize customer-entered place names and postal codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
    try_reflect,
    upper,
)

from orderloom.functions.columns import ColumnOrName, as_column

# Commas, slashes, semicolons, brackets and dashes after whitespace separate the city from a district or note.
_SEPARATOR_PATTERN = r"[,/;()\[\]]|\s[-–]"


def city_key(city: ColumnOrName) -> Column:
    """Build a matching key by stripping accents and normalizing case, Unicode form and whitespace."""
    # Spark has no Unicode decomposition function, but it bundles the ICU library. Nulls propagate.
    decomposed = try_reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), city, lit(False)
    )
    return tidy_spaces(lower(regexp_replace(decomposed, r"\p{Mn}", "")))


def tidy_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def segments(city: ColumnOrName) -> Column:
    """['porto alto', 'centro'] for 'porto alto, centro' and for 'porto alto - centro'."""
    return transform(split(city, _SEPARATOR_PATTERN), tidy_spaces)


def state_code(state: ColumnOrName) -> Column:
    """Return the uppercase two-letter state code, or null for any other input."""
    return nullif(upper(regexp_extract(state, r"\A\s*([A-Za-z]{2})\s*\z", 1)), lit(""))


def parse_zip_prefix(zip_prefix: ColumnOrName) -> Column:
    """Parse the zip prefix as an integer, so missing leading zeros do not affect matching."""
    return as_column(zip_prefix).try_cast("int")


def zip_region(zip_prefix: ColumnOrName) -> Column:
    """Return the first two digits of the five-digit zip prefix as a number."""
    return floor(parse_zip_prefix(zip_prefix) / 1000)
