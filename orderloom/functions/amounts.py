"""Parsing, validation and aggregation of monetary amounts."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, substring, when, zeroifnull

from orderloom.functions.columns import ColumnOrName, as_column

# Digits with optional sign, decimal point and exponent, or signed infinity, or NaN; allows surrounding whitespace.
NUMBER_PATTERN = r"\A\s*+(?:[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))|(?i:nan))\s*+\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, returning null for invalid input ('N/A', '12,90', '$ 12.90'). Never raises.

    A plain cast would also accept '-NaN' and control characters around a number. The regex rejects these
    but is slower than the cast, so it is skipped for unpadded strings that start with a digit.
    """
    text = as_column(text).cast("string")
    can_skip_regex = substring(text, 1, 1).between("0", "9") & (
        substring(text, -1, 1) > " "
    )
    return when(can_skip_regex | text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_number(amount: ColumnOrName) -> Column:
    """Return true for any number, including infinities, and false for NaN, which Spark sorts above infinity."""
    return as_column(amount) <= inf


def is_finite(amount: ColumnOrName) -> Column:
    """Return true for finite numbers and false for NaN and infinities."""
    return F.abs(amount) < inf


def to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places, with the same result as ``round(amount, 2)``.

    Spark's ``round`` converts through a decimal string, which has a noticeable per-row cost, so it is used
    only for amounts that are very large or nearly halfway between two cents.
    """
    amount = as_column(amount)
    cents = rint(amount * 100)
    use_fast_path = (F.abs(amount) < 1e9) & (F.abs(amount * 100 - cents) < 0.499)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, cents / 100 + 0.0).otherwise(F.round(amount, 2))


def line_total(price: ColumnOrName, freight: ColumnOrName) -> Column:
    """Return price plus freight rounded to two decimal places, treating nulls as zero."""
    return to_cents(coalesce(price, lit(0.0)) + coalesce(freight, lit(0.0)))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts and round to two decimal places. Infinities and NaN propagate; null if there are no values."""
    return F.round(F.sum(amount), 2)


def sum_finite_money(amount: ColumnOrName) -> Column:
    """Sum the finite amounts and round to two decimal places; zero if there are none."""
    return zeroifnull(sum_money(when(is_finite(amount), as_column(amount))))
