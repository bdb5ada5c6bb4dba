"""PII types supported by pseudonymization, and how each is detected, validated and encoded as digits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    forall,
    format_string,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    try_to_timestamp,
    when,
    zip_with,
)

from orderloom.llm.columns import bind_once

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_ABOVE_TWELVE = r"(?:1[3-9]|[23]\d)"


class PiiType(ABC):
    """Base class for PII types. For a given format, valid values map one-to-one to their ``digits``.

    ``pattern`` is a Java regular expression. Its matches must have bounded length and contain a digit or an @.
    """

    name: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    @abstractmethod
    def digits(self, value: Column) -> Column:
        """Encode the identifying part of a valid value as an array of integers."""

    def radices(self, value: Column) -> Column:
        """Return the radix (number of possible values) of each digit."""
        return array_repeat(lit(10), size(self.digits(value)))

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Build a value from ``digits`` in the same format as ``value``."""


class Card(PiiType):
    """Payment card numbers that pass the Luhn check. Preserves the first two digits, which identify the network."""

    name = "card"
    # The lookahead avoids matching a preceding year as the first digit group.
    pattern = r"\d{13,19}|(?!19|20)\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

    def is_valid(self, value):
        return _luhn_sum(_extract_digits(value)) % 10 == 0

    def digits(self, value):
        return F.slice(_extract_digits(value), 3, size(_extract_digits(value)) - 3)

    def write(self, value, digits):
        with_zero_checksum = concat(
            F.slice(_extract_digits(value), 1, 2), digits, array(lit(0))
        )
        return _replace_trailing_digits(
            value, array_append(digits, pmod(-_luhn_sum(with_zero_checksum), 10))
        )


class Iban(PiiType):
    """IBANs that pass the mod-97 check. Preserves the country code and all other letters."""

    name = "iban"
    pattern = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"

    def is_valid(self, value):
        return (self._remainder(value) == 1) & substring(value, 3, 2).between(
            "02", "98"
        )

    def digits(self, value):
        return _extract_digits(substr(value, lit(5)))

    def write(self, value, digits):
        with_zero_checksum = overlay(
            _replace_trailing_digits(value, digits), lit("00"), 3
        )
        return bind_once(
            with_zero_checksum,
            lambda iban: overlay(
                iban, format_string("%02d", 98 - self._remainder(iban)), 3
            ),
        )

    @staticmethod
    def _remainder(iban: Column) -> Column:
        rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
        char_values = transform(
            split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
        )
        return aggregate(
            char_values,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )


class SocialSecurityNumber(PiiType):
    """US Social Security numbers with an area of 001 to 899 (except 666) and a nonzero group and serial."""

    name = "ssn"
    pattern = r"\d{3}-\d{2}-\d{4}"

    def is_valid(self, value):
        return value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)")

    def digits(self, value):
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value):
        return lit([898, 99, 9999])

    def write(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Phone(PiiType):
    """North American and international (8 to 15 digits) phone numbers. Preserves the country prefix (+1, +7, +44)."""

    name = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[.-])\d{4}"
        # Match any number after a plus sign, unless it is a decimal or the match would end inside the next value.
        r"|\+(?!\d{1,15}+\.\d{1,15}+(?!\.\d))\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?![-/]\d)"
    )

    def digits(self, value):
        national_number = regexp_replace(
            value, r"^(?:\+[17]|\+\d\D*\d|1(?=(?:\D*\d){10}$))", ""
        )
        return _extract_digits(national_number)

    def write(self, value, digits):
        return _replace_trailing_digits(value, digits)


class IpAddress(PiiType):
    """IPv4 addresses. Preserves the number of digits in each octet."""

    name = "ip"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    def is_valid(self, value):
        return forall(
            split(value, r"\."),
            lambda octet: (octet.cast("int") < 256) & ~octet.rlike("^0."),
        )

    def digits(self, value):
        return zip_with(
            split(value, r"\."),
            self._least(value),
            lambda octet, minimum: octet.cast("int") - minimum,
        )

    def radices(self, value):
        return self._by_width(value, [10, 90, 156])

    def write(self, value, digits):
        octets = zip_with(
            digits,
            self._least(value),
            lambda digit, minimum: (digit + minimum).cast("string"),
        )
        return array_join(octets, ".")

    def _least(self, value: Column) -> Column:
        return self._by_width(value, [0, 10, 100])

    @staticmethod
    def _by_width(value: Column, lookup: list[int]) -> Column:
        return transform(
            split(value, r"\."), lambda octet: lit(lookup)[length(octet) - 1]
        )


class Date(PiiType):
    """Calendar dates from 1900 to 2099. A date maps to the same pseudonym in every format.

    Slash-separated dates are parsed month first, unless the first number is above 12. Pseudonyms are
    formatted by the same rule so that they parse back to the intended date.
    """

    # (regex, Spark datetime format) pairs. The first match takes precedence.
    LAYOUTS = (
        (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
        (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
        (rf"{_ABOVE_TWELVE}/\d\d/\d{{4}}", "dd/MM/yyyy"),
        (rf"{_ABOVE_TWELVE}/\d/\d{{4}}", "d/M/yyyy"),
        (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
        (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
        (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
        (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
        (rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
        (rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
        (rf"\d\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
        (rf"\d\d-{_SHORT_MONTH}-\d{{4}}", "dd-MMM-yyyy"),
        (rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "MMM d, yyyy"),
    )
    FIRST, LAST = date(1900, 1, 1), date(2099, 12, 31)
    # The product of the radices equals the number of days from FIRST to LAST, inclusive.
    RADICES = (17, 4297)

    name = "date"
    pattern = "|".join(regex for regex, _ in LAYOUTS)

    def is_valid(self, value):
        return self._day(value).between(self.FIRST, self.LAST)

    def digits(self, value):
        day_offset = datediff(self._day(value), lit(self.FIRST))
        return array(floor(day_offset / self.RADICES[1]), day_offset % self.RADICES[1])

    def radices(self, value):
        return lit(list(self.RADICES))

    def write(self, value, digits):
        new_date = date_add(
            lit(self.FIRST), (digits[0] * self.RADICES[1] + digits[1]).cast("int")
        )
        month_first_fmt = regexp_replace(self._layout(value), "^(d+)/(M+)", "$2/$1")
        fmt = when(dayofmonth(new_date) > 12, self._layout(value)).otherwise(
            month_first_fmt
        )
        return call_function("date_format", new_date, fmt)

    def _day(self, value: Column) -> Column:
        return try_to_timestamp(value, self._layout(value)).cast("date")

    def _layout(self, value: Column) -> Column:
        return coalesce(
            *(when(value.rlike(f"^{regex}$"), fmt) for regex, fmt in self.LAYOUTS)
        )


class Email(PiiType):
    """Email addresses. Preserves the top-level domain and each character's class (uppercase, lowercase or digit)."""

    name = "email"
    pattern = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"

    def digits(self, value):
        return transform(
            self._characters(value), lambda char: F.ascii(char) - self._first_code(char)
        )

    def radices(self, value):
        return transform(
            self._characters(value),
            lambda char: when(char.rlike(r"\d"), 10)
            .when(char.rlike("[A-Za-z]"), 26)
            .otherwise(1),
        )

    def write(self, value, digits):
        new_chars = zip_with(
            self._characters(value),
            digits,
            lambda char, digit: F.char(self._first_code(char) + digit),
        )
        return overlay(value, array_join(new_chars, ""), 1)

    @staticmethod
    def _characters(value: Column) -> Column:
        return split(regexp_replace(value, r"\.[^.]*$", ""), "")

    @staticmethod
    def _first_code(char: Column) -> Column:
        range_starts = (
            when(char.between(first, last), ord(first))
            for first, last in ("09", "AZ", "az")
        )
        return coalesce(*range_starts, F.ascii(char))


# When two types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    Email(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Date(),
    IpAddress(),
    Phone(),
)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _replace_trailing_digits(value: Column, digits: Column) -> Column:
    """Replace the trailing digits of ``value`` with ``digits``, leaving all other characters in place."""

    def substitute(new_digits: Column) -> Column:
        prefix = F.slice(
            _extract_digits(value), 1, size(_extract_digits(value)) - size(new_digits)
        )
        parts = zip_with(
            split(value, r"\d"),
            concat(prefix, new_digits),
            lambda sep, n: concat_ws("", sep, n),
        )
        return array_join(parts, "")

    return bind_once(digits, substitute)


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reverse(digits), apply_weight),
        lit(0).cast("long"),
        lambda acc, n: acc + n,
    )
