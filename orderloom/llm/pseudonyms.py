"""Format-preserving pseudonymization of PII in text, using only DataFrame operations.

A keyed permutation replaces each value that passes validation with another valid value of the same PII
type and format. Equal values therefore get the same pseudonym across documents regardless of punctuation,
distinct values never collide, and the key alone is enough to reverse the mapping. No lookup table or
shuffle is needed. Values that fail validation are left unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from orderloom.llm.columns import bind_once, make_unique_column_name
from orderloom.llm.feistel import permute_digits
from orderloom.llm.personal_data import PII_TYPES, PiiType

# Do not match inside a longer word, decimal number or version number. A time of day may follow a date.
_VALUE_START = r"(?<![0-9A-Za-z])(?<!\d\.)"
_VALUE_END = r"(?!(?!T\d\d:\d\d)[0-9A-Za-z]|\.\d)"


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add or overwrite the ``n_pseudonyms`` column.

    All rows and other columns are preserved. Null text stays null and gets a count of 0. A hash of ``key``
    appears in the query plan, so Spark's event logs are as sensitive as the key itself.
    """
    return _rewrite_pii(docs, key, kinds, backwards=False)


def reveal(
    docs: DataFrame, key: str, kinds: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Restore the values replaced by ``pseudonymize``.

    Dates are restored to the same day, but the format may change if the pseudonym matches two formats:
    zero padding may differ, the month may be spelled out in full, or the month may precede the day.
    """
    return _rewrite_pii(docs, key, kinds, backwards=True)


def _rewrite_pii(
    docs: DataFrame, key: str, kinds: Sequence[PiiType], backwards: bool
) -> DataFrame:
    if not key or not kinds:
        raise ValueError("pseudonyms need a key and at least one kind of data")
    secret = lit(hashlib.sha256(key.encode()).hexdigest())
    pattern = (
        f"{_VALUE_START}(?:{'|'.join(kind.pattern for kind in kinds)}){_VALUE_END}"
    )

    def rewrite_value(value: Column) -> Column:
        """Return the replacement for ``value``, or null if it is not valid for any PII type."""

        def permute_and_format(parsed: Column) -> Column:
            digits = permute_digits(
                parsed["digits"], parsed["radices"], secret, parsed["kind"], backwards
            )
            return bind_once(
                when(parsed.isNotNull(), digits),
                lambda permuted: coalesce(
                    *(
                        when(parsed["kind"] == kind.name, kind.write(value, permuted))
                        for kind in kinds
                    )
                ),
            )

        return bind_once(
            coalesce(*(_parse_pii_value(kind, value) for kind in kinds)),
            permute_and_format,
        )

    matches_col = make_unique_column_name(docs, "_found")
    pseudonyms_col = make_unique_column_name(docs, "_pseudonyms")
    # Every PII value contains a digit or an @. Prefiltering on that is much cheaper than running the full pattern.
    matches = when(
        col("text").rlike("[0-9@]"), regexp_extract_all("text", lit(pattern), 0)
    )
    n_pseudonyms = zeroifnull(array_size(array_compact(pseudonyms_col))).cast("long")
    replacements = zip_with(
        pseudonyms_col, matches_col, lambda new, old: coalesce(new, old)
    )
    segments = zip_with(
        split("text", pattern),
        replacements,
        lambda prefix, value: concat_ws("", prefix, value),
    )
    text = when(n_pseudonyms > 0, array_join(segments, "")).otherwise(col("text"))
    return (
        docs.withColumn(matches_col, matches)
        .withColumn(pseudonyms_col, transform(matches_col, rewrite_value))
        .withColumns({"text": text, "n_pseudonyms": n_pseudonyms})
        .drop(matches_col, pseudonyms_col)
    )


def _parse_pii_value(kind: PiiType, value: Column) -> Column:
    parsed = struct(
        lit(kind.name).alias("kind"),
        kind.digits(value).cast("array<long>").alias("digits"),
        kind.radices(value).cast("array<long>").alias("radices"),
    )
    return when(
        value.rlike(f"^(?:{kind.pattern})$"), when(kind.is_valid(value), parsed)
    )
