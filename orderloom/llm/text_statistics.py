"""Per-document word, symbol and repetition counts, computed with column expressions that need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.columns import bind_once

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for ``text``. All counts are 0 for null text.

    ``n_words``         words, delimited by ASCII whitespace
    ``word_chars``      code points in words
    ``n_symbols``       occurrences of the characters ``#*$%&|<>``
    ``n_lines``         non-blank lines
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a word trigram that occurs more than once
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        *passthrough_cols,
        regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0).alias("_words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias(
            "_lines"
        ),
        regexp_count(text, lit(_SYMBOL)).alias("_n_symbols"),
    )
    counts = {
        "n_words": size("_words"),
        "word_chars": length(concat_ws("", "_words")),
        "n_symbols": col("_n_symbols"),
        "n_lines": size("_lines"),
        "n_dup_lines": size("_lines") - size(array_distinct("_lines")),
        "n_repeat_words": when(
            size("_words") > _WINDOW_WORDS, _count_repeated_words(col("_words"))
        ).otherwise(0),
    }
    return tokenized.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting the n-grams by a 64-bit hash makes duplicates adjacent, so this is O(n log n) for any text.
    """

    def hash_ngram(start: Column) -> Column:
        digest = xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS)))
        return struct(digest.alias("hash"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    ngrams = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), hash_ngram)
    return bind_once(
        bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
