"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  It's   two\n\n\nlines , isn't it?  \n \n",
    "no break   and  wide　 spaces\u0085   here",
    "é ́ ΟΔΟΣ İ ß 日本語のテキスト 👩‍👩‍👧 \x00 �",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c",
    "x" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "di",
        "en",
        "fu",
        "ga",
        "ho",
        "is",
        "jo",
        "ka",
        "lum",
        "mé",
        "no",
        "or",
        "pi",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts, lang: str | None = "en", source: str | None = "web"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, source, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in column_names})


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or ["doc_id"]])
        .to_pylist()
    )


def read_sorted_rows(data_dir: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
