"""Tests for pseudonymization, checked with independent format validators. All keys and PII are synthetic."""

import ipaddress
import itertools
import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, lit

from orderloom.llm import queries
from orderloom.llm.feistel import permute_digits
from orderloom.llm.personal_data import Date
from orderloom.llm.pseudonyms import pseudonymize, reveal
from orderloom.llm.settings import PSEUDONYM_KEY_SETTING
from orderloom.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, table

KEY = "made-up key"


def rewrite_texts(transform, spark, texts, key: str = KEY) -> list[str]:
    return [row["text"] for row in records(transform(documents(spark, texts), key))]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(card: str) -> bool:
    digits = re.findall(r"\d", card)[::-1]
    return (
        sum(
            map(
                int,
                "".join(digits[::2] + [str(2 * int(digit)) for digit in digits[1::2]]),
            )
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    normalized = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def cards(rng):
    template = rng.choice(["4{} {} {} {}", "5{}-{}-{}-{}", "3{}{}{}{}"])
    prefix = template.format(111, *rng.sample(range(1000, 9999), 2), 123)
    return next(
        card
        for check_digit in "0123456789"
        if passes_luhn(card := prefix + check_digit)
    )


def ibans(rng):
    template = rng.choice(["DE{:02d}37040044{}013000", "GB{:02d} WEST 1234 {} 7654 32"])
    number = rng.randrange(1000, 9999)
    return next(
        iban
        for check_digits in range(2, 99)
        if passes_mod_97(iban := template.format(check_digits, number))
    )


def phones(rng):
    templates = [
        "+1 (017) 555-{}",
        "415-555-{}",
        "(415) 555-{}",
        "1-415-555-{}",
        "+44 20 7946 {}",
        "+4930123{}",
    ]
    templates += [
        "+49 (0) 30 123-{}",
        "+44.20.7946.{}",
        "(415) 555 {}",
        "(415)555{}",
        "(415)-555-{}",
    ]
    return rng.choice(templates).format(rng.randrange(1000, 9999))


def dates(rng):
    day = date(1900, 1, 1) + timedelta(
        rng.choice([0, 73048, *rng.sample(range(73049), 30)])
    )
    return day.strftime(rng.choice(["%Y-%m-%d", "%Y/%m/%d"]))


PII_TYPES = {
    "card": (cards, passes_luhn),
    "iban": (ibans, passes_mod_97),
    "phone": (phones, re.compile(r"\+1|\+44|\+49|[\d(]").match),
    "date": (
        dates,
        lambda text: 1900 <= date.fromisoformat(text.replace("/", "-")).year <= 2099,
    ),
    "ip": (
        lambda rng: str(ipaddress.IPv4Address(rng.getrandbits(32))),
        ipaddress.IPv4Address,
    ),
    "email": (
        lambda rng: f"Ann.Lee+{rng.randrange(999)}@mail-2.example.org",
        lambda text: text.endswith(".org"),
    ),
    "ssn": (
        lambda rng: f"{rng.choice([1, 665, 667, 899]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}",
        re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
    ),
}


def test_feistel_network_is_a_permutation_that_depends_on_key_and_tweak(spark):
    domain = [
        list(digits)
        for digits in itertools.product(
            range(3), range(10), range(1), range(7), range(2)
        )
    ]
    df = table(spark, "doc_id int, digits array<int>", enumerate(domain))

    def permute(digits, key="k", tweak="t", inverse=False):
        return permute_digits(
            digits, lit([3, 10, 1, 7, 2]), lit(key), lit(tweak), inverse
        )

    digits = col("digits")
    round_trip = permute(permute(digits), inverse=True)
    permuted_df = df.select(
        permute(digits),
        permute(digits, key="x"),
        permute(digits, tweak="x"),
        round_trip,
    )
    baseline, with_other_key, with_other_tweak, restored = map(
        list, zip(*permuted_df.collect(), strict=True)
    )
    assert sorted(baseline) == sorted(with_other_key) == restored == domain
    for other in (domain, with_other_key, with_other_tweak):
        assert sum(a == b for a, b in zip(baseline, other, strict=True)) < 8


def test_pseudonyms_are_valid_unique_format_preserving_and_reversible(spark):
    rng = random.Random(1)
    values = sorted(
        {
            (pii_type, generate(rng))
            for pii_type, (generate, _) in PII_TYPES.items()
            for _ in range(150)
        }
    )
    texts = [f"See ({value}), or not." for _, value in values]
    pseudonymized = rewrite_texts(pseudonymize, spark, texts)
    assert len(set(pseudonymized)) == len(texts)
    for (pii_type, value), text, new_text in zip(
        values, texts, pseudonymized, strict=True
    ):
        assert value not in new_text
        assert shape(new_text) == shape(text)
        assert PII_TYPES[pii_type][1](
            re.fullmatch(r"See \((.*)\), or not\.", new_text)[1]
        )
    assert rewrite_texts(reveal, spark, pseudonymized) == texts
    assert not set(pseudonymized) & set(
        rewrite_texts(pseudonymize, spark, texts[:150], "another made-up key")
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d %B %Y", "%B %d, %Y"]
    date_strings = [date(1984, 2, 29).strftime(fmt) for fmt in date_formats]
    numbers = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (415) 555-0132",
        "415.555.0132",
    ]
    pseudonyms = rewrite_texts(
        pseudonymize,
        spark,
        [*date_strings, *numbers, "ann@example.com", "ANN@EXAMPLE.COM!!"],
    )
    assert (
        len(
            {
                datetime.strptime(text, fmt)
                for text, fmt in zip(pseudonyms, date_formats, strict=False)
            }
        )
        == 1
    )
    card, spaced_card, phone, national_phone = (
        re.sub(r"\D", "", text) for text in pseudonyms[5:9]
    )
    assert (card, phone) == (spaced_card, "1" + national_phone)
    assert pseudonyms[9].upper() + "!!" == pseudonyms[10]
    assert Date.RADICES[0] * Date.RADICES[1] == (Date.LAST - Date.FIRST).days + 1


def test_day_first_dates_abbreviated_months_and_timestamps_map_to_same_date(spark):
    date_formats = [
        "%Y-%m-%d",
        "%Y-%m-%dT10:30:00Z",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d %b %Y",
        "%d-%b-%Y",
        "%b %d, %Y",
    ]

    def parse_date(text: str) -> date:
        for fmt in [*date_formats, "%d %B %Y", "%B %d, %Y"]:
            with suppress(ValueError):
                return datetime.strptime(text, fmt).date()
        raise ValueError(f"{text} is no date")

    def format_date_variants(day: date) -> list[str]:
        unpadded = f"{day.day}/{day.month}/{day.year}"
        return [*map(day.strftime, date_formats), unpadded]

    days = [date(1960 + n, 1 + n % 12, 13 + n % 16) for n in range(40)]
    texts = ["; ".join(format_date_variants(day)) for day in days]
    pseudonymized = rewrite_texts(pseudonymize, spark, texts)
    for day, new_text, restored in zip(
        days, pseudonymized, rewrite_texts(reveal, spark, pseudonymized), strict=True
    ):
        (pseudonym,) = set(map(parse_date, new_text.split("; ")))
        assert pseudonym != day
        assert set(map(parse_date, restored.split("; "))) == {day}


def test_adjacent_values_are_pseudonymized_independently(spark):
    values = ["+1 (415) 555-0132", "4111111111111111", "83.188.22.77"]
    values += ["ann.42@example.com", "1984-02-29", "078-05-1120", "+44 20 7946 0958"]
    values += ["4111 1111 1111 1111", "2024"]
    pairs = list(itertools.product(range(len(values)), repeat=2))
    pseudonyms = rewrite_texts(
        pseudonymize, spark, [*values, *(f"{values[a]} {values[b]}" for a, b in pairs)]
    )
    assert pseudonyms[len(values) :] == [
        f"{pseudonyms[a]} {pseudonyms[b]}" for a, b in pairs
    ]


def test_invalid_and_non_pii_values_are_unchanged(spark):
    invalid = [
        "4111111111111112",
        "DE00370400440532013000",
        "666-12-3456",
        "2023-02-29",
        "1850-01-01",
        "13/13/2020",
    ]
    invalid += ["256.1.1.1", "01.2.3.4"]
    non_pii = [
        "1.2.3.4.5",
        "v1.2.3.4",
        "3.4111111111111111",
        "Version 2.0.",
        "a@b",
        "+1 2 34",
        "+48.858093",
    ]
    texts = [*EDGE_CASE_TEXTS, *invalid, *non_pii]
    rows = records(pseudonymize(documents(spark, texts), KEY))
    assert [(row["text"], row["n_pseudonyms"]) for row in rows] == [
        (text, 0) for text in texts
    ]


def test_handles_long_texts_duplicates_conflicting_columns_and_empty_input(spark):
    texts = ["call 415-555-0132 now. " * 3000, "9" * 300_000, "a." * 100_000 + "@"]
    docs = with_conflicting_columns(
        documents(spark, texts), "_found", "_pseudonyms", "n_pseudonyms"
    )
    rows = records(pseudonymize(docs.union(docs), KEY))
    assert rows[::2] == rows[1::2]
    assert [(row["n_pseudonyms"], row["_found"]) for row in rows[::2]] == [
        (3000, "mine"),
        (0, "mine"),
        (0, "mine"),
    ]
    assert rows[0]["text"] == rows[0]["text"][:23] * 3000 != texts[0]
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_query_pseudonymizes_contact_details_without_python_udfs_or_shuffle(
    spark, data_dirs
):
    with temporary_settings(spark, {PSEUDONYM_KEY_SETTING: KEY}):
        result_df = queries.pseudonymized_documents(spark, data_dirs["sample"])
    contact_pattern = re.compile(r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+")
    for row, doc in zip(
        records(result_df),
        read_sorted_rows(data_dirs["sample"], "documents"),
        strict=True,
    ):
        assert shape(row["text"]) == shape(doc["text"])
        assert not any(
            value in row["text"] for value in contact_pattern.findall(doc["text"])
        )
        assert (row["text"] == doc["text"]) == (row["n_pseudonyms"] == 0)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result_df))
