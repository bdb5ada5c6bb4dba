"""Check column functions against hand-computed expected values. The malformed inputs are synthetic."""

import csv
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import transform

from orderloom.functions import amounts, csv_fields, places, times
from tests.support import collect_sorted_rows, table


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    values = list(values)
    indexed_df = table(spark, f"n int, value {data_type}", enumerate(values))
    return {
        values[i]: result
        for i, result in collect_sorted_rows(indexed_df.select("n", column_fn("value")))
    }


def test_parse_amount_returns_double_or_null(spark):
    expected = {
        "10.5": 10.5,
        " 7.50\t": 7.5,
        "-3": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
    }
    expected |= {"Infinity": math.inf, "-INF": -math.inf, "1e999": math.inf}
    expected |= dict.fromkeys(
        [
            "N/A",
            "",
            " ",
            "12,90",
            "$ 12.90",
            "1 0",
            "1e",
            ".",
            "-NaN",
            "１２",
            "1\x00",
            None,
        ]
    )
    assert evaluate(spark, amounts.parse_amount, expected) == expected
    assert all(
        map(
            math.isnan, evaluate(spark, amounts.parse_amount, ["NaN", " nan "]).values()
        )
    )


def test_infinities_are_numbers_but_not_finite(spark):
    values = [0.0, -math.inf, math.inf, math.nan, None]
    assert list(evaluate(spark, amounts.is_number, values, "double").values()) == [
        True,
        True,
        True,
        False,
        None,
    ]
    assert list(evaluate(spark, amounts.is_finite, values, "double").values()) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_to_cents_rounds_decimal_representation_half_away_from_zero(spark):
    rng = Random(1)
    values = [
        1.005,
        -1.005,
        2.675,
        0.285,
        -0.001,
        0.1 + 0.2,
        999_999_999.995,
        1e15 + 0.125,
    ]
    values += [
        rng.randint(-(10**digits), 10**digits) / 1000
        for digits in range(2, 15)
        for _ in range(200)
    ]
    expected = {
        value: float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    }
    rounded = evaluate(spark, amounts.to_cents, values, "double")
    assert rounded == expected
    assert str(rounded[-0.001]) == "0.0"


def test_line_total_treats_null_amounts_as_zero(spark):
    rows = [
        (1, 10.0, 5.0),
        (2, None, 2.5),
        (3, None, None),
        (4, math.inf, 1.0),
        (5, math.inf, -math.inf),
    ]
    lines_df = table(spark, "n int, price double, freight double", rows)
    totals = [
        str(total)
        for _, total in collect_sorted_rows(
            lines_df.select("n", amounts.line_total("price", "freight"))
        )
    ]
    assert totals == ["15.0", "2.5", "0.0", "inf", "nan"]


def test_parse_time_returns_utc_timestamp_or_null(spark):
    expected = {
        "2024-03-05 07:08:09": datetime(2024, 3, 5, 7, 8, 9),
        " 2024-3-5 7:8:9\n": datetime(2024, 3, 5, 7, 8, 9),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-05T07:08:09.1234569Z": datetime(2024, 3, 5, 7, 8, 9, 123456),
        "2024-12-31T23:00:00-03:00": datetime(2025, 1, 1, 2),
        "2024-03-05 07:08:09+00": datetime(2024, 3, 5, 7, 8, 9),
    }
    expected |= dict.fromkeys(
        ["", "now", "today", "12:00:00", "20240305", "05/03/2024", "2023-02-29", None]
    )
    expected |= dict.fromkeys(
        ["202401", "2024-13-01", "0000-00-00 00:00:00", "2024-03-05 25:00:00"]
    )
    assert evaluate(spark, times.parse_time, expected) == expected


def test_csv_parsing_matches_standard_library(spark):
    lines = [
        "a,b,c",
        "a,,",
        ",",
        " a , b ",
        '"a,b",c',
        'a,"",""',
        '"say ""hi"", then go",x',
        '"007",é,',
        "\t",
    ]
    expected = {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }

    def parse_fields(line):
        return transform(csv_fields.split_fields(line), csv_fields.field_value)

    assert evaluate(spark, parse_fields, lines) == expected


def test_city_key_normalizes_accents_case_unicode_form_and_whitespace(spark):
    expected = dict.fromkeys(
        ["São Bento", "sa\u0303o bento", " SAO \t bento "], "sao bento"
    )
    expected |= {
        "sao bentu": "sao bentu",
        "Øster ²": "øster ²",
        " ": "",
        "": "",
        None: None,
    }
    assert evaluate(spark, places.city_key, expected) == expected


def test_parses_address_components(spark):
    expected_segments = {
        "porto alto, centro": ["porto alto", "centro"],
        "porto alto - portão 2": ["porto alto", "portão 2"],
        "mar-alto": ["mar-alto"],
    }
    expected_states = {
        " qo ": "QO",
        "QO": "QO",
        "não informado": None,
        "": None,
        None: None,
    }
    expected_regions = {"01006": 1, "1006": 1, "25230": 25, "x": None}
    assert evaluate(spark, places.segments, expected_segments) == expected_segments
    assert evaluate(spark, places.state_code, expected_states) == expected_states
    assert evaluate(spark, places.zip_region, expected_regions) == expected_regions
