"""Tests for the number, flag, text, date and ratio functions, and for header matching."""

import datetime
import random
import re
import string
import sys
import unicodedata
from decimal import ROUND_DOWN, ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, IntegerType

from churnhouse.functions import dates, flags, numbers, ratios, text
from churnhouse.sources.layouts import LAYOUTS
from tests.support import create_dataframe, values

_HIGH_PRECISION_CONTEXT = Context(prec=2000)


def evaluate(spark, inputs, column_fn, data_type="string"):
    df = create_dataframe(spark, [(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def random_numbers():
    choose = random.Random(7).choice
    digits = [
        "",
        "0",
        "00",
        "4",
        "5",
        "12",
        "995",
        "994999",
        "9" * 8,
        "9" * 31,
        "2147483647",
        "2147483648",
    ]
    parts = [["", "", " ", "\xa0", "x"], ["", "", "+", "-"], digits, ["", "."], digits]
    parts += [
        ["", "", "", "e", "e0", "E+2", "e-3", "e-31", "e50", "e-007"],
        ["", "", "\n", "d"],
    ]
    return ["".join(map(choose, parts)) for _ in range(5000)]


def reference_decimal(raw, places, rounding=ROUND_HALF_UP):
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        raw.strip(string.whitespace),
    ):
        return None
    return Decimal(raw.strip(string.whitespace)).quantize(
        Decimal(1).scaleb(-places), rounding, _HIGH_PRECISION_CONTEXT
    )


@pytest.mark.parametrize(
    ("target", "places", "rounding", "limit"),
    [
        (DecimalType(10, 2), 2, ROUND_HALF_UP, 10**8),
        (IntegerType(), 0, ROUND_DOWN, 2**31),
    ],
)
def test_parse_measure_matches_decimal_reference(
    spark, target, places, rounding, limit
):
    inputs = random_numbers()
    reference_values = [
        max(reference_decimal(raw, places, rounding) or 0, 0) for raw in inputs
    ]
    parsed = evaluate(spark, inputs, lambda raw: numbers.parse_measure(raw, target))
    overflows = evaluate(
        spark, inputs, lambda raw: numbers.measure_overflows(raw, target)
    )
    assert parsed == [value if value < limit else None for value in reference_values]
    assert overflows == [value >= limit for value in reference_values]


@pytest.mark.parametrize(
    ("target", "places", "lowest", "highest"),
    [
        (DecimalType(5, 2), 2, Decimal("-999.99"), Decimal("999.99")),
        (IntegerType(), 0, -(2**31), 2**31 - 1),
    ],
)
def test_parse_clamped_matches_decimal_reference(
    spark, target, places, lowest, highest
):
    inputs = random_numbers()
    rounded = [reference_decimal(raw, places) for raw in inputs]
    expected = [
        None if value is None else min(max(value, lowest), highest) for value in rounded
    ]
    assert (
        evaluate(spark, inputs, lambda raw: numbers.parse_clamped(raw, target))
        == expected
    )


def test_handles_malformed_numbers_and_extreme_exponents(spark):
    charge_type = DecimalType(10, 2)
    zero_cases = [
        None,
        "NaN",
        "inf",
        "1,200",
        "\N{FULLWIDTH DIGIT FOUR}",
        "1e-999999999",
        "0e999999999999",
        "-1e999999999",
    ]
    zero_cases += ["12.5\N{IDEOGRAPHIC SPACE}", "\N{NO-BREAK SPACE}3"]
    assert evaluate(
        spark, zero_cases, lambda raw: numbers.parse_measure(raw, charge_type)
    ) == [0] * len(zero_cases)
    overflow_cases = [None, "1e999999999", "1e99999999999"]
    assert evaluate(
        spark, overflow_cases, lambda raw: numbers.measure_overflows(raw, charge_type)
    ) == [False, True, True]
    assert evaluate(
        spark, ["-0", "-0.0e5", "-1e-999999", "-x"], numbers.is_negative
    ) == [False, False, True, False]


def test_churn_flag_and_yes_no_code_accept_different_values(spark):
    inputs = [
        "Yes",
        "TRUE",
        "1",
        " yes\xa0",
        "Churned",
        "Y",
        "n",
        "False",
        "1.0",
        "yes\n",
        "yes no",
        None,
    ]
    assert evaluate(spark, inputs, flags.churn_flag) == [
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
    ]
    assert evaluate(spark, inputs, flags.yes_no_code) == [
        1,
        1,
        1,
        None,
        None,
        1,
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_strip_removes_only_unicode_whitespace(spark):
    separators = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    ]
    whitespace = "".join(separators) + "\t\n\v\f\r\x85"
    inputs = [
        f"{whitespace}a\n b{whitespace}",
        whitespace,
        "\N{ZERO WIDTH SPACE}a\x00",
        " \N{GRINNING FACE} ",
        None,
    ]
    assert evaluate(spark, inputs, text.strip) == [
        "a\n b",
        "",
        inputs[2],
        "\N{GRINNING FACE}",
        None,
    ]
    assert evaluate(spark, inputs, text.is_blank) == [False, True, False, False, None]


def test_accent_folding_preserves_other_letters_and_spaces(spark):
    inputs = ["Éa ", "E\N{COMBINING ACUTE ACCENT}A ", "Søß", "", None]
    assert evaluate(spark, inputs, text.fold_accents) == ["ea ", "ea ", "søß", "", None]


def test_date_keys_round_trip(spark):
    days = [
        datetime.date(2024, 2, 29),
        datetime.date(9999, 12, 31),
        datetime.date(1900, 1, 1),
    ]
    keys = evaluate(spark, days, dates.date_key, "date")
    assert keys == [20240229, 99991231, 19000101] == list(map(dates.key_of_day, days))
    assert evaluate(spark, keys, dates.date_of_key, "bigint") == days


def test_row_is_late_from_start_of_second_day_after_load_date(spark):
    arrival_times = [
        datetime.datetime(2024, 2, 1, 23, 59, 59, 999999),
        datetime.datetime(2024, 2, 2),
    ]
    load_date = lit(datetime.date(2024, 1, 31))
    assert evaluate(
        spark, arrival_times, lambda ts: dates.is_late(ts, load_date), "timestamp_ntz"
    ) == [False, True]


def test_percent_avoids_double_rounding(spark):
    pairs = [(23, 160), (-23, 160), (1, 0), (2, 3), (14_374_999_999_999, 10**14)]
    rates_df = create_dataframe(spark, pairs, "part bigint, whole bigint").select(
        ratios.percent(col("part"), col("whole"))
    )
    expected = [
        Fraction("14.38"),
        Fraction("-14.38"),
        None,
        Fraction("66.67"),
        Fraction("14.37"),
    ]
    assert [row[0] for row in rates_df.collect()] == expected


def test_boundary_value_falls_in_upper_band(spark):
    df = create_dataframe(spark, [(11,), (12,), (48,)], "tenure int")
    assert values(
        df.withColumn("band", ratios.band("tenure", (12, 24, 48))), "band"
    ) == [0, 1, 3]


@pytest.mark.parametrize(
    ("headers", "found"),
    [
        (["Churn", "Churn Label"], {"churn_label": 2}),
        (
            ["Churn Label", "Churn", "Id", "customer_id"],
            {"churn_label": 1, "customer_id": 4},
        ),
        (["Total Charges", "totalcharges", "total_charges"], {"total_charges": 2}),
        (
            ["\tPhone Service\xa0", "PhoneService", "Tenure-Months"],
            {"phone_service": 1},
        ),
        ([], {}),
    ],
)
def test_header_matching_is_consistent_between_python_and_spark(spark, headers, found):
    layout = LAYOUTS["core"]
    expected = {name: found.get(name) for name in layout.columns}
    assert layout.match(headers) == expected
    sheet_df = create_dataframe(spark, [(headers,)], "headers array<string>")
    assert sheet_df.select(layout.positions).first()[0] == list(expected.values())
