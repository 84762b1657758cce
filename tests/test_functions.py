"""Test column functions against plain Python reference implementations."""

from __future__ import annotations

import csv
import io
import sys
from contextlib import suppress
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadmart.functions import csv_text, exact, identity, parsing, text, times
from roadmart.models.star import celsius_hundredths
from roadmart.runtime import create_small_dataframe
from tests.made_up import NO_BREAK_SPACE


def evaluate(spark, function, data_type: str, *inputs: list) -> list:
    names = [f"x{index}" for index in range(len(inputs))]
    schema = ", ".join(f"{name} {data_type}" for name in names)
    df = create_small_dataframe(
        spark, schema, [dict(zip(names, values)) for values in zip(*inputs)]
    )
    return [row[0] for row in df.select(function(*map(F.col, names))).collect()]


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, function, data_type, list(cases)))) == cases


def test_coerce_numeric(spark):
    infinity = float("inf")
    valid = {
        ".5": 0.5,
        "2.": 2.0,
        "+7.5E3": 7500.0,
        f"\t-1{NO_BREAK_SPACE}": -1.0,
        "INF": infinity,
    }
    invalid = [
        "1d",
        "1f",
        "0x1p3",
        "1,204",
        "NaN",
        " nan",
        ".",
        "1e",
        "1 2",
        "١٢",
        "1_0",
        "infinit",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        parsing.coerce_numeric,
        valid | {"-Infinity": -infinity} | dict.fromkeys(invalid),
    )


def test_coerce_timestamp(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    valid = {
        "2024-03-10 02:30:00": dst_gap_time,
        " 2024-02-29T00:00:00\n": datetime(2024, 2, 29),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 08:00:00",
        "2024",
        "epoch",
        "2024-01-01 08:00:00Z",
        "2024-01-01 08:00:00.5",
        "0000-01-01 00:00:00",
        "05/03/2024 08:00",
        None,
    ]
    assert_function_outputs(
        spark, parsing.coerce_timestamp, valid | dict.fromkeys(invalid)
    )


def test_clean_text_matches_only_unpadded_null_tokens(spark):
    assert_function_outputs(
        spark,
        text.clean_text,
        {"NA": None, " NA": "NA", "none": "none", "": None, " \t": "", "a  b ": "a  b"},
    )


def test_whitespace_matches_unicode_definition():
    information_separators = set(map(chr, range(0x1C, 0x20)))
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - information_separators


def test_label_formatting(spark):
    assert_function_outputs(
        spark,
        text.title,
        {"on/off écluse's 2nd": "On/Off Écluse'S 2Nd", "北bridge": "北bridge", "": ""},
    )
    assert_function_outputs(
        spark,
        text.readable_label,
        {"test.a.not_null_Id.9f": "not null Id", "a.b": "a", "plain": None},
    )


def test_rounded_ratio_rounds_half_up_exactly(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (1, 4, 7, 20, 80, 2000)
        for numerator in range(-2400, 2400, 5)
    ]
    pairs.append((4 * 10**17 + 2 * 10**11, 4 * 10**12))
    expected = [
        float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, exact.rounded_ratio, "bigint", *zip(*pairs)) == expected
    assert evaluate(spark, exact.rounded_ratio, "bigint", [2300, 1], [80, 0]) == [
        28.8,
        None,
    ]


def test_safe_rate_rounds_half_to_even(spark):
    pairs = [
        (part, total)
        for total in (0, 101, 128, 640, 2_000_000)
        for part in range(min(total, 200) + 1)
    ]
    pairs += [(19_999, 2_000_000), (3 * 10**13, 128 * 10**13)]
    expected = [float(round(Fraction(part, max(total, 1)), 6)) for part, total in pairs]
    assert evaluate(spark, exact.safe_rate, "bigint", *zip(*pairs)) == expected


def test_celsius_hundredths_rounds_half_up_exactly(spark):
    kelvins = [Decimal(thousandths) / 1000 for thousandths in range(0, 330_001, 35)]
    expected = [
        int(((kelvin - Decimal("273.15")) * 100).quantize(1, ROUND_HALF_UP))
        for kelvin in kelvins
    ]
    assert (
        evaluate(spark, celsius_hundredths, "double", list(map(float, kelvins)))
        == expected
    )


def test_time_conversions_handle_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 59),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 1),
    ]
    cases = {timestamp: timestamp.replace(minute=0) for timestamp in timestamps}
    assert_function_outputs(
        spark,
        lambda time: times.hour_start(times.to_epoch_hour(time)),
        cases,
        "timestamp_ntz",
    )
    assert_function_outputs(
        spark,
        times.utc_date,
        {datetime(2024, 3, 1, 0, 30, tzinfo=UTC): date(2024, 3, 1)},
        "timestamp",
    )


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp_ntz_lit(datetime(2024, 1, 1, tzinfo=UTC))


def test_surrogate_key_and_row_fingerprint_null_handling(spark):
    labels = ["clouds", "clouds", "clouds"], ["scattered clouds", None, ""]
    assert evaluate(spark, identity.surrogate_key, "string", *labels)[:2] == [
        "a700edcd8e48f2ec76f783038510e4c5",
        None,
    ]
    assert len(set(evaluate(spark, identity.row_fingerprint, "string", *labels))) == 3


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, rows):
    rows = [*rows, ['"' * 20_000, "a," * 20_000]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate(spark, csv_text.column_names, "string", buffer.getvalue().splitlines())
        == rows
    )


def strictly_parsed(field: str) -> float | None:
    stripped = field.strip(text.WHITE_SPACE)
    if set(stripped) <= set("0123456789+-.eE") or stripped.lower().lstrip("+-") in (
        "inf",
        "infinity",
    ):
        with suppress(ValueError):
            return float(stripped)
    return None


def test_parsing_and_strip_fast_paths_match_reference(spark):
    tokens = [
        "",
        "0",
        "7",
        ".",
        "-",
        "e",
        "d",
        "x",
        "X",
        "p1",
        "1P1",
        "inf",
        "NaN",
        " ",
        "\x01",
        NO_BREAK_SPACE,
        "é",
    ]
    fields = sorted(set(map("".join, product(tokens, repeat=4))))
    assert evaluate(spark, parsing.coerce_numeric, "string", fields) == list(
        map(strictly_parsed, fields)
    )
    assert evaluate(spark, text.strip, "string", fields) == [
        field.strip(text.WHITE_SPACE) for field in fields
    ]


def test_coerce_timestamp_with_custom_format(spark):
    cases = {" 10/03/2024 02:30": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        ["30/02/2024 08:00", "2024", None]
    )
    assert_function_outputs(
        spark, lambda field: parsing.coerce_timestamp(field, "dd/MM/yyyy HH:mm"), cases
    )
