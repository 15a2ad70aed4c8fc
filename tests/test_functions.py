"""Edge case tests for column expressions."""

import itertools
from datetime import date
from fractions import Fraction
from math import nan

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tallyhouse.functions import dates, display, flags, numbers, parsing
from tallyhouse.outcome.features import factor
from tests.support import create_df


def evaluate_expression(
    spark, expression, data_type: str, values, name: str = "x"
) -> list:
    df = create_df(spark, f"{name} {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(
    spark, expression, data_type: str, cases: dict, name: str = "x"
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases, name)))
        == cases
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**12)), max_size=50
    )
)
@example([(201, 200), (-201, 200), (1_005, 1_000), (-1, 1_000), (1, 3)])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    result_df = create_df(spark, "a bigint, b bigint", pairs).select(
        numbers.rounded_ratio("a", "b")
    )
    expected = [
        int(Fraction(100 * a, b) + Fraction(1 if a > 0 else -1, 2)) / 100
        for a, b in pairs
    ]
    assert [row[0] for row in result_df.collect()] == expected


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert_maps(
        spark, numbers.percent(lit(1), "x"), "int", {0: None, None: None, 8: 12.5}
    )


def test_padding_never_truncates_and_renders_null_as_blank(spark):
    cases = {
        None: "          ",
        -0.5: "    $-0.50",
        0.0: "     $0.00",
        2e7: "$20000000.00",
    }
    assert_maps(spark, display.pad_left(display.as_dollars("x"), 10), "double", cases)


def test_cutoff_date_is_in_test_phase(spark):
    cases = {date(2014, 3, 1): "pre", date(2014, 3, 2): "test", None: None}
    assert_maps(spark, dates.phase("x", date(2014, 3, 2)), "date", cases)


def test_age_band_upper_bounds_are_exclusive(spark):
    cases = {14.9: "Child", 15.0: "Twenties", 30.0: "Thirties", 60.0: "Seniors"}
    cases |= dict.fromkeys([nan, None])
    assert_maps(spark, factor("age_band"), "double", cases, name="age")


def test_probability_of_one_half_predicts_class_zero(spark):
    assert_maps(
        spark,
        flags.predicted_class(col("x")),
        "double",
        {0.5: 0, 0.5001: 1, None: None},
    )


def split(spark, lines: list[str]) -> list:
    return evaluate_expression(
        spark,
        transform(parsing.split_csv_line("x"), parsing.field_text),
        "string",
        lines,
    )


def parse_reference_record(line: str) -> list | None:
    """Parse an RFC 4180 record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for char in line.removesuffix("\r"):
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else [field or None for field in fields]


def test_split_csv_line_follows_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a", \r', repeat=n)
    ]
    actual = split(spark, lines)
    assert actual == [parse_reference_record(line) for line in lines]


def test_split_csv_line_handles_very_long_lines(spark):
    lines = ['"' + 'a"",' * 200_000 + '",b', '"a",' * 50_000, '"' + "a" * 500_000]
    actual = split(spark, lines)
    assert actual == [['a",' * 200_000, "b"], ["a"] * 50_000 + [None], None]


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        (
            "int",
            {"+7": 7, "-2147483648": -(2**31), "007": 7},
            ["2147483648", "1.0", " 1", "1\n", "٣"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3"]),
        (
            "double",
            {"1.5e1": 15.0, ".5": 0.5, "5.": 5.0},
            ["1d", "Infinity", "nan", "0x1p3", "."],
        ),
        (
            "date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2015-3-1", "2015", "0000-01-01"],
        ),
    ],
)
def test_parse_as_requires_strict_format(spark, data_type, good, bad):
    assert_maps(
        spark, parsing.parse_as("x", data_type), "string", good | dict.fromkeys(bad)
    )


def test_parse_date_does_not_require_zero_padding(spark):
    invalid = dict.fromkeys(
        ["2014-02-29", "03/02/2014", "20140215", "NA", "2014-3-2 ", "14-3-2"]
    )
    assert_maps(
        spark,
        parsing.parse_date("x"),
        "string",
        {"2014-3-2": date(2014, 3, 2)} | invalid,
    )
