"""Tests for the column expressions. The malformed input strings are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor, inf, nan

import pytest
from hypothesis import example, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.errors import PySparkException
from pyspark.sql.functions import transform

from martkit.functions import csv_fields, dates, numbers, text
from tests.support import collect_rows, settings


def evaluate_expression(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(expression("value")))]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_only_spaces_are_trimmed(spark):
    assert_expression_results(
        spark,
        text.blank_to_null,
        {" a ": "a", "": None, "  ": None, None: None, "\ta": "\ta"},
    )
    assert_expression_results(spark, text.folded_label, {" ÉA ": "éa", " ": None})


def test_status_comparison_ignores_case_but_not_padding(spark):
    cases = {"DENIED": True, "denied ": False, "paid": False, None: False}
    assert_expression_results(
        spark, lambda status: text.isin_ignore_case(status, "Denied"), cases
    )


def test_quote_sql_string_escapes_quotes_and_backslashes(spark):
    raw_text = "it's \\ \\' done"
    assert spark.sql(f"SELECT {text.quote_sql_string(raw_text)}").first()[0] == raw_text


def test_parse_money_keeps_digits_dots_and_minus_signs(spark):
    valid_cases = {
        "$1,234.50": "1234.50",
        " USD 99 ": "99.00",
        "-$5.25": "-5.25",
        ".5": "0.50",
        "12.345": "12.35",
        "-0.005": "-0.01",
        "(12.50)": "12.50",
        "1.234,56": "1.23",
        "1e3": "13.00",
    }
    invalid_cases = dict.fromkeys(
        ["N/A", "-", "12-", "1.2.3", "9" * 17, "9" * 60, "１２", None]
    )
    assert_expression_results(spark, numbers.parse_money, valid_cases | invalid_cases)


def test_parse_unsigned_keeps_digits_only(spark):
    cases = {"67 yrs": 67, "-5": 5, "45.0": 450, "n/a": None}
    assert_expression_results(
        spark, numbers.parse_unsigned, cases | {"0" * 30 + "7": 7, "9" * 24: 2**63 - 1}
    )


def test_nan_and_infinities_become_null(spark):
    actual = evaluate_expression(
        spark, numbers.finite_or_null, [nan, inf, -inf, None, -1.5], "double"
    )
    assert actual == [None, None, None, None, -1.5]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp_accepts_four_formats_in_any_session_time_zone(spark, zone):
    valid_cases = {
        "2024-03-05 07:08:09": "2024-03-05 07:08:09",
        " 03/05/2024 7:08:09 ": "2024-03-05 07:08:09",
        "2024-3-5": "2024-03-05 00:00:00",
        "3/5/2024": "2024-03-05 00:00:00",
        "3/10/2024 2:30:00": "2024-03-10 02:30:00",
    }
    invalid_cases = dict.fromkeys(
        [
            "2024-02-30",
            "13/01/2024",
            "3/5/24",
            "3/5/20245",
            "2024-03-05T07:08:09",
            "2024-03",
            "",
        ]
        + [
            "2024-03-05 07:08",
            "2024-03-05 24:00:00",
            "2024-03-05 1:1:60",
            "2024-03-05\n",
            None,
        ]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, dates.parse_timestamp, valid_cases | invalid_cases
        )


def test_parse_timestamp_accepts_extra_formats(spark):
    cases = {
        "05.03.2024": "2024-03-05 00:00:00",
        "3/5/2024": "2024-03-05 00:00:00",
        "soon": None,
    }
    assert_expression_results(
        spark, lambda value: dates.parse_timestamp(value, ["dd.MM.yyyy"]), cases
    )


def test_calendar_expressions(spark):
    timestamp = datetime(2024, 2, 29, 23, 30)
    for expression, expected in (
        (dates.start_of_day, "2024-02-29 00:00:00"),
        (dates.start_of_month, "2024-02-01"),
        (dates.year_month, "2024-02"),
    ):
        assert_expression_results(
            spark, expression, {timestamp: expected, None: None}, "timestamp_ntz"
        )
    shift_cases = {date(2024, 3, 5): "2024-02-29 09:15:00"}
    assert_expression_results(
        spark, lambda day: dates.shift_time(day, -5, 9, 15), shift_cases, "date"
    )


def test_duration_seconds_includes_minutes_and_fractional_seconds(spark):
    cases = {
        timedelta(minutes=1, seconds=31.234): 91.234,
        timedelta(days=1): 86400.0,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda interval: dates.duration_seconds(dates.interval_microseconds(interval)),
        cases,
        "interval day to second",
    )


def round_exact_quotient(
    numerator: int, denominator: int, scale: int
) -> Fraction | None:
    if denominator == 0:
        return None
    quotient = Fraction(numerator, denominator)
    unscaled_value = floor(abs(quotient) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled_value if quotient >= 0 else -unscaled_value, 10**scale)


CENTS_STRATEGY = strategies.integers(-2000, 2000) | strategies.integers(
    -(10**21), 10**21
)


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    pairs=strategies.lists(
        strategies.tuples(CENTS_STRATEGY, CENTS_STRATEGY), min_size=50, max_size=100
    )
)
@example(
    pairs=[
        (1, 2_000_000),
        (-1, 2_000_000),
        (10**14 - 1, 2 * 10**20),
        (5, -1000),
        (3, 0),
    ]
)
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    amounts = [tuple(Decimal(cents).scaleb(-2) for cents in pair) for pair in pairs]
    df = spark.createDataFrame(amounts, "top decimal(28,2), bottom decimal(28,2)")
    scales = (1, 2, 4, 6)
    result_df = df.select(
        *(numbers.rounded_ratio("top", "bottom", scale) for scale in scales)
    )
    expected = [
        tuple(round_exact_quotient(*pair, scale) for scale in scales) for pair in pairs
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_clamp_preserves_null(spark):
    cases = {Decimal(50): "9.9", Decimal(-50): "-9.9", Decimal(3): "3.0", None: None}
    assert_expression_results(
        spark, lambda value: numbers.clamp(value, Decimal("9.9")), cases, "decimal(5,1)"
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_or_fail_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            PySparkException, match="value does not fit smallint: 70000"
        ):
            evaluate_expression(
                spark,
                lambda name: numbers.cast_or_fail(name, "smallint"),
                [70000],
                "int",
            )


def test_csv_records_are_split_strictly(spark):
    valid_cases = {
        "a,,c\\": ["a", None, "c\\"],
        '"a, b","12"" pan","", x ': ["a, b", '12" pan', None, " x "],
        '"""",': ['"', None],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    invalid_cases = dict.fromkeys(['a"b,c', '"open,c', '"a"b,c', ' "a",c'])
    assert_expression_results(
        spark,
        lambda line: transform(csv_fields.split_record(line), csv_fields.field_text),
        valid_cases | invalid_cases,
    )


def test_csv_fields_are_parsed_strictly(spark):
    for data_type, cases in {
        "int": {
            "-007": -7,
            "+7": None,
            " 7": None,
            "7\n": None,
            "7.0": None,
            str(2**31): None,
        },
        "decimal(4,2)": {
            "5": "5.00",
            "-5.5": "-5.50",
            "5.": None,
            "5.555": None,
            "100": None,
        },
        "date": {"2024-02-29": "2024-02-29", "2023-02-29": None, "2024-2-9": None},
    }.items():
        assert_expression_results(
            spark,
            lambda value, dtype=data_type: csv_fields.parse_field(value, dtype),
            cases,
        )
