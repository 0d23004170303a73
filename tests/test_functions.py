"""Tests for column expressions, covering edge cases where the obvious Spark built-in gives the wrong result.

All names and malformed strings here are synthetic test data.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffloom.functions.dates import calendar_years_between, in_year, parse_iso_date
from staffloom.functions.numbers import (
    choose,
    exact_mean,
    mean_amount,
    round_to_cents,
    truncated_mean,
)
from staffloom.functions.text import to_json_object, text_in, text_length
from staffloom.plans.terms import full_name, is_active, pay_band
from tests.support import create_df


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in create_df(spark, schema, *rows).select(expression).collect()
    ]


@pytest.mark.parametrize("test", [is_active, lambda: text_in("status", "Active ")])
def test_only_case_and_trailing_spaces_are_ignored(spark, test):
    statuses = [
        "active",
        "ACTIVE",
        "aCtIvE   ",
        " active",
        "actíve",
        "active\t",
        "active!",
        "",
        None,
    ]
    assert evaluate(spark, "status string", statuses, test()) == [True] * 3 + [
        False
    ] * 5 + [None]


def test_text_length_counts_code_points_excluding_trailing_spaces(spark):
    assert evaluate(
        spark, "text string", ["𝒳é  ", " a", "  ", None], text_length("text")
    ) == [2, 2, 0, None]


def test_full_name_is_null_when_any_part_is_null(spark):
    names = [("Ada ", "Lo"), ("Ada", None)]
    assert evaluate(
        spark, "first_name string, last_name string", names, full_name()
    ) == ["Ada  Lo", None]


def test_pay_bands_include_their_lower_bound(spark):
    salaries = [
        Decimal(90000),
        Decimal("89999.99"),
        Decimal(70000),
        Decimal("69999.99"),
        None,
    ]
    assert evaluate(spark, "salary decimal(10,2)", salaries, pay_band()) == [
        "Senior",
        "Mid",
        "Mid",
        "Junior",
        "Junior",
    ]


def test_mean_just_below_half_cent_rounds_down(spark):
    amounts_df = spark.range(20_001).select(
        F.when(F.col("id") < 10_000, 0.01).otherwise(0).cast("decimal(10,2)")
    )
    assert amounts_df.toDF("amount").agg(round_to_cents(mean_amount("amount"))).first()[
        0
    ] == Decimal("0.00")


def test_half_cent_rounds_away_from_zero(spark):
    totals = [(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (None, 0)]
    means = evaluate(
        spark,
        "total decimal(20,2), n bigint",
        totals,
        round_to_cents(exact_mean("total", "n")),
    )
    assert means == [Decimal("0.01"), Decimal("-0.01"), None]


def test_integer_mean_truncates_toward_zero(spark):
    totals = [(409, 10), (-409, 10), (0, 0)]
    assert evaluate(
        spark,
        "total bigint, n bigint",
        totals,
        truncated_mean(F.col("total"), F.col("n")),
    ) == [40, -40, None]


def test_choose_returns_null_for_out_of_range_index(spark):
    assert evaluate(
        spark, "n int", [-1, 0, 1, 2, 3], choose(F.col("n"), ["a", "b"])
    ) == [None, None, "a", "b", None]


def test_tenure_counts_calendar_year_boundaries(spark):
    days = [date(2024, 12, 31), date(2025, 12, 31), None]
    assert evaluate(
        spark, "day date", days, calendar_years_between("day", date(2025, 1, 1))
    ) == [1, 0, None]


def test_in_year_includes_first_and_last_day(spark):
    days = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 12, 31), date(2023, 1, 1)]
    assert evaluate(spark, "day date", days, in_year(F.col("day"), 2022)) == [
        False,
        True,
        True,
        False,
    ]


def test_parses_only_valid_dates_in_strict_iso_format(spark):
    invalid_dates = [
        "2025-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00",
        "0000-01-01",
        "2024",
        "",
    ]
    parsed = evaluate(
        spark,
        "text string",
        ["2024-02-29", *invalid_dates],
        parse_iso_date(F.col("text")),
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_json_preserves_nulls_and_uses_minimal_escaping(spark):
    rows = [('é/"\\\n\x1f\x7f𝒳', None), (None, Decimal("0.00"))]
    assert evaluate(
        spark,
        "text string, amount decimal(10,2)",
        rows,
        to_json_object("text", "amount"),
    ) == [
        '{"text":"é/\\"\\\\\\n\\u001F\x7f𝒳","amount":null}',
        '{"text":null,"amount":0.00}',
    ]
