"""Tests for column expressions: rounding, price bands, dates and text."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import functions as F

from shelfspark.functions.bands import band_margin, band_name, band_for_price, band_rank
from shelfspark.functions.dates import hour_of_week, week_start, in_period
from shelfspark.functions.numbers import finite_or_null, safe_divide, total
from shelfspark.functions.rounding import half_away, half_even
from shelfspark.functions.text import parse_id_list, is_blank
from shelfspark.policy import Period, PriceBands
from tests.builders import create_df, rows


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_rounded_quotients_match_exact_fractions(spark):
    operands = [
        (numerator, denominator)
        for denominator in (3, 8, 200, 1000, 4001)
        for numerator in range(-1500, 1500)
    ]
    quotient = safe_divide("top", "bottom")
    rounded_df = create_df(spark, "top long, bottom long", operands).select(
        "*", half_even(quotient, 2), half_away(quotient, 2)
    )
    for numerator, denominator, rounded_even, rounded_away in rounded_df.collect():
        scaled = Fraction(100 * numerator, denominator)
        assert rounded_even == round(scaled) / 100
        assert (
            rounded_away
            == math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), numerator) / 100
        )


def test_rounding_ignores_floating_point_error_but_not_real_differences(spark):
    near_tie_values = [3.585 - 1e-14, 3.585 + 1e-14, 3.585 - 1e-9, 3.585 + 1e-9]
    assert evaluate_expression(
        spark, "double", near_tie_values, half_away(F.col("x"), 2)
    ) == [3.59, 3.59, 3.58, 3.59]
    assert evaluate_expression(
        spark, "double", near_tie_values, half_even(F.col("x"), 2)
    ) == [3.58, 3.58, 3.58, 3.59]


def test_rounding_never_returns_negative_zero(spark):
    for round_fn in (half_even, half_away):
        assert (
            str(
                evaluate_expression(spark, "double", [-0.001], round_fn(F.col("x"), 1))[
                    0
                ]
            )
            == "0.0"
        )


def test_total_is_exact_beyond_double_precision(spark):
    assert str(
        evaluate_expression(
            spark, "decimal(18,2)", ["9000000000000000.01", "0.01", None], total("x")
        )[0]
    ) == ("9000000000000000.02")


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, None, float("nan"), float("inf"), float("-inf")]
    assert evaluate_expression(spark, "double", values, finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_band_lower_bound_is_inclusive_and_null_price_maps_to_highest_band(spark):
    actual = evaluate_expression(
        spark,
        "decimal(18,2)",
        [-1, 0, 24.99, 25, 50, 100, None],
        band_for_price("x", PriceBands()),
    )
    assert actual == ["low", "low", "low", "mid", "mid_high", "high", "high"]


def test_supports_custom_price_bands(spark):
    bands = PriceBands(("value", "premium"), (9.5,), (0.1, 0.125))
    band = band_for_price("x", bands)
    result_df = create_df(spark, "x decimal(18,2)", [(9.49,), (9.5,)]).select(
        band_rank(band, bands).alias("rank"),
        band_name(band_rank(band, bands), bands).alias("name"),
        band_margin(band, bands).alias("margin"),
    )
    assert rows(result_df) == [(1, "value", 0.1), (2, "premium", 0.125)]


def test_period_includes_entire_last_day(spark):
    timestamps = [
        "2017-11-19 23:59:59.999999",
        "2017-11-20",
        "2017-11-26 23:59:59.999999",
        "2017-11-27",
    ]
    week = Period(date(2017, 11, 20), date(2017, 11, 26))
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, in_period("x", week)
    ) == [False, True, True, False]


def test_date_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_timestamps = ["2017-10-15 00:30:00"]
    assert evaluate_expression(
        spark, "timestamp_ntz", dst_gap_timestamps, hour_of_week("x")
    ) == [144]
    assert evaluate_expression(
        spark, "timestamp_ntz", dst_gap_timestamps, week_start("x")
    ) == [date(2017, 10, 9)]


def test_parse_id_list_trims_drops_blanks_and_deduplicates(spark):
    id_lists = [
        " a;\tb;;a ",
        None,
        "\N{IDEOGRAPHIC SPACE}A\N{NO-BREAK SPACE};a",
        "a\N{FULLWIDTH SEMICOLON}b",
    ]
    assert evaluate_expression(spark, "string", id_lists, parse_id_list("x")) == [
        ["a", "b"],
        [],
        ["A", "a"],
        id_lists[3:],
    ]


def test_is_blank_handles_unicode_whitespace(spark):
    texts = [None, "", "\t\N{NO-BREAK SPACE}\n", " x ", "\N{ZERO WIDTH SPACE}"]
    assert evaluate_expression(spark, "string", texts, is_blank("x")) == [
        True,
        True,
        True,
        False,
        False,
    ]
