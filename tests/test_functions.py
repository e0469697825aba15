"""Tests for the text, time and money functions, using plain Python as the reference."""

import math
import sys
from datetime import UTC, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get

from shelfspark.functions import money, text, times
from tests.comparing import collect_tuples


def evaluate_columns(spark, values, *columns) -> list[tuple]:
    return collect_tuples(
        spark.createDataFrame(pa.table({"x": values})).select(*columns)
    )


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    } - separators
    assert set(text.WHITE_SPACE) == whitespace


def test_strip_and_normalise_handle_all_whitespace(spark):
    padded = [f"{space}A{space}{space}É{space}" for space in text.WHITE_SPACE]
    actual = evaluate_columns(spark, padded, text.strip("x"), text.normalise("x"))
    assert actual == [(value[1:-1], "a é") for value in padded]


def test_title_keys_keep_letters_digits_and_dots(spark):
    titles = ["Brüz-Zo  1.5 L ×²٣", "&", None]
    assert evaluate_columns(spark, titles, text.title_key("x")) == [
        ("brüzzo1.5l",),
        ("",),
        (None,),
    ]


def test_calendar_functions_use_utc(spark):
    timestamps = [
        datetime(2026, 6, 7, 23, 59, 59, 999_999, UTC),
        datetime(2026, 6, 8, tzinfo=UTC),
        datetime(2026, 9, 27, 3, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    columns = [times.utc_day("x"), times.utc_week("x"), times.format_iso_timestamp("x")]
    assert evaluate_columns(
        spark, timestamps, *columns, times.midnight_epoch(columns[0])
    ) == [
        (
            timestamp.date(),
            timestamp.date() - timedelta(timestamp.weekday()),
            timestamp.isoformat(timespec="seconds"),
            timestamp.replace(hour=0, minute=0, second=0, microsecond=0).timestamp(),
        )
        for timestamp in timestamps
    ]


@pytest.mark.parametrize("digits", [2, 4])
def test_round_binary_matches_python_at_and_near_midpoints(spark, digits):
    midpoints = [(2 * step + 1) / (2 * 10**digits) for step in range(20_000)]
    values = midpoints + [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (0, math.inf)
    ]
    values += [
        cents / 100 / litres for cents in range(3_000) for litres in (0.33, 2, 3.96, 8)
    ]
    actual = evaluate_columns(spark, values, money.round_binary("x", digits))
    assert actual == [(round(value, digits),) for value in values]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e12, 1e12), min_size=50, max_size=200))
def test_round_binary_matches_python_for_arbitrary_floats(spark, values):
    assert evaluate_columns(spark, values, money.round_binary("x", 2)) == [
        (round(v, 2),) for v in values
    ]


@pytest.mark.parametrize("number_type", ["double", money.WIDE_DECIMAL])
def test_ratios_round_half_away_from_zero(spark, number_type):
    pairs = [
        (numerator, denominator)
        for numerator in range(-300, 301)
        for denominator in (0, 1, 7, 8, 40, 200, 1000)
    ]
    numerator, denominator = (get("x", index).cast(number_type) for index in (0, 1))
    for (n, d), (actual,) in zip(
        pairs,
        evaluate_columns(spark, pairs, money.round_ratio(numerator, denominator, 2)),
    ):
        hundredths = d and math.floor(abs(Fraction(100 * n, d)) + Fraction(1, 2))
        assert repr(actual) == repr(
            (-hundredths if n < 0 else hundredths) / 100 if d else None
        )


def test_price_sum_is_exact_and_preserves_fractional_cents(spark):
    assert evaluate_columns(spark, [0.1] * 1_000 + [None], money.price_sum("x")) == [
        (100.0,)
    ]
    assert evaluate_columns(spark, [3.459, 1.0], money.price_sum("x")) == [
        (pytest.approx(4.459),)
    ]
    assert evaluate_columns(spark, pa.nulls(2, pa.float64()), money.price_sum("x")) == [
        (0.0,)
    ]
