"""Test column expressions against plain Python reference implementations."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from almoner.functions import dates
from almoner.functions.casts import cast_text
from almoner.functions.csv_cells import split_cells, unquote
from almoner.functions.numbers import rounded_ratio
from almoner.sources.tables import create_literal_df
from almoner.warehouse.calendar import Calendar
from tests.made_up import utc

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expressions(spark, schema: dict, rows, *expressions) -> list[tuple]:
    return [
        tuple(row)
        for row in create_literal_df(spark, rows, schema).select(*expressions).collect()
    ]


def is_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def parse_expected_values(text: str) -> tuple:
    """The text as a smallint, a decimal(6,2) and a flag."""
    text = text.strip(" ")
    unsigned = text[1:] if text[:1] in ("+", "-") else text
    int_value = int(text) if is_digits(unsigned) else None
    decimal_value = None
    if is_digits(unsigned.replace(".", "", 1)):
        with localcontext(prec=200):
            decimal_value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return (
        int_value if int_value is not None and -32768 <= int_value <= 32767 else None,
        (
            decimal_value
            if decimal_value is not None and abs(decimal_value) < 10_000
            else None
        ),
        (
            {"true": True, "false": False}.get(text.lower())
            if int_value is None
            else int_value != 0
        ),
    )


@hypothesis_settings
@given(st.lists(st.text("0123459+-. e\t\n", max_size=7), min_size=60, max_size=60))
@example(
    [
        "6.0",
        "40000",
        "-32768",
        "1.005",
        "9999.995",
        "9999.994",
        "+.5",
        "7.",
        "1e2",
        "1,5",
        "٣",
        "NaN",
        "-0.001",
    ]
)
@example(
    [
        "True",
        " FALSE ",
        "2",
        "yes",
        "t",
        "0" * 60,
        "0" * 60 + "7",
        "9" * 60,
        "0." + "4" * 60,
        "1." + "9" * 60,
    ]
)
def test_numeric_and_boolean_casts_are_strict(spark, texts):
    cast_exprs = (
        cast_text(col("text"), dtype)
        for dtype in ("smallint", "decimal(6,2)", "boolean")
    )
    assert evaluate_expressions(spark, {"text": "string"}, zip(texts), *cast_exprs) == [
        parse_expected_values(text) for text in texts
    ]


def test_date_cast_accepts_only_valid_iso_dates(spark):
    valid_dates = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid_dates = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-1",
        "2024-01-01 00:00",
        "2024-01-01\n",
        "",
        None,
    ]
    texts = [*valid_dates, *invalid_dates]
    actual = evaluate_expressions(
        spark, {"text": "string"}, zip(texts), cast_text(col("text"), "date")
    )
    assert actual == [(valid_dates.get(text),) for text in texts]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(1, 10**13)),
        min_size=30,
        max_size=30,
    )
)
@example([(203, 2), (-203, 2), (10**13 - 1, 2 * 10**13), (1, 3), (2, 3)])
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, pairs):
    rows = [(Decimal(cents) / 100, count) for cents, count in pairs]
    mean = rounded_ratio(col("total"), col("count"), 12, 2)
    rounded_cents = [
        math.floor(Fraction(abs(cents), count) + Fraction(1, 2))
        for cents, count in pairs
    ]
    expected = [
        ((Decimal(cents) / 100).copy_sign(total),)
        for cents, (total, _) in zip(rounded_cents, rows)
    ]
    assert (
        evaluate_expressions(
            spark, {"total": "decimal(32,2)", "count": "bigint"}, rows, mean
        )
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a,"\\ é😀', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=20,
    )
)
@example([['"' * 100_000, "," * 100_000], ['"'] * 50_000])
def test_csv_round_trip_preserves_cells(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    cells = transform(split_cells(col("line")), unquote)
    assert evaluate_expressions(
        spark, {"line": "string"}, zip(buffer.getvalue().splitlines()), cells
    ) == list(zip(records))


def test_split_cells_returns_null_for_malformed_quoting(spark):
    lines = ['a,"open', 'a"b,c', '"a"b,c', ' "a",b', '"a""']
    assert evaluate_expressions(
        spark, {"line": "string"}, zip(lines), split_cells(col("line"))
    ) == [(None,)] * len(lines)


def test_weeks_start_on_sunday_and_reset_on_january_first(spark):
    days = [date(2021, 1, 1), date(2021, 1, 2), date(2021, 1, 3), date(2028, 12, 31)]
    assert evaluate_expressions(
        spark, {"day": "date"}, zip(days), dates.sunday_week_of_year(col("day"))
    ) == [(1,), (1,), (2,), (54,)]


@pytest.mark.parametrize(
    ("start_month", "expected"),
    [
        (7, [(2024, 4), (2025, 1)]),
        (1, [(2024, 2), (2024, 3)]),
        (10, [(2024, 3), (2024, 4)]),
    ],
)
def test_fiscal_year_is_numbered_by_end_year(spark, start_month, expected):
    calendar_df = Calendar(date(2024, 6, 30), date(2024, 7, 1), start_month).days(spark)
    assert [
        (row.fiscal_year, row.fiscal_quarter) for row in calendar_df.collect()
    ] == expected


def test_rejects_calendar_too_large_to_broadcast():
    with pytest.raises(ValueError, match="days"):
        Calendar(date(1, 1, 1), date(9999, 1, 1))


@pytest.mark.usefixtures("like_a_cluster")
def test_time_differences_count_utc_boundaries_not_elapsed_time(spark):
    intervals = [
        (utc(2025, 1, 1, 10, 59), utc(2025, 1, 1, 11, 1)),
        (utc(2025, 1, 2), utc(2025, 1, 1, 23, 59, 59, 900_000)),
    ]
    boundary_counts = (
        dates.count_time_boundaries(unit, col("start"), col("end"))
        for unit in ("second", "hour", "day")
    )
    assert evaluate_expressions(
        spark, {"start": "timestamp", "end": "timestamp"}, intervals, *boundary_counts
    ) == [(120, 1, 0), (-1, -1, -1)]
