"""Tests for reports: hand-calculated results, approximation error bounds, and query plans."""

import re
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest

from almoner.reports import queries
from almoner.reports.sql import EXACT_UNIQUE_DONORS_SQL, GIFT_AMOUNTS_BY_YEAR_SQL
from almoner.settings import REPORT_DATE
from tests.compare import fetch_sql_rows, to_sorted_tuples
from tests.made_up import make_donation


def test_unknown_donors_count_as_one_and_mean_rounds_half_up(spark, tables):
    data_dir = tables(
        donation_raw=[
            make_donation("a", "1.01", donor="X"),
            make_donation("b", "1.02", donor="Y"),
        ]
    )
    expected = (2025, 2, 1, Decimal("2.03"), Decimal("1.02"), Decimal("2.03"))
    assert to_sorted_tuples(queries.donations_by_fiscal_year(spark, data_dir)) == [
        expected
    ]


def test_cap_applies_to_latest_parseable_amount(spark, tables):
    data_dir = tables(
        donation_raw=[
            *(
                make_donation("corrected", "500000"),
                make_donation("corrected", "50", at=1),
            ),
            *(
                make_donation("garbled", "100000.01"),
                make_donation("garbled", "pledged", at=1),
            ),
            *(
                make_donation("at the cap", "100000.00"),
                make_donation("undated", "200000", day=None),
            ),
        ]
    )
    assert to_sorted_tuples(
        queries.donation_exclusions(spark, data_dir), "donation_id"
    ) == [("garbled",), ("undated",)]
    expected_totals = (
        Decimal("200050.01"),
        Decimal("100050"),
        Decimal("300000.01"),
        Decimal("-200000"),
    )
    assert to_sorted_tuples(queries.donation_reconciliation(spark, data_dir)) == [
        expected_totals
    ]


def test_lifecycle_stages_change_after_one_and_two_years(spark, tables):
    dates_by_donor = {
        str(days_ago): str(REPORT_DATE - timedelta(days_ago))
        for days_ago in (365, 366, 730, 731)
    } | {"undated": None}
    data_dir = tables(
        donor_raw=[{"donor_id": donor_id} for donor_id in (*dates_by_donor, "none")],
        donation_raw=[
            make_donation(donor_id, "1", donation_date, donor_id)
            for donor_id, donation_date in dates_by_donor.items()
        ],
    )
    assert dict(
        to_sorted_tuples(
            queries.donor_giving_summary(spark, data_dir), "donor_id", "lifecycle_stage"
        )
    ) == {
        "365": "active",
        "366": "lapsing",
        "730": "lapsing",
        "731": "lapsed",
        "undated": "lapsed",
        "none": "never_gave",
    }


def test_dropout_rate_includes_enrolled_students_and_excludes_unrecognized_outcomes(
    spark, tables
):
    outcomes = ("Dropout", "Enrolled", "Graduate", "Transferred")
    data_dir = tables(
        student_raw=[
            {"student_id": outcome, "course": "1", "target": outcome}
            for outcome in outcomes
        ]
    )
    assert to_sorted_tuples(queries.dropout_rate_by_program(spark, data_dir)) == [
        ("1", 3, 1, Decimal("33.33"))
    ]


def test_active_weeks_include_friday_hire_and_termination_dates(spark, tables):
    data_dir = tables(
        employee_raw=[
            {
                "employee_id": "E",
                "hire_date": "2025-03-07",
                "termination_date": "2025-03-14",
            }
        ]
    )
    weeks = to_sorted_tuples(
        queries.expand_active_weeks(spark, data_dir), "week_ending_date"
    )
    assert weeks == [(date(2025, 3, 7),), (date(2025, 3, 14),)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_unique_donor_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx_rows = to_sorted_tuples(queries.approx_unique_donors(spark, data_dir))
    exact_rows = sorted(
        tuple(row.values()) for row in fetch_sql_rows(data_dir, EXACT_UNIQUE_DONORS_SQL)
    )
    for (*group, approx_count), (*exact_group, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert group == exact_group
        assert abs(approx_count - exact_count) <= 0.05 * exact_count


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_observed_amounts_within_rank_error_bound(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    amounts_by_year = {
        row["fiscal_year"]: row["amounts"]
        for row in fetch_sql_rows(data_dir, GIFT_AMOUNTS_BY_YEAR_SQL)
    }
    approx_rows = to_sorted_tuples(queries.approx_gift_quantiles(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [
        (year, percentile)
        for year in sorted(amounts_by_year)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for year, percentile, count, amount in approx_rows:
        num_below = bisect_left(amounts_by_year[year], amount)
        num_at_or_below = bisect_right(amounts_by_year[year], amount)
        assert count == len(amounts_by_year[year]) and num_below < num_at_or_below
        assert (
            num_below <= (percentile / 100 + 0.001) * count + 1
            and num_at_or_below >= (percentile / 100 - 0.001) * count - 1
        )


def test_donations_are_partially_deduplicated_before_shuffle_and_unused_columns_are_pruned(
    spark, small_dir
):
    plan = (
        queries.donations_by_fiscal_year_clean(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"Exchange hashpartitioning\(donation_id.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert "PushedFilters: [IsNotNull(donation_id)" in plan
    assert not re.search("campaign|load_batch_id|email", plan)
