"""Tests for data quality checks at their boundary values, the result history, and donation quarantine."""

import pytest

from almoner.plans.load import check_warehouse, load_warehouse
from almoner.quality.checks import QUALITY_RESULTS, QualityError, import_results
from almoner.quality.gift_audits import quarantine_gifts
from almoner.quality.history import quality_scorecard
from almoner.staging.feeds import DONATIONS
from tests.compare import to_sorted_tuples
from tests.made_up import make_donation, utc


def test_checks_handle_boundary_values_and_persist_every_run(warehouse, staged):
    ages = ["14", "15", "80", "81", None]
    hours = ["-0.01", "0", "80", "80.01", None]
    staging = staged(
        student_raw=[
            {"student_id": f"S{i}", "age_at_enrollment": age}
            for i, age in enumerate(ages)
        ],
        staff_hours_raw=[
            {
                "employee_id": "E",
                "week_ending_date": f"2025-03-0{day}",
                "hours_logged": hours_logged,
            }
            for day, hours_logged in enumerate(hours, start=1)
        ],
        donation_raw=[
            make_donation("a", "100000.00"),
            make_donation("b", "100000.01"),
            make_donation("b", "x"),
            make_donation("c", "x"),
            make_donation(None, "1"),
        ],
    )
    with warehouse.log.run("load") as run:
        load_warehouse(warehouse, staging, run)
        results_df = check_warehouse(
            warehouse, staging, run, now=utc(2025, 1, 8, 23, 59)
        )
    assert to_sorted_tuples(
        results_df.where("failed_row_count > 0"),
        "check_name",
        "failed_row_count",
        "check_passed",
    ) == [
        ("donation_amount_outliers", 1, False),
        ("duplicate_donation_id_source", 2, False),
        ("orphaned_donation_donor_fk", 2, True),
        ("orphaned_staff_hours_employee_fk", 5, True),
        ("row_count_reconciliation_donation", 1, False),
        ("staff_hours_range_check", 2, False),
        ("student_age_range_check", 2, False),
    ]
    assert results_df.dropna().count() == 13

    with pytest.raises(
        QualityError, match="row_count_reconciliation_donation"
    ), warehouse.log.run("check") as run:
        check_warehouse(
            warehouse, staging, run, now=utc(2025, 1, 9), fail_on_error=True
        )
    history_df = warehouse.store.read(QUALITY_RESULTS)
    assert to_sorted_tuples(
        history_df.where("check_category = 'Timeliness'"),
        "actual_value",
        "check_passed",
    ) == [
        ("191 hours ago", True),
        ("192 hours ago", False),
    ]
    assert to_sorted_tuples(history_df.groupBy("load_batch_id").count(), "count") == [
        (1,),
        (13,),
        (13,),
    ]
    assert to_sorted_tuples(history_df, "dq_result_key") == [
        (key,) for key in range(1, 28)
    ]
    assert to_sorted_tuples(
        quality_scorecard(history_df), "total_checks", "checks_passed", "hard_failures"
    ) == [(13, 7, 1)]
    with pytest.raises(ValueError, match="key of a stored one"):
        import_results(warehouse.store, results_df)


def test_quarantine_flags_all_but_one_duplicate_and_is_idempotent(store, staged):
    num_copies = 30_000
    rows = [make_donation("hot", "5", at=1)] * num_copies + [
        make_donation("hot", "4"),
        make_donation("hot", "x", at=2),
        make_donation("cold", "1"),
    ]
    staging = staged(donation_raw=rows)
    for _ in range(2):
        reason_counts_df = (
            quarantine_gifts(store, staging.rows(DONATIONS)).groupBy("reason").count()
        )
        assert to_sorted_tuples(reason_counts_df) == [
            ("bad_amount", 1),
            ("duplicate", num_copies - 1),
            ("superseded", 1),
        ]
