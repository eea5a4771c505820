"""Tests for warehouse load guarantees: stable surrogate keys, safe reruns and restarts, validation and logging."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from almoner.operators.constraints import REJECTED_KEYS, ConstraintError
from almoner.settings import BACKFILL_END
from almoner.staging.feeds import DONORS
from almoner.staging.tables import Staging
from almoner.warehouse import dimensions, facts, model
from almoner.warehouse.calendar import Calendar
from almoner.warehouse.guarded import validate_and_merge_donors
from almoner.warehouse.late_donors import rekey_donations
from almoner.warehouse.listings import get_calendar_coverage, list_donations
from almoner.warehouse.load import ALL_TABLES, load_tables
from almoner.warehouse.offered import validate_and_publish_dimension
from almoner.warehouse.repeats import REPEATED_KEYS
from almoner.warehouse.star import StagedStar
from almoner.warehouse.tables import Warehouse
from almoner.warehouse.withdrawal import roll_back_loads
from tests.compare import to_sorted_tuples
from tests.made_up import make_donation, load, utc

DONATION_TABLES = [model.DIM_DATE, model.DIM_DONOR, model.FACT_DONATION]


def run_load(warehouse, staging, tables=ALL_TABLES, resume=False):
    """Run a load and return its log rows."""
    with warehouse.log.run("load_warehouse") as run:
        load_tables(warehouse, staging, run, tables, resume)
    return warehouse.log.read().where(col("load_batch_id") == run.batch_id)


def test_later_loads_preserve_keys_and_creation_times_and_rerun_is_idempotent(
    spark, warehouse, awkward_dir
):
    def collect_row_identities() -> set:
        return {
            (table.name, *row)
            for table in (*model.DIMENSIONS, *model.FACTS)
            for row in to_sorted_tuples(
                warehouse.read(table), table.key, *table.grain, "dw_created_at_utc"
            )
        }

    def get_table_paths() -> dict:
        return {
            table.name: warehouse.store.snapshot(table.name).paths
            for table in ALL_TABLES
        }

    staging = Staging.from_folder(spark, awkward_dir)
    run_load(warehouse, staging.split_at(BACKFILL_END)[0])
    backfill_identities = collect_row_identities()
    run_load(warehouse, staging)
    assert backfill_identities < collect_row_identities()
    paths_before_rerun = get_table_paths()
    duplicate_count = warehouse.store.read(REPEATED_KEYS).count()
    run_load(warehouse, staging)
    assert (get_table_paths(), warehouse.store.read(REPEATED_KEYS).count()) == (
        paths_before_rerun,
        duplicate_count,
    )


def test_duplicate_keys_within_load_are_recorded_and_logged_with_counts(
    warehouse, staged
):
    donors = [
        {"donor_id": donor_id} for donor_id in ("A", "A", "B", None, "UNKNOWN")
    ] + [{"donor_id": "B", **load(1)}]
    unmatched_hours = [
        {"employee_id": employee_id, "week_ending_date": "2025-03-07"}
        for employee_id in "XY"
    ]
    staging = staged(donor_raw=donors, staff_hours_raw=unmatched_hours)
    log_df = run_load(
        warehouse, staging, [model.DIM_DATE, model.DIM_DONOR, model.FACT_STAFF_HOURS]
    )
    assert to_sorted_tuples(
        warehouse.store.read(REPEATED_KEYS),
        "table_name",
        "offending_key",
        "violating_rows",
    ) == [
        ("dim_donor", "A", 2),
        ("fact_staff_hours", "UNKNOWN / 20250307", 2),
    ]
    assert to_sorted_tuples(
        log_df.where("run_status = 'Warning'"),
        "step_name",
        "rows_read",
        "rows_rejected",
        "rows_written",
    ) == [
        ("merge_donors", 6, 2, 2),
        ("merge_staff_hours", 2, 0, 1),
    ]


def test_program_key_is_stable_across_renames_and_reloads(warehouse, staged):
    students = [{"student_id": "S1", "course": "7"}]
    for name in (None, "Seven", "Seven", "Renamed"):
        lookup = [{"course_code": "7", "program_name": name}] if name else []
        run_load(
            warehouse,
            staged(student_raw=students, course_lookup_raw=lookup),
            [model.DIM_PROGRAM],
        )
        assert to_sorted_tuples(
            warehouse.members(model.DIM_PROGRAM), "program_key", "program_name"
        ) == [(1, name or "7")]


def test_extending_calendar_adds_only_new_dates_and_resolves_unknown_date_keys(
    spark, warehouse, staged
):
    staging = staged(donation_raw=[make_donation("G", "5", "2031-01-01")])
    run_load(warehouse, staging, DONATION_TABLES)
    assert to_sorted_tuples(warehouse.read(model.FACT_DONATION), "date_key") == [(-1,)]
    extended_warehouse = Warehouse(
        spark, warehouse.store.folder, Calendar(last_day=date(2031, 1, 2))
    )
    run_load(extended_warehouse, staging, DONATION_TABLES)
    assert to_sorted_tuples(get_calendar_coverage(extended_warehouse)) == [
        (5_846, date(2015, 1, 1), date(2031, 1, 2))
    ]
    assert to_sorted_tuples(
        extended_warehouse.read(model.FACT_DONATION), "date_key"
    ) == [(20310101,)]


def test_invalid_fact_is_not_published_and_resume_reruns_only_failed_step(
    warehouse, staged, monkeypatch
):
    staging = staged(
        donation_raw=[make_donation("G", "5")], donor_raw=[{"donor_id": "A"}]
    )
    original_dated_gifts = facts.dated_gifts

    def make_invalid_donations(*args):
        donations_df = original_dated_gifts(*args).withColumn("date_key", lit(19990101))
        return donations_df.union(donations_df)

    with monkeypatch.context() as patch, pytest.raises(
        ConstraintError, match="date_key_fk: 19990101.*unique: G"
    ):
        patch.setattr(facts, "dated_gifts", make_invalid_donations)
        run_load(warehouse, staging, DONATION_TABLES)
    assert warehouse.read(model.FACT_DONATION).count() == 0

    resumed_log_df = run_load(warehouse, staging, DONATION_TABLES, resume=True)
    assert to_sorted_tuples(resumed_log_df, "step_name", "rows_written") == [
        ("job_finished", None),
        ("merge_gifts", 1),
    ]
    new_staging = replace(staging, version=lambda: "another delivery")
    assert (
        run_load(warehouse, new_staging, DONATION_TABLES, resume=True).count()
        == len(DONATION_TABLES) + 1
    )


def test_rekeys_donation_for_late_arriving_donor(warehouse, staged):
    run_load(
        warehouse,
        staged(
            donation_raw=[
                make_donation("G1", "5", donor="A"),
                make_donation("G2", "7", donor="B"),
            ]
        ),
        DONATION_TABLES,
    )
    original_rows = to_sorted_tuples(
        warehouse.read(model.FACT_DONATION), "donation_key", "donation_id", "amount"
    )
    run_load(
        warehouse, staged(donor_raw=[{"donor_id": "A", **load(1)}]), [model.DIM_DONOR]
    )
    with warehouse.log.run("rekey") as run:
        assert to_sorted_tuples(
            rekey_donations(warehouse, run), "donation_id", "donor_id"
        ) == [("G1", "A")]
        assert rekey_donations(warehouse, run).count() == 0
    assert to_sorted_tuples(list_donations(warehouse), "donation_id", "donor_id") == [
        ("G1", "A"),
        ("G2", "UNKNOWN"),
    ]
    assert (
        to_sorted_tuples(
            warehouse.read(model.FACT_DONATION), "donation_key", "donation_id", "amount"
        )
        == original_rows
    )


def test_strict_merge_rejects_entire_batch_and_logs_violating_keys(warehouse, staged):
    batches = [
        [("A", "first")],
        [("A", "refused"), ("B", "x"), ("B", "x")],
        [("C", "x" * 201)],
        [("D", "later")],
    ]
    donors = [
        {"donor_id": key, "donor_name": name, **load(i)}
        for i, rows in enumerate(batches)
        for key, name in rows
    ]
    with warehouse.log.run("strict") as run:
        validate_and_merge_donors(warehouse, staged(donor_raw=donors).rows(DONORS), run)
    assert to_sorted_tuples(
        warehouse.members(model.DIM_DONOR), "donor_id", "donor_name"
    ) == [("A", "first"), ("D", "later")]
    message_prefix = f"All keys are in {REJECTED_KEYS} under {run.batch_id}."
    assert to_sorted_tuples(
        warehouse.log.read().where("run_status = 'Failed'"),
        "error_message",
        "rows_rejected",
    ) == [
        (f"{message_prefix} donor_id_unique: B (2 rows)", 3),
        (f"{message_prefix} donor_value_length: C (1 rows)", 1),
    ]


def test_all_rejected_keys_are_stored_and_error_message_includes_totals(
    warehouse, staged
):
    donor_ids = [f"D{i:02}" for i in range(30)]
    with warehouse.log.run("strict") as run:
        validate_and_merge_donors(
            warehouse,
            staged(donor_raw=[{"donor_id": key} for key in 2 * donor_ids]).rows(DONORS),
            run,
        )
    stored_rows = to_sorted_tuples(
        warehouse.store.read(REJECTED_KEYS),
        "load_batch_id",
        "offending_key",
        "violating_rows",
    )
    assert stored_rows == [(run.batch_id, key, 2) for key in donor_ids]
    assert (
        warehouse.log.read()
        .where("run_status = 'Failed'")
        .first()
        .error_message.endswith("25 more keys (60 rows)")
    )


def test_student_tie_break_within_batch_is_independent_of_row_order(staged):
    rows = [{"student_id": "S", "target": target} for target in ("Graduate", "Dropout")]
    for ordered_rows in (rows, rows[::-1]):
        star_schema = StagedStar(staged(student_raw=ordered_rows))
        assert (
            to_sorted_tuples(star_schema.outcomes(), "outcome_status")
            == to_sorted_tuples(star_schema.students(), "outcome_status")
            == [("Dropout",)]
        )


def test_resumed_load_ingests_new_file_in_nested_directory(
    spark, warehouse, staged, tmp_path
):
    for donor_id in "AB":
        donors_df = staged(donor_raw=[{"donor_id": donor_id}]).rows(DONORS)
        donors_df.write.parquet(
            str(tmp_path / "donor_raw.parquet" / "y=2025"), mode="append"
        )
        run_load(
            warehouse,
            Staging.from_folder(spark, str(tmp_path)),
            [model.DIM_DONOR],
            resume=True,
        )
    assert to_sorted_tuples(warehouse.members(model.DIM_DONOR), "donor_id") == [
        ("A",),
        ("B",),
    ]


def test_department_foreign_key_violation_fails_standard_load(
    warehouse, staged, monkeypatch
):
    original_employee_rows = dimensions.employee_rows
    invalid_foreign_key = {"department_key": lit(7)}
    monkeypatch.setattr(
        dimensions,
        "employee_rows",
        lambda *args: original_employee_rows(*args).withColumns(invalid_foreign_key),
    )
    with pytest.raises(ConstraintError, match="dim_employee breaks department_fk: 7"):
        run_load(
            warehouse, staged(employee_raw=[{"employee_id": "E"}]), [model.DIM_EMPLOYEE]
        )
    assert warehouse.members(model.DIM_EMPLOYEE).count() == 0
    assert to_sorted_tuples(
        warehouse.store.read(REJECTED_KEYS), "refused", "offending_key"
    ) == [("dim_employee", "7")]


def test_candidate_dimension_is_published_only_if_valid(spark, warehouse, staged):
    def submit_candidate(*rows: tuple) -> list[tuple]:
        candidate_df = spark.createDataFrame(
            rows, "employee_id string, department_name string"
        )
        with warehouse.log.run("offer") as run:
            return to_sorted_tuples(
                validate_and_publish_dimension(
                    warehouse, model.DIM_EMPLOYEE, candidate_df, run
                ).drop("table_name")
            )

    staging = staged(employee_raw=[{"employee_id": "E", "department": "Art"}])
    run_load(warehouse, staging, [model.DIM_DEPARTMENT, model.DIM_EMPLOYEE])
    assert submit_candidate(("E", "Art"), ("E", "art"), (None, "art"), ("F", " ")) == [
        ("department_fk", 2, 1, False, 1),
        ("id_not_null", 1, 0, False, 1),
        ("id_unique", 2, 1, False, 1),
    ]
    assert warehouse.store.read(REJECTED_KEYS).count() == 3
    assert to_sorted_tuples(
        warehouse.log.read().where("run_status = 'Failed'"), "step_name"
    ) == [("offer_dim_employee",)]
    assert {
        result[1:]
        for result in submit_candidate(("F", "Art"), ("E", None), ("UNKNOWN", None))
    } == {(0, 0, True, 2)}
    stored_rows = to_sorted_tuples(
        warehouse.read(model.DIM_EMPLOYEE),
        "employee_key",
        "employee_id",
        "department_key",
    )
    assert stored_rows == [(-1, "UNKNOWN", -1), (1, "E", -1), (2, "F", 1)]


def test_rollback_preserves_keys_and_later_loads_and_is_not_undone_by_next_rollback(
    warehouse, staged
):
    def roll_back_day(day: int) -> list[tuple]:
        with warehouse.log.run("withdraw") as run:
            counts_df = roll_back_loads(
                warehouse,
                staging_history,
                utc(2025, 1, day),
                utc(2025, 1, day + 1),
                run,
            )
        return to_sorted_tuples(counts_df.where("removed + added + changed > 0"))

    donations = [
        make_donation("G1", "5"),
        make_donation("G1", "500", at=1),
        make_donation("G2", "6", at=1),
        make_donation("G3", "7", donor="B", at=2),
    ]
    staging_history = staged(
        donation_raw=donations,
        donor_raw=[{"donor_id": "A"}, {"donor_id": "B", **load(1)}],
    )
    run_load(warehouse, staging_history)
    original_keys = set(
        to_sorted_tuples(
            warehouse.read(model.FACT_DONATION), "donation_key", "donation_id"
        )
    )
    assert roll_back_day(2) == [
        ("dim_donor", 2, 1, 0, 0, 1),
        ("fact_donation", 3, 1, 0, 2, 2),
    ]
    remaining_donations = to_sorted_tuples(
        list_donations(warehouse), "donation_id", "donor_id", "amount"
    )
    assert remaining_donations == [("G1", "A", 5), ("G3", "UNKNOWN", 7)]
    assert (
        set(
            to_sorted_tuples(
                warehouse.read(model.FACT_DONATION), "donation_key", "donation_id"
            )
        )
        < original_keys
    )
    paths_before = [warehouse.store.snapshot(table.name).paths for table in ALL_TABLES]
    assert roll_back_day(20) == []
    assert [
        warehouse.store.snapshot(table.name).paths for table in ALL_TABLES
    ] == paths_before
