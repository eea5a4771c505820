"""Merge staged rows into the fact tables.

Dimensions must be merged first. Each merge returns an unpublished ``Merge``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from almoner.operators.constraints import ForeignKey, Rule, Unique, not_null, one_of
from almoner.operators.lookup import input_fits_broadcast, with_join_hint, lookup
from almoner.operators.merge import (
    CREATED_AT,
    UNKNOWN_KEY,
    UPDATED_AT,
    Merge,
    Table,
    upsert,
)
from almoner.operators.newest import LOADED_AT, get_latest_records
from almoner.operators.shorthand import apply_with_dictionary_encoding
from almoner.staging.feeds import STAFF_HOURS, TERM_PREFIXES
from almoner.warehouse import conform
from almoner.warehouse.calendar import with_calendar
from almoner.warehouse.model import (
    DIM_DATE,
    DIM_DONOR,
    DIM_EMPLOYEE,
    DIM_PROGRAM,
    DIM_STUDENT,
    DIMENSION_BY_KEY,
    FACT_DONATION,
    FACT_STAFF_HOURS,
    FACT_STUDENT_OUTCOME,
    FACT_STUDENT_TERM,
    OUTCOMES,
    UNKNOWN_ID,
)
from almoner.warehouse.tables import Warehouse

# Constraints on fact columns, in addition to the grain and foreign key constraints.
_REQUIRED_COLUMNS = ("amount", "outcome_status")
_ACCEPTED_VALUES = {"term_number": tuple(TERM_PREFIXES), "outcome_status": OUTCOMES}

_DONATION_DETAIL_COLUMNS = (
    "campaign",
    "payment_method",
    "is_recurring",
    "src_file_name",
    "load_batch_id",
)


def merge_student_terms(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert two term rows from each student's latest record, even if all of a term's measures are null."""
    return merge_fact(
        warehouse, FACT_STUDENT_TERM, build_term_rows(warehouse, staged), staged
    )


def merge_student_outcomes(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert each student's latest valid outcome. A later row with an invalid ``target`` does not overwrite it."""
    return merge_fact(
        warehouse, FACT_STUDENT_OUTCOME, build_outcome_rows(warehouse, staged), staged
    )


def merge_gifts(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert the latest valid record for each donation.

    Unmatched donors and dates map to the Unknown members. Outliers are retained.
    """
    return merge_fact(warehouse, FACT_DONATION, gift_rows(warehouse, staged), staged)


def merge_staff_hours(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert the latest timesheet per employee and date. Hours are never summed; unparseable hours load as null."""
    return merge_fact(
        warehouse, FACT_STAFF_HOURS, build_timesheet_rows(warehouse, staged), staged
    )


def build_term_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    results = _with_student_keys(
        warehouse, conform.current_term_results(staged, "load_batch_id"), staged
    )
    return _with_audit_timestamps(
        conform.unpivot_terms(
            results, "student_key", "program_key", "load_batch_id", LOADED_AT
        )
    )


def build_outcome_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    return _with_audit_timestamps(
        _with_student_keys(
            warehouse, conform.current_outcomes(staged, "load_batch_id"), staged
        )
    )


def gift_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    donations = join_donations_to_donors(
        staged, warehouse.read(DIM_DONOR).select("donor_id", "donor_key")
    )
    return dated_gifts(warehouse, donations.fillna({"donor_key": UNKNOWN_KEY}))


def get_raw_donations(staged: DataFrame) -> DataFrame:
    """Return the latest donations as raw strings. This keeps rows narrow for the donor join, which may shuffle."""
    return conform.current_gift_rows(staged, *_DONATION_DETAIL_COLUMNS)


def join_donations_to_donors(staged: DataFrame, donors: DataFrame) -> DataFrame:
    """Left join the output of ``get_raw_donations`` to ``donors``, which must be unique on ``donor_id``."""
    join_donors = partial(lookup, members=donors, key="donor_id", profile=staged)
    if input_fits_broadcast(donors) or input_fits_broadcast(staged):
        return join_donors(get_raw_donations(staged))
    return apply_with_dictionary_encoding(
        get_raw_donations(staged),
        [*_DONATION_DETAIL_COLUMNS, LOADED_AT],
        join_donors,
        profile=staged,
    )


def dated_gifts(warehouse: Warehouse, texts: DataFrame) -> DataFrame:
    """Add all donation fact columns except ``donation_key`` and ``donor_key`` to ``get_raw_donations`` output."""
    donations = conform.parse_gifts(texts).withColumn(
        "source_donor_id", col("donor_id")
    )
    return _with_audit_timestamps(
        _with_date_key(warehouse, donations, "source_donation_date")
    )


def build_timesheet_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    keyed = _resolve_timesheet_keys(warehouse, staged)
    latest = get_latest_records(
        keyed, FACT_STAFF_HOURS.grain, ["hours_logged", "program_area", "load_batch_id"]
    )
    return _with_audit_timestamps(
        latest.withColumn("hours_logged", STAFF_HOURS.typed("hours_logged"))
    )


def timesheet_keys(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return each staged row's load timestamp and grain columns, with ``employee_id`` in place of its surrogate key."""
    employee_id = when(col("employee_key") == UNKNOWN_KEY, UNKNOWN_ID).otherwise(
        col("employee_id")
    )
    return _resolve_timesheet_keys(warehouse, staged).select(
        LOADED_AT, employee_id.alias("employee_id"), "date_key"
    )


def merge_fact(
    warehouse: Warehouse, fact: Table, rows: DataFrame, staged: DataFrame | None = None
) -> Merge:
    """Upsert rows into a fact table. Raises ``ConstraintError`` on a grain, column or foreign key violation."""
    return upsert(
        warehouse.store, fact, rows, staged, build_fact_rules(warehouse, fact)
    )


def build_fact_rules(warehouse: Warehouse, fact: Table) -> list[Rule]:
    foreign_keys = [column for column in fact.columns if column in DIMENSION_BY_KEY]
    required = [
        column
        for column in fact.columns
        if column in (*fact.grain, *foreign_keys, *_REQUIRED_COLUMNS)
    ]
    return [
        Unique("grain_unique", fact.grain),
        *(not_null(column) for column in required),
        *(
            one_of(column, values)
            for column, values in _ACCEPTED_VALUES.items()
            if column in fact.columns
        ),
        *(
            ForeignKey(f"{column}_fk", column, warehouse.read(DIMENSION_BY_KEY[column]))
            for column in foreign_keys
        ),
    ]


def _resolve_timesheet_keys(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Drop staged rows with a null employee ID and resolve ``employee_key`` and ``date_key`` for the rest.

    Keys are resolved before deduplication because all unmatched employees share the Unknown key, as do all rows
    without a matching date.
    """
    timesheets = _with_date_key(
        warehouse, staged.dropna(subset="employee_id"), "week_ending_date"
    )
    keyed = warehouse.with_key(timesheets, DIM_EMPLOYEE, profile=staged)
    return keyed.select(*staged.columns, *FACT_STAFF_HOURS.grain)


def _with_student_keys(
    warehouse: Warehouse, rows: DataFrame, staged: DataFrame
) -> DataFrame:
    students = rows.join(
        with_join_hint(
            warehouse.members(DIM_STUDENT).select("student_id", "student_key")
        ),
        "student_id",
    )
    return warehouse.with_key(
        students, DIM_PROGRAM, profile=staged.selectExpr("course AS program_code")
    )


def _with_date_key(
    warehouse: Warehouse, rows: DataFrame, date_column: str
) -> DataFrame:
    return with_calendar(rows, date_column, warehouse.members(DIM_DATE)).fillna(
        {"date_key": UNKNOWN_KEY}
    )


def _with_audit_timestamps(rows: DataFrame) -> DataFrame:
    return rows.withColumns({CREATED_AT: col(LOADED_AT), UPDATED_AT: col(LOADED_AT)})
