"""Post-load data quality checks and their results table.

Each table is scanned once to compute all the metrics that the checks need. Each check is an expression over those
metrics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from almoner.functions.dates import count_time_boundaries
from almoner.functions.text import is_blank
from almoner.operators.lookup import with_join_hint
from almoner.operators.merge import UNKNOWN_KEY
from almoner.operators.newest import LOADED_AT
from almoner.operators.reshape import combine_aggregates
from almoner.operators.task_size import bounded_tasks
from almoner.settings import (
    AGE_RANGE,
    FRESHNESS_THRESHOLD_DAYS,
    OUTLIER_CAP,
    WEEKLY_HOURS_RANGE,
)
from almoner.sources.store import TableStore
from almoner.sources.tables import read_table
from almoner.staging.feeds import DONATIONS, DONORS, EMPLOYEES, STUDENTS
from almoner.staging.tables import Staging
from almoner.warehouse import model
from almoner.warehouse.tables import Warehouse

ERROR, WARNING = "Error", "Warning"

QUALITY_RESULTS = "data_quality_result"
QUALITY_RESULT_COLUMNS = {
    "dq_result_key": "bigint",
    "load_batch_id": "string",
    "check_name": "string",
    "check_category": "string",
    "target_object": "string",
    "severity": "string",
    "expected_value": "string",
    "actual_value": "string",
    "failed_row_count": "bigint",
    "check_passed": "boolean",
    "checked_at_utc": "timestamp",
}


class QualityError(RuntimeError):
    """Raised when a check with severity ``Error`` fails and ``fail_on_error`` is set."""


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check's metadata and the column expressions that compute its result."""

    name: str
    category: str
    severity: str
    target: str
    expected: Column
    actual: Column
    failed_rows: Column
    passed: Column


def check_counts_match(name: str, target: str, staged: str, stored: str) -> Check:
    """Build a check that reconciles the staging and warehouse row counts."""
    difference = F.abs(col(staged) - col(stored))
    return Check(
        name,
        "Completeness",
        ERROR,
        target,
        col(staged),
        col(stored),
        difference,
        difference == 0,
    )


def check_no_violations(
    name: str,
    count: str,
    category: str,
    target: str,
    expected: str,
    severity: str = WARNING,
    informs: bool = False,
) -> Check:
    """Build a check that the violation count is 0. If ``informs`` is set, it records the count and always passes."""
    violations = col(count)
    return Check(
        name,
        category,
        severity,
        target,
        lit(expected),
        violations,
        violations,
        lit(informs) | (violations == 0),
    )


def check_freshness(
    name: str, target: str, latest_load_column: str, now: datetime
) -> Check:
    """Build a check that the latest load is within ``FRESHNESS_THRESHOLD_DAYS`` calendar days. Empty tables fail."""
    hours, days = (
        count_time_boundaries(unit, col(latest_load_column), lit(now))
        for unit in ("hour", "day")
    )
    age = concat(hours.cast("string"), lit(" hours ago"))
    passed = coalesce(days <= FRESHNESS_THRESHOLD_DAYS, lit(False))
    return Check(
        name,
        "Timeliness",
        WARNING,
        target,
        lit(f"loaded within {FRESHNESS_THRESHOLD_DAYS} days"),
        age,
        lit(0),
        passed,
    )


def run_checks(
    warehouse: Warehouse, staging: Staging, now: datetime, fail_on_error: bool = False
) -> DataFrame:
    """Run the standard checks, record the results under a new batch ID and return them.

    A failed check raises ``QualityError`` only if its severity is ``Error`` and ``fail_on_error`` is set.
    """
    results_df = record_checks(
        warehouse.store,
        _compute_metrics(warehouse, staging),
        _build_standard_checks(now),
    )
    if fail_on_error:
        failed_checks = results_df.where(
            (col("severity") == ERROR) & ~col("check_passed")
        ).collect()
        if failed_checks:
            raise QualityError(
                f"Failed checks: {', '.join(sorted(row.check_name for row in failed_checks))}"
            )
    return results_df


def record_duplicate_gifts(warehouse: Warehouse, staging: Staging) -> DataFrame:
    """Record, in a separate batch, how many staged donation rows the fact load dropped for duplicate or null IDs."""
    return record_checks(
        warehouse.store,
        _compute_gift_id_metrics(staging),
        [_build_duplicate_gift_check("duplicate_donation_id")],
    )


def record_checks(
    store: TableStore, metrics_df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate checks against a single row of metrics, append the results under a new batch ID and return them."""
    store.create({QUALITY_RESULTS: QUALITY_RESULT_COLUMNS})
    last_key = store.snapshot(QUALITY_RESULTS).last_key
    result_structs = (
        _build_result_struct(check, key)
        for key, check in enumerate(checks, start=last_key + 1)
    )
    results_df = metrics_df.select(inline(array(*result_structs))).withColumns(
        {"load_batch_id": lit(str(uuid4())), "checked_at_utc": lit(datetime.now(UTC))}
    )
    with bounded_tasks(metrics_df):
        snapshot = store.appending(
            QUALITY_RESULTS, results_df, last_key=last_key + len(checks)
        )
    store.publish(snapshot)
    return store.scan(snapshot.last_added())


def import_results(store: TableStore, results_df: DataFrame) -> None:
    """Append externally recorded results, preserving their keys. Raise ``ValueError`` if a key already exists."""
    store.create({QUALITY_RESULTS: QUALITY_RESULT_COLUMNS})
    if not results_df.join(
        with_join_hint(store.read(QUALITY_RESULTS)), "dq_result_key", "left_semi"
    ).isEmpty():
        raise ValueError("Some of the results to import have the key of a stored one")
    last_key = max(
        results_df.agg(F.max("dq_result_key")).first()[0] or 0,
        store.snapshot(QUALITY_RESULTS).last_key,
    )
    store.publish(store.appending(QUALITY_RESULTS, results_df, last_key=last_key))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical data quality results from a directory of Parquet tables."""
    return read_table(spark, data_dir, QUALITY_RESULTS, QUALITY_RESULT_COLUMNS)


def _build_standard_checks(now: datetime) -> list[Check]:
    tables_to_reconcile = {
        "student": model.DIM_STUDENT,
        "donor": model.DIM_DONOR,
        "employee": model.DIM_EMPLOYEE,
        "donation": model.FACT_DONATION,
    }
    # Check names, targets and expected values are labels that are stored and displayed with the results.
    return [
        *(
            check_counts_match(
                f"row_count_reconciliation_{entity}",
                target=f"stg.{entity}_raw -> dw.{table.name}",
                staged=f"staged_{entity}s",
                stored=f"stored_{entity}s",
            )
            for entity, table in tables_to_reconcile.items()
        ),
        check_no_violations(
            "null_check_donation_amount",
            count="no_amount",
            category="Completeness",
            target="dw.fact_donation.amount",
            expected="0 nulls",
            severity=ERROR,
        ),
        check_no_violations(
            "null_check_donor_email",
            count="no_email",
            category="Completeness",
            target="dw.dim_donor.email",
            expected="0 nulls (informational - nulls are legitimate here)",
            informs=True,
        ),
        _build_duplicate_gift_check("duplicate_donation_id_source"),
        check_no_violations(
            "orphaned_donation_donor_fk",
            count="orphan_gifts",
            category="Consistency",
            target="dw.fact_donation.donor_key",
            expected="0 orphans (informational)",
            informs=True,
        ),
        check_no_violations(
            "orphaned_staff_hours_employee_fk",
            count="orphan_timesheets",
            category="Consistency",
            target="dw.fact_staff_hours.employee_key",
            expected="0 orphans (informational)",
            informs=True,
        ),
        check_no_violations(
            "donation_amount_outliers",
            count="outliers",
            category="Validity",
            target="dw.fact_donation.amount",
            expected=f"< ${OUTLIER_CAP:,}",
        ),
        check_no_violations(
            "student_age_range_check",
            count="odd_ages",
            category="Validity",
            target="dw.dim_student.age_at_enrollment",
            expected="between {} and {}".format(*AGE_RANGE),
        ),
        check_no_violations(
            "staff_hours_range_check",
            count="odd_hours",
            category="Validity",
            target="dw.fact_staff_hours.hours_logged",
            expected="between {} and {} (two-week-equivalent guard)".format(
                *WEEKLY_HOURS_RANGE
            ),
        ),
        check_freshness(
            "staging_freshness_student", "stg.student_raw", "newest_student_load", now
        ),
    ]


def _build_duplicate_gift_check(name: str) -> Check:
    return check_no_violations(
        name, "surplus_gift_rows", "Uniqueness", "stg.donation_raw", "0 duplicates"
    )


def _compute_metrics(warehouse: Warehouse, staging: Staging) -> DataFrame:
    row_count = F.count("*")
    return combine_aggregates(
        _aggregate_metrics(
            staging.rows(STUDENTS),
            staged_students=row_count,
            newest_student_load=F.max(LOADED_AT),
        ),
        _aggregate_metrics(
            staging.rows(DONORS),
            staged_donors=row_count,
            no_email=count_if(is_blank(col("email"))),
        ),
        _aggregate_metrics(staging.rows(EMPLOYEES), staged_employees=row_count),
        _compute_gift_id_metrics(staging),
        _aggregate_metrics(
            warehouse.members(model.DIM_STUDENT),
            stored_students=row_count,
            odd_ages=count_if(~col("age_at_enrollment").between(*AGE_RANGE)),
        ),
        _aggregate_metrics(warehouse.members(model.DIM_DONOR), stored_donors=row_count),
        _aggregate_metrics(
            warehouse.members(model.DIM_EMPLOYEE), stored_employees=row_count
        ),
        _aggregate_metrics(
            warehouse.read(model.FACT_DONATION),
            stored_donations=row_count,
            no_amount=count_if(isnull("amount")),
            orphan_gifts=count_if(col("donor_key") == UNKNOWN_KEY),
            outliers=count_if(col("amount") > OUTLIER_CAP),
        ),
        _aggregate_metrics(
            warehouse.read(model.FACT_STAFF_HOURS),
            orphan_timesheets=count_if(col("employee_key") == UNKNOWN_KEY),
            odd_hours=count_if(~col("hours_logged").between(*WEEKLY_HOURS_RANGE)),
        ),
    )


def _compute_gift_id_metrics(staging: Staging) -> DataFrame:
    """Count distinct donation IDs and duplicate rows. Every row with a null ID counts as a duplicate."""
    distinct_id_count = count_distinct("donation_id")
    return _aggregate_metrics(
        staging.rows(DONATIONS),
        staged_donations=distinct_id_count,
        surplus_gift_rows=F.count("*") - distinct_id_count,
    )


def _aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    return df.agg(*(metric.alias(name) for name, metric in metrics.items()))


def _build_result_struct(check: Check, key: int) -> Column:
    return struct(
        lit(key).alias("dq_result_key"),
        lit(check.name).alias("check_name"),
        lit(check.category).alias("check_category"),
        lit(check.target).alias("target_object"),
        lit(check.severity).alias("severity"),
        check.expected.cast("string").alias("expected_value"),
        check.actual.cast("string").alias("actual_value"),
        check.failed_rows.alias("failed_row_count"),
        check.passed.alias("check_passed"),
    )
