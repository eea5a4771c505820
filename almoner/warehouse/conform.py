"""Conformance rules for raw staged data: row validation, deduplication to the latest record, and type casting.

These rules are shared by the batch loads, the staging reports and the streaming jobs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, row_number, struct, when

from almoner.functions.numbers import rounded_ratio
from almoner.functions.text import is_blank
from almoner.operators.merge import CREATED_AT
from almoner.operators.newest import (
    LOADED_AT,
    top_n_per_key,
    latest_first_order,
    get_latest_records_prefiltered,
    get_latest_records,
)
from almoner.operators.reshape import unpivot_periods
from almoner.staging.feeds import (
    DONATIONS,
    DONORS,
    EMPLOYEES,
    STUDENTS,
    TERM_PREFIXES,
    Feed,
)
from almoner.warehouse.model import DROPOUT, OUTCOMES, UNKNOWN_ID, UNKNOWN_NAME

# Maps each student attribute to its source column in staging.
STUDENT_ATTRIBUTES = {
    "gender": "gender",
    "age_at_enrollment": "age_at_enrollment",
    "marital_status": "marital_status",
    "nationality": "nationality",
    "is_international": "international",
    "is_displaced": "displaced",
    "has_special_needs": "educational_special_needs",
    "is_scholarship_holder": "scholarship_holder",
    "is_debtor": "debtor",
    "tuition_fees_up_to_date": "tuition_fees_up_to_date",
    "attendance_type": "attendance_type",
    "application_mode": "application_mode",
    "admission_grade": "admission_grade",
    "previous_qualification": "previous_qualification",
    "previous_qual_grade": "previous_qualification_grade",
    "mothers_qualification": "mothers_qualification",
    "fathers_qualification": "fathers_qualification",
}

# Maps each term result to its source column in staging. Both names omit the term prefix.
_TERM_RESULTS = {
    "units_credited": "units_credited",
    "units_enrolled": "units_enrolled",
    "units_evaluations": "units_evaluations",
    "units_approved": "units_approved",
    "units_grade": "units_grade",
    "units_without_evals": "units_without_evaluations",
}
_ALL_TERM_COLUMNS = {
    prefix + result: prefix + source
    for prefix in TERM_PREFIXES.values()
    for result, source in _TERM_RESULTS.items()
}
TERM_MEASURES = (*_TERM_RESULTS, "approval_rate")

ECONOMIC_INDICATORS = ("unemployment_rate", "inflation_rate", "gdp")
OUTCOME_MEASURES = ("outcome_status", "is_dropout", *ECONOMIC_INDICATORS)
_OUTCOME_SOURCE_COLUMNS = ("course", *ECONOMIC_INDICATORS, "target")


def is_member_id(column: str) -> Column:
    """Check that a donor or employee ID is neither null nor the Unknown ID. Never evaluates to null."""
    return col(column).isNotNull() & (col(column) != UNKNOWN_ID)


def is_member_name(column: str) -> Column:
    """Check that a department or course name is neither blank nor the Unknown name. Never evaluates to null."""
    return ~is_blank(col(column)) & (col(column) != UNKNOWN_NAME)


def name_or_unknown(column: str) -> Column:
    return when(is_member_name(column), col(column)).otherwise(UNKNOWN_NAME)


def is_gift_row() -> Column:
    """Check that a staged donation has an ID and a parseable amount. Never evaluates to null."""
    return col("donation_id").isNotNull() & DONATIONS.typed("amount").isNotNull()


def is_outcome_row() -> Column:
    """Check that a staged student row has a valid outcome. Never evaluates to null."""
    return col("target").isNotNull() & col("target").isin(*OUTCOMES)


def get_first_load_times(staged: DataFrame, key: str) -> DataFrame:
    """Return the earliest load timestamp for each key as ``CREATED_AT``."""
    return staged.groupBy(key).agg(F.min(LOADED_AT).alias(CREATED_AT))


def current_donors(staged: DataFrame) -> DataFrame:
    """Return the latest record for each donor. The email address is not propagated beyond staging."""
    columns = ["donor_name", "donor_since", "donor_type", "region"]
    latest = get_latest_records(
        staged.where(is_member_id("donor_id")), ["donor_id"], columns
    )
    return _cast_with_source_columns(latest, DONORS).withColumnRenamed(
        "donor_since", "donor_since_date"
    )


def current_employees(staged: DataFrame) -> DataFrame:
    """Return the latest record for each employee, with ``department_name`` added."""
    latest = get_latest_records(
        staged.where(is_member_id("employee_id")),
        ["employee_id"],
        list(EMPLOYEES.types),
    )
    typed = latest.withColumns(_get_typed_columns(EMPLOYEES, EMPLOYEES.typed_columns))
    return typed.withColumn("department_name", name_or_unknown("department"))


def current_gifts(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each donation's latest record: ID, donor ID, raw date, amount, load timestamp and ``extra_columns``.

    Invalid rows are dropped before deduplication, so an unparseable correction does not replace an earlier record.
    """
    return parse_gifts(current_gift_rows(staged, *extra_columns))


def current_gift_rows(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the same records as ``current_gifts``, before type casting."""
    columns = ["donor_id", "donation_date", "amount", *extra_columns]
    return get_latest_records_prefiltered(
        staged.where(is_gift_row()), ["donation_id"], columns
    )


def parse_gifts(df: DataFrame) -> DataFrame:
    """Cast the output of ``current_gift_rows``, preserving the raw strings in ``source_*`` columns."""
    donations = _cast_with_source_columns(df, DONATIONS)
    # The upstream filter has already validated the amount format.
    return donations.withColumn(
        "amount", col("source_amount").try_cast(DONATIONS.types["amount"])
    )


def current_students(staged: DataFrame) -> DataFrame:
    """Return the attributes from each student's latest record."""
    return _cast_student_attributes(
        _get_latest_student_rows(staged, STUDENT_ATTRIBUTES.values())
    )


def current_term_results(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``program_code`` and both terms' measures, in wide format, from each student's latest record."""
    latest = _get_latest_student_rows(
        staged, ["course", *_ALL_TERM_COLUMNS.values(), *extra_columns]
    )
    return _with_term_measures(latest).withColumnRenamed("course", "program_code")


def unpivot_terms(results: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each ``current_term_results`` row into two rows of ``id_columns``, ``term_number`` and term measures."""
    return results.select(
        *id_columns, unpivot_periods("term_number", TERM_PREFIXES, TERM_MEASURES)
    )


def current_outcomes(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``program_code`` and the outcome from each student's latest record with a valid outcome."""
    return _with_outcome_measures(
        _get_latest_student_rows(
            staged.where(is_outcome_row()), [*_OUTCOME_SOURCE_COLUMNS, *extra_columns]
        )
    )


def build_student_records(staged: DataFrame) -> DataFrame:
    """Compute the columns of ``current_students``, ``current_term_results`` and ``current_outcomes`` in one scan.

    ``program_code`` comes from the outcome record, so both it and the outcome are null if no valid outcome exists.
    """
    order = latest_first_order(list(STUDENTS.types))
    # Limit the window input to two rows per student: the latest with a valid outcome and the latest without.
    staged = top_n_per_key(
        staged.withColumn("_valid", is_outcome_row()), ["student_id", "_valid"], order
    )
    window = Window.partitionBy("student_id").orderBy(*order)
    latest_outcome = first(_outcome_source_struct(), ignorenulls=True)
    ranked = staged.withColumns(
        {
            "_rank": row_number().over(window),
            "_outcome": latest_outcome.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return _to_student_records(ranked.where(col("_rank") == 1))


def conform_student_rows(staged: DataFrame) -> DataFrame:
    """Apply the ``build_student_records`` transformations to each row, without deduplication. Supports streaming."""
    return _to_student_records(staged.withColumn("_outcome", _outcome_source_struct()))


def _get_latest_student_rows(staged: DataFrame, columns: Iterable[str]) -> DataFrame:
    return get_latest_records(staged, ["student_id"], list(columns))


def _outcome_source_struct() -> Column:
    return when(is_outcome_row(), struct(*_OUTCOME_SOURCE_COLUMNS))


def _to_student_records(df: DataFrame) -> DataFrame:
    return _with_outcome_measures(
        _with_term_measures(
            _cast_student_attributes(
                df.drop(*_OUTCOME_SOURCE_COLUMNS).select("*", "_outcome.*")
            )
        )
    )


def _get_typed_columns(feed: Feed, columns: Iterable[str]) -> dict[str, Column]:
    return {column: feed.typed(column) for column in columns}


def _cast_with_source_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's typed columns, preserving each raw string as ``source_<column>``."""
    columns = [column for column in feed.typed_columns if column in df.columns]
    return df.withColumns(
        {
            **_get_typed_columns(feed, columns),
            **{f"source_{column}": col(column) for column in columns},
        }
    )


def _cast_student_attributes(df: DataFrame) -> DataFrame:
    typed_attributes = {
        name: source
        for name, source in STUDENT_ATTRIBUTES.items()
        if source in STUDENTS.typed_columns
    }
    return df.withColumns(
        {name: STUDENTS.typed(source) for name, source in typed_attributes.items()}
    )


def _with_term_measures(df: DataFrame) -> DataFrame:
    results = df.withColumns(
        {result: STUDENTS.typed(source) for result, source in _ALL_TERM_COLUMNS.items()}
    )
    return results.withColumns(
        {
            f"{prefix}approval_rate": _approval_rate(prefix)
            for prefix in TERM_PREFIXES.values()
        }
    )


def _approval_rate(prefix: str) -> Column:
    """Return units approved divided by units enrolled, not capped at 1. Null unless units enrolled is positive."""
    return rounded_ratio(
        col(f"{prefix}units_approved"), col(f"{prefix}units_enrolled"), 15, 10
    )


def _with_outcome_measures(df: DataFrame) -> DataFrame:
    measures = {
        "is_dropout": (col("target") == DROPOUT).cast("int"),
        **_get_typed_columns(STUDENTS, ECONOMIC_INDICATORS),
    }
    return df.withColumns(measures).withColumnsRenamed(
        {"target": "outcome_status", "course": "program_code"}
    )
