"""Definitions of the five source feeds: columns, target data types and file headers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from almoner.functions.casts import cast_text
from almoner.operators.newest import LOADED_AT
from almoner.sources.tables import Columns

LINEAGE_COLUMNS = {
    "src_file_name": "string",
    "load_batch_id": "string",
    LOADED_AT: "timestamp",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed and its staging table, which stores every feed column as a string.

    ``file_stem`` is the feed's file name prefix, and ``key`` is its expected unique key. ``types`` maps the columns,
    in table order, to the types they are cast to downstream. ``renamed`` maps header names to columns where they
    differ; columns without a header stay null. ``generated_id`` is the column name and format of a sequential id to
    generate for files that have no id column.
    """

    name: str
    table: str
    file_stem: str
    key: tuple[str, ...]
    types: Columns
    renamed: Mapping[str, str] | None = None
    generated_id: tuple[str, str] | None = None

    @property
    def headers(self) -> Mapping[str, str]:
        return self.renamed or {column: column for column in self.types}

    @property
    def staged_columns(self) -> Columns:
        return {**dict.fromkeys(self.types, "string"), **LINEAGE_COLUMNS}

    @property
    def typed_columns(self) -> list[str]:
        """The columns with a non-string target type."""
        return [
            column for column, type_name in self.types.items() if type_name != "string"
        ]

    def typed(self, column: str) -> Column:
        """Cast a staged column to its target type. Unparseable values become null."""
        return cast_text(col(column), self.types[column])


DONORS = Feed(
    name="donors",
    table="donor_raw",
    file_stem="donor",
    key=("donor_id",),
    types={
        "donor_id": "string",
        "donor_name": "string",
        "donor_since": "date",
        "donor_type": "string",
        "region": "string",
        "email": "string",
    },
)

DONATIONS = Feed(
    name="donations",
    table="donation_raw",
    file_stem="donation",
    key=("donation_id",),
    types={
        "donation_id": "string",
        "donor_id": "string",
        "donation_date": "date",
        "amount": "decimal(12,2)",
        "campaign": "string",
        "payment_method": "string",
        "is_recurring": "boolean",
    },
)

EMPLOYEES = Feed(
    name="employees",
    table="employee_raw",
    file_stem="employee",
    key=("employee_id",),
    types={
        "employee_id": "string",
        "employee_name": "string",
        "department": "string",
        "job_title": "string",
        "hire_date": "date",
        "termination_date": "date",
        "employment_status": "string",
        "is_full_time": "boolean",
    },
)

STAFF_HOURS = Feed(
    name="staff_hours",
    table="staff_hours_raw",
    file_stem="staff_hours",
    key=("employee_id", "week_ending_date"),
    types={
        "employee_id": "string",
        "week_ending_date": "date",
        "hours_logged": "decimal(6,2)",
        "program_area": "string",
    },
)

# Each student row has one set of these result columns per term, identified by prefix.
TERM_PREFIXES = {1: "sem1_", 2: "sem2_"}
_TERM_TYPES = {
    "units_credited": "smallint",
    "units_enrolled": "smallint",
    "units_evaluations": "smallint",
    "units_approved": "smallint",
    "units_grade": "decimal(6,3)",
    "units_without_evaluations": "smallint",
}

STUDENTS = Feed(
    name="students",
    table="student_raw",
    file_stem="student",
    key=("student_id",),
    types={
        "student_id": "string",
        "marital_status": "string",
        "application_mode": "string",
        "application_order": "string",
        "course": "string",
        "attendance_type": "string",
        "previous_qualification": "string",
        "previous_qualification_grade": "decimal(6,2)",
        "nationality": "string",
        "mothers_qualification": "string",
        "fathers_qualification": "string",
        "mothers_occupation": "string",
        "fathers_occupation": "string",
        "admission_grade": "decimal(6,2)",
        "displaced": "boolean",
        "educational_special_needs": "boolean",
        "debtor": "boolean",
        "tuition_fees_up_to_date": "boolean",
        "gender": "string",
        "scholarship_holder": "boolean",
        "age_at_enrollment": "smallint",
        "international": "boolean",
        **{
            prefix + name: type_name
            for prefix in TERM_PREFIXES.values()
            for name, type_name in _TERM_TYPES.items()
        },
        "unemployment_rate": "decimal(6,2)",
        "inflation_rate": "decimal(6,2)",
        "gdp": "decimal(8,2)",
        "target": "string",
    },
    # Header names exactly as they appear in the source files, including misspellings.
    renamed={
        "Marital status": "marital_status",
        "Application mode": "application_mode",
        "Application order": "application_order",
        "Course": "course",
        "Daytime/evening attendance": "attendance_type",
        "Previous qualification": "previous_qualification",
        "Nacionality": "nationality",
        "Mother's qualification": "mothers_qualification",
        "Father's qualification": "fathers_qualification",
        "Mother's occupation": "mothers_occupation",
        "Father's occupation": "fathers_occupation",
        "Displaced": "displaced",
        "Educational special needs": "educational_special_needs",
        "Debtor": "debtor",
        "Tuition fees up to date": "tuition_fees_up_to_date",
        "Gender": "gender",
        "Scholarship holder": "scholarship_holder",
        "Age at enrollment": "age_at_enrollment",
        "International": "international",
        **{
            f"Curricular units {ordinal} sem ({result})": f"{prefix}units_{result.replace(' ', '_')}"
            for ordinal, prefix in zip(("1st", "2nd"), TERM_PREFIXES.values())
            for result in (
                "credited",
                "enrolled",
                "evaluations",
                "approved",
                "grade",
                "without evaluations",
            )
        },
        "Unemployment rate": "unemployment_rate",
        "Inflation rate": "inflation_rate",
        "GDP": "gdp",
        "Target": "target",
    },
    # The files are anonymized, so student ids are stable only while the source row order stays the same.
    generated_id=("student_id", "STU%05d"),
)

# Listed in staging order.
FEEDS = (STUDENTS, DONORS, DONATIONS, EMPLOYEES, STAFF_HOURS)
