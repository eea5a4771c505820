"""Star schema definition: six dimensions and four fact tables loaded by merge.

Dimensions are overwritten in place (SCD Type 1), and each has an Unknown member with key -1 for unmatched fact rows.
``source_*`` columns preserve the raw staged value of a cast column when it is a tiebreaker between rows of one load.
"""

from datetime import date

from almoner.operators.merge import (
    CREATED_AT,
    UNKNOWN_KEY,
    UPDATED_AT,
    SurrogateKeyStrategy,
    Table,
)

# Placeholder values for the Unknown members.
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_NAME = "Unknown"
UNKNOWN_DONOR_NAME = "Unknown Donor"
UNKNOWN_EMPLOYEE_NAME = "Unknown Employee"
UNKNOWN_DATE = date(1900, 1, 1)

# Valid student outcomes. Only the resolved outcomes are final.
DROPOUT, ENROLLED, GRADUATE = OUTCOMES = ("Dropout", "Enrolled", "Graduate")
RESOLVED_OUTCOMES = (DROPOUT, GRADUATE)

_AUDIT = {CREATED_AT: "timestamp", UPDATED_AT: "timestamp"}
_FACT_AUDIT = {"load_batch_id": "string", **_AUDIT}

DIM_DATE = Table(
    name="dim_date",
    columns={
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "day_name": "string",
        "day_of_week": "int",
        "is_weekend": "boolean",
        "week_of_year": "int",
        "month_number": "int",
        "month_name": "string",
        "quarter_number": "int",
        "calendar_year": "int",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
    },
    grain=("date_key",),
    unknown={
        "date_key": UNKNOWN_KEY,
        "full_date": UNKNOWN_DATE,
        "day_of_month": 1,
        "day_name": UNKNOWN_NAME,
        "day_of_week": 1,
        "is_weekend": False,
        "week_of_year": 1,
        "month_number": 1,
        "month_name": UNKNOWN_NAME,
        "quarter_number": 1,
        "calendar_year": UNKNOWN_DATE.year,
        "fiscal_year": UNKNOWN_DATE.year,
        "fiscal_quarter": 1,
    },
)

DIM_DONOR = Table(
    name="dim_donor",
    columns={
        "donor_key": "bigint",
        "donor_id": "string",
        "donor_name": "string",
        "donor_type": "string",
        "region": "string",
        "donor_since_date": "date",
        **_AUDIT,
        "source_donor_since": "string",
    },
    grain=("donor_id",),
    key="donor_key",
    numbering=SurrogateKeyStrategy.DENSE,
    unknown={
        "donor_key": UNKNOWN_KEY,
        "donor_id": UNKNOWN_ID,
        "donor_name": UNKNOWN_DONOR_NAME,
        "donor_type": UNKNOWN_NAME,
    },
    tie_break=("donor_name", "source_donor_since", "donor_type", "region"),
)

DIM_DEPARTMENT = Table(
    name="dim_department",
    columns={
        "department_key": "bigint",
        "department_name": "string",
        CREATED_AT: "timestamp",
    },
    grain=("department_name",),
    key="department_key",
    numbering=SurrogateKeyStrategy.DENSE,
    unknown={"department_key": UNKNOWN_KEY, "department_name": UNKNOWN_NAME},
)

DIM_EMPLOYEE = Table(
    name="dim_employee",
    columns={
        "employee_key": "bigint",
        "employee_id": "string",
        "employee_name": "string",
        "department_key": "bigint",
        "job_title": "string",
        "hire_date": "date",
        "termination_date": "date",
        "employment_status": "string",
        "is_full_time": "boolean",
        **_AUDIT,
    },
    grain=("employee_id",),
    key="employee_key",
    numbering=SurrogateKeyStrategy.DENSE,
    unknown={
        "employee_key": UNKNOWN_KEY,
        "employee_id": UNKNOWN_ID,
        "employee_name": UNKNOWN_EMPLOYEE_NAME,
        "department_key": UNKNOWN_KEY,
    },
    resolved=("department_key",),
)

# Programs are matched on code rather than name, so relabelling is idempotent and never changes a fact's program key.
DIM_PROGRAM = Table(
    name="dim_program",
    columns={
        "program_key": "bigint",
        "program_code": "string",
        "program_name": "string",
        "program_area": "string",
        CREATED_AT: "timestamp",
    },
    grain=("program_code",),
    key="program_key",
    numbering=SurrogateKeyStrategy.DENSE,
    unknown={
        "program_key": UNKNOWN_KEY,
        "program_code": UNKNOWN_NAME,
        "program_name": UNKNOWN_NAME,
        "program_area": UNKNOWN_NAME,
    },
)

DIM_STUDENT = Table(
    name="dim_student",
    columns={
        "student_key": "bigint",
        "student_id": "string",
        "gender": "string",
        "age_at_enrollment": "smallint",
        "marital_status": "string",
        "nationality": "string",
        "is_international": "boolean",
        "is_displaced": "boolean",
        "has_special_needs": "boolean",
        "is_scholarship_holder": "boolean",
        "is_debtor": "boolean",
        "tuition_fees_up_to_date": "boolean",
        "attendance_type": "string",
        "application_mode": "string",
        "admission_grade": "decimal(6,2)",
        "previous_qualification": "string",
        "previous_qual_grade": "decimal(6,2)",
        "mothers_qualification": "string",
        "fathers_qualification": "string",
        **_AUDIT,
    },
    grain=("student_id",),
    key="student_key",
    numbering=SurrogateKeyStrategy.DENSE,
    unknown={
        "student_key": UNKNOWN_KEY,
        "student_id": UNKNOWN_ID,
        "gender": UNKNOWN_NAME,
    },
)

FACT_STUDENT_TERM = Table(
    name="fact_student_term",
    columns={
        "student_term_key": "bigint",
        "student_key": "bigint",
        "program_key": "bigint",
        "term_number": "int",
        "units_credited": "smallint",
        "units_enrolled": "smallint",
        "units_evaluations": "smallint",
        "units_approved": "smallint",
        "units_grade": "decimal(6,3)",
        "units_without_evals": "smallint",
        "approval_rate": "decimal(15,10)",
        **_FACT_AUDIT,
    },
    grain=("student_key", "term_number"),
    key="student_term_key",
    resolved=("program_key",),
)

FACT_STUDENT_OUTCOME = Table(
    name="fact_student_outcome",
    columns={
        "student_outcome_key": "bigint",
        "student_key": "bigint",
        "program_key": "bigint",
        "outcome_status": "string",
        "is_dropout": "int",
        "unemployment_rate": "decimal(6,2)",
        "inflation_rate": "decimal(6,2)",
        "gdp": "decimal(8,2)",
        **_FACT_AUDIT,
    },
    grain=("student_key",),
    key="student_outcome_key",
    resolved=("program_key",),
)

FACT_DONATION = Table(
    name="fact_donation",
    columns={
        "donation_key": "bigint",
        "donation_id": "string",
        "donor_key": "bigint",
        "date_key": "int",
        "campaign": "string",
        "payment_method": "string",
        "is_recurring": "boolean",
        "amount": "decimal(12,2)",
        "src_file_name": "string",
        **_FACT_AUDIT,
        "source_donor_id": "string",
        "source_donation_date": "string",
        "source_amount": "string",
        "source_is_recurring": "string",
    },
    grain=("donation_id",),
    key="donation_key",
    tie_break=(
        "source_donor_id",
        "source_donation_date",
        "source_amount",
        "campaign",
        "payment_method",
        "source_is_recurring",
        "src_file_name",
        "load_batch_id",
    ),
    resolved=("donor_key", "date_key"),
)

FACT_STAFF_HOURS = Table(
    name="fact_staff_hours",
    columns={
        "staff_hours_key": "bigint",
        "employee_key": "bigint",
        "date_key": "int",
        "program_area": "string",
        "hours_logged": "decimal(6,2)",
        **_FACT_AUDIT,
    },
    grain=("employee_key", "date_key"),
    key="staff_hours_key",
)

# Gapless keys for every donation ID ever staged, in arrival order, for systems that need a sequence number.
DONATION_KEYS = Table(
    name="donation_keys",
    columns={
        "donation_id": "string",
        "donation_key": "bigint",
        CREATED_AT: "timestamp",
    },
    grain=("donation_id",),
    key="donation_key",
    numbering=SurrogateKeyStrategy.ORDERED,
)

# Dimensions loaded from staging. The date dimension is generated instead.
DIMENSIONS = (DIM_DONOR, DIM_DEPARTMENT, DIM_EMPLOYEE, DIM_PROGRAM, DIM_STUDENT)
FACTS = (FACT_STUDENT_TERM, FACT_STUDENT_OUTCOME, FACT_DONATION, FACT_STAFF_HOURS)

# Maps each foreign key column to the dimension it references.
DIMENSION_BY_KEY = {"date_key": DIM_DATE, **{table.key: table for table in DIMENSIONS}}
