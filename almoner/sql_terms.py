"""Shared DuckDB SQL expressions and CTEs for the warehouse's core definitions, over the staging tables.

Each package's ``sql`` module builds on these to define the expected results of its queries. The SQL shares no code
with the Spark jobs, so the tests can use it as an independent reference implementation.
"""


def smallint(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS SMALLINT) END)"


def decimal(text: str, precision: int, scale: int) -> str:
    is_valid = f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')"
    rounded = f"TRY_CAST({text} AS DECIMAL(38,{scale}))"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST({rounded} AS DECIMAL({precision},{scale})) END)"


def day(text: str) -> str:
    is_valid = f"regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND {text} NOT LIKE '%0000-%'"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST(trim({text}, ' ') AS DATE) END)"


def calendar_day(text: str) -> str:
    return f"(CASE WHEN year({day(text)}) BETWEEN 2015 AND 2030 THEN {day(text)} END)"


def flag(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, ' *[tT][rR][uU][eE] *') THEN true
        WHEN regexp_full_match({text}, ' *[fF][aA][lL][sS][eE] *') THEN false
        WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN regexp_matches({text}, '[1-9]') END)"""


def fiscal_year(date: str) -> str:
    return f"CAST(year({date}) + CASE WHEN month({date}) >= 7 THEN 1 ELSE 0 END AS INTEGER)"


def fiscal_quarter(date: str) -> str:
    return f"[3, 4, 1, 2][quarter({date})]"


def date_key(date: str) -> str:
    return f"coalesce(CAST(strftime({date}, '%Y%m%d') AS INTEGER), -1)"


def name_or_unknown(text: str) -> str:
    return f"(CASE WHEN trim({text}, ' ') <> '' THEN {text} ELSE 'Unknown' END)"


def cast_money(value: str) -> str:
    return f"CAST({value} AS DECIMAL(38,2))"


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide and round half away from zero. Uses integer arithmetic because DuckDB divides decimals as doubles."""
    dividend = f"CAST(abs(CAST({numerator} AS DECIMAL(38,2))) * {10**scale} AS HUGEINT)"
    divisor = f"CAST({denominator} AS HUGEINT)"
    rounded = f"CAST(sign({numerator}) * ((2 * {dividend} + {divisor}) // (2 * {divisor})) AS DECIMAL(27,0))"
    quotient = (
        f"CAST({rounded} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"
    )
    return f"(CASE WHEN {denominator} > 0 THEN {quotient} END)"


def percent(numerator: str, denominator: str, scale: int = 2) -> str:
    return ratio(f"100 * {numerator}", denominator, 5, scale)


def risk_tier(probability: str) -> str:
    return f"""(CASE WHEN {probability} >= 0.60 THEN 'High' WHEN {probability} >= 0.30 THEN 'Medium'
        WHEN {probability} IS NOT NULL THEN 'Low' END)"""


def qualify_latest(key: str, alias: str) -> str:
    """Keep the latest row per key, breaking ties on the columns of the staging table ``alias``, nulls last."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {alias}.loaded_at_utc DESC, {alias}) = 1"


AMOUNT = decimal("amount", 12, 2)

GIFT_ROWS = f"""gift_rows AS (
    SELECT * FROM donation_raw WHERE donation_id IS NOT NULL AND {AMOUNT} IS NOT NULL
)"""

GIFTS = f"""{GIFT_ROWS},
gifts AS (
    SELECT * REPLACE ({AMOUNT} AS amount, {flag("is_recurring")} AS is_recurring),
           {calendar_day("donation_date")} AS given_on,
           {fiscal_year("given_on")} AS fiscal_year,
           {fiscal_quarter("given_on")} AS fiscal_quarter
    FROM (SELECT * FROM gift_rows r {qualify_latest("donation_id", "r")})
)"""

DONORS = f"""donors AS (
    SELECT *, {day("donor_since")} AS donor_since_date,
           min(loaded_at_utc) OVER (PARTITION BY donor_id) AS first_loaded_at
    FROM donor_raw r WHERE donor_id <> 'UNKNOWN' {qualify_latest("donor_id", "r")}
)"""

EMPLOYEES = f"""employees AS (
    SELECT * REPLACE ({day("hire_date")} AS hire_date, {day("termination_date")} AS termination_date,
                      {flag("is_full_time")} AS is_full_time),
           {name_or_unknown("department")} AS department_name
    FROM (SELECT * FROM employee_raw r WHERE employee_id <> 'UNKNOWN' {qualify_latest("employee_id", "r")})
)"""

TIMESHEETS = f"""{EMPLOYEES},
timesheets AS (
    SELECT coalesce(e.employee_id, 'UNKNOWN') AS employee, e.department_name,
           {calendar_day("week_ending_date")} AS week, {decimal("hours_logged", 6, 2)} AS hours, program_area
    FROM staff_hours_raw r LEFT JOIN employees e ON e.employee_id = r.employee_id
    WHERE r.employee_id IS NOT NULL {qualify_latest("employee, week", "r")}
)"""

_FLAGS = (
    "displaced",
    "educational_special_needs",
    "debtor",
    "tuition_fees_up_to_date",
    "scholarship_holder",
)
_COUNTS = ("credited", "enrolled", "evaluations", "approved", "without_evaluations")
_STUDENT_VALUES = {
    **{column: flag(column) for column in (*_FLAGS, "international")},
    **{
        f"sem{term}_units_{count}": smallint(f"sem{term}_units_{count}")
        for term in (1, 2)
        for count in _COUNTS
    },
    **{
        column: decimal(column, 6, 3)
        for column in ("sem1_units_grade", "sem2_units_grade")
    },
    **{
        column: decimal(column, 6, 2)
        for column in ("previous_qualification_grade", "admission_grade")
    },
    "age_at_enrollment": smallint("age_at_enrollment"),
}

STUDENTS = f"""typed_students AS (
    SELECT * REPLACE ({", ".join(f"{value} AS {column}" for column, value in _STUDENT_VALUES.items())})
    FROM (SELECT * FROM student_raw r {qualify_latest("student_id", "r")})
),
students AS (
    SELECT *, {ratio("sem1_units_approved", "sem1_units_enrolled", 15, 10)} AS sem1_approval_rate,
              {ratio("sem2_units_approved", "sem2_units_enrolled", 15, 10)} AS sem2_approval_rate,
           coalesce((SELECT program_name FROM course_lookup_raw WHERE course_code = course),
                    {name_or_unknown("course")}) AS program_name
    FROM typed_students
)"""

TERMS = f"""{STUDENTS},
terms AS ({" UNION ALL ".join(
    f'''SELECT student_id, {term} AS term_number, program_name, sem{term}_units_credited AS units_credited,
               sem{term}_units_enrolled AS units_enrolled, sem{term}_units_evaluations AS units_evaluations,
               sem{term}_units_approved AS units_approved, sem{term}_units_grade AS units_grade,
               sem{term}_units_without_evaluations AS units_without_evals, sem{term}_approval_rate AS approval_rate
        FROM students'''
    for term in (1, 2)
)})"""

OUTCOMES = f"""outcomes AS (
    SELECT student_id, course, target AS outcome_status, CAST(target = 'Dropout' AS INTEGER) AS is_dropout,
           coalesce((SELECT program_name FROM course_lookup_raw WHERE course_code = course),
                    {name_or_unknown("course")}) AS program_name,
           {decimal("unemployment_rate", 6, 2)} AS unemployment_rate,
           {decimal("inflation_rate", 6, 2)} AS inflation_rate, {decimal("gdp", 8, 2)} AS gdp
    FROM (SELECT * FROM student_raw r WHERE target IN ('Dropout', 'Enrolled', 'Graduate') {qualify_latest("student_id", "r")})
)"""
