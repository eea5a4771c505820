"""DuckDB SQL equivalents of the table loads. Surrogate keys are omitted where their values are arbitrary."""

from almoner.sql_terms import (
    DONORS,
    EMPLOYEES,
    GIFTS,
    OUTCOMES,
    STUDENTS,
    TERMS,
    TIMESHEETS,
    calendar_day,
    date_key,
    name_or_unknown,
)

DONOR_DIMENSION_SQL = f"""
WITH {DONORS}
SELECT donor_id, donor_name, donor_type, region, donor_since_date,
       first_loaded_at AS dw_created_at_utc, loaded_at_utc AS dw_updated_at_utc
FROM donors
UNION ALL BY NAME SELECT 'UNKNOWN' AS donor_id, 'Unknown Donor' AS donor_name, 'Unknown' AS donor_type
"""

DEPARTMENT_DIMENSION_SQL = f"""
SELECT department AS department_name, min(loaded_at_utc) AS dw_created_at_utc
FROM employee_raw WHERE {name_or_unknown("department")} <> 'Unknown' GROUP BY department
UNION ALL SELECT 'Unknown', NULL
"""

EMPLOYEE_DIMENSION_SQL = f"""
WITH {EMPLOYEES}
SELECT employee_id, employee_name, department_name, job_title, hire_date, termination_date, employment_status,
       is_full_time
FROM employees
UNION ALL BY NAME SELECT 'UNKNOWN' AS employee_id, 'Unknown Employee' AS employee_name, 'Unknown' AS department_name
"""

PROGRAM_DIMENSION_SQL = f"""
SELECT code AS program_code, coalesce(program_name, code) AS program_name, program_area
FROM (SELECT course AS code FROM student_raw UNION SELECT course_code FROM course_lookup_raw)
LEFT JOIN course_lookup_raw ON course_code = code
WHERE {name_or_unknown("code")} <> 'Unknown'
UNION ALL SELECT 'Unknown', 'Unknown', 'Unknown'
"""

REAL_PROGRAMS_SQL = f"""
SELECT program_name, program_area FROM ({PROGRAM_DIMENSION_SQL}) WHERE program_code <> 'Unknown'
"""

STUDENT_DIMENSION_SQL = f"""
WITH {STUDENTS}
SELECT student_id, gender, age_at_enrollment, marital_status, nationality, international AS is_international,
       displaced AS is_displaced, educational_special_needs AS has_special_needs,
       scholarship_holder AS is_scholarship_holder, debtor AS is_debtor, tuition_fees_up_to_date, attendance_type,
       application_mode, admission_grade, previous_qualification, previous_qualification_grade AS previous_qual_grade,
       mothers_qualification, fathers_qualification
FROM students
UNION ALL BY NAME SELECT 'UNKNOWN' AS student_id, 'Unknown' AS gender
"""

LOAD_FACT_STUDENT_TERM_SQL = f"WITH {TERMS} SELECT * FROM terms"

LOAD_FACT_STUDENT_OUTCOME_SQL = f"""
WITH {OUTCOMES}
SELECT student_id, program_name, outcome_status, is_dropout, unemployment_rate, inflation_rate, gdp FROM outcomes
"""

LOAD_FACT_DONATION_SQL = f"""
WITH {GIFTS}, {DONORS}
SELECT donation_id, coalesce(d.donor_id, 'UNKNOWN') AS donor_id, {date_key("given_on")} AS date_key, campaign,
       payment_method, is_recurring, amount, g.load_batch_id
FROM gifts g LEFT JOIN donors d ON d.donor_id = g.donor_id
"""

LOAD_FACT_STAFF_HOURS_SQL = f"""
WITH {TIMESHEETS}
SELECT employee AS employee_id, {date_key("week")} AS date_key, program_area, hours AS hours_logged FROM timesheets
"""

REPEATED_LOAD_KEYS_SQL = f"""
SELECT *, count(*) AS violating_rows
FROM (
    SELECT 'dim_donor' AS table_name, loaded_at_utc, donor_id AS offending_key FROM donor_raw
    UNION ALL SELECT 'dim_employee', loaded_at_utc, employee_id FROM employee_raw
    UNION ALL SELECT 'fact_staff_hours', loaded_at_utc,
        if(employee_id IN (SELECT employee_id FROM employee_raw), employee_id, 'UNKNOWN')
        || ' / ' || {date_key(calendar_day("week_ending_date"))}
    FROM staff_hours_raw WHERE employee_id IS NOT NULL
)
WHERE offending_key <> 'UNKNOWN' GROUP BY ALL HAVING count(*) > 1
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT donation_id, row_number() OVER (ORDER BY min(loaded_at_utc), donation_id) AS donation_key,
       min(loaded_at_utc) AS first_loaded_at
FROM donation_raw WHERE donation_id IS NOT NULL GROUP BY donation_id
"""

GUARDED_DONOR_MERGE_SQL = """
WITH ids AS (
    SELECT loaded_at_utc, donor_id, count(*) AS copies,
           count(*) FILTER (length(donor_name) > 200 OR length(donor_id) > 50 OR length(donor_type) > 50
                            OR length(region) > 50) AS overlong
    FROM donor_raw GROUP BY ALL
),
loads AS (
    SELECT loaded_at_utc, CAST(sum(copies) AS BIGINT) AS staged_rows,
           count(*) FILTER (copies > 1 AND donor_id <> 'UNKNOWN') AS repeated_ids,
           CAST(coalesce(sum(overlong) FILTER (donor_id <> 'UNKNOWN'), 0) AS BIGINT) AS overlong_rows,
           repeated_ids + overlong_rows = 0 AS accepted
    FROM ids GROUP BY loaded_at_utc
)
SELECT *, (SELECT count(DISTINCT donor_id) FROM ids JOIN loads a USING (loaded_at_utc)
           WHERE a.accepted AND donor_id <> 'UNKNOWN' AND a.loaded_at_utc <= l.loaded_at_utc) AS donors_after
FROM loads l
"""

REKEY_LATE_DONORS_SQL = f"""
WITH {GIFTS}, {DONORS}
SELECT donation_id, donor_id, amount, g.loaded_at_utc AS gift_loaded_at, first_loaded_at AS donor_loaded_at
FROM gifts g JOIN donors USING (donor_id) WHERE first_loaded_at > g.loaded_at_utc
"""
