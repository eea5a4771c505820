"""DuckDB SQL reference queries that define the expected report results."""

from almoner.sql_terms import (
    DONORS,
    EMPLOYEES,
    GIFTS,
    OUTCOMES,
    STUDENTS,
    TERMS,
    TIMESHEETS,
    date_key,
    fiscal_quarter,
    fiscal_year,
    cast_money,
    name_or_unknown,
    percent,
    ratio,
)

# Gift aggregates per fiscal year. Expects a ``known_donor`` column that is null for unknown donors.
YEARLY_METRICS = f"""
    fiscal_year, count(*) AS gift_count, count(DISTINCT coalesce(known_donor, 'UNKNOWN')) AS unique_donor_count,
    {cast_money("sum(amount)")} AS total_raised, {ratio("sum(amount)", "count(*)", 12, 2)} AS avg_gift_size,
    {cast_money("coalesce(sum(amount) FILTER (known_donor IS NULL), 0)")} AS raised_from_unknown_donors
"""

_DATED_GIFTS = f"""
WITH {GIFTS}, {DONORS}
SELECT {YEARLY_METRICS}
FROM gifts LEFT JOIN (SELECT donor_id AS known_donor FROM donors) ON known_donor = donor_id
WHERE given_on IS NOT NULL
"""

DONATIONS_BY_FISCAL_YEAR_SQL = f"{_DATED_GIFTS} GROUP BY fiscal_year"

DONATIONS_BY_FISCAL_YEAR_CLEAN_SQL = (
    f"{_DATED_GIFTS} AND amount <= 100000 GROUP BY fiscal_year"
)

DONATION_EXCLUSIONS_SQL = f"""
WITH {GIFTS}, {DONORS}
SELECT donation_id, CASE WHEN d.donor_id IS NULL THEN 'Unknown Donor' ELSE donor_name END AS donor_name,
       coalesce(given_on, DATE '1900-01-01') AS donation_date, amount, campaign, 'amount_over_100k' AS exclusion_reason
FROM gifts g LEFT JOIN donors d ON d.donor_id = g.donor_id WHERE amount > 100000
"""

DONATION_RECONCILIATION_SQL = f"""
WITH {GIFTS}
SELECT {cast_money("sum(amount) FILTER (given_on IS NOT NULL)")} AS raw_total,
       {cast_money("sum(amount) FILTER (given_on IS NOT NULL AND amount <= 100000)")} AS clean_total,
       {cast_money("sum(amount) FILTER (amount > 100000)")} AS excluded_total,
       {cast_money("raw_total - clean_total - excluded_total")} AS reconciliation_delta
FROM gifts
"""

DONOR_GIVING_SUMMARY_SQL = f"""
WITH {GIFTS}, {DONORS},
giving AS (
    SELECT donor_id, count(*) AS gifts, sum(amount) AS given, min(counted_on) AS first_day, max(counted_on) AS last_day
    FROM (SELECT *, coalesce(given_on, DATE '1900-01-01') AS counted_on FROM gifts) GROUP BY donor_id
)
SELECT donor_id, donor_name, donor_type, region, donor_since_date, coalesce(giving.gifts, 0) AS lifetime_gift_count,
       {cast_money("coalesce(given, 0)")} AS lifetime_giving, first_day AS first_gift_date,
       last_day AS most_recent_gift_date, CAST(DATE '2026-07-01' - last_day AS INTEGER) AS days_since_last_gift,
       CASE WHEN days_since_last_gift <= 365 THEN 'active' WHEN days_since_last_gift <= 730 THEN 'lapsing'
            WHEN days_since_last_gift > 730 THEN 'lapsed' ELSE 'never_gave' END AS lifecycle_stage
FROM donors LEFT JOIN giving USING (donor_id)
"""

TOP_DONORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_giving DESC, donor_id) AS INTEGER) AS position,
       donor_id, donor_name, lifetime_gift_count, lifetime_giving
FROM ({DONOR_GIVING_SUMMARY_SQL}) QUALIFY position <= 5
"""

DONOR_LIFECYCLE_BY_SEGMENT_SQL = f"""
WITH stages AS (
    SELECT coalesce(donor_type, 'Unknown') AS donor_type, coalesce(region, 'Unknown') AS region, lifecycle_stage,
           count(*) AS donors, {cast_money("sum(lifetime_giving)")} AS lifetime_giving
    FROM ({DONOR_GIVING_SUMMARY_SQL}) GROUP BY 1, 2, 3
)
SELECT *, {percent("donors", "sum(donors) OVER (PARTITION BY donor_type, region)")} AS segment_pct FROM stages
"""

DONOR_RETENTION_SQL = f"""
WITH {GIFTS}, {DONORS},
gave AS (SELECT DISTINCT donor_id, fiscal_year FROM gifts JOIN donors USING (donor_id) WHERE given_on IS NOT NULL),
years AS (
    SELECT fiscal_year, count(*) AS donors, count(*) FILTER (gap IS NULL) AS new_donors,
           count(*) FILTER (gap = 1) AS retained_donors, count(*) FILTER (gap > 1) AS regained_donors
    FROM (SELECT *, fiscal_year - lag(fiscal_year) OVER (PARTITION BY donor_id ORDER BY fiscal_year) AS gap FROM gave)
    GROUP BY fiscal_year
)
SELECT y.*, coalesce(p.donors, 0) - y.retained_donors AS lost_donors,
       {percent("y.retained_donors", "p.donors")} AS retention_pct
FROM years y LEFT JOIN years p ON p.fiscal_year = y.fiscal_year - 1
"""

CAMPAIGN_RESULTS_SQL = f"""
WITH {GIFTS},
quarters AS (
    SELECT coalesce(campaign, 'Unknown') AS campaign, fiscal_year, fiscal_quarter, count(*) AS gift_count,
           {cast_money("sum(amount)")} AS total_raised,
           {cast_money("coalesce(sum(amount) FILTER (is_recurring), 0)")} AS recurring_raised
    FROM gifts WHERE given_on IS NOT NULL AND amount <= 100000 GROUP BY 1, 2, 3
)
SELECT *, sum(total_raised) OVER (PARTITION BY campaign, fiscal_year ORDER BY fiscal_quarter) AS year_to_date
FROM quarters
"""

DAILY_GIVING_SQL = f"""
WITH {GIFTS},
days AS (SELECT DATE '2015-01-01' + CAST(n AS INTEGER) AS d FROM range(5844) numbers(n)),
giving AS (SELECT given_on, count(*) AS n, sum(amount) AS raised FROM gifts WHERE amount <= 100000 GROUP BY given_on)
SELECT {date_key("d")} AS date_key, d AS full_date, day(d)::INTEGER AS day_of_month, dayname(d) AS day_name,
       (dayofweek(d) + 1)::INTEGER AS day_of_week, isodow(d) >= 6 AS is_weekend,
       (count(*) FILTER (isodow(d) = 7 OR dayofyear(d) = 1) OVER (PARTITION BY year(d) ORDER BY d))::INTEGER
           AS week_of_year,
       month(d)::INTEGER AS month_number, monthname(d) AS month_name, quarter(d)::INTEGER AS quarter_number,
       year(d)::INTEGER AS calendar_year, {fiscal_year("d")} AS fiscal_year, {fiscal_quarter("d")} AS fiscal_quarter,
       coalesce(n, 0) AS gift_count, {cast_money("coalesce(raised, 0)")} AS total_raised
FROM days LEFT JOIN giving ON given_on = d
"""

EXACT_UNIQUE_DONORS_SQL = f"""
WITH {GIFTS}
SELECT named AS campaign, coalesce(CAST(fiscal_year AS VARCHAR), 'all') AS period, count(*) AS gift_count,
       count(DISTINCT donor_id) AS donors
FROM (SELECT *, coalesce(campaign, 'Unknown') AS named FROM gifts WHERE given_on IS NOT NULL)
GROUP BY named, ROLLUP (fiscal_year)
"""

GIFT_AMOUNTS_BY_YEAR_SQL = f"""
WITH {GIFTS}
SELECT fiscal_year, list(amount ORDER BY amount) AS amounts FROM gifts WHERE given_on IS NOT NULL GROUP BY fiscal_year
"""

STUDENT_SUMMARY_SQL = f"""
WITH {STUDENTS}, {OUTCOMES}
SELECT student_id, gender, age_at_enrollment, marital_status, nationality, international AS is_international,
       scholarship_holder AS is_scholarship_holder, debtor AS is_debtor, tuition_fees_up_to_date, attendance_type,
       outcomes.program_name, outcome_status, is_dropout,
       sem1_units_enrolled, sem1_units_approved, sem1_units_grade, sem1_approval_rate,
       sem2_units_enrolled, sem2_units_approved, sem2_units_grade, sem2_approval_rate,
       sem2_approval_rate - sem1_approval_rate AS approval_rate_delta,
       outcomes.unemployment_rate, outcomes.inflation_rate, outcomes.gdp
FROM students LEFT JOIN outcomes USING (student_id)
"""

DROPOUT_RATE_BY_PROGRAM_SQL = f"""
WITH {OUTCOMES}
SELECT program_name, count(*) AS total_students, count(*) FILTER (is_dropout = 1) AS dropout_count,
       {percent("dropout_count", "total_students")} AS dropout_rate_pct
FROM outcomes WHERE {name_or_unknown("course")} <> 'Unknown' GROUP BY program_name
"""

PROGRAM_TERM_PERFORMANCE_SQL = f"""
WITH {TERMS}
SELECT program_name, term_number, count(*) AS students, CAST(sum(units_enrolled) AS BIGINT) AS units_enrolled,
       CAST(sum(units_approved) AS BIGINT) AS units_approved,
       avg(units_approved::DOUBLE / units_enrolled) FILTER (units_enrolled > 0) AS avg_approval_rate,
       CAST(avg(units_grade) AS DOUBLE) AS avg_grade
FROM terms GROUP BY program_name, term_number
"""

STAFF_HOURS_BY_DEPARTMENT_SQL = f"""
WITH {TIMESHEETS}
SELECT department_name, coalesce({fiscal_year("week")}, 1900) AS fiscal_year,
       count(DISTINCT employee) AS active_employee_count, {cast_money("sum(hours)")} AS total_hours,
       {ratio("sum(hours)", "count(hours)", 6, 2)} AS avg_weekly_hours_per_log
FROM timesheets WHERE department_name <> 'Unknown' GROUP BY 1, 2
"""

GIVING_AND_HOURS_BY_QUARTER_SQL = f"""
WITH {GIFTS}, {TIMESHEETS},
activity AS (
    SELECT given_on AS d, amount FROM gifts WHERE amount <= 100000
    UNION ALL BY NAME SELECT week AS d, employee, hours FROM timesheets WHERE employee <> 'UNKNOWN'
)
SELECT {fiscal_year("d")} AS fiscal_year, {fiscal_quarter("d")} AS fiscal_quarter, count(amount) AS gift_count,
       {cast_money("coalesce(sum(amount), 0)")} AS total_raised, count(DISTINCT employee) AS employees,
       {cast_money("coalesce(sum(hours), 0)")} AS total_hours,
       CASE WHEN total_hours > 0 THEN total_raised::DOUBLE / total_hours::DOUBLE END AS raised_per_hour
FROM activity WHERE d IS NOT NULL GROUP BY 1, 2
"""

_ACTIVE_WEEKS = """active_weeks AS (
    SELECT employee_id, week_ending_date, department_name
    FROM employees
    JOIN (SELECT DATE '2026-06-26' - CAST(7 * n AS INTEGER) AS week_ending_date FROM range(104) numbers(n))
      ON week_ending_date BETWEEN hire_date AND coalesce(termination_date, DATE '9999-12-31')
)"""

EXPAND_ACTIVE_WEEKS_SQL = (
    f"WITH {EMPLOYEES}, {_ACTIVE_WEEKS} SELECT * FROM active_weeks"
)

TIMESHEET_GAPS_SQL = f"""
WITH {TIMESHEETS}, {_ACTIVE_WEEKS},
paired AS (
    SELECT coalesce(employee_id, employee) AS employee_id, week_ending_date AS expected, week AS logged
    FROM active_weeks FULL JOIN timesheets ON employee = employee_id AND week = week_ending_date
)
SELECT employee_id, count(expected) AS expected_weeks, count(logged) AS logged_weeks,
       count(expected) FILTER (logged IS NULL) AS missing_weeks, count(logged) FILTER (expected IS NULL) AS stray_weeks,
       min(expected) FILTER (logged IS NULL) AS first_missing_week
FROM employees LEFT JOIN paired USING (employee_id) GROUP BY employee_id
"""
