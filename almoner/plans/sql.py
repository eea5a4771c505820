"""DuckDB SQL equivalents of the end-to-end job outputs."""

from almoner.quality.sql import DATA_QUALITY_LATEST_SQL, STAGING_FRESHNESS_SQL
from almoner.reports import sql as reports
from almoner.risk import sql as risk
from almoner.sql_terms import (
    AMOUNT,
    DONORS,
    GIFTS,
    STUDENTS,
    TIMESHEETS,
    calendar_day,
    fiscal_year,
    cast_money,
)
from almoner.staging import feeds
from almoner.staging.sql import DELIVERIES, cell_columns_sql
from almoner.warehouse import sql as warehouse

_DIMENSIONS = {
    "dim_donor": warehouse.DONOR_DIMENSION_SQL,
    "dim_department": warehouse.DEPARTMENT_DIMENSION_SQL,
    "dim_employee": warehouse.EMPLOYEE_DIMENSION_SQL,
    "dim_program": warehouse.PROGRAM_DIMENSION_SQL,
    "dim_student": warehouse.STUDENT_DIMENSION_SQL,
}
_FACTS = {
    "fact_student_term": (warehouse.LOAD_FACT_STUDENT_TERM_SQL, "units_approved"),
    "fact_student_outcome": (warehouse.LOAD_FACT_STUDENT_OUTCOME_SQL, "is_dropout"),
    "fact_donation": (warehouse.LOAD_FACT_DONATION_SQL, "amount"),
    "fact_staff_hours": (warehouse.LOAD_FACT_STAFF_HOURS_SQL, "hours_logged"),
}

LOAD_ALL_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dim, count(*) - 1 AS row_count FROM ({query})"
    for name, query in _DIMENSIONS.items()
)

_FACT_COUNTS = (
    f"SELECT '{name}' AS measure, count(*) AS n FROM ({query})"
    for name, (query, _) in _FACTS.items()
)

LOAD_ALL_FACTS_SQL = f"""
{" UNION ALL ".join(_FACT_COUNTS)}
UNION ALL SELECT 'donation rows on Unknown donor', count(*)
    FROM ({warehouse.LOAD_FACT_DONATION_SQL}) WHERE donor_id = 'UNKNOWN'
UNION ALL SELECT 'staff_hours rows on Unknown employee', count(*)
    FROM ({warehouse.LOAD_FACT_STAFF_HOURS_SQL}) WHERE employee_id = 'UNKNOWN'
UNION ALL SELECT 'duplicate_donation_id', count(*) - count(DISTINCT donation_id) FROM donation_raw
"""

_FACT_TOTALS = (
    f"SELECT '{name}', count(*), {cast_money(f'sum({measure})')}, 0 FROM ({query})"
    for name, (query, measure) in _FACTS.items()
)

RESUME_WAREHOUSE_LOAD_SQL = f"""
SELECT dim AS table_name, row_count, {cast_money("NULL")} AS total, 0::BIGINT AS keys_changed
FROM ({LOAD_ALL_DIMENSIONS_SQL})
UNION ALL {" UNION ALL ".join(_FACT_TOTALS)}
"""

RUN_QUALITY_CHECKS_SQL = f"""
WITH {GIFTS}, {DONORS}, {STUDENTS}, {TIMESHEETS},
sizes(entity, staged, stored) AS (VALUES
    ('student', (SELECT count(*) FROM student_raw), (SELECT count(*) FROM students)),
    ('donor', (SELECT count(*) FROM donor_raw), (SELECT count(*) FROM donors)),
    ('employee', (SELECT count(*) FROM employee_raw), (SELECT count(*) FROM employees)),
    ('donation', (SELECT count(DISTINCT donation_id) FROM donation_raw), (SELECT count(*) FROM gifts))
),
findings(name, category, severity, informs, n) AS (VALUES
    ('null_check_donation_amount', 'Completeness', 'Error', false, (SELECT count(*) - count(amount) FROM gifts)),
    ('null_check_donor_email', 'Completeness', 'Warning', true,
        (SELECT count(*) FROM donor_raw WHERE trim(coalesce(email, ''), ' ') = '')),
    ('duplicate_donation_id_source', 'Uniqueness', 'Warning', false,
        (SELECT count(*) - count(DISTINCT donation_id) FROM donation_raw)),
    ('orphaned_donation_donor_fk', 'Consistency', 'Warning', true,
        (SELECT count(*) FROM gifts ANTI JOIN donors USING (donor_id))),
    ('orphaned_staff_hours_employee_fk', 'Consistency', 'Warning', true,
        (SELECT count(*) FROM timesheets WHERE employee = 'UNKNOWN')),
    ('donation_amount_outliers', 'Validity', 'Warning', false, (SELECT count(*) FROM gifts WHERE amount > 100000)),
    ('student_age_range_check', 'Validity', 'Warning', false,
        (SELECT count(*) FROM students WHERE age_at_enrollment NOT BETWEEN 15 AND 80)),
    ('staff_hours_range_check', 'Validity', 'Warning', false,
        (SELECT count(*) FROM timesheets WHERE hours NOT BETWEEN 0 AND 80))
)
SELECT 'row_count_reconciliation_' || entity AS check_name, 'Completeness' AS check_category, 'Error' AS severity,
       stored::VARCHAR AS actual_value, abs(staged - stored) AS failed_row_count, staged = stored AS check_passed
FROM sizes
UNION ALL SELECT name, category, severity, n::VARCHAR, n, informs OR n = 0 FROM findings
UNION ALL SELECT 'staging_freshness_student', 'Timeliness', 'Warning', actual_value, 0, check_passed
    FROM ({STAGING_FRESHNESS_SQL}) WHERE table_name = 'student_raw'
"""

VIEW_ROWS = {
    "vw_date": f"SELECT * EXCLUDE (gift_count, total_raised) FROM ({reports.DAILY_GIVING_SQL})",
    "vw_student_summary": reports.STUDENT_SUMMARY_SQL,
    "vw_dropout_rate_by_program": reports.DROPOUT_RATE_BY_PROGRAM_SQL,
    "vw_donations_by_fiscal_year": reports.DONATIONS_BY_FISCAL_YEAR_SQL,
    "vw_donations_by_fiscal_year_clean": reports.DONATIONS_BY_FISCAL_YEAR_CLEAN_SQL,
    "vw_donation_exclusions": reports.DONATION_EXCLUSIONS_SQL,
    "vw_donor_giving_summary": reports.DONOR_GIVING_SUMMARY_SQL,
    "vw_staff_hours_by_department": reports.STAFF_HOURS_BY_DEPARTMENT_SQL,
    "vw_data_quality_latest": DATA_QUALITY_LATEST_SQL,
    "vw_student_risk_features": risk.STUDENT_RISK_FEATURES_SQL,
    "vw_student_risk_training": risk.STUDENT_RISK_TRAINING_SQL,
    "vw_student_risk_latest": risk.STUDENT_RISK_LATEST_SQL,
}

PUBLISH_REPORTING_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count FROM ({query})"
    for view, query in VIEW_ROWS.items()
)

REFRESH_WAREHOUSE_FROM_FILES_SQL = f"""
WITH {DELIVERIES},
published AS (FROM records WHERE delivery_date IN (SELECT delivery_date FROM deliveries WHERE first_bad IS NULL)),
arrivals AS (
    SELECT donor_id AS known_donor, min(delivery_date) AS arrived_on
    FROM (SELECT delivery_date, {cell_columns_sql(feeds.DONORS)} FROM published WHERE feed = 'donors')
    WHERE donor_id <> 'UNKNOWN' GROUP BY donor_id
),
kept AS (
    FROM (SELECT delivery_date, {cell_columns_sql(feeds.DONATIONS)} FROM published WHERE feed = 'donations')
    WHERE donation_id IS NOT NULL AND {AMOUNT} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY donation_id ORDER BY delivery_date DESC, donor_id, donation_date, amount) = 1
),
gifts AS (
    SELECT known_donor, {AMOUNT} AS amount, {fiscal_year(calendar_day("donation_date"))} AS fiscal_year
    FROM kept LEFT JOIN arrivals ON known_donor = donor_id AND arrived_on <= delivery_date
)
SELECT {reports.YEARLY_METRICS} FROM gifts WHERE fiscal_year IS NOT NULL AND amount <= 100000 GROUP BY fiscal_year
"""

_CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_CONTROL_TOTALS = {
    "vw_student_summary": "sem1_units_approved",
    "vw_dropout_rate_by_program": "dropout_count",
    "vw_donations_by_fiscal_year": "total_raised",
    "vw_donations_by_fiscal_year_clean": "total_raised",
    "vw_donation_exclusions": "amount",
    "vw_donor_giving_summary": "lifetime_giving",
    "vw_staff_hours_by_department": "total_hours",
    "vw_data_quality_latest": "failed_row_count",
    "vw_student_risk_features": "sem1_units_approved",
    "vw_student_risk_training": "sem1_units_approved",
    "vw_student_risk_latest": "predicted_dropout",
}
_VIEW_TOTALS = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count, {cast_money(f'sum({column})')} AS total FROM ({query})"
    for view, query in VIEW_ROWS.items()
    for column in [_CONTROL_TOTALS.get(view, "NULL")]
)

VIEWS_FOLLOW_LOADS_SQL = f"""
SELECT 'before' AS phase, * FROM (
    WITH student_raw AS (FROM main.student_raw WHERE loaded_at_utc < {_CUTOFF}),
    donation_raw AS (FROM main.donation_raw WHERE loaded_at_utc < {_CUTOFF}),
    staff_hours_raw AS (FROM main.staff_hours_raw WHERE loaded_at_utc < {_CUTOFF}),
    risk_score_raw AS (
        FROM main.risk_score_raw QUALIFY max(scored_at_utc) OVER (PARTITION BY model_run_id) < {_CUTOFF}
    ),
    data_quality_result AS (
        FROM main.data_quality_result QUALIFY max(checked_at_utc) OVER (PARTITION BY load_batch_id) < {_CUTOFF}
    )
    {_VIEW_TOTALS}
)
UNION ALL SELECT 'after', * FROM ({_VIEW_TOTALS})
"""

_FEEDS_WITHOUT_MARCH = ", ".join(
    f"""{feed.table} AS (
        FROM main.{feed.table} WHERE strftime(make_timestamp(epoch_us(loaded_at_utc)), '%Y%m') <> '202603')"""
    for feed in feeds.FEEDS
)
_TABLE_KEYS = {
    "dim_donor": "donor_id",
    "dim_department": "department_name",
    "dim_employee": "employee_id",
    "dim_program": "program_code",
    "dim_student": "student_id",
    "fact_student_term": "student_id, term_number",
    "fact_student_outcome": "student_id",
    "fact_donation": "donation_id",
    "fact_staff_hours": "employee_id, date_key",
}


def _build_rollback_counts_sql(name: str, query: str) -> str:
    keyed_query = f"""SELECT {_TABLE_KEYS[name]}, shown FROM (
        SELECT COLUMNS(lambda c: c NOT LIKE 'dw_%' AND c <> 'load_batch_id') FROM ({query})) shown"""
    return f"""SELECT '{name}' AS table_name, count(was.shown) - {name in _DIMENSIONS:d} AS rows_before,
           count(*) - count(became.shown) AS removed, count(*) - count(was.shown) AS added,
           count(*) FILTER (was.shown IS DISTINCT FROM became.shown) - removed - added AS changed,
           count(became.shown) - {name in _DIMENSIONS:d} AS rows_after
    FROM ({keyed_query}) was FULL JOIN (WITH {_FEEDS_WITHOUT_MARCH} {keyed_query}) became USING ({_TABLE_KEYS[name]})"""


WITHDRAW_LOAD_SQL = " UNION ALL ".join(
    _build_rollback_counts_sql(name, _DIMENSIONS.get(name) or _FACTS[name][0])
    for name in _TABLE_KEYS
)
