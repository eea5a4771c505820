"""DuckDB SQL equivalents of the data quality reports and audits."""

import re

from almoner import sql_terms
from almoner.sql_terms import (
    AMOUNT,
    DONORS,
    GIFT_ROWS,
    GIFTS,
    calendar_day,
    fiscal_year,
    cast_money,
    qualify_latest,
    percent,
)
from almoner.staging.feeds import FEEDS

_LATEST_BATCH = """data_quality_result
WHERE load_batch_id = (SELECT max_by(load_batch_id, (checked_at_utc, load_batch_id)) FROM data_quality_result)"""

DATA_QUALITY_LATEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY severity <> 'Error', severity <> 'Warning', check_name, dq_result_key)
            AS INTEGER) AS position,
       check_name, check_category, target_object, severity, expected_value, actual_value, failed_row_count,
       if(check_passed, 'PASS', 'FAIL') AS result, checked_at_utc
FROM {_LATEST_BATCH}
"""

QUALITY_SCORECARD_SQL = f"""
SELECT count(*) AS total_checks, sum(check_passed::INTEGER)::BIGINT AS checks_passed,
       sum((NOT check_passed AND severity = 'Error')::INTEGER)::BIGINT AS hard_failures,
       {percent("checks_passed", "total_checks", 1)} AS pct_passed
FROM {_LATEST_BATCH}
"""

QUALITY_CHECK_HISTORY_SQL = f"""
WITH results AS (
    SELECT *, sum(check_passed::INTEGER) OVER (PARTITION BY check_name ORDER BY checked_at_utc, dq_result_key) AS passes
    FROM data_quality_result
),
spells AS (
    SELECT check_name, passes, count(*) AS n, count(*) FILTER (NOT check_passed) AS failed,
           max(checked_at_utc) FILTER (NOT check_passed) AS failed_at
    FROM results GROUP BY check_name, passes
)
SELECT check_name, sum(n)::BIGINT AS results, sum(failed)::BIGINT AS failures,
       {percent("sum(n - failed)", "sum(n)", 1)} AS pct_passed, max(failed_at) AS last_failed_at,
       max(failed) AS longest_failing_streak, max_by(failed, passes) AS current_failing_streak
FROM spells GROUP BY check_name
"""

_LATEST_LOAD_QUERIES = (
    f"SELECT '{feed.table}', max(loaded_at_utc) FROM {feed.table}" for feed in FEEDS
)

STAGING_FRESHNESS_SQL = f"""
SELECT table_name, newest_load,
       date_diff('hour', make_timestamp(epoch_us(newest_load)), TIMESTAMP '2026-07-01 12:00:00') || ' hours ago'
           AS actual_value,
       coalesce(newest_load >= TIMESTAMPTZ '2026-06-24 00:00:00+00', false) AS check_passed
FROM ({" UNION ALL ".join(_LATEST_LOAD_QUERIES)}) loads(table_name, newest_load)
"""

RAW_DEFECT_PROFILE_SQL = f"""
SELECT 'orphaned_donor_id' AS defect, count(*) AS n FROM donation_raw ANTI JOIN donor_raw USING (donor_id)
UNION ALL SELECT 'duplicate_donation_id', count(*)
    FROM (FROM donation_raw QUALIFY row_number() OVER (PARTITION BY donation_id) > 1)
UNION ALL SELECT 'null_donor_email', count(*) FROM donor_raw WHERE email IS NULL
UNION ALL SELECT 'null_employee_department', count(*) FROM employee_raw WHERE department IS NULL
UNION ALL SELECT 'outlier_amount', count(*) FROM donation_raw WHERE {AMOUNT} > 100000
"""


def _build_column_audit_sql(table: str, column: str, type_name: str) -> str:
    parsers = {
        "smallint": sql_terms.smallint,
        "date": sql_terms.day,
        "boolean": sql_terms.flag,
    }
    parsed_value = parsers.get(type_name, sql_terms.decimal)(
        column, *map(int, re.findall("[0-9]+", type_name))
    )
    is_unparseable = f"trim({column}, ' ') <> '' AND {parsed_value} IS NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count,
           count(*) FILTER (trim({column}, ' ') = '') AS blank_count, count({parsed_value}) AS readable_count,
           count(*) FILTER ({is_unparseable}) AS unreadable_count,
           (SELECT {column} FROM {table} WHERE {is_unparseable} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
               AS top_unreadable
    FROM {table}"""


UNREADABLE_VALUE_AUDIT_SQL = " UNION ALL ".join(
    _build_column_audit_sql(feed.table, column, feed.types[column])
    for feed in FEEDS
    for column in feed.typed_columns
)


def _build_duplicate_keys_sql(table: str, *key: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return f"{table} WHERE {key_not_null} QUALIFY count(*) OVER (PARTITION BY {', '.join(key)}, loaded_at_utc) > 1"


# Maps each rule to a key expression and a FROM clause that selects the violating rows.
_VIOLATIONS_BY_RULE = {
    "donor_id_not_null": ("donor_id", "donor_raw WHERE donor_id IS NULL"),
    "donation_id_not_null": ("donation_id", "donation_raw WHERE donation_id IS NULL"),
    "amount_not_null": ("donation_id", f"donation_raw WHERE {AMOUNT} IS NULL"),
    "donor_name_length": ("donor_id", "donor_raw WHERE length(donor_name) > 200"),
    "campaign_length": ("donation_id", "donation_raw WHERE length(campaign) > 100"),
    "job_title_length": ("employee_id", "employee_raw WHERE length(job_title) > 100"),
    "attendance_type_length": (
        "student_id",
        "student_raw WHERE length(attendance_type) > 20",
    ),
    "donor_id_unique": ("donor_id", _build_duplicate_keys_sql("donor_raw", "donor_id")),
    "employee_id_unique": (
        "employee_id",
        _build_duplicate_keys_sql("employee_raw", "employee_id"),
    ),
    "donation_id_unique": (
        "donation_id",
        _build_duplicate_keys_sql("donation_raw", "donation_id"),
    ),
    "staff_hours_grain_unique": (
        "employee_id || ' / ' || week_ending_date",
        _build_duplicate_keys_sql("staff_hours_raw", "employee_id", "week_ending_date"),
    ),
    "donation_donor_fk": (
        "donor_id",
        "donation_raw ANTI JOIN donor_raw USING (donor_id) WHERE donor_id <> 'UNKNOWN'",
    ),
    "staff_hours_employee_fk": (
        "employee_id",
        "staff_hours_raw ANTI JOIN employee_raw USING (employee_id) WHERE employee_id <> 'UNKNOWN'",
    ),
    "outcome_status_domain": (
        "student_id",
        "student_raw WHERE target NOT IN ('Dropout', 'Enrolled', 'Graduate')",
    ),
}

CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, count(*) AS violating_rows, count(*) = 0 AS passed FROM (FROM {from_clause})"
    for rule, (_, from_clause) in _VIOLATIONS_BY_RULE.items()
)

CONSTRAINT_OFFENDERS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, coalesce({key}, '(null)') AS offending_key, count(*) AS violating_rows
    FROM (FROM {from_clause}) GROUP BY offending_key"""
    for rule, (key, from_clause) in _VIOLATIONS_BY_RULE.items()
)

_VALUE_COLUMNS = (
    "[donor_id, donation_date, amount, campaign, payment_method, is_recurring]"
)

DUPLICATE_GIFT_REPORT_SQL = f"""
SELECT donation_id, loaded_at_utc, count(*) AS row_count, count(DISTINCT {_VALUE_COLUMNS}) AS variants,
       variants > 1 AS conflicting, min({AMOUNT}) AS min_amount, max({AMOUNT}) AS max_amount
FROM donation_raw WHERE donation_id IS NOT NULL GROUP BY donation_id, loaded_at_utc HAVING count(*) > 1
"""


def _normalize_id(expr: str) -> str:
    return f"translate(rtrim({expr}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


ORPHAN_DONOR_IDS_SQL = f"""
WITH {GIFTS}, {DONORS}
SELECT g.donor_id, count(*) AS gift_count, {cast_money("sum(amount)")} AS total_amount,
       (SELECT min(d.donor_id) FROM donors d WHERE {_normalize_id("d.donor_id")} = {_normalize_id("g.donor_id")}) AS likely_donor_id
FROM gifts g ANTI JOIN donors USING (donor_id) WHERE g.donor_id IS NOT NULL GROUP BY g.donor_id
"""

QUARANTINE_GIFT_ROWS_SQL = f"""
WITH {GIFT_ROWS},
kept AS (SELECT * FROM gift_rows r {qualify_latest("donation_id", "r")}),
dropped AS (SELECT * FROM donation_raw EXCEPT ALL SELECT * FROM kept)
SELECT dropped.* EXCLUDE (src_file_name),
       CASE WHEN donation_id IS NULL THEN 'missing_id' WHEN {AMOUNT} IS NULL THEN 'bad_amount'
            WHEN kept_at > loaded_at_utc THEN 'superseded' ELSE 'duplicate' END AS reason
FROM dropped LEFT JOIN (SELECT donation_id, loaded_at_utc AS kept_at FROM kept) USING (donation_id)
"""

MERGE_CHANGE_COUNTS_SQL = f"""
WITH {GIFT_ROWS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY donation_id, loaded_at_utc ORDER BY r) = 1 AS kept FROM gift_rows r
),
effects AS (
    SELECT loaded_at_utc, CASE WHEN row_number() OVER history = 1 THEN 'inserted'
        WHEN lag({_VALUE_COLUMNS}) OVER history IS DISTINCT FROM {_VALUE_COLUMNS} THEN 'changed' ELSE 'unchanged' END AS effect
    FROM ranked WHERE kept WINDOW history AS (PARTITION BY donation_id ORDER BY loaded_at_utc)
    UNION ALL SELECT loaded_at_utc, 'duplicate' FROM ranked WHERE NOT kept
    UNION ALL SELECT loaded_at_utc, 'rejected' FROM donation_raw WHERE donation_id IS NULL OR {AMOUNT} IS NULL
)
SELECT loaded_at_utc, count(*) AS rows_read, count(*) FILTER (effect = 'rejected') AS rejected,
       count(*) FILTER (effect = 'duplicate') AS duplicates, count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'changed') AS changed, count(*) FILTER (effect = 'unchanged') AS unchanged,
       CAST(sum(count(*) FILTER (effect = 'inserted')) OVER (ORDER BY loaded_at_utc) AS BIGINT) AS fact_rows_after
FROM effects GROUP BY loaded_at_utc
"""

RESTATED_FISCAL_TOTALS_SQL = f"""
WITH {GIFT_ROWS},
loads AS (
    SELECT loaded_at_utc AS as_of, row_number() OVER (ORDER BY loaded_at_utc) AS load_number
    FROM donation_raw GROUP BY loaded_at_utc
),
standing AS (
    SELECT as_of, load_number, donation_date, amount
    FROM loads JOIN gift_rows r ON loaded_at_utc <= as_of {qualify_latest("as_of, donation_id", "r")}
),
totals AS (
    SELECT as_of, load_number, {fiscal_year(calendar_day("donation_date"))} AS fiscal_year, count(*) AS gift_count,
           {cast_money(f"sum({AMOUNT})")} AS total_raised
    FROM standing WHERE {AMOUNT} <= 100000 AND fiscal_year IS NOT NULL GROUP BY 1, 2, 3
)
SELECT t.as_of AS loaded_at_utc, t.fiscal_year, t.gift_count, t.total_raised,
       {cast_money("t.total_raised - coalesce(p.total_raised, 0)")} AS total_change
FROM totals t LEFT JOIN totals p ON p.fiscal_year = t.fiscal_year AND p.load_number = t.load_number - 1
"""
