"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from almoner.sql_terms import (
    AMOUNT,
    DONORS,
    GIFT_ROWS,
    GIFTS,
    TIMESHEETS,
    calendar_day,
    cast_money,
)
from almoner.staging.feeds import DONATIONS
from almoner.staging.sql import RECORDS, cell_columns_sql
from almoner.warehouse.sql import DONOR_DIMENSION_SQL, LOAD_FACT_DONATION_SQL

STREAM_STAGE_GIFT_FILES_SQL = f"""
WITH {RECORDS}
SELECT delivery_date, file_name AS src_file_name, {cell_columns_sql(DONATIONS)}
FROM records WHERE feed = 'donations' AND NOT malformed
"""

STREAM_MERGE_GIFTS_SQL = (
    f"SELECT * EXCLUDE (load_batch_id) FROM ({LOAD_FACT_DONATION_SQL})"
)

DONOR_ATTRIBUTES_SQL = f"SELECT * EXCLUDE (dw_created_at_utc, dw_updated_at_utc) FROM ({DONOR_DIMENSION_SQL})"

STREAM_DISTINCT_GIFTS_SQL = """
SELECT DISTINCT * EXCLUDE (src_file_name, load_batch_id) FROM donation_raw WHERE donation_id IS NOT NULL
"""

STREAM_FISCAL_TOTALS_SQL = f"""
WITH {GIFTS}
SELECT fiscal_year, count(*) FILTER (amount <= 100000) AS gift_count,
       {cast_money("coalesce(sum(amount) FILTER (amount <= 100000), 0)")} AS total_raised,
       count(*) FILTER (amount > 100000) AS excluded_count,
       {cast_money("coalesce(sum(amount) FILTER (amount > 100000), 0)")} AS excluded_total
FROM gifts WHERE given_on IS NOT NULL GROUP BY fiscal_year
"""

STREAM_WEEKLY_HOURS_SQL = f"""
WITH {TIMESHEETS}
SELECT department_name, week AS week_ending_date, count(*) AS employees, {cast_money("sum(hours)")} AS total_hours,
       count(*) FILTER (hours NOT BETWEEN 0 AND 80) AS out_of_range
FROM timesheets WHERE employee <> 'UNKNOWN' AND week IS NOT NULL GROUP BY department_name, week
"""

STREAM_QUALITY_MONITOR_SQL = f"""
WITH {DONORS}
SELECT make_timestamp(epoch_us(loaded_at_utc))::DATE AS load_date, count(*) AS rows_read,
       count(*) - count(donation_id) AS missing_ids, count(*) - count(DISTINCT donation_id) AS surplus_rows,
       count(*) - count({AMOUNT}) AS bad_amounts, count(*) - count({calendar_day("donation_date")}) AS undated,
       count(*) - count(known_donor) AS orphans, count(*) FILTER ({AMOUNT} > 100000) AS outliers
FROM donation_raw LEFT JOIN (SELECT donor_id AS known_donor FROM donors) ON known_donor = donor_id GROUP BY load_date
"""

STREAM_OUTLIER_ALERTS_SQL = f"""
WITH {GIFT_ROWS}, {DONORS}
SELECT DISTINCT donation_id, coalesce(d.donor_id, 'UNKNOWN') AS donor_id, {AMOUNT} AS amount,
       CASE WHEN d.donor_id IS NULL THEN 'Unknown Donor' ELSE donor_name END AS donor_name
FROM gift_rows g LEFT JOIN donors d ON d.donor_id = g.donor_id WHERE {AMOUNT} > 100000
"""
