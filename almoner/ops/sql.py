"""DuckDB SQL equivalents of the run log reports."""

from almoner.sql_terms import GIFTS

_LAST_STEP = "row_number() OVER (PARTITION BY load_batch_id ORDER BY started_at_utc DESC, run_log_key DESC) = 1"

RUN_STEP_DURATIONS_SQL = """
SELECT job_name, step_name, count(*) AS attempts, count(*) FILTER (run_status = 'Failed') AS failures,
       count(*) FILTER (ended_at_utc IS NULL) AS unfinished, sum(duration)::BIGINT AS total_seconds,
       max(duration) AS max_seconds, sum(rows_written)::BIGINT AS rows_written
FROM (SELECT *, (floor(epoch(ended_at_utc)) - floor(epoch(started_at_utc)))::BIGINT AS duration FROM etl_run_log)
GROUP BY job_name, step_name
"""

UNFINISHED_RUNS_SQL = f"""
SELECT load_batch_id, job_name, step_name, run_status, started_at_utc, error_message,
       (SELECT count(DISTINCT s.step_name) FROM etl_run_log s
        WHERE s.load_batch_id = l.load_batch_id AND s.run_status IN ('Succeeded', 'Warning')) AS steps_done
FROM (FROM etl_run_log QUALIFY {_LAST_STEP}) l WHERE run_status IN ('Failed', 'Started')
"""

GIFT_LINEAGE_SQL = f"""
WITH {GIFTS}, steps AS (FROM etl_run_log WHERE target_object = 'stg.donation_raw' QUALIFY {_LAST_STEP})
SELECT donation_id, src_file_name, load_batch_id, loaded_at_utc, run_log_key, run_status, started_at_utc
FROM gifts LEFT JOIN steps USING (load_batch_id)
"""
