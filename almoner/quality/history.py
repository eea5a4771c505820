"""Reports on the recorded results of quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, when

from almoner.functions.numbers import indicator, percentage
from almoner.operators.newest import get_latest_batch
from almoner.operators.streaks import compute_streaks
from almoner.quality.checks import ERROR, WARNING

_KEYS_PER_BLOCK = 1_000_000


def data_quality_latest(results: DataFrame) -> DataFrame:
    """Return the latest batch of results, ranked by severity (errors first, then warnings) and check name.

    Row numbers are computed within key-range blocks of each check, so only the block counts pass through a single
    partition. Nothing is materialized, so the result can be used as a view.
    """
    severity = col("severity")
    block_columns = ["urgency", "check_name", "key_block"]
    latest = _get_latest_results(results).withColumns(
        {
            "urgency": when(severity == ERROR, 1)
            .when(severity == WARNING, 2)
            .otherwise(3),
            "key_block": expr(f"dq_result_key div {_KEYS_PER_BLOCK}"),
        }
    )
    block_offset = F.sum("count").over(Window.orderBy(block_columns)) - col("count")
    offsets = (
        latest.groupBy(block_columns)
        .count()
        .select(*block_columns, block_offset.alias("rows_before"))
    )
    position = col("rows_before") + row_number().over(
        Window.partitionBy(block_columns).orderBy("dq_result_key")
    )
    return latest.join(offsets, block_columns).select(
        position.cast("int").alias("position"),
        "check_name",
        "check_category",
        "target_object",
        "severity",
        "expected_value",
        "actual_value",
        "failed_row_count",
        when(col("check_passed"), "PASS").otherwise("FAIL").alias("result"),
        "checked_at_utc",
    )


def quality_scorecard(results: DataFrame) -> DataFrame:
    """Summarize the latest batch of results in one row. Hard failures are failed checks of severity ``Error``."""
    passed = col("check_passed")
    checks_passed = F.sum(indicator(passed))
    return _get_latest_results(results).agg(
        count("*").alias("total_checks"),
        checks_passed.alias("checks_passed"),
        F.sum(indicator(~passed & (col("severity") == ERROR))).alias("hard_failures"),
        percentage(checks_passed, count("*"), scale=1).alias("pct_passed"),
    )


def quality_check_history(results: DataFrame) -> DataFrame:
    """Return each check's pass rate, last failure time, and longest and current failure streaks."""
    failed = ~col("check_passed")
    totals = results.groupBy("check_name").agg(
        count("*").alias("results"),
        count_if(failed).alias("failures"),
        percentage(count_if(~failed), count("*"), scale=1).alias("pct_passed"),
        F.max(when(failed, col("checked_at_utc"))).alias("last_failed_at"),
    )
    failure_streaks = compute_streaks(
        results, "check_name", ["checked_at_utc", "dq_result_key"], failed
    )
    return totals.join(failure_streaks, "check_name").withColumnsRenamed(
        {
            "longest_streak": "longest_failing_streak",
            "current_streak": "current_failing_streak",
        }
    )


def _get_latest_results(results: DataFrame) -> DataFrame:
    return get_latest_batch(results, "load_batch_id", "checked_at_utc")
