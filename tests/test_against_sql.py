"""Compare every deterministic built-in query with its reference SQL."""

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow
import pytest

from almoner.ops import queries as ops
from almoner.ops import sql as ops_sql
from almoner.plans import queries as plans
from almoner.plans import sql as plans_sql
from almoner.plans.views import preview
from almoner.quality import queries as quality
from almoner.quality import sql as quality_sql
from almoner.reports import queries as reports
from almoner.reports import sql as reports_sql
from almoner.risk import queries as risk
from almoner.risk import sql as risk_sql
from almoner.staging import queries as staging
from almoner.staging import sql as staging_sql
from almoner.streaming import queries as streaming
from almoner.streaming import sql as streaming_sql
from almoner.warehouse import queries as loads
from almoner.warehouse import sql as loads_sql
from tests.compare import assert_matches_sql
from tests.settings import CLUSTER_LIKE_CONF, configured

REPORTS = {
    reports.donations_by_fiscal_year: reports_sql.DONATIONS_BY_FISCAL_YEAR_SQL,
    reports.donations_by_fiscal_year_clean: reports_sql.DONATIONS_BY_FISCAL_YEAR_CLEAN_SQL,
    reports.donation_exclusions: reports_sql.DONATION_EXCLUSIONS_SQL,
    reports.donation_reconciliation: reports_sql.DONATION_RECONCILIATION_SQL,
    reports.donor_giving_summary: reports_sql.DONOR_GIVING_SUMMARY_SQL,
    reports.top_donors: reports_sql.TOP_DONORS_SQL,
    reports.donor_lifecycle_by_segment: reports_sql.DONOR_LIFECYCLE_BY_SEGMENT_SQL,
    reports.donor_retention: reports_sql.DONOR_RETENTION_SQL,
    reports.campaign_results: reports_sql.CAMPAIGN_RESULTS_SQL,
    reports.daily_giving: reports_sql.DAILY_GIVING_SQL,
    reports.student_summary: reports_sql.STUDENT_SUMMARY_SQL,
    reports.dropout_rate_by_program: reports_sql.DROPOUT_RATE_BY_PROGRAM_SQL,
    reports.program_term_performance: reports_sql.PROGRAM_TERM_PERFORMANCE_SQL,
    reports.staff_hours_by_department: reports_sql.STAFF_HOURS_BY_DEPARTMENT_SQL,
    reports.giving_and_hours_by_quarter: reports_sql.GIVING_AND_HOURS_BY_QUARTER_SQL,
    reports.expand_active_weeks: reports_sql.EXPAND_ACTIVE_WEEKS_SQL,
    reports.timesheet_gaps: reports_sql.TIMESHEET_GAPS_SQL,
    quality.data_quality_latest: quality_sql.DATA_QUALITY_LATEST_SQL,
    quality.quality_scorecard: quality_sql.QUALITY_SCORECARD_SQL,
    quality.quality_check_history: quality_sql.QUALITY_CHECK_HISTORY_SQL,
    quality.staging_freshness: quality_sql.STAGING_FRESHNESS_SQL,
    quality.raw_defect_profile: quality_sql.RAW_DEFECT_PROFILE_SQL,
    quality.unreadable_value_audit: quality_sql.UNREADABLE_VALUE_AUDIT_SQL,
    quality.constraint_violations: quality_sql.CONSTRAINT_VIOLATIONS_SQL,
    quality.constraint_offenders: quality_sql.CONSTRAINT_OFFENDERS_SQL,
    quality.duplicate_gift_report: quality_sql.DUPLICATE_GIFT_REPORT_SQL,
    quality.orphan_donor_ids: quality_sql.ORPHAN_DONOR_IDS_SQL,
    quality.quarantine_gift_rows: quality_sql.QUARANTINE_GIFT_ROWS_SQL,
    quality.merge_change_counts: quality_sql.MERGE_CHANGE_COUNTS_SQL,
    quality.restated_fiscal_totals: quality_sql.RESTATED_FISCAL_TOTALS_SQL,
    ops.run_step_durations: ops_sql.RUN_STEP_DURATIONS_SQL,
    ops.unfinished_runs: ops_sql.UNFINISHED_RUNS_SQL,
    ops.gift_lineage: ops_sql.GIFT_LINEAGE_SQL,
    risk.student_risk_features: risk_sql.STUDENT_RISK_FEATURES_SQL,
    risk.student_risk_labelled: risk_sql.STUDENT_RISK_LABELLED_SQL,
    risk.student_risk_training: risk_sql.STUDENT_RISK_TRAINING_SQL,
    risk.label_balance_and_coverage: risk_sql.LABEL_BALANCE_AND_COVERAGE_SQL,
    risk.standardize_features: risk_sql.STANDARDIZE_FEATURES_SQL,
    risk.student_risk_latest: risk_sql.STUDENT_RISK_LATEST_SQL,
    risk.at_risk_outreach_list: risk_sql.AT_RISK_OUTREACH_LIST_SQL,
    risk.risk_tier_distribution: risk_sql.RISK_TIER_DISTRIBUTION_SQL,
    risk.compare_scoring_runs: risk_sql.COMPARE_SCORING_RUNS_SQL,
    risk.classification_metrics: risk_sql.CLASSIFICATION_METRICS_SQL,
    risk.risk_metrics_by_group: risk_sql.RISK_METRICS_BY_GROUP_SQL,
    risk.risk_calibration: risk_sql.RISK_CALIBRATION_SQL,
    risk.roc_auc_by_run: risk_sql.ROC_AUC_BY_RUN_SQL,
    staging.export_donors_csv: staging_sql.EXPORT_DONORS_CSV_SQL,
}

JOBS = {
    staging.stage_deliveries: staging_sql.STAGE_DELIVERIES_SQL,
    staging.stage_multiline_delivery: staging_sql.STAGE_MULTILINE_DELIVERY_SQL,
    staging.malformed_feed_records: staging_sql.MALFORMED_FEED_RECORDS_SQL,
    staging.compare_deliveries: staging_sql.COMPARE_DELIVERIES_SQL,
    loads.load_fact_student_term: loads_sql.LOAD_FACT_STUDENT_TERM_SQL,
    loads.load_fact_student_outcome: loads_sql.LOAD_FACT_STUDENT_OUTCOME_SQL,
    loads.load_fact_donation: loads_sql.LOAD_FACT_DONATION_SQL,
    loads.load_fact_staff_hours: loads_sql.LOAD_FACT_STAFF_HOURS_SQL,
    loads.repeated_load_keys: loads_sql.REPEATED_LOAD_KEYS_SQL,
    loads.assign_surrogate_keys: loads_sql.ASSIGN_SURROGATE_KEYS_SQL,
    loads.guarded_donor_merge: loads_sql.GUARDED_DONOR_MERGE_SQL,
    loads.rekey_late_donors: loads_sql.REKEY_LATE_DONORS_SQL,
    risk.append_risk_scores: risk_sql.APPEND_RISK_SCORES_SQL,
    plans.load_all_dimensions: plans_sql.LOAD_ALL_DIMENSIONS_SQL,
    plans.load_all_facts: plans_sql.LOAD_ALL_FACTS_SQL,
    plans.run_quality_checks: plans_sql.RUN_QUALITY_CHECKS_SQL,
    plans.refresh_warehouse_from_files: plans_sql.REFRESH_WAREHOUSE_FROM_FILES_SQL,
    plans.views_follow_loads: plans_sql.VIEWS_FOLLOW_LOADS_SQL,
    plans.withdraw_load: plans_sql.WITHDRAW_LOAD_SQL,
    plans.resume_warehouse_load: plans_sql.RESUME_WAREHOUSE_LOAD_SQL,
    streaming.stream_stage_gift_files: streaming_sql.STREAM_STAGE_GIFT_FILES_SQL,
    streaming.stream_merge_gifts: streaming_sql.STREAM_MERGE_GIFTS_SQL,
    streaming.stream_distinct_gifts: streaming_sql.STREAM_DISTINCT_GIFTS_SQL,
    streaming.stream_fiscal_totals: streaming_sql.STREAM_FISCAL_TOTALS_SQL,
    streaming.stream_weekly_hours: streaming_sql.STREAM_WEEKLY_HOURS_SQL,
    streaming.stream_quality_monitor: streaming_sql.STREAM_QUALITY_MONITOR_SQL,
    streaming.stream_outlier_alerts: streaming_sql.STREAM_OUTLIER_ALERTS_SQL,
}

DIMENSIONS = {
    loads.load_dim_donor: loads_sql.DONOR_DIMENSION_SQL,
    loads.load_dim_department: loads_sql.DEPARTMENT_DIMENSION_SQL,
    loads.load_dim_employee: loads_sql.EMPLOYEE_DIMENSION_SQL,
    loads.load_dim_program: loads_sql.PROGRAM_DIMENSION_SQL,
    loads.load_dim_student: loads_sql.STUDENT_DIMENSION_SQL,
    streaming.stream_merge_donors: streaming_sql.DONOR_ATTRIBUTES_SQL,
}

STAGED_FEEDS = {
    staging.stage_student_feed: staging_sql.STAGED_STUDENTS_SQL,
    staging.stage_donor_feed: staging_sql.STAGED_DONORS_SQL,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


def run_selected_queries(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Run the queries for a class's selected tests concurrently, since a single query leaves most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in selected_queries
        }


def assert_dimension(dimension: pyarrow.Table, data_dir: str, sql: str) -> None:
    """Assert that the dimension matches the SQL and has gapless surrogate keys and one Unknown member."""
    surrogate_key, business_key = dimension.column_names[:2]
    assert_matches_sql(dimension.drop_columns(surrogate_key), data_dir, sql)
    sorted_dimension = dimension.sort_by(surrogate_key).to_pydict()
    assert sorted_dimension[surrogate_key] == [-1, *range(1, dimension.num_rows)]
    assert sorted_dimension[business_key][0] in ("UNKNOWN", "Unknown")


@pytest.fixture(scope="class")
def on_samples(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward_dir):
    with configured(spark, CLUSTER_LIKE_CONF):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def on_hot(request, spark, hot_dir):
    with configured(spark, CLUSTER_LIKE_CONF):
        return run_selected_queries(request, spark, hot_dir)


class TestSampleTables:
    @parametrize_queries(REPORTS)
    def test_report(self, on_samples, small_dir, query):
        assert_matches_sql(on_samples[query].result(), small_dir, REPORTS[query])


class TestHotKeys:
    """Exercise the skew-handling plans with tables dominated by a single donation, donor, employee or student."""

    @parametrize_queries(
        [
            reports.donation_exclusions,
            reports.staff_hours_by_department,
            reports.timesheet_gaps,
            quality.duplicate_gift_report,
            quality.quarantine_gift_rows,
            quality.merge_change_counts,
            quality.restated_fiscal_totals,
            ops.gift_lineage,
            risk.student_risk_latest,
            risk.classification_metrics,
        ]
    )
    def test_report(self, on_hot, hot_dir, query):
        assert_matches_sql(on_hot[query].result(), hot_dir, REPORTS[query])


class TestEmptyTables:
    @parametrize_queries(REPORTS)
    def test_report(self, on_empty, empty_dir, query):
        assert_matches_sql(on_empty[query].result(), empty_dir, REPORTS[query])

    @parametrize_queries(DIMENSIONS)
    def test_dimension(self, on_empty, empty_dir, query):
        assert_dimension(on_empty[query].result(), empty_dir, DIMENSIONS[query])


class TestAwkwardTables:
    @parametrize_queries(JOBS | REPORTS)
    def test_query(self, on_awkward, awkward_dir, query):
        assert_matches_sql(
            on_awkward[query].result(), awkward_dir, (JOBS | REPORTS)[query]
        )

    @parametrize_queries(DIMENSIONS)
    def test_dimension(self, on_awkward, awkward_dir, query):
        assert_dimension(on_awkward[query].result(), awkward_dir, DIMENSIONS[query])

    @parametrize_queries(STAGED_FEEDS)
    def test_staged_feed_has_one_batch_per_delivery(
        self, on_awkward, awkward_dir, query
    ):
        staged_table = on_awkward[query].result()
        assert_matches_sql(
            staged_table.drop_columns("load_batch_id"), awkward_dir, STAGED_FEEDS[query]
        )
        delivery_dates, batch_ids = (
            staged_table[column].to_pylist()
            for column in ("delivery_date", "load_batch_id")
        )
        assert (
            len(set(delivery_dates))
            == len(set(batch_ids))
            == len(set(zip(delivery_dates, batch_ids)))
            > 1
        )


def test_report_plans_avoid_cartesian_joins_and_python_udfs(spark, small_dir):
    def get_physical_plan(query) -> str:
        return query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()

    with ThreadPoolExecutor(4) as pool:
        plans_by_name = {
            query.__name__: plan
            for query, plan in zip(REPORTS, pool.map(get_physical_plan, REPORTS))
        }
    slow_operator_pattern = re.compile(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    )
    assert not [
        name
        for name, plan in plans_by_name.items()
        if slow_operator_pattern.search(plan)
    ]


@parametrize_queries(
    [
        reports.student_summary,
        reports.staff_hours_by_department,
        quality.restated_fiscal_totals,
    ]
)
def test_building_report_triggers_no_spark_job(spark, small_dir, query):
    def run_marker_job() -> int:
        spark.range(0, 1, 1, 1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    previous_job_id = run_marker_job()
    query(spark, small_dir)
    assert run_marker_job() == previous_job_id + 1


def test_program_listing_is_sorted_by_name(spark, awkward_dir):
    programs_df = loads.program_listing(spark, awkward_dir)
    assert_matches_sql(
        programs_df.drop("program_key"), awkward_dir, loads_sql.REAL_PROGRAMS_SQL
    )
    names = [row.program_name for row in programs_df.collect()]
    assert names == sorted(names)


def test_published_views_match_reports(spark, awkward_dir):
    counts_df = plans.publish_reporting_views(spark, awkward_dir)
    assert_matches_sql(counts_df, awkward_dir, plans_sql.PUBLISH_REPORTING_VIEWS_SQL)
    for view, sql in plans_sql.VIEW_ROWS.items():
        assert_matches_sql(spark.sql(f"SELECT * FROM {view}"), awkward_dir, sql)
    assert preview(spark, "vw_student_summary").count() == 3
