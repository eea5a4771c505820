"""End-to-end jobs over a directory of Parquet tables. Each builds a new warehouse in the shared scratch directory."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.numbers import TOTAL_TYPE
from almoner.operators.merge import Table
from almoner.operators.newest import split_batches
from almoner.plans.dropout_risk import train_and_score
from almoner.plans.load import check_warehouse, load_warehouse, refresh_warehouse
from almoner.plans.restart_drill import run_restart_drill
from almoner.plans.views import publish_views
from almoner.quality.checks import QUALITY_RESULTS, import_results, read_results
from almoner.reports.fundraising import donations_by_fiscal_year_clean
from almoner.risk.scores import (
    RUN_ID,
    import_runs,
    read_model_output,
    read_score_history,
)
from almoner.session import run_in_parallel
from almoner.settings import BACKFILL_END, REPORT_DATE, REPORT_TIME, WITHDRAWN_PERIOD
from almoner.sources import followers
from almoner.sources.scratch import new_scratch_path
from almoner.sources.tables import create_literal_df
from almoner.staging.archive import list_archived_deliveries, read_archive
from almoner.staging.courses import read_courses
from almoner.staging.tables import Staging
from almoner.warehouse import model
from almoner.warehouse.listings import count_fact_rows, count_table_rows
from almoner.warehouse.load import ALL_DIMENSIONS, ALL_TABLES, load_tables
from almoner.warehouse.star import StoredStarSchema
from almoner.warehouse.tables import Warehouse
from almoner.warehouse.withdrawal import roll_back_loads

# A view's control total is the sum of whichever of these columns it contains.
_CONTROL_COLUMNS = (
    "sem1_units_approved",
    "dropout_count",
    "total_raised",
    "amount",
    "lifetime_giving",
    "total_hours",
    "failed_row_count",
    "predicted_dropout",
)


def load_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the date dimension, merge the other dimensions and return their member counts."""
    warehouse = _build_warehouse(spark, data_dir, ALL_DIMENSIONS)
    return count_table_rows(warehouse, model.DIMENSIONS).withColumnRenamed(
        "table_name", "dim"
    )


def load_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables and count fact rows, rows mapped to an Unknown member and duplicate donation rows."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.log.run("load_warehouse") as run:
        load_warehouse(warehouse, Staging.from_folder(spark, data_dir), run)
    duplicate_counts_df = warehouse.store.read(QUALITY_RESULTS).select(
        "check_name", "failed_row_count"
    )
    return count_fact_rows(warehouse).union(duplicate_counts_df)


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables required by the 13 data quality checks, then run and record the checks as of the report time."""
    required_tables = set(ALL_TABLES) - {
        model.DIM_PROGRAM,
        model.FACT_STUDENT_TERM,
        model.FACT_STUDENT_OUTCOME,
    }
    warehouse = _build_warehouse(spark, data_dir, required_tables)
    with warehouse.log.run("check_warehouse") as run:
        return check_warehouse(
            warehouse, Staging.from_folder(spark, data_dir), run, REPORT_TIME
        ).select(
            "check_name",
            "check_category",
            "severity",
            "actual_value",
            "failed_row_count",
            "check_passed",
        )


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse with historical scores and quality results, publish the views and count their rows in SQL."""
    warehouse = _build_warehouse(spark, data_dir, ALL_TABLES)
    _import_history(
        warehouse, read_model_output(spark, data_dir), read_results(spark, data_dir)
    )
    views = publish_views(warehouse, REPORT_DATE)
    count_queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"
        for view in views
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def views_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once after the backfill, and return their totals before and after an incremental load."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging.from_folder(spark, data_dir)
    backfill, incremental = staging.split_at(BACKFILL_END)
    old_scores_df, new_scores_df = split_batches(
        read_model_output(spark, data_dir), RUN_ID, "scored_at_utc", BACKFILL_END
    )
    results_df = read_results(spark, data_dir)
    old_results_df, new_results_df = split_batches(
        results_df, "load_batch_id", "checked_at_utc", BACKFILL_END
    )
    full_load_tables = {
        model.DIM_DATE,
        model.DIM_DONOR,
        model.DIM_DEPARTMENT,
        model.DIM_EMPLOYEE,
    }

    def ingest_batch(
        batch: Staging, scores_df: DataFrame, quality_results_df: DataFrame
    ) -> None:
        with warehouse.log.run("load_warehouse") as run, followers.told_afterwards(
            warehouse.store.folder
        ):
            load_tables(warehouse, staging, run, full_load_tables, resume=True)
            load_tables(warehouse, batch, run, set(ALL_TABLES) - full_load_tables)
            _import_history(warehouse, scores_df, quality_results_df)

    ingest_batch(backfill, old_scores_df, old_results_df)
    views = publish_views(warehouse, REPORT_DATE)
    before_df = _compute_view_totals(spark, views, "before")
    ingest_batch(incremental, new_scores_df, new_results_df)
    return before_df.union(_compute_view_totals(spark, views, "after"))


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables, roll back one month's load and count the affected rows in each table."""
    warehouse = _build_warehouse(spark, data_dir, ALL_TABLES)
    with warehouse.log.run("withdraw_load") as run:
        return roll_back_loads(
            warehouse, Staging.from_folder(spark, data_dir), *WITHDRAWN_PERIOD, run
        )


def train_and_score_dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student tables, select a dropout model and return the stored score for each student."""
    student_tables = [
        model.DIM_PROGRAM,
        model.DIM_STUDENT,
        model.FACT_STUDENT_TERM,
        model.FACT_STUDENT_OUTCOME,
    ]
    warehouse = _build_warehouse(spark, data_dir, student_tables)
    with warehouse.log.run("train_and_score") as run:
        train_and_score(warehouse, run)
    return (
        StoredStarSchema(warehouse)
        .with_student_id(read_score_history(warehouse))
        .select(
            "student_id",
            RUN_ID,
            "model_version",
            "model_algorithm",
            "predicted_probability",
            "predicted_class",
            "risk_tier",
        )
    )


def refresh_warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, merge and validate the archived CSV deliveries, and return the clean fiscal-year donation report."""
    warehouse = Warehouse.scratch(spark)
    refresh_warehouse(
        warehouse,
        list_archived_deliveries(read_archive(spark, data_dir)),
        read_courses(spark, data_dir),
    )
    return donations_by_fiscal_year_clean(StoredStarSchema(warehouse))


def resume_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt, resume and rerun a load, then report each table's row count and any surrogate key changes."""
    return run_restart_drill(
        spark,
        new_scratch_path(spark, "warehouse"),
        Staging.from_folder(spark, data_dir),
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[Table]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with warehouse.log.run("load_warehouse") as run:
        load_tables(warehouse, Staging.from_folder(spark, data_dir), run, tables)
    return warehouse


def _import_history(
    warehouse: Warehouse, scores_df: DataFrame, quality_results_df: DataFrame
) -> None:
    tasks = [
        lambda: import_runs(warehouse, scores_df),
        lambda: import_results(warehouse.store, quality_results_df),
    ]
    run_in_parallel(warehouse.spark, tasks)


def _compute_view_totals(
    spark: SparkSession, views: Iterable[str], phase: str
) -> DataFrame:
    """Eagerly query each view by name and return its row count and control total."""

    def build_totals_df(view: str) -> DataFrame:
        control_column = next(
            (
                column
                for column in spark.table(view).columns
                if column in _CONTROL_COLUMNS
            ),
            "NULL",
        )
        return spark.sql(
            f"SELECT '{phase}', '{view}', count(*), CAST(sum({control_column}) AS {TOTAL_TYPE}) FROM {view}"
        )

    rows = run_in_parallel(spark, (build_totals_df(view).first for view in views))
    schema = {
        "phase": "string",
        "view_name": "string",
        "row_count": "bigint",
        "total": TOTAL_TYPE,
    }
    return create_literal_df(spark, rows, schema)
