"""Reporting views that analysts query by name."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.lookup import with_join_hint
from almoner.quality.checks import QUALITY_RESULT_COLUMNS, QUALITY_RESULTS
from almoner.quality.history import data_quality_latest
from almoner.reports import fundraising, staffing, students
from almoner.risk.features import LABEL, is_resolved, build_scoring_set
from almoner.risk.reports import student_risk_latest
from almoner.risk.scores import resolve_score_student_keys
from almoner.sources.followers import StoreSubscriber, subscribe
from almoner.warehouse.star import StoredStarSchema
from almoner.warehouse.tables import Warehouse

POLL_SECONDS = 30


def publish_views(
    warehouse: Warehouse, as_of: date, poll_seconds: float = POLL_SECONDS
) -> list[str]:
    """Create or replace the session's auto-refreshing reporting views and return their names.

    Views are not materialized and read only published tables, so they never expose partial writes. They refresh as soon
    as a job in this application finishes, and within ``poll_seconds`` of another application publishing a table.
    """
    return _auto_refresh_views(
        warehouse,
        "reporting views",
        lambda: _define_views(warehouse, as_of),
        poll_seconds,
    )


def publish_tables(
    warehouse: Warehouse, poll_seconds: float = POLL_SECONDS
) -> list[str]:
    """Register auto-refreshing temp views for all stored tables and the run log (``etl_run_log``)."""
    return _auto_refresh_views(
        warehouse, "table views", lambda: _define_tables(warehouse), poll_seconds
    )


def _auto_refresh_views(
    warehouse: Warehouse,
    name: str,
    define_views: Callable[[], list[str]],
    poll_seconds: float,
) -> list[str]:
    subscriber = StoreSubscriber(
        warehouse.store.folder, warehouse.store.version, define_views
    )
    return subscribe(warehouse.spark, name, subscriber, poll_seconds)


def _define_views(warehouse: Warehouse, as_of: date) -> list[str]:
    star = StoredStarSchema(warehouse.pinned(*warehouse.store.snapshots().values()))
    quality_results_df = warehouse.store.read_or_empty(
        QUALITY_RESULTS, QUALITY_RESULT_COLUMNS
    )
    views = {
        "vw_date": star.days,
        "vw_student_summary": students.student_summary(star),
        "vw_dropout_rate_by_program": students.dropout_rate_by_program(star),
        "vw_donations_by_fiscal_year": fundraising.donations_by_fiscal_year(star),
        "vw_donations_by_fiscal_year_clean": fundraising.donations_by_fiscal_year_clean(
            star
        ),
        "vw_donation_exclusions": fundraising.donation_exclusions(star),
        "vw_donor_giving_summary": fundraising.donor_giving_summary(star, as_of),
        "vw_staff_hours_by_department": staffing.staff_hours_by_department(star),
        "vw_data_quality_latest": data_quality_latest(quality_results_df),
        "vw_student_risk_features": build_scoring_set(star.students()),
        "vw_student_risk_latest": student_risk_latest(
            star, resolve_score_student_keys(warehouse)
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    # Build the training view on the feature view to prevent training-serving skew.
    labels_df = star.with_student_id(star.outcomes().where(is_resolved())).select(
        "student_id", LABEL
    )
    training_df = warehouse.spark.table("vw_student_risk_features").join(
        with_join_hint(labels_df), "student_id"
    )
    training_df.createOrReplaceTempView("vw_student_risk_training")
    return [*views, "vw_student_risk_training"]


def _define_tables(warehouse: Warehouse) -> list[str]:
    tables = {
        name: warehouse.store.scan(snapshot)
        for name, snapshot in warehouse.store.snapshots().items()
    }
    tables["etl_run_log"] = warehouse.log.read()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def preview(spark: SparkSession, view: str, num_rows: int = 3) -> DataFrame:
    """Return up to ``num_rows`` rows from a published view."""
    return spark.table(view).limit(num_rows)
