"""Predefined data quality reports and audits over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner.quality import feed_audits, gift_audits, history
from almoner.quality.checks import read_results
from almoner.settings import REPORT_TIME
from almoner.sources.scratch import new_scratch_path
from almoner.sources.store import TableStore
from almoner.staging.feeds import DONATIONS
from almoner.staging.tables import Staging
from almoner.warehouse.star import StagedStar


def data_quality_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the latest quality run, ranked by severity."""
    return history.data_quality_latest(read_results(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest quality run in one row."""
    return history.quality_scorecard(read_results(spark, data_dir))


def quality_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pass/fail history of each quality check."""
    return history.quality_check_history(read_results(spark, data_dir))


def staging_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each feed as of the report time."""
    return feed_audits.staging_freshness(
        Staging.from_folder(spark, data_dir), REPORT_TIME
    )


def raw_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan gifts, duplicate gift ids, missing emails, missing departments and outliers."""
    return feed_audits.raw_defect_profile(Staging.from_folder(spark, data_dir))


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each typed column that fail strict parsing and become null."""
    return feed_audits.unreadable_value_audit(Staging.from_folder(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each warehouse constraint and write their keys to the scratch directory."""
    store = TableStore(spark, new_scratch_path(spark, "audit"))
    return feed_audits.record_constraint_violations(
        store, Staging.from_folder(spark, data_dir)
    )


def constraint_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of the rows counted by ``constraint_violations``, for reporting to feed owners."""
    return feed_audits.constraint_offenders(Staging.from_folder(spark, data_dir))


def duplicate_gift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gift ids duplicated within a load and whether their values conflict."""
    return gift_audits.duplicate_gift_report(_read_staged_gifts(spark, data_dir))


def orphan_donor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched donor ids with their gift totals and likely donor match."""
    return gift_audits.orphan_donor_ids(StagedStar.from_folder(spark, data_dir))


def quarantine_gift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged gift rows excluded from the fact table and return them with the reason for each."""
    store = TableStore(spark, new_scratch_path(spark, "audit"))
    return gift_audits.quarantine_gifts(
        store, _read_staged_gifts(spark, data_dir)
    ).drop("src_file_name")


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-load merge metrics for the gift fact table."""
    return gift_audits.merge_change_counts(_read_staged_gifts(spark, data_dir))


def restated_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fiscal year totals, excluding outliers, as restated by each load's late-arriving gifts and corrections."""
    return gift_audits.restated_fiscal_totals(_read_staged_gifts(spark, data_dir))


def _read_staged_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging.from_folder(spark, data_dir).rows(DONATIONS)
