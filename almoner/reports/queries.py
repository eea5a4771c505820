"""Predefined read-only reports over a directory of staged Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner.reports import fundraising, staffing, students
from almoner.settings import REPORT_DATE
from almoner.warehouse.star import StagedStar


def donations_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gifts, donors and amount raised per fiscal year, including outliers."""
    return fundraising.donations_by_fiscal_year(StagedStar.from_folder(spark, data_dir))


def donations_by_fiscal_year_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gifts, donors and amount raised per fiscal year, excluding gifts above the outlier cap."""
    return fundraising.donations_by_fiscal_year_clean(
        StagedStar.from_folder(spark, data_dir)
    )


def donation_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gifts above the outlier cap for manual review."""
    return fundraising.donation_exclusions(StagedStar.from_folder(spark, data_dir))


def donation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw total against the clean total plus exclusions."""
    return fundraising.donation_reconciliation(StagedStar.from_folder(spark, data_dir))


def donor_giving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor's lifetime giving and lifecycle stage as of the report date."""
    return fundraising.donor_giving_summary(
        StagedStar.from_folder(spark, data_dir), REPORT_DATE
    )


def top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five donors by lifetime giving."""
    return fundraising.top_donors(donor_giving_summary(spark, data_dir))


def donor_lifecycle_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of lifecycle stages by donor type and region."""
    return fundraising.donor_lifecycle_by_segment(donor_giving_summary(spark, data_dir))


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, regained and lost donors per fiscal year."""
    return fundraising.donor_retention(StagedStar.from_folder(spark, data_dir))


def campaign_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate giving by campaign and fiscal quarter, excluding outliers."""
    return fundraising.campaign_results(StagedStar.from_folder(spark, data_dir))


def daily_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return giving for every calendar day, excluding outliers, with date dimension attributes for charting."""
    return fundraising.daily_giving(StagedStar.from_folder(spark, data_dir))


def approx_unique_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct donor counts per campaign, by fiscal year and overall."""
    return fundraising.approx_unique_donors(StagedStar.from_folder(spark, data_dir))


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gift amount percentiles per fiscal year."""
    return fundraising.approx_gift_quantiles(StagedStar.from_folder(spark, data_dir))


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student with attributes, program, outcome and results for both terms."""
    return students.student_summary(StagedStar.from_folder(spark, data_dir))


def dropout_rate_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student dropout rate for each program."""
    return students.dropout_rate_by_program(StagedStar.from_folder(spark, data_dir))


def program_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, pass rates and grades by program and term."""
    return students.program_term_performance(StagedStar.from_folder(spark, data_dir))


def staff_hours_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and logged hours by department and fiscal year."""
    return staffing.staff_hours_by_department(StagedStar.from_folder(spark, data_dir))


def giving_and_hours_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return giving (excluding outliers), staff hours and amount raised per hour for each fiscal quarter."""
    return staffing.giving_and_hours_by_quarter(StagedStar.from_folder(spark, data_dir))


def expand_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's weeks of employment within the 104 weeks up to the report date."""
    return staffing.expand_active_weeks(
        StagedStar.from_folder(spark, data_dir), REPORT_DATE
    )


def timesheet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's missing and unexpected timesheets up to the report date."""
    return staffing.timesheet_gaps(StagedStar.from_folder(spark, data_dir), REPORT_DATE)
