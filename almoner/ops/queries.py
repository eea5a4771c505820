"""Entry points for the run log reports, reading from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner.ops import reports
from almoner.ops.run_log import RUN_LOG_COLUMNS
from almoner.sources.tables import read_table
from almoner.staging.feeds import DONATIONS
from almoner.staging.tables import Staging


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, failures and duration per job step."""
    return reports.run_step_durations(_log(spark, data_dir))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that failed or hung, with the step where each stopped."""
    return reports.unfinished_runs(_log(spark, data_dir))


def gift_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file, batch and run step for each gift."""
    return reports.gift_lineage(
        Staging.from_folder(spark, data_dir).rows(DONATIONS), _log(spark, data_dir)
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_run_log", RUN_LOG_COLUMNS)
