"""Entry points that run the streaming jobs over a directory of Parquet tables.

Each replays a full table in several batches, restarting the job from its checkpoint for each batch, and returns the
job's final output from the shared scratch directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.risk.features import build_training_set
from almoner.risk.models import RiskModel, fit_logistic
from almoner.sources.files import FileSystemClient
from almoner.sources.scratch import materialize, new_scratch_path, temporary_folder
from almoner.sources.store import TableStore
from almoner.staging.archive import read_archive, restore_files
from almoner.staging.feeds import DONATIONS, DONORS, STAFF_HOURS, STUDENTS
from almoner.staging.tables import Staging
from almoner.streaming import gift_files, merges, monitors, scoring, totals
from almoner.streaming.replay import replay
from almoner.warehouse.listings import list_donations
from almoner.warehouse.load import load_tables
from almoner.warehouse.model import DIM_DATE, DIM_DONOR
from almoner.warehouse.star import StagedStar
from almoner.warehouse.tables import Warehouse


def stream_stage_gift_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived gift files one delivery at a time and return the well-formed records."""
    store = _create_store(spark)
    lines = read_archive(spark, data_dir).where(col("feed") == DONATIONS.name)
    with temporary_folder(spark, "gift-files") as temp_dir:
        fs = FileSystemClient(spark, temp_dir)
        fs.make_folder(f"{temp_dir}/landing")
        restored = restore_files(lines, f"{temp_dir}/waiting")
        for delivery_date, delivery_dir in restored.deliveries.items():
            fs.move(delivery_dir, f"{temp_dir}/landing/delivery_date={delivery_date}")
            gift_files.start_gift_file_staging(
                store,
                f"{temp_dir}/landing",
                f"{temp_dir}/checkpoint",
                line_separator=restored.line_separator,
                file_names=restored.file_names,
            ).awaitTermination()
    staged = store.read_or_empty(
        gift_files.LANDED_GIFTS_TABLE, gift_files.LANDED_GIFT_COLUMNS
    )
    return staged.select("delivery_date", "src_file_name", *DONATIONS.types)


def stream_merge_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of new, duplicate and corrected gifts and return the gift fact table."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging.from_folder(spark, data_dir)
    with warehouse.log.run("load_warehouse") as run:
        load_tables(warehouse, staging, run, [DIM_DATE, DIM_DONOR])
    replay(staging.rows(DONATIONS), partial(merges.start_gift_merge, warehouse))
    return list_donations(warehouse).drop("load_batch_id")


def stream_merge_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of donor changes and return the donor dimension."""
    warehouse = Warehouse.scratch(spark)
    replay(
        Staging.from_folder(spark, data_dir).rows(DONORS),
        partial(merges.start_donor_merge, warehouse),
    )
    return warehouse.read(DIM_DONOR).select(
        "donor_key",
        "donor_id",
        "donor_name",
        "donor_type",
        "region",
        "donor_since_date",
    )


def stream_distinct_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed gift rows with exact duplicates removed."""
    store = _create_store(spark)
    replay(
        Staging.from_folder(spark, data_dir).rows(DONATIONS),
        partial(monitors.start_distinct_gifts, store),
    )
    return store.read(monitors.DISTINCT_GIFTS_TABLE)


def stream_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of clean gifts and excluded outliers per fiscal year."""
    store = _create_store(spark)
    staging = Staging.from_folder(spark, data_dir)
    replay(
        staging.rows(DONATIONS),
        partial(totals.start_fiscal_totals, store, StagedStar(staging).days),
    )
    return totals.read_fiscal_totals(store)


def stream_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of hours per department and week."""
    store = _create_store(spark)
    staging = Staging.from_folder(spark, data_dir)
    star = StagedStar(staging)
    with temporary_folder(spark, "employees") as temp_dir:
        employees = materialize(star.employees(), temp_dir)
        replay(
            staging.rows(STAFF_HOURS),
            partial(totals.start_weekly_hours, store, star.days, employees),
        )
    return totals.read_weekly_hours(store)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gift stream's running data quality counts per load date."""
    store = _create_store(spark)
    staging = Staging.from_folder(spark, data_dir)
    star = StagedStar(staging)
    with temporary_folder(spark, "donors") as temp_dir:
        donors = materialize(star.donor_keys(), temp_dir)
        replay(
            staging.rows(DONATIONS),
            partial(monitors.start_quality_monitor, store, star.days, donors),
        )
    return store.read(monitors.DAILY_QUALITY_TABLE)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each streamed gift amount above the outlier cap."""
    store = _create_store(spark)
    staging = Staging.from_folder(spark, data_dir)
    with temporary_folder(spark, "donors") as temp_dir:
        donors = materialize(
            StagedStar(staging).donors().select("donor_id", "donor_name"), temp_dir
        )
        replay(
            staging.rows(DONATIONS),
            partial(monitors.start_outlier_alerts, store, donors),
        )
    return store.read(monitors.OUTLIER_ALERTS_TABLE)


def stream_score_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, then load it to score each streamed student row for dropout risk."""
    store = _create_store(spark)
    staging = Staging.from_folder(spark, data_dir)
    model_dir = f"{store.folder}/model"
    with temporary_folder(spark, "training") as temp_dir:
        fit_logistic(
            materialize(build_training_set(StagedStar(staging).students()), temp_dir)
        ).save(model_dir)
    replay(
        staging.rows(STUDENTS),
        partial(scoring.start_scoring, store, RiskModel.load(model_dir)),
    )
    return store.read(scoring.ROW_SCORES_TABLE)


def _create_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "stream"))
