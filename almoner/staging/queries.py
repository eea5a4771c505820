"""Predefined staging jobs that read a folder of Parquet tables and write to the shared scratch folder."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, coalesce, col, lit

from almoner.operators.newest import LOADED_AT
from almoner.operators.reshape import union_all
from almoner.ops.run_log import SUCCEEDED, RunLog
from almoner.session import run_in_parallel
from almoner.sources.csv_export import export_csv, read_export, write_csv
from almoner.sources.scratch import new_scratch_path, get_scratch_root, temporary_folder
from almoner.sources.store import TableStore
from almoner.sources.tables import create_literal_df
from almoner.staging.archive import (
    list_archived_deliveries,
    parse_archived_files,
    read_archive,
)
from almoner.staging.changes import compare_exports
from almoner.staging.delivery import (
    Delivery,
    DeliveryError,
    get_feed_records,
    stage_delivery,
    staging_target,
)
from almoner.staging.feeds import DONORS, FEEDS, STUDENTS, Feed
from almoner.staging.profile import profile_cells
from almoner.staging.schema import prepare_staging_tables
from almoner.staging.tables import Staging


def stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every archived delivery in date order and report the status of each feed from the run log.

    Feeds after a failed one are ``Skipped``. ``published`` is true if the whole delivery succeeded, and
    ``in_staging`` is true if the staging tables still contain it.
    """
    store, log, batch_dates = _stage_archive(
        read_archive(spark, data_dir), FEEDS, keep_history=False
    )
    snapshots = store.snapshots()
    expected_steps_df = create_literal_df(
        spark,
        [
            (
                delivery_date,
                feed.name,
                batch_id,
                staging_target(feed),
                snapshots[feed.table].source == batch_id,
            )
            for batch_id, delivery_date in batch_dates.items()
            for feed in FEEDS
        ],
        {
            "delivery_date": "date",
            "feed": "string",
            "load_batch_id": "string",
            "target_object": "string",
            "in_staging": "boolean",
        },
    )
    status = coalesce("run_status", lit("Skipped"))
    return expected_steps_df.join(
        log.read(), ["load_batch_id", "target_object"], "left"
    ).select(
        "delivery_date",
        "feed",
        status.alias("run_status"),
        "rows_read",
        bool_and(status == SUCCEEDED)
        .over(Window.partitionBy("delivery_date"))
        .alias("published"),
        "in_staging",
    )


def stage_student_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived student files, one batch per delivery, renaming headers and assigning ids in file order."""
    return _stage_feed(spark, data_dir, STUDENTS)


def stage_donor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archived donor files, one batch per delivery. A delivery with a malformed record produces no rows."""
    return _stage_feed(spark, data_dir, DONORS)


def stage_multiline_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five staging tables as a CSV delivery with line breaks intact, stage it and profile each column."""
    source, (store, log) = Staging.from_folder(spark, data_dir), _create_staging_store(
        spark, FEEDS
    )

    def export_feed(feed: Feed, folder: str) -> None:
        write_csv(
            source.rows(feed).select(*feed.headers.values()).toDF(*feed.headers),
            f"{folder}/{feed.name}",
        )

    with temporary_folder(spark, "delivery") as delivery_dir, log.run(
        "stage_delivery"
    ) as run:
        run_in_parallel(
            spark, (partial(export_feed, feed, delivery_dir) for feed in FEEDS)
        )
        stage_delivery(store, run, delivery_dir)
    return union_all(profile_cells(feed, store.read(feed.table)) for feed in FEEDS)


def malformed_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed records of rejected archived deliveries, from all feeds, not just the first invalid one."""
    return (
        parse_archived_files(read_archive(spark, data_dir))
        .malformed()
        .withColumnRenamed("delivery", "delivery_date")
    )


def compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys added, deleted and changed between consecutive valid deliveries, per feed."""
    files = parse_archived_files(read_archive(spark, data_dir))
    valid_dates = sorted(
        {day for day, _ in files.verdicts if Delivery(day, files).is_sound()}
    )
    return union_all(
        compare_exports(feed, get_feed_records(files, feed), valid_dates)
        for feed in FEEDS
    )


def export_donors_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged donor feed to CSV, overwriting this application's previous export, and read it back."""
    columns = list(DONORS.types)
    folder = f"{get_scratch_root(spark)}/donor-export-{spark.sparkContext.applicationId}-{uuid5(NAMESPACE_URL, data_dir)}"
    export_csv(
        Staging.from_folder(spark, data_dir).rows(DONORS).select(columns), folder
    )
    return read_export(spark, folder, columns)


def _stage_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    archive_df = read_archive(spark, data_dir).where(col("feed") == feed.name)
    store, _, batch_dates = _stage_archive(archive_df, [feed], keep_history=True)
    deliveries_df = create_literal_df(
        spark, batch_dates.items(), {"load_batch_id": "string", "delivery_date": "date"}
    )
    staged_df = store.read(feed.table).drop(LOADED_AT)
    return staged_df.join(deliveries_df, "load_batch_id").select(
        "delivery_date", *staged_df.columns
    )


def _stage_archive(
    archive_df: DataFrame, feeds: Sequence[Feed], keep_history: bool
) -> tuple[TableStore, RunLog, dict[str, date]]:
    """Stage all deliveries into a new store. Return the store, the run log and the delivery date of each batch id."""
    (store, log), batch_dates = (
        _create_staging_store(archive_df.sparkSession, feeds),
        {},
    )
    for delivery in list_archived_deliveries(archive_df, feeds):
        with suppress(DeliveryError), log.run("stage_delivery") as run:
            batch_dates[run.batch_id] = delivery.name
            stage_delivery(store, run, delivery, feeds, keep_history)
    return store, log, batch_dates


def _create_staging_store(
    spark: SparkSession, feeds: Sequence[Feed]
) -> tuple[TableStore, RunLog]:
    store = TableStore(spark, new_scratch_path(spark, "staging"))
    prepare_staging_tables(store, *feeds)
    return store, RunLog(spark, f"{store.folder}/etl_run_log")
