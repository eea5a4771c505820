"""Atomically stage a delivery of CSV feeds under one batch id.

A delivery is usually a folder in which a feed's files match ``<file stem>*.csv`` (e.g. ``donors.csv``) or are stored
under a ``<feed>`` or ``feed=<feed>`` subfolder. It can also be a ``Delivery`` read from the line archive.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from almoner.operators.newest import LOADED_AT
from almoner.operators.reshape import union_all
from almoner.ops.run_log import Run, Step
from almoner.session import run_in_parallel
from almoner.sources.csv_files import CsvFiles, FeedValidationResult
from almoner.sources.csv_lines import read_lines, assemble_records
from almoner.sources.files import FileSystemClient
from almoner.sources.scratch import materialize, temporary_folder
from almoner.sources.store import Snapshot, TableStore
from almoner.staging.feeds import FEEDS, Feed
from almoner.staging.schema import prepare_staging_tables


class DeliveryError(ValueError):
    """Raised when a feed has no file or contains a malformed record."""


@dataclass(frozen=True)
class Delivery:
    """A single delivery within a set of validated CSV files."""

    name: str | date
    files: CsvFiles

    def verdict(self, feed: Feed) -> FeedValidationResult:
        return self.files.verdicts.get(
            (self.name, feed.name), FeedValidationResult(0, f"No {feed.name} file")
        )

    def is_sound(self) -> bool:
        return not any(self.verdict(feed).fault for feed in FEEDS)


def staging_target(feed: Feed) -> str:
    """Return the name of a feed's staging table as used in the run log and data quality results."""
    return f"stg.{feed.table}"


def stage_delivery(
    store: TableStore,
    run: Run,
    delivery: str | Delivery,
    feeds: Sequence[Feed] = FEEDS,
    keep_history: bool = False,
    line_separator: str | None = None,
) -> dict[str, int]:
    """Stage a delivery, given as a folder or a validated ``Delivery``, and return the record count per feed.

    The staging tables are overwritten in one commit, or appended to if ``keep_history`` is set. Each feed is logged as
    a step. The first missing or malformed feed raises ``DeliveryError`` and leaves all tables unchanged. All files are
    validated in a single pass before any is converted, so rejecting a delivery is cheap.
    """
    prepare_staging_tables(store, *feeds)
    write_snapshot = store.appending if keep_history else store.replacing
    lineage_columns = {
        "load_batch_id": lit(run.batch_id),
        LOADED_AT: lit(run.started_at),
    }

    def stage_feed(feed: Feed) -> Snapshot:
        with _log_load_step(run, feed) as step:
            records_df = get_feed_records(delivery.files, feed).where(
                col("delivery") == delivery.name
            )
            snapshot = write_snapshot(
                feed.table, records_df.withColumns(lineage_columns), source=run.batch_id
            )
            step.rows_read = step.rows_written = delivery.verdict(feed).records
            step.rows_rejected = 0
        return snapshot

    with temporary_folder(store.spark, "lines") as scratch_dir:
        if not isinstance(delivery, Delivery):
            delivery = _open_delivery(
                store.spark, delivery, feeds, line_separator, scratch_dir
            )
        _validate_delivery(run, delivery, feeds)
        store.publish(
            *run_in_parallel(store.spark, (partial(stage_feed, feed) for feed in feeds))
        )
    return {feed.name: delivery.verdict(feed).records for feed in feeds}


def find_malformed_records(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Return a delivery's malformed records with their feed and file, so the sender can fix them all at once."""
    with temporary_folder(spark, "lines") as scratch_dir:
        delivery = _open_delivery(spark, folder, FEEDS, line_separator, scratch_dir)
        return materialize(delivery.files.malformed().drop("delivery"))


def get_feed_records(files: CsvFiles, feed: Feed) -> DataFrame:
    """Return a feed's well-formed records across all deliveries, with a generated id if the feed defines one."""
    if not feed.generated_id:
        return files.records(feed.name)
    column, id_format = feed.generated_id
    return files.records(feed.name, number_as=column).withColumn(
        column, format_string(id_format, column)
    )


def _log_load_step(run: Run, feed: Feed) -> AbstractContextManager[Step]:
    return run.step(f"load_{staging_target(feed)}", staging_target(feed))


def _validate_delivery(run: Run, delivery: Delivery, feeds: Sequence[Feed]) -> None:
    """Fail the first invalid feed's step, after logging the preceding valid feeds as read but not written."""
    for index, feed in enumerate(feeds):
        if error := delivery.verdict(feed).fault:
            for valid_feed in feeds[:index]:
                with _log_load_step(run, valid_feed) as step:
                    step.rows_read, step.rows_written = (
                        delivery.verdict(valid_feed).records,
                        0,
                    )
            with _log_load_step(run, feed):
                raise DeliveryError(f"{delivery.name}: {error}")


def _open_delivery(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed],
    line_separator: str | None,
    scratch_dir: str,
) -> Delivery:
    def read_feed_lines(feed: Feed) -> DataFrame:
        paths = FileSystemClient(spark, folder).matching(
            f"{folder}/{{{feed.file_stem}*.csv,{feed.name},feed={feed.name}}}"
        )
        return read_lines(spark, paths, line_separator).withColumn(
            "feed", lit(feed.name)
        )

    lines_df = assemble_records(
        union_all(map(read_feed_lines, feeds)), scratch_dir, line_separator
    ).withColumn("delivery", lit(folder))
    return Delivery(
        folder,
        CsvFiles(
            lines_df,
            {feed.name: feed.headers for feed in feeds},
            f"{scratch_dir}/blocks",
        ),
    )
