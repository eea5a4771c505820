"""The line archive, a table that stores delivered files line by line. Each archived line is exactly one record."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, struct

from almoner.session import run_in_parallel
from almoner.sources.csv_files import CsvFiles
from almoner.sources.files import FileSystemClient
from almoner.sources.scratch import materialize, new_scratch_path
from almoner.sources.tables import read_table
from almoner.staging.delivery import Delivery
from almoner.staging.feeds import FEEDS, Feed

ARCHIVE_COLUMNS = {
    "delivery_date": "date",
    "feed": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

LINES_PER_BLOCK = 500_000

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class RestoredArchive:
    """Restored delivery folders in date order, their line separator, and a ``file_id`` to ``src_file_name`` lookup."""

    deliveries: dict[date, str]
    line_separator: str
    file_names: DataFrame


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines", ARCHIVE_COLUMNS)


def parse_archived_files(
    archive_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> CsvFiles:
    """Parse and validate the feeds' archived files without restoring them. ``delivery`` holds the delivery date."""
    lines_df = archive_df.selectExpr(
        "delivery_date AS delivery",
        "feed",
        "file_name AS file",
        "file_name AS src_file_name",
        f"line_no div {LINES_PER_BLOCK} AS block",
        "line_no AS place",
        "line_text AS line",
    )
    return CsvFiles(
        lines_df,
        {feed.name: feed.headers for feed in feeds},
        new_scratch_path(archive_df.sparkSession, "blocks"),
    )


def list_archived_deliveries(
    archive_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> list[Delivery]:
    """Return all archived deliveries in date order, including those that contain none of ``feeds``."""
    jobs = [
        lambda: parse_archived_files(archive_df, feeds),
        archive_df.select("delivery_date").distinct().collect,
    ]
    files, date_rows = run_in_parallel(archive_df.sparkSession, jobs)
    return [Delivery(delivery_date, files) for (delivery_date,) in sorted(date_rows)]


def restore_files(
    archive_df: DataFrame, folder: str, lines_per_chunk: int = LINES_PER_BLOCK
) -> RestoredArchive:
    """Restore the archived files to a new ``folder`` for jobs that watch for files, preserving every line exactly.

    Each file is written by a single task, so large files are split into chunks that repeat the header. Paths use a file
    id because file names may be too long. Readers strip one byte-order mark, so one is prepended to each chunk.
    """
    separator = "\r\n"
    while not archive_df.where(col("line_text").contains(separator)).isEmpty():
        separator = f"\r{uuid4().hex}\n"
    with_file_id_df = archive_df.withColumn("file_id", sha2("file_name", 256))
    file_keys = ["delivery_date", "feed", "file_id"]
    chunk_keys = [*file_keys, "piece"]
    chunked_df = with_file_id_df.selectExpr(
        *file_keys, f"line_no div {lines_per_chunk:d} AS piece", "line_no", "line_text"
    )
    headers_df = (
        chunked_df.groupBy(chunk_keys)
        .agg(F.min(struct("line_no", "line_text")).alias("first_line"))
        .select(
            *chunk_keys,
            F.min("first_line").over(Window.partitionBy(file_keys)).alias("header"),
        )
        .select(
            *chunk_keys,
            "header.line_no",
            concat(lit(_BYTE_ORDER_MARK), "header.line_text").alias("line_text"),
        )
    )
    lines_df = chunked_df.join(
        headers_df, [*chunk_keys, "line_no"], "left_anti"
    ).unionByName(headers_df)
    writer = (
        lines_df.repartition(*chunk_keys)
        .sortWithinPartitions(*chunk_keys, "line_no")
        .drop("line_no")
        .write.partitionBy(chunk_keys)
    )
    writer.option("maxRecordsPerFile", 0).text(
        f"{folder}/files", compression="none", lineSep=separator
    )
    file_names_df = materialize(
        with_file_id_df.selectExpr("file_id", "file_name AS src_file_name").distinct(),
        f"{folder}/names",
    )
    delivery_paths = FileSystemClient(archive_df.sparkSession, folder).matching(
        f"{folder}/files/delivery_date=*"
    )
    return RestoredArchive(
        {date.fromisoformat(path.rpartition("=")[2]): path for path in delivery_paths},
        separator,
        file_names_df,
    )
