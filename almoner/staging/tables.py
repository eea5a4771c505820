"""Storage-independent access to the staging tables for downstream jobs."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from almoner.operators.newest import LOADED_AT
from almoner.sources.files import FileSystemClient
from almoner.sources.store import MissingTableError, TableStore
from almoner.sources.tables import read_table
from almoner.staging.courses import read_courses, read_stored_courses
from almoner.staging.feeds import FEEDS, Feed


@dataclass(frozen=True)
class Staging:
    """Staging table readers: ``rows(feed)`` returns a feed's raw rows and ``courses()`` returns the course lookup.

    ``version()`` changes whenever the staged data does, so a restarted load can tell if its earlier output is valid.
    """

    spark: SparkSession
    rows: Callable[[Feed], DataFrame]
    courses: Callable[[], DataFrame]
    version: Callable[[], str]

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, courses: DataFrame | None = None
    ) -> "Staging":
        """Read tables from ``<folder>/<table>.parquet``, opening each lazily on first use."""
        return cls(
            spark,
            rows=cache(
                lambda feed: read_table(spark, folder, feed.table, feed.staged_columns)
            ),
            courses=cache(
                lambda: read_courses(spark, folder) if courses is None else courses
            ),
            version=cache(lambda: _compute_data_file_digest(spark, folder)),
        )

    @classmethod
    def from_store(
        cls, store: TableStore, courses: DataFrame | None = None
    ) -> "Staging":
        """Read the current snapshots of the tables published by ``stage_delivery``."""
        snapshots = store.snapshots()

        def read_staged_rows(feed: Feed) -> DataFrame:
            if feed.table not in snapshots:
                raise MissingTableError(
                    f"No {feed.name} have been staged in {store.folder}"
                )
            # Tie-breaking depends on the declared column order, so adding a column must not change that order.
            return store.scan(
                replace(snapshots[feed.table], columns=feed.staged_columns)
            )

        paths = [
            snapshots[feed.table].paths for feed in FEEDS if feed.table in snapshots
        ]
        return cls(
            store.spark,
            rows=cache(read_staged_rows),
            courses=lambda: read_stored_courses(store) if courses is None else courses,
            version=lambda: hashlib.sha256(repr(paths).encode()).hexdigest(),
        )

    def split_at(self, cutoff: datetime) -> tuple["Staging", "Staging"]:
        """Split into rows loaded before ``cutoff`` and rows loaded at or after it."""
        loaded_at = col(LOADED_AT)
        return self.where(loaded_at < cutoff, f"before {cutoff}"), self.where(
            loaded_at >= cutoff, f"from {cutoff}"
        )

    def where(self, condition: Column, label: str) -> "Staging":
        """Filter the staged rows by ``condition``. ``label`` identifies the filter in the version string."""
        return replace(
            self,
            rows=lambda feed: self.rows(feed).where(condition),
            version=lambda: f"{self.version()}, {label}",
        )


def _compute_data_file_digest(spark: SparkSession, folder: str) -> str:
    """Hash the path, size and modification time of all staged data files, recursively, without opening them."""
    table_paths = FileSystemClient(spark, folder).matching(f"{folder}/*_raw.parquet")
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return f"{folder} at {files.agg(bit_xor(xxhash64('path', 'length', 'modificationTime'))).first()[0]}"
