"""Parquet tables with atomic commits.

Jobs only write to new folders. A small versioned catalog file lists the paths of each table, so creating the next
catalog file publishes any number of tables atomically. A job that fails before then leaves all tables unchanged.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, regexp_extract

from almoner.sources import followers
from almoner.sources.files import FileSystemClient
from almoner.sources.partitioned import write_partitioned
from almoner.sources.tables import Columns, to_ddl, empty_table, conform_to_schema

# Compaction puts unpartitioned rows in the null partition, so it may contain rows that belong to any partition.
_NULL_PARTITION_SUFFIX = "=__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a table does not exist because the job that creates it has not run yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a table since this job read it."""


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at a point in time.

    ``paths`` are data folders or their partitions, relative to the store. ``last_key`` is the highest surrogate key
    assigned so far. ``source`` identifies the last ingested input, so a restarted job can skip completed work.
    """

    table: str
    columns: Columns
    paths: tuple[str, ...] = ()
    last_key: int = 0
    source: str | None = None
    revision: int = 0

    def last_added(self) -> "Snapshot":
        """Return a snapshot containing only the most recently appended rows."""
        return replace(self, paths=self.paths[-1:])


class TableStore:
    """Manages the tables under one folder. Supports one writing application at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark, self.folder)
        self._lock = RLock()
        self._version = 0
        self._snapshots: dict[str, Snapshot] = {}
        self._unpublished: set[str] = set()
        if version := self._files.greatest_number(f"{self.folder}/catalog", ".json"):
            self._load(version)

    def snapshots(self) -> dict[str, Snapshot]:
        """Return the latest published snapshot of every table."""
        with self._lock:
            while self._files.exists(self._catalog_path(self._version + 1)):
                self._load(self._version + 1)
            return self._snapshots

    def version(self) -> int:
        """Return the catalog version, which increases whenever any application publishes."""
        with self._lock:
            self.snapshots()
            return self._version

    def snapshot(self, table: str) -> Snapshot:
        try:
            return self.snapshots()[table]
        except KeyError:
            raise MissingTableError(f"No table {table} in {self.folder}") from None

    def read(self, table: str) -> DataFrame:
        """Read the table's latest published snapshot. Later changes do not affect the result."""
        return self.scan(self.snapshot(table))

    def read_or_empty(self, table: str, columns: Columns) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return self.scan(self.snapshots().get(table, Snapshot(table, columns)))

    def scan(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot, whether or not it has been published."""
        if not snapshot.paths:
            return empty_table(self.spark, snapshot.columns)
        paths = (f"{self.folder}/{path}" for path in snapshot.paths)
        return self.spark.read.schema(to_ddl(snapshot.columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def write(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        """Write ``rows`` to a new, unpublished folder and return its relative path."""
        path = f"{table}/{uuid4().hex}"
        if partition_by:
            write_partitioned(rows, f"{self.folder}/{path}", partition_by)
        else:
            rows.write.parquet(f"{self.folder}/{path}")
        self._unpublished.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a folder just created by ``write``. Fails if it is published or was written by another run."""
        self._unpublished.remove(path)
        self._files.remove_folder(f"{self.folder}/{path}")

    def appending(self, table: str, rows: DataFrame, **overrides: object) -> Snapshot:
        """Return an unpublished snapshot with ``rows`` appended. ``overrides`` sets other snapshot fields."""
        current = self.snapshot(table)
        path = self.write(table, conform_to_schema(rows, current.columns))
        return replace(current, paths=(*current.paths, path), **overrides)

    def replacing(self, table: str, rows: DataFrame, **overrides: object) -> Snapshot:
        """Return an unpublished snapshot that overwrites the table with ``rows``."""
        return self.appending(table, rows, **overrides).last_added()

    def append(self, table: str, columns: Columns, rows: DataFrame) -> int:
        """Append rows to a table, creating it if needed, and return the number of rows written. Thread-safe."""
        self.create({table: columns})
        metrics = Observation()
        path = self.write(
            table,
            conform_to_schema(rows, columns).observe(metrics, count("*").alias("rows")),
        )
        if not metrics.get["rows"]:
            self.discard(path)
            return 0
        with followers.told_afterwards(self.folder), self._lock:
            current = self.snapshot(table)
            self.publish(replace(current, paths=(*current.paths, path)))
        return metrics.get["rows"]

    def publish(self, *snapshots: Snapshot) -> None:
        """Commit the snapshots atomically, making them visible to readers."""
        with followers.told_afterwards(self.folder), self._lock:
            catalog = dict(self.snapshots())
            for snapshot in snapshots:
                if catalog.get(snapshot.table, snapshot).revision != snapshot.revision:
                    raise ConcurrentWriteError(
                        f"{snapshot.table} changed while it was being written"
                    )
                catalog[snapshot.table] = replace(
                    snapshot, revision=snapshot.revision + 1
                )
                self._unpublished.difference_update(snapshot.paths)
            catalog_json = json.dumps(
                [asdict(snapshot) for snapshot in catalog.values()]
            )
            self._files.create_text(self._catalog_path(self._version + 1), catalog_json)
            self._version, self._snapshots = self._version + 1, catalog

    def create(self, tables: Mapping[str, Columns]) -> None:
        """Create an empty table for each entry in ``tables`` that does not exist yet."""
        with followers.told_afterwards(self.folder), self._lock:
            existing = self.snapshots()
            if missing := [
                Snapshot(name, dict(columns))
                for name, columns in tables.items()
                if name not in existing
            ]:
                self.publish(*missing)

    def add_column(self, table: str, column: str, type_name: str) -> bool:
        """Add a nullable column if it is missing and return whether it was added. No data files are rewritten."""
        current = self.snapshot(table)
        if column in current.columns:
            if current.columns[column] != type_name:
                raise ValueError(
                    f"{table}.{column} already exists as {current.columns[column]}"
                )
            return False
        self.publish(replace(current, columns={**current.columns, column: type_name}))
        return True

    def compact(self, table: str) -> None:
        """Rewrite a table as evenly sized files, preserving its partitions. Useful after many small appends."""
        current = self.snapshot(table)
        if partitions := self._partitions(current):
            column = partitions[0].split("/")[-1].partition("=")[0]
            df = self.scan(current).withColumn(
                column, regexp_extract("_metadata.file_path", "=([^/]*)/[^/]*$", 1)
            )
            self.publish(
                replace(
                    current,
                    paths=(self.write(table, df.hint("rebalance", column), column),),
                )
            )
        elif current.paths:
            self.publish(
                replace(
                    current,
                    paths=(self.write(table, self.scan(current).hint("rebalance")),),
                )
            )

    def split(
        self, snapshot: Snapshot, partitions: Collection[str]
    ) -> tuple[Snapshot, Snapshot]:
        """Split a snapshot into the paths that may contain rows of ``partitions`` (e.g. ``month=1``) and the rest."""
        matched_paths, remaining_paths = [], []
        for path in snapshot.paths:
            parts = self._partitions(replace(snapshot, paths=(path,)))
            pruned = [
                part
                for part in parts
                if part.split("/")[-1] not in partitions
                and not part.endswith(_NULL_PARTITION_SUFFIX)
            ]
            if not pruned:
                matched_paths.append(path)
            elif pruned == parts:
                remaining_paths.append(path)
            else:
                matched_paths += [part for part in parts if part not in pruned]
                remaining_paths += pruned
        return replace(snapshot, paths=tuple(matched_paths)), replace(
            snapshot, paths=tuple(remaining_paths)
        )

    def unused_paths(self) -> list[str]:
        """List orphan data files that no published table references. They can be deleted once no job is running."""
        orphan_files = []
        for table, snapshot in self.snapshots().items():
            if self._files.matching(f"{self.folder}/{table}/*"):
                all_files_df = self.scan(replace(snapshot, paths=(table,)))
                orphan_files += sorted(
                    set(all_files_df.inputFiles())
                    - set(self.scan(snapshot).inputFiles())
                )
        return orphan_files

    def _partitions(self, snapshot: Snapshot) -> list[str]:
        paths = []
        for path in snapshot.paths:
            if "=" in path:
                paths.append(path)
            else:
                paths += [
                    f"{path}/{uri.split('/')[-1]}"
                    for uri in self._files.matching(f"{self.folder}/{path}/*=*")
                ]
        return paths

    def _catalog_path(self, version: int) -> str:
        return f"{self.folder}/catalog/{version:012d}.json"

    def _load(self, version: int) -> None:
        entries = json.loads(self._files.read_text(self._catalog_path(version)))
        self._snapshots = {
            entry["table"]: Snapshot(**{**entry, "paths": tuple(entry["paths"])})
            for entry in entries
        }
        self._version = version
