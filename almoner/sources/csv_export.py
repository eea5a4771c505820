"""CSV exports that round-trip without data loss."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.files import FileSystemClient
from almoner.sources.tables import to_ddl, conform_to_schema

# RFC 4180 quoting. By default, Spark escapes with a backslash and trims leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000


class Export(NamedTuple):
    """The path of an export, and the paths of the superseded exports, which the caller may now delete."""

    files: str
    superseded: list[str]


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV files with headers. Nulls and empty strings both become empty cells."""
    # With a single column, an unquoted empty cell would be an empty line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    string_df = conform_to_schema(df, dict.fromkeys(df.columns, "string")).fillna("")
    string_df.write.options(
        **_CSV_OPTIONS, emptyValue=empty_value, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def export_csv(df: DataFrame, folder: str) -> Export:
    """Write ``df`` as CSV files with headers, replacing the current export in ``folder``.

    Each export is written to its own subfolder, then made current atomically through a pointer file. Nothing is
    deleted, so a failed export leaves the previous one intact and concurrent readers are unaffected.
    """
    fs = FileSystemClient(df.sparkSession, folder)
    previous_paths = [
        f"{folder}/{fs.read_text(pointer)}"
        for pointer in fs.matching(f"{folder}/exports/[0-9]*.txt")
    ]
    export_id = uuid4().hex
    write_csv(df, f"{folder}/{export_id}")
    fs.create_text(
        _pointer_path(folder, fs.greatest_number(f"{folder}/exports", ".txt") + 1),
        export_id,
    )
    return Export(f"{folder}/{export_id}", list(filter(fs.exists, previous_paths)))


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed export in ``folder``."""
    fs = FileSystemClient(spark, folder)
    if not (version := fs.greatest_number(f"{folder}/exports", ".txt")):
        raise FileNotFoundError(f"Nothing has been exported to {folder}")
    return f"{folder}/{fs.read_text(_pointer_path(folder, version))}"


def read_export(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read the current export as string columns. Only empty cells become null; tokens such as ``NA`` are preserved."""
    schema = to_ddl(dict.fromkeys(columns, "string"))
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(get_current_export_path(spark, folder))
    )


def _pointer_path(folder: str, version: int) -> str:
    return f"{folder}/exports/{version:012d}.txt"
