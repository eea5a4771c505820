"""Stage gift CSV files as they land. Unlike batch staging, quarantine malformed records and accept the rest."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, substring, substring_index
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.newest import LOADED_AT
from almoner.sources.csv_files import CsvFiles
from almoner.sources.csv_lines import assemble_records, stream_lines
from almoner.sources.scratch import temporary_folder
from almoner.sources.store import Snapshot, TableStore
from almoner.staging.feeds import DONATIONS, LINEAGE_COLUMNS
from almoner.streaming.batches import start_publishing

LANDED_GIFTS_TABLE = "landed_gift_rows"
LANDED_GIFT_COLUMNS = {"delivery_date": "date", **DONATIONS.staged_columns}

MALFORMED_LINES_TABLE = "malformed_gift_lines"
MALFORMED_LINE_COLUMNS = {
    "delivery_date": "date",
    "line_text": "string",
    **LINEAGE_COLUMNS,
}


def start_gift_file_staging(
    store: TableStore,
    landing_dir: str,
    checkpoint: str,
    every: str | None = None,
    max_files_per_trigger: int = 1_000,
    line_separator: str | None = None,
    file_names: DataFrame | None = None,
) -> StreamingQuery:
    """Append the records of each new file under ``<landing>/delivery_date=<day>/feed=donations`` exactly once.

    Files that land under an id, in a folder ``file_id=<id>``, take their ``src_file_name`` from ``file_names``.
    """
    store.create(
        {
            LANDED_GIFTS_TABLE: LANDED_GIFT_COLUMNS,
            MALFORMED_LINES_TABLE: MALFORMED_LINE_COLUMNS,
        }
    )
    lines = stream_lines(
        store.spark,
        f"{landing_dir}/delivery_date=*/feed={DONATIONS.name}",
        line_separator,
        maxFilesPerTrigger=max_files_per_trigger,
        # By default Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
    )

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        delivery_date = substring(
            substring_index("file", "/delivery_date=", -1), 1, 10
        ).cast("date")
        lineage = {
            "delivery_date": col("delivery"),
            "load_batch_id": lit(str(uuid4())),
            LOADED_AT: lit(datetime.now(UTC)),
        }
        with temporary_folder(store.spark, "lines") as temp_dir:
            records = assemble_records(batch, temp_dir, line_separator)
            records = records.withColumns(
                {"delivery": delivery_date, "feed": lit(DONATIONS.name)}
            )
            if file_names is not None:
                file_id = regexp_extract("file", "/file_id=([^/]*)", 1)
                records_with_file_id = records.drop("src_file_name").withColumn(
                    "file_id", file_id
                )
                records = records_with_file_id.join(file_names, "file_id", "left")
            files = CsvFiles(
                records, {DONATIONS.name: DONATIONS.headers}, f"{temp_dir}/blocks"
            )
            snapshots = [
                store.appending(
                    LANDED_GIFTS_TABLE,
                    files.records(DONATIONS.name).withColumns(lineage),
                )
            ]
            if any(validation.fault for validation in files.verdicts.values()):
                snapshots.append(
                    store.appending(
                        MALFORMED_LINES_TABLE, files.malformed().withColumns(lineage)
                    )
                )
        return snapshots

    return start_publishing(lines, store, build_snapshots, checkpoint, every)
