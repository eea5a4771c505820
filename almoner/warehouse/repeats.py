"""Audit of duplicate keys within a load. Merges keep one row per key; this module records the duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from almoner.operators.constraints import Unique, find_violations
from almoner.operators.newest import LOADED_AT
from almoner.operators.task_size import bounded_tasks
from almoner.sources.store import TableStore
from almoner.sources.tables import conform_to_schema

REPEATED_KEYS = "repeated_keys"
REPEATED_KEYS_COLUMNS = {
    "table_name": "string",
    LOADED_AT: "timestamp",
    "offending_key": "string",
    "violating_rows": "bigint",
}


def find_duplicate_keys_per_load(keys_df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per duplicate key and load. ``keys_df`` must contain only the load time and key columns."""
    key_columns = [column for column in keys_df.columns if column != LOADED_AT]
    violations = find_violations(
        keys_df, [Unique(table_name, key_columns)], key_columns, per=[LOADED_AT]
    )
    return conform_to_schema(
        violations.withColumn("table_name", lit(table_name)), REPEATED_KEYS_COLUMNS
    )


def record_duplicate_keys(store: TableStore, duplicates: DataFrame) -> int:
    """Append the duplicates not yet in ``repeated_keys`` and return the number of rows appended."""
    existing = store.read_or_empty(REPEATED_KEYS, REPEATED_KEYS_COLUMNS)
    new_duplicates = duplicates.join(
        existing, ["table_name", LOADED_AT, "offending_key"], "left_anti"
    )
    with bounded_tasks(new_duplicates):
        return store.append(REPEATED_KEYS, REPEATED_KEYS_COLUMNS, new_duplicates)
