"""Deduplication to the latest record per key, and batch selection by time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from almoner.operators.sieve import split_duplicate_candidates

LOADED_AT = "loaded_at_utc"


def latest_first_order(tie_break: Sequence[str]) -> list[Column]:
    """Return the sort order for staged rows: latest load first, then the tie-break columns with nulls last."""
    return [desc(LOADED_AT), *(asc_nulls_last(column) for column in tie_break)]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows for each key.

    Spark plans this filter as a window group limit that also runs before the shuffle. Each task emits at most ``n``
    rows per key, so a skewed key does not overload a single task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).where(col("_rank") <= n).drop("_rank")


def get_latest_records(
    staged: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``keys``, ``columns`` and load time of the latest staged row for each key.

    Ties are broken by sorting on the columns in schema order. Columns after the last requested one cannot affect the
    result, so they are neither read nor shuffled.
    """
    all_columns = staged.columns
    leading_columns = all_columns[
        : 1 + max(all_columns.index(column) for column in columns)
    ]
    tie_break = [
        column for column in leading_columns if column not in (*keys, LOADED_AT)
    ]
    return top_n_per_key(staged, keys, latest_first_order(tie_break)).select(
        *dict.fromkeys([*keys, *columns, LOADED_AT])
    )


def get_latest_records_prefiltered(
    staged: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_records``, for a feed that is cheap to rescan. Known unique keys skip the sort and shuffle."""
    duplicate_candidates, unique_rows = split_duplicate_candidates(staged, keys)
    latest = get_latest_records(duplicate_candidates, keys, columns)
    return latest.union(unique_rows.select(latest.columns))


def split_batches(
    rows: DataFrame, batch_column: str, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the batches whose latest ``time_column`` is before ``cutoff`` and the remaining batches."""
    recent_batches = (
        rows.where(col(time_column) >= cutoff).select(batch_column).distinct()
    )
    return rows.join(recent_batches, batch_column, "left_anti"), rows.join(
        recent_batches, batch_column, "left_semi"
    )


def get_latest_batch(rows: DataFrame, batch_column: str, time_column: str) -> DataFrame:
    """Return all rows of the batch with the latest ``time_column``, adding that value as ``batch_time``.

    Ties go to the highest batch id. The id is a scalar subquery that Spark pushes down to the Parquet scan, so files
    from other batches are skipped based on their statistics.
    """
    latest_id = (
        rows.orderBy(desc(time_column), desc(batch_column))
        .limit(1)
        .select(batch_column)
        .scalar()
    )
    return rows.where(col(batch_column) == latest_id).withColumn(
        "batch_time", rows.agg(F.max(time_column)).scalar()
    )
