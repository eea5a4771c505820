"""Distributed running totals over hash-ordered rows, without sorting a whole table or group in a single task.

Rows are ordered by a 64-bit hash and bucketed into equal ranges by its leading bits. Running sums are computed within
each range, then shifted by an offset derived from the per-range totals. The result depends only on the data, not on its
partitioning or the number of ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

from almoner.llm.steps import IntermediateStore

# Ranges per shuffle partition. A single group needs many to avoid skew; multiple groups balance each other out.
_RANGES_ALONE, _RANGES_AMONG_GROUPS = 16, 2
_MAX_RANGE_BITS = 20


def with_group_running_totals(
    stored: DataFrame,
    group_cols: Sequence[str],
    *,
    shuffle_key: Column,
    ties: Sequence[str | Column],
    amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``amount`` per group, ordered by ``shuffle_key`` and then ``ties``.

    The input is scanned twice; the join and the window share one shuffle. ``group_cols`` must not contain nulls.
    """
    bucketed_df = _assign_key_ranges(stored, shuffle_key, amount, _RANGES_AMONG_GROUPS)
    local_sum = _exclusive_running_sum(
        Window.partitionBy(*group_cols, "_range").orderBy("_key", *ties)
    )
    joined_df = bucketed_df.join(
        _compute_range_offsets(bucketed_df, group_cols).hint("shuffle_hash"),
        [*group_cols, "_range"],
    )
    return joined_df.select(
        *stored.columns, (col("_start") + local_sum).alias("before")
    )


def with_running_total(
    rows: DataFrame,
    store: IntermediateStore,
    *,
    shuffle_key: Column,
    ties: Sequence[str | Column],
    amount: Column
) -> DataFrame:
    """Ungrouped version of ``with_group_running_totals``. Rows are saved in order, so reading them needs no shuffle."""
    local_sum = _exclusive_running_sum(
        Window.partitionBy("_range").orderBy("_key", *ties)
    )
    summed_df = store.save(
        _assign_key_ranges(rows, shuffle_key, amount, _RANGES_ALONE)
        .withColumn("_within", local_sum)
        .drop("_key")
    )
    # Safe to broadcast: there are at most 2 ** _MAX_RANGE_BITS offsets.
    joined_df = summed_df.join(
        broadcast(store.save(_compute_range_offsets(summed_df, []))), "_range"
    )
    return joined_df.select(
        *rows.columns, (col("_start") + col("_within")).alias("before")
    )


def _assign_key_ranges(
    rows: DataFrame, shuffle_key: Column, amount: Column, ranges_per_partition: int
) -> DataFrame:
    num_ranges = ranges_per_partition * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed_df = rows.withColumns({"_key": shuffle_key, "_amount": amount.cast("long")})
    return keyed_df.withColumn(
        "_range",
        shiftright("_key", 64 - min((num_ranges - 1).bit_length(), _MAX_RANGE_BITS)),
    )


def _compute_range_offsets(
    bucketed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    totals_df = bucketed_df.groupBy(*group_cols, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offset = _exclusive_running_sum(Window.partitionBy(*group_cols).orderBy("_range"))
    return totals_df.select(*group_cols, "_range", offset.alias("_start"))


def _exclusive_running_sum(window) -> Column:
    return F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("_amount")
