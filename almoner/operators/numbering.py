"""Contiguous row numbers without moving a whole table or group into a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from almoner.sources.scratch import materialize

POSITION = "position"
PARTITION_ID = "_part"

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, and the partition id above.
_INDEX_BITS = 33


def extract_partition_id(row_id: Column) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id`` value."""
    return shiftright(row_id, _INDEX_BITS).cast("int")


def to_contiguous_index(row_id: Column, partition_sizes: Mapping[int, int]) -> Column:
    """Convert a stored ``monotonically_increasing_id`` to a contiguous 0-based index, given row counts per partition."""
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"),
        extract_partition_id(row_id),
    )
    return partition_offset + row_id % 2**_INDEX_BITS


def number_rows(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``POSITION``, a 1-based row number in the current order, and ``PARTITION_ID``, the row's source partition.

    Sort first to number in a specific order. The rows are materialized once with their index in their partition, so
    task retries cannot change the positions. Only one count per partition is collected to the driver.
    """
    row_id = col(POSITION)
    materialized = materialize(
        rows.withColumn(POSITION, monotonically_increasing_id()), folder
    )
    indexed = materialized.withColumn(PARTITION_ID, extract_partition_id(row_id))
    return indexed.withColumn(
        POSITION,
        to_contiguous_index(
            row_id, dict(indexed.groupBy(PARTITION_ID).count().collect())
        )
        + 1,
    )


def rank_within_group(
    rows: DataFrame, group_key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``POSITION``, a 1-based row number within each ``group_key`` value, for groups of any size.

    A window would sort each group in a single task. Instead, one range-partitioned sort spreads a large group over
    many tasks, and the group's first position is subtracted from the global position.
    """
    numbered = number_rows(rows.orderBy(group_key, *order_by))
    group_starts = (
        numbered.groupBy(
            col(group_key).alias("_group"), col(PARTITION_ID).alias("_group_part")
        )
        .agg(F.min(POSITION).alias("_start"))
        .withColumn("_start", F.min("_start").over(Window.partitionBy("_group")))
    )
    join_condition = col(group_key).eqNullSafe(col("_group")) & (
        col(PARTITION_ID) == col("_group_part")
    )
    position = col(POSITION) - col("_start") + 1
    return numbered.join(group_starts, join_condition).select(
        *rows.columns, position.alias(POSITION)
    )
