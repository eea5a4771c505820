"""Streak detection (gaps and islands), computed per partition so that a large group is not sorted in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from almoner.operators.numbering import PARTITION_ID, POSITION, number_rows


def compute_streaks(
    rows: DataFrame, group_key: str, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return each group's ``longest_streak`` and ``current_streak`` of consecutive rows that satisfy ``condition``.

    A streak's length is the distance from the last row that failed the condition. Each partition of the sorted rows
    is aggregated independently; only a streak at the start of a partition depends on earlier partitions.
    """
    numbered = number_rows(
        rows.select(group_key, *order_by, condition.alias("_holds")).orderBy(
            group_key, *order_by
        )
    )
    position = col(POSITION)
    condition_met = coalesce("_holds", lit(False))
    break_position = when(~condition_met, position)
    running_window = Window.partitionBy(group_key, PARTITION_ID).orderBy(POSITION)
    streak = position - coalesce(
        F.max(break_position).over(running_window),
        F.min(position).over(running_window) - 1,
    )
    partition_stats = (
        numbered.withColumn("streak", streak)
        .groupBy(group_key, PARTITION_ID)
        .agg(
            F.min(position).alias("first_row"),
            F.max(position).alias("last_row"),
            F.min(break_position).alias("first_break"),
            F.max(break_position).alias("last_break"),
            F.max("streak").alias("longest_inside"),
        )
    )
    group_window = Window.partitionBy(group_key).orderBy(PARTITION_ID)
    previous_break = coalesce(
        F.max("last_break").over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min("first_row").over(group_window) - 1,
    )
    opening_streak = coalesce(col("first_break") - 1, "last_row") - previous_break
    return (
        partition_stats.withColumn("opening_streak", opening_streak)
        .groupBy(group_key)
        .agg(
            F.max(greatest("longest_inside", "opening_streak")).alias("longest_streak"),
            (
                F.max("last_row")
                - coalesce(F.max("last_break"), F.min("first_row") - 1)
            ).alias("current_streak"),
        )
    )
