"""Helpers for pivoting, unpivoting and combining small results."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row with all their columns."""
    unioned = union_all(aggregates)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def count_rows_by_label(
    dfs: Mapping[str, DataFrame], label_column: str, count_column: str
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    return union_all(
        df.agg(lit(name).alias(label_column), count("*").alias(count_column))
        for name, df in dfs.items()
    )


def unpivot_periods(
    period_column: str, prefixes: Mapping[int, str], measures: Sequence[str]
) -> Column:
    """Build a generator that unpivots ``<prefix><measure>`` columns to one row per period, keeping all-null periods."""
    structs = (
        struct(
            lit(period).alias(period_column),
            *(col(prefix + measure).alias(measure) for measure in measures)
        )
        for period, prefix in prefixes.items()
    )
    return inline(array(*structs))


def pivot_periods(
    rows: DataFrame,
    key: str,
    period_column: str,
    prefixes: Mapping[int, str],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, reversing ``unpivot_periods``. Expects at most one row per key and period."""
    columns = (
        F.max(when(col(period_column) == period, col(measure))).alias(prefix + measure)
        for period, prefix in prefixes.items()
        for measure in measures
    )
    return rows.groupBy(key).agg(*columns)
