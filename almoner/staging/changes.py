"""Detect changes between consecutive full exports of a feed.

Merges never delete, so a row deleted at the source stays in the warehouse. Student ids are derived from row order, so
a reordered file overwrites one student with another. Neither case fails a load, but this comparison reveals both.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from almoner.operators.newest import top_n_per_key
from almoner.sources.tables import create_literal_df
from almoner.staging.feeds import Feed


def compare_exports(
    feed: Feed, records_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count the added, deleted, changed and unchanged keys for each of ``dates`` except the first.

    ``records_df`` holds the feed's exports, with the export date in ``delivery``. Each export is compared as text with
    the one for the previous date in the list. All comparisons run in a single aggregation.
    """
    value_columns = [
        column
        for column in feed.types
        if column in records_df.columns and column not in feed.key
    ]
    date_index_df = create_literal_df(
        records_df.sparkSession, enumerate(dates), {"number": "int", "delivery": "date"}
    )
    indexed_df = records_df.dropna(subset=feed.key).join(date_index_df, "delivery")
    deduped_df = top_n_per_key(
        indexed_df,
        ["number", *feed.key],
        [asc_nulls_last(column) for column in value_columns],
    )
    exploded_df = deduped_df.withColumn(
        "compared", explode(array("number", col("number") + 1))
    )
    is_after = col("compared") == col("number")
    row = struct(*value_columns)
    pairs_df = exploded_df.groupBy(col("compared").alias("number"), *feed.key).agg(
        F.max(when(~is_after, row)).alias("before"),
        F.max(when(is_after, row)).alias("after"),
    )
    before, after = col("before"), col("after")
    change_conditions = {
        "added": before.isNull(),
        "vanished": after.isNull(),
        "changed": before != after,
        "unchanged": before == after,
    }
    counts_df = pairs_df.groupBy("number").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        )
    )
    summary_df = (
        date_index_df.where(col("number") > 0)
        .join(counts_df, "number", "left")
        .fillna(0)
    )
    return summary_df.select(
        col("delivery").alias("delivery_date"),
        lit(feed.name).alias("feed"),
        *change_conditions
    )
