"""Control totals for reconciling staged text with its source, to verify that no value was lost or changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from almoner.sources.tables import create_literal_df
from almoner.staging.feeds import Feed


def profile_cells(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Profile each source column: record, null, multi-line and distinct counts, and total length in code points."""
    columns = list(feed.headers.values())
    value_counts_df = (
        staged_df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    value, cell_count = col("value"), col("count")
    totals_df = value_counts_df.groupBy("column_name").agg(
        F.sum(cell_count).alias("records"),
        F.sum(when(value.isNull(), cell_count)).alias("null_cells"),
        F.sum(when(value.contains("\n") | value.contains("\r"), cell_count)).alias(
            "multiline_cells"
        ),
        count(value).alias("distinct_values"),
        F.sum(length(value) * cell_count).alias("total_length"),
    )
    schema = {"table_name": "string", "column_name": "string"}
    columns_df = create_literal_df(
        staged_df.sparkSession, [(feed.table, column) for column in columns], schema
    )
    return (
        columns_df.join(totals_df, "column_name", "left")
        .fillna(0)
        .select("table_name", *totals_df.columns)
    )
