"""Helpers for reading Parquet tables and creating small literal DataFrames with explicit schemas."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps column names to Spark types, in table order.
Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Columns
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(f"{folder}/{name}.parquet")


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select exactly ``columns`` by name and cast them to their declared types. Missing columns are null."""
    input_columns = set(df.columns)
    exprs = {name: f"`{name}`" if name in input_columns else "NULL" for name in columns}
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {type_name}) AS `{name}`"
            for name, type_name in columns.items()
        )
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals."""
    return spark.range(0, 1, 1, 1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a query plan."""
    return conform_to_schema(create_single_row_df(spark), columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from Python values. Uses Arrow so downstream plans do not need Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
