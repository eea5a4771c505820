"""The fiscal calendar shared by all fact tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    trim,
    year,
)

from almoner.functions import dates

# Limit the calendar's size so that it is safe to broadcast.
MAX_CALENDAR_DAYS = 100_000


@dataclass(frozen=True)
class Calendar:
    """The valid date range for facts. A fact with an out-of-range or unparseable date is treated as undated."""

    first_day: date = date(2015, 1, 1)
    last_day: date = date(2030, 12, 31)
    fiscal_start_month: int = 7

    def __post_init__(self):
        if not 1 <= self.length <= MAX_CALENDAR_DAYS:
            raise ValueError(
                f"A calendar must have between 1 and {MAX_CALENDAR_DAYS} days"
            )

    @property
    def length(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with the columns of the date dimension."""
        day = col("full_date")
        date_spine = spark.range(0, self.length, 1, 1).select(
            date_add(lit(self.first_day), col("id").cast("int")).alias("full_date")
        )
        return date_spine.withColumns(
            {
                "date_key": dates.date_key(day),
                "day_of_month": dayofmonth(day),
                "day_name": date_format(day, "EEEE"),
                "day_of_week": dayofweek(day),
                "is_weekend": dayofweek(day).isin(1, 7),
                "week_of_year": dates.sunday_week_of_year(day),
                "month_number": month(day),
                "month_name": date_format(day, "MMMM"),
                "quarter_number": quarter(day),
                "calendar_year": year(day),
                "fiscal_year": dates.fiscal_year(day, self.fiscal_start_month),
                "fiscal_quarter": dates.fiscal_quarter(day, self.fiscal_start_month),
            }
        )


def with_calendar(df: DataFrame, date_column: str, days: DataFrame) -> DataFrame:
    """Add ``date_key``, ``full_date``, ``fiscal_year`` and ``fiscal_quarter`` for ``date_column``; null if unmatched.

    The join key is the calendar date formatted as ``yyyy-MM-dd``, which avoids parsing each row's date string.
    """
    date_lookup = days.selectExpr(
        "CAST(full_date AS string) AS _day",
        "date_key",
        "full_date",
        "fiscal_year",
        "fiscal_quarter",
    )
    return df.join(
        broadcast(date_lookup), trim(date_column) == col("_day"), "left"
    ).drop("_day")
