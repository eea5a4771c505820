"""Reports on staff and their weekly timesheets."""

from calendar import FRIDAY
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
)

from almoner.functions.numbers import rounded_ratio, total
from almoner.operators.lookup import with_join_hint
from almoner.reports.fundraising import giving_by_quarter
from almoner.warehouse.model import UNKNOWN_DATE, UNKNOWN_NAME
from almoner.warehouse.star import StarSchema

# Timesheets are expected for this many weeks, each ending on a Friday.
TIMESHEET_WEEKS = 104


def staff_hours_by_department(star: StarSchema) -> DataFrame:
    """Count employees with timesheets and aggregate their hours per known department and fiscal year.

    All hours are attributed to the employee's current department. Undated timesheets fall in fiscal year 1900.
    """
    hours_per_employee = (
        star.timesheets()
        .fillna({"fiscal_year": UNKNOWN_DATE.year})
        .groupBy("employee_key", "fiscal_year")
        .agg(F.sum("hours_logged").alias("hours"), count("hours_logged").alias("logs"))
    )
    return (
        with_join_hint(hours_per_employee)
        .join(
            star.employees().where(col("department_name") != UNKNOWN_NAME),
            "employee_key",
        )
        .groupBy("department_name", "fiscal_year")
        .agg(
            count("*").alias("active_employee_count"),
            total("hours").alias("total_hours"),
            rounded_ratio(F.sum("hours"), F.sum("logs"), 6, 2).alias(
                "avg_weekly_hours_per_log"
            ),
        )
    )


def giving_and_hours_by_quarter(star: StarSchema) -> DataFrame:
    """Return clean donation totals and known employees' hours for each fiscal quarter that has either."""
    quarter_keys = ["fiscal_year", "fiscal_quarter"]
    quarterly_hours = (
        star.timesheets()
        .where(isnotnull("full_date"))
        .groupBy("employee_key", *quarter_keys)
        .agg(F.sum("hours_logged").alias("hours"))
        .join(star.employees(), "employee_key")
        .groupBy(quarter_keys)
        .agg(count("*").alias("employees"), total("hours").alias("total_hours"))
    )
    raised_per_hour = col("total_raised").cast("double") / col("total_hours").cast(
        "double"
    )
    joined_df = (
        giving_by_quarter(star).join(quarterly_hours, quarter_keys, "full").fillna(0)
    )
    return joined_df.withColumn(
        "raised_per_hour", when(col("total_hours") > 0, raised_per_hour)
    )


def expand_active_weeks(
    star: StarSchema, as_of: date, num_weeks: int = TIMESHEET_WEEKS
) -> DataFrame:
    """Return one row per employee for each of the last ``num_weeks`` Fridays on which they were employed."""
    week_ending_date = explode(_active_week_end_dates(as_of, num_weeks)).alias(
        "week_ending_date"
    )
    return star.employees().select("employee_id", week_ending_date, "department_name")


def timesheet_gaps(
    star: StarSchema, as_of: date, num_weeks: int = TIMESHEET_WEEKS
) -> DataFrame:
    """Count each employee's expected weeks without a timesheet and weeks logged outside the expected set."""
    # collect_set is safe here: its size per employee is bounded by the number of calendar dates.
    logged_dates = (
        star.timesheets()
        .groupBy("employee_key")
        .agg(collect_set("full_date").alias("logged"))
    )
    gaps_df = (
        star.employees()
        .join(logged_dates, "employee_key", "left")
        .withColumns(
            {
                "expected": _active_week_end_dates(as_of, num_weeks),
                "logged": coalesce("logged", array()),
            }
        )
        .withColumns(
            {
                "missing": array_except("expected", "logged"),
                "stray": array_except("logged", "expected"),
            }
        )
    )
    return gaps_df.select(
        "employee_id",
        *(
            size(name).cast("bigint").alias(f"{name}_weeks")
            for name in ("expected", "logged", "missing", "stray")
        ),
        array_min("missing").alias("first_missing_week"),
    )


def _active_week_end_dates(as_of: date, num_weeks: int) -> Column:
    """Build an array of the Fridays in the lookback window from hire to termination date, inclusive.

    Computed per row to avoid a range join. A null termination date is open-ended; a null hire date gives an empty array.
    """
    last_friday = as_of - timedelta(days=(as_of.weekday() - FRIDAY) % 7)
    first_friday = lit(last_friday - timedelta(weeks=num_weeks - 1))
    first_week = ceil(
        datediff(greatest("hire_date", first_friday), first_friday) / 7
    ).cast("int")
    last_week = floor(
        datediff(least("termination_date", lit(last_friday)), first_friday) / 7
    ).cast("int")
    fridays = transform(
        sequence(first_week, last_week), lambda week: date_add(first_friday, week * 7)
    )
    return when(isnotnull("hire_date") & (first_week <= last_week), fridays).otherwise(
        array()
    )
