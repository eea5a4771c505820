"""Streaming jobs that maintain running totals incrementally, retracting the old values of corrected rows.

Each job upserts the micro-batch into a table of current rows. Written rows are added to the totals and replaced rows
are subtracted, so the totals are never fully recomputed. Both tables are published atomically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from almoner.functions.numbers import TOTAL_TYPE
from almoner.operators.merge import UPDATED_AT, Merge, Table, upsert
from almoner.operators.newest import LOADED_AT, get_latest_records_prefiltered
from almoner.settings import OUTLIER_CAP, WEEKLY_HOURS_RANGE
from almoner.sources.store import Snapshot, TableStore
from almoner.staging.feeds import DONATIONS, STAFF_HOURS
from almoner.streaming.batches import add_to_totals, start_publishing
from almoner.warehouse.calendar import with_calendar
from almoner.warehouse.conform import is_gift_row

FISCAL_TOTALS_TABLE = "fiscal_totals"
_FISCAL_TOTAL_COLUMNS = {
    "fiscal_year": "int",
    "gift_count": "bigint",
    "total_raised": TOTAL_TYPE,
    "excluded_count": "bigint",
    "excluded_total": TOTAL_TYPE,
}
_COUNTED_GIFTS = Table(
    name="counted_gifts",
    columns={
        "donation_id": "string",
        "donor_id": "string",
        "donation_date": "string",
        "amount": "string",
        UPDATED_AT: "timestamp",
    },
    grain=("donation_id",),
    tie_break=("donor_id", "donation_date", "amount"),
)

WEEKLY_HOURS_TABLE = "weekly_hours"
_WEEKLY_HOURS_COLUMNS = {
    "department_name": "string",
    "week_ending_date": "date",
    "employees": "bigint",
    "readable": "bigint",
    "total_hours": TOTAL_TYPE,
    "out_of_range": "bigint",
}
_COUNTED_TIMESHEETS = Table(
    name="counted_timesheets",
    columns={
        "employee_id": "string",
        "full_date": "date",
        "week_ending_date": "string",
        "hours_logged": "string",
        "department_name": "string",
        UPDATED_AT: "timestamp",
    },
    grain=("employee_id", "full_date"),
    tie_break=("week_ending_date", "hours_logged"),
)


def start_fiscal_totals(
    store: TableStore,
    days: DataFrame,
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals of clean gifts and excluded outliers per fiscal year from a stream of staged gift rows."""
    store.create(
        {
            FISCAL_TOTALS_TABLE: _FISCAL_TOTAL_COLUMNS,
            _COUNTED_GIFTS.name: _COUNTED_GIFTS.columns,
        }
    )

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        result = upsert(
            store,
            _COUNTED_GIFTS,
            _get_latest_records(batch.where(is_gift_row()), _COUNTED_GIFTS),
            batch,
        )
        changes = with_calendar(
            _get_signed_changes(result), "donation_date", days
        ).withColumn("amount", DONATIONS.typed("amount"))
        amount = col("amount")
        is_within_cap = col("amount") <= OUTLIER_CAP
        deltas = changes.where(isnotnull("fiscal_year")).select(
            "fiscal_year",
            _signed_value_when(is_within_cap).alias("gift_count"),
            _signed_value_when(is_within_cap, amount).alias("total_raised"),
            _signed_value_when(~is_within_cap).alias("excluded_count"),
            _signed_value_when(~is_within_cap, amount).alias("excluded_total"),
        )
        return [
            result.snapshot,
            add_to_totals(store, FISCAL_TOTALS_TABLE, ["fiscal_year"], deltas),
        ]

    return start_publishing(stream, store, build_snapshots, checkpoint, every)


def read_fiscal_totals(store: TableStore) -> DataFrame:
    """Return the current totals for fiscal years with at least one gift."""
    return store.read(FISCAL_TOTALS_TABLE).where("gift_count + excluded_count > 0")


def start_weekly_hours(
    store: TableStore,
    days: DataFrame,
    employees: DataFrame,
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain total hours per department and week from a stream of staged timesheets.

    ``employees`` maps each unique ``employee_id`` to a ``department_name``. Unmatched IDs and undated rows are dropped.
    """
    store.create(
        {
            WEEKLY_HOURS_TABLE: _WEEKLY_HOURS_COLUMNS,
            _COUNTED_TIMESHEETS.name: _COUNTED_TIMESHEETS.columns,
        }
    )
    departments = employees.select("employee_id", "department_name")

    def build_snapshots(batch: DataFrame) -> list[Snapshot]:
        dated_rows = with_calendar(batch, "week_ending_date", days).where(
            isnotnull("full_date")
        )
        timesheets = _get_latest_records(dated_rows, _COUNTED_TIMESHEETS).join(
            departments, "employee_id"
        )
        result = upsert(store, _COUNTED_TIMESHEETS, timesheets, batch)
        hours = col("hours_logged")
        changes = _get_signed_changes(result).withColumn(
            "hours_logged", STAFF_HOURS.typed("hours_logged")
        )
        deltas = changes.select(
            "department_name",
            col("full_date").alias("week_ending_date"),
            col("sign").alias("employees"),
            _signed_value_when(hours.isNotNull()).alias("readable"),
            _signed_value_when(hours.isNotNull(), hours).alias("total_hours"),
            _signed_value_when(~hours.between(*WEEKLY_HOURS_RANGE)).alias(
                "out_of_range"
            ),
        )
        return [
            result.snapshot,
            add_to_totals(
                store,
                WEEKLY_HOURS_TABLE,
                ["department_name", "week_ending_date"],
                deltas,
            ),
        ]

    return start_publishing(stream, store, build_snapshots, checkpoint, every)


def read_weekly_hours(store: TableStore) -> DataFrame:
    """Return the current hours per department and week. The total is null if no timesheet has parseable hours."""
    totals = store.read(WEEKLY_HOURS_TABLE).where(col("employees") > 0)
    return totals.withColumn(
        "total_hours", when(col("readable") > 0, col("total_hours"))
    ).drop("readable")


def _get_latest_records(staged: DataFrame, table: Table) -> DataFrame:
    return get_latest_records_prefiltered(
        staged, table.grain, table.tie_break
    ).withColumnRenamed(LOADED_AT, UPDATED_AT)


def _get_signed_changes(result: Merge) -> DataFrame:
    return result.written.withColumn("sign", lit(1)).unionByName(
        result.replaced.withColumn("sign", lit(-1))
    )


def _signed_value_when(condition: Column, value: Column | int = 1) -> Column:
    return when(condition, col("sign") * value)
