"""Queries for inspecting the warehouse: row counts, and facts with surrogate keys resolved to IDs and names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit

from almoner.operators.lookup import with_join_hint, lookup
from almoner.operators.merge import UNKNOWN_KEY, Table
from almoner.operators.reshape import count_rows_by_label, union_all
from almoner.warehouse import model
from almoner.warehouse.tables import Warehouse

# Maps each fact that can reference an Unknown member to its check name and foreign key column.
_ORPHAN_CHECKS = {
    model.FACT_DONATION: ("donation rows on Unknown donor", "donor_key"),
    model.FACT_STAFF_HOURS: ("staff_hours rows on Unknown employee", "employee_key"),
}


def count_table_rows(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the rows in each table, excluding the Unknown member."""
    return count_rows_by_label(
        {table.name: warehouse.members(table) for table in tables},
        "table_name",
        "row_count",
    )


def count_unknown_member_rows(warehouse: Warehouse) -> DataFrame:
    """Count the donations and timesheets that reference the Unknown donor or employee."""
    orphans = {
        name: warehouse.read(fact).where(col(key) == UNKNOWN_KEY)
        for fact, (name, key) in _ORPHAN_CHECKS.items()
    }
    return count_rows_by_label(orphans, "check_name", "row_count")


def count_fact_rows(warehouse: Warehouse) -> DataFrame:
    """Compute the ``count_table_rows`` and ``count_unknown_member_rows`` counts with one scan per fact table."""

    def aggregate_counts(fact: Table) -> DataFrame:
        counts = [lit(fact.name), count("*")]
        if fact in _ORPHAN_CHECKS:
            name, key = _ORPHAN_CHECKS[fact]
            counts += [lit(name), count_if(col(key) == UNKNOWN_KEY)]
        return warehouse.read(fact).agg(create_map(*counts).alias("counts"))

    return union_all(map(aggregate_counts, model.FACTS)).select(
        explode("counts").alias("measure", "n")
    )


def get_calendar_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the earliest and latest dates of the date dimension."""
    return warehouse.members(model.DIM_DATE).agg(
        count("*").alias("total_rows"),
        F.min("full_date").alias("earliest_date"),
        F.max("full_date").alias("latest_date"),
    )


def list_programs(warehouse: Warehouse) -> DataFrame:
    """Return the programs sorted by name, excluding the Unknown member."""
    programs = warehouse.members(model.DIM_PROGRAM).select(
        "program_key", "program_name", "program_area"
    )
    return programs.orderBy("program_name", "program_key")


def list_donations(warehouse: Warehouse) -> DataFrame:
    """Return the donation fact with ``donor_key`` resolved to ``donor_id``."""
    donors = warehouse.read(model.DIM_DONOR).select("donor_key", "donor_id")
    return lookup(warehouse.read(model.FACT_DONATION), donors, "donor_key").select(
        "donation_id",
        "donor_id",
        "date_key",
        "campaign",
        "payment_method",
        "is_recurring",
        "amount",
        "load_batch_id",
    )


def list_student_facts(warehouse: Warehouse, fact: Table) -> DataFrame:
    """Return the term or outcome fact with ``student_id`` and ``program_name`` added."""
    programs = warehouse.read(model.DIM_PROGRAM).select("program_key", "program_name")
    students = warehouse.read(model.DIM_STUDENT).select("student_key", "student_id")
    return lookup(warehouse.read(fact), programs, "program_key").join(
        with_join_hint(students), "student_key"
    )
