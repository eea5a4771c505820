"""Predefined table loads over a folder of staged Parquet tables.

Each builds a new warehouse in the shared scratch folder and returns the stored rows with foreign keys resolved. Most
load the backfill first and then merge the later loads into it, to simulate an incrementally loaded warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from almoner.operators.lookup import lookup
from almoner.operators.merge import CREATED_AT, Table, insert_missing
from almoner.operators.newest import LOADED_AT
from almoner.settings import BACKFILL_END
from almoner.staging.feeds import DONATIONS, DONORS
from almoner.staging.tables import Staging
from almoner.warehouse import conform, model
from almoner.warehouse.guarded import validate_and_merge_donors
from almoner.warehouse.late_donors import merge_donations_point_in_time, rekey_donations
from almoner.warehouse.listings import list_donations, list_programs, list_student_facts
from almoner.warehouse.load import load_tables
from almoner.warehouse.repeats import REPEATED_KEYS
from almoner.warehouse.tables import Warehouse


def load_dim_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the donor dimension: the latest record per donor with a stable surrogate key, plus the Unknown member."""
    warehouse = _load(spark, data_dir, in_two_runs=[model.DIM_DONOR])
    return warehouse.read(model.DIM_DONOR).drop("source_donor_since")


def load_dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insert-only department dimension."""
    return _load(spark, data_dir, in_two_runs=[model.DIM_DEPARTMENT]).read(
        model.DIM_DEPARTMENT
    )


def load_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee dimension and look up each employee's department name."""
    warehouse = _load(
        spark, data_dir, first=[model.DIM_DEPARTMENT], in_two_runs=[model.DIM_EMPLOYEE]
    )
    departments = warehouse.read(model.DIM_DEPARTMENT).select(
        "department_key", "department_name"
    )
    return lookup(
        warehouse.read(model.DIM_EMPLOYEE), departments, "department_key"
    ).select(
        "employee_key",
        "employee_id",
        "employee_name",
        "department_name",
        "job_title",
        "hire_date",
        "termination_date",
        "employment_status",
        "is_full_time",
    )


def load_dim_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the program dimension from student course codes, with names and extra programs from the course lookup."""
    return (
        _load(spark, data_dir, first=[model.DIM_PROGRAM])
        .read(model.DIM_PROGRAM)
        .drop(CREATED_AT)
    )


def program_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List programs by name, excluding Unknown. A name that is a raw code indicates a gap in the course lookup."""
    return list_programs(_load(spark, data_dir, first=[model.DIM_PROGRAM]))


def load_dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student dimension, with typed age, flags and grades."""
    warehouse = _load(spark, data_dir, in_two_runs=[model.DIM_STUDENT])
    return warehouse.read(model.DIM_STUDENT).select(
        "student_key", "student_id", *conform.STUDENT_ATTRIBUTES
    )


def load_fact_student_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student term fact table: two rows per student."""
    fact = model.FACT_STUDENT_TERM
    warehouse = _load(
        spark,
        data_dir,
        first=[model.DIM_STUDENT, model.DIM_PROGRAM],
        in_two_runs=[fact],
    )
    return list_student_facts(warehouse, fact).select(
        "student_id", "term_number", "program_name", *conform.TERM_MEASURES
    )


def load_fact_student_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the outcome fact table: the latest valid outcome per student, with that record's economic indicators."""
    fact = model.FACT_STUDENT_OUTCOME
    warehouse = _load(
        spark,
        data_dir,
        first=[model.DIM_STUDENT, model.DIM_PROGRAM],
        in_two_runs=[fact],
    )
    return list_student_facts(warehouse, fact).select(
        "student_id", "program_name", *conform.OUTCOME_MEASURES
    )


def load_fact_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the donation fact table: one row per donation. Unmatched donors and dates map to the Unknown members."""
    warehouse = _load(
        spark,
        data_dir,
        first=[model.DIM_DATE, model.DIM_DONOR],
        in_two_runs=[model.FACT_DONATION],
    )
    return list_donations(warehouse)


def load_fact_staff_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staff hours fact table: one row per employee and date."""
    fact = model.FACT_STAFF_HOURS
    warehouse = _load(
        spark, data_dir, first=[model.DIM_DATE, model.DIM_EMPLOYEE], in_two_runs=[fact]
    )
    timesheets = warehouse.read(fact).join(
        warehouse.read(model.DIM_EMPLOYEE), "employee_key"
    )
    return timesheets.select("employee_id", "date_key", "program_area", "hours_logged")


def repeated_load_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the donor, employee and timesheet keys that the merge had to deduplicate within a single load."""
    tables = [
        model.DIM_DATE,
        model.DIM_DONOR,
        model.DIM_EMPLOYEE,
        model.FACT_STAFF_HOURS,
    ]
    return _load(spark, data_dir, first=tables).store.read(REPEATED_KEYS)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to donation ids, ordered by first load, then id. Keys are stable across loads."""
    key_table = model.DONATION_KEYS
    store = Warehouse.scratch(spark).store
    store.create({key_table.name: key_table.columns})
    for batch in Staging.from_folder(spark, data_dir).split_at(BACKFILL_END):
        ids = conform.get_first_load_times(
            batch.rows(DONATIONS).where(isnotnull("donation_id")), "donation_id"
        )
        store.publish(insert_missing(store, key_table, ids).snapshot)
    return store.read(key_table.name).withColumnRenamed(CREATED_AT, "first_loaded_at")


def guarded_donor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge each donor load, returning its validation result and the stored donor count after it."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.log.run("guarded_donor_merge") as run:
        results = validate_and_merge_donors(
            warehouse, Staging.from_folder(spark, data_dir).rows(DONORS), run
        )
    insert_counts = (
        warehouse.members(model.DIM_DONOR)
        .groupBy(col(CREATED_AT).alias(LOADED_AT))
        .count()
    )
    # An unpartitioned window is safe here: there is only one row per load.
    donors_after = F.sum(coalesce("count", lit(0))).over(Window.orderBy(LOADED_AT))
    return results.join(insert_counts, LOADED_AT, "left").select(
        *results.columns, donors_after.alias("donors_after")
    )


def rekey_late_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load donations with a point-in-time donor lookup, then rekey and return those with a late-arriving donor."""
    warehouse = _load(spark, data_dir, first=[model.DIM_DATE, model.DIM_DONOR])
    with warehouse.log.run("rekey_late_donors") as run:
        staged = Staging.from_folder(spark, data_dir).rows(DONATIONS)
        warehouse.store.publish(
            merge_donations_point_in_time(warehouse, staged).snapshot
        )
        return rekey_donations(warehouse, run)


def _load(
    spark: SparkSession,
    data_dir: str,
    first: Sequence[Table] = (),
    in_two_runs: Sequence[Table] = (),
) -> Warehouse:
    """Build a new warehouse: load ``first`` in full, then ``in_two_runs`` as a backfill and an incremental run."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging.from_folder(spark, data_dir)
    backfill, incremental = staging.split_at(BACKFILL_END)
    for batch, tables in (
        (staging, first),
        (backfill, in_two_runs),
        (incremental, in_two_runs),
    ):
        if tables:
            with warehouse.log.run("load_warehouse") as run:
                load_tables(warehouse, batch, run, tables)
    return warehouse
