"""Merge staged rows into the dimension tables.

Each merge returns an unpublished ``Merge``, or raises ``ConstraintError`` if the written rows violate the
constraints from ``build_dimension_rules``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull

from almoner.operators.constraints import ForeignKey, RowRule, Rule, Unique
from almoner.operators.lookup import with_join_hint
from almoner.operators.merge import (
    CREATED_AT,
    UPDATED_AT,
    Merge,
    Table,
    insert_missing,
    upsert_changed,
    upsert,
)
from almoner.operators.newest import LOADED_AT
from almoner.warehouse import conform
from almoner.warehouse.model import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_DONOR,
    DIM_EMPLOYEE,
    DIM_PROGRAM,
    DIM_STUDENT,
)
from almoner.warehouse.tables import Warehouse

ID_NOT_NULL = "id_not_null"
ID_UNIQUE = "id_unique"
DEPARTMENT_FK = "department_fk"


def build_dimension_rules(
    warehouse: Warehouse, table: Table, department: str = "department_key"
) -> list[Rule]:
    """Build not-null and unique constraints on the business key.

    The employee dimension also gets a foreign key on ``department``, which may be the key or the name column.
    """
    rules: list[Rule] = [
        RowRule(ID_NOT_NULL, isnull(*table.grain)),
        Unique(ID_UNIQUE, table.grain),
    ]
    if table is DIM_EMPLOYEE:
        rules.append(
            ForeignKey(DEPARTMENT_FK, department, warehouse.read(DIM_DEPARTMENT))
        )
    return rules


def fill_calendar(warehouse: Warehouse, days: DataFrame) -> Merge:
    """Insert missing dates into the date dimension."""
    return insert_missing(
        warehouse.store, DIM_DATE, days, build_dimension_rules(warehouse, DIM_DATE)
    )


def merge_donors(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert the latest record for each donor."""
    return upsert(
        warehouse.store,
        DIM_DONOR,
        build_donor_rows(staged),
        staged,
        build_dimension_rules(warehouse, DIM_DONOR),
    )


def merge_departments(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Insert new departments from all staged employee rows, including superseded ones."""
    rules = build_dimension_rules(warehouse, DIM_DEPARTMENT)
    return insert_missing(
        warehouse.store, DIM_DEPARTMENT, build_department_rows(staged), rules
    )


def merge_employees(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert the latest record for each employee. Departments must be merged first."""
    rules = build_dimension_rules(warehouse, DIM_EMPLOYEE)
    return upsert(
        warehouse.store, DIM_EMPLOYEE, employee_rows(warehouse, staged), staged, rules
    )


def merge_programs(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Insert new course codes from all staged student rows. The program name defaults to the code until relabelled."""
    courses = conform.get_first_load_times(
        staged.where(conform.is_member_name("course")), "course"
    )
    programs = courses.selectExpr(
        "course AS program_code", "course AS program_name", CREATED_AT
    )
    return insert_missing(
        warehouse.store,
        DIM_PROGRAM,
        programs,
        build_dimension_rules(warehouse, DIM_PROGRAM),
    )


def relabel_programs(warehouse: Warehouse, courses: DataFrame) -> Merge:
    """Upsert program names and areas from the course lookup.

    Existing surrogate keys are preserved, and courses with no enrollments yet are inserted.
    """
    programs = courses.where(conform.is_member_name("course_code")).withColumns(
        {"program_code": col("course_code"), CREATED_AT: current_timestamp()}
    )
    rules = build_dimension_rules(warehouse, DIM_PROGRAM)
    return upsert_changed(
        warehouse.store, DIM_PROGRAM, programs, ["program_name", "program_area"], rules
    )


def merge_students(warehouse: Warehouse, staged: DataFrame) -> Merge:
    """Upsert the attributes from each student's latest record."""
    return upsert(
        warehouse.store,
        DIM_STUDENT,
        build_student_rows(staged),
        staged,
        build_dimension_rules(warehouse, DIM_STUDENT),
    )


def build_donor_rows(staged: DataFrame) -> DataFrame:
    return _with_load_timestamps(conform.current_donors(staged), staged, "donor_id")


def build_department_rows(staged: DataFrame) -> DataFrame:
    departments = conform.get_first_load_times(
        staged.where(conform.is_member_name("department")), "department"
    )
    return departments.withColumnRenamed("department", "department_name")


def employee_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    employees = _with_load_timestamps(
        conform.current_employees(staged), staged, "employee_id"
    )
    profile = staged.select(
        conform.name_or_unknown("department").alias("department_name")
    )
    return warehouse.with_key(employees, DIM_DEPARTMENT, profile)


def build_student_rows(staged: DataFrame) -> DataFrame:
    return _with_load_timestamps(conform.current_students(staged), staged, "student_id")


def _with_load_timestamps(latest: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Add each member's first and latest load timestamps. Both join inputs are already partitioned by ``key``."""
    return latest.withColumnRenamed(LOADED_AT, UPDATED_AT).join(
        with_join_hint(conform.get_first_load_times(staged, key)), key
    )
