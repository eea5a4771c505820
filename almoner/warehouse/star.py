"""Reporting views of the facts and dimensions, read from a stored warehouse or directly from staging.

Reports are written once against ``StarSchema``. With ``StoredStarSchema`` they are cheap queries on merged tables; with
``StagedStar`` they return the same results without running a load.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, nullif, when

from almoner.operators.lookup import with_join_hint, lookup
from almoner.operators.merge import UNKNOWN_KEY, UPDATED_AT
from almoner.operators.newest import LOADED_AT, get_latest_records
from almoner.operators.reshape import pivot_periods
from almoner.staging.feeds import (
    DONATIONS,
    DONORS,
    EMPLOYEES,
    STAFF_HOURS,
    STUDENTS,
    TERM_PREFIXES,
)
from almoner.staging.tables import Staging
from almoner.warehouse import conform, model
from almoner.warehouse.calendar import Calendar, with_calendar
from almoner.warehouse.conform import (
    OUTCOME_MEASURES,
    STUDENT_ATTRIBUTES,
    TERM_MEASURES,
)
from almoner.warehouse.tables import Warehouse

_DATE_COLUMNS = ("full_date", "fiscal_year", "fiscal_quarter")
_DONATION_COLUMNS = (
    "donation_id",
    "donor_key",
    "source_donor_id",
    "amount",
    *_DATE_COLUMNS,
    LOADED_AT,
)
_DONOR_COLUMNS = (
    "donor_key",
    "donor_id",
    "donor_name",
    "donor_type",
    "region",
    "donor_since_date",
)
_EMPLOYEE_COLUMNS = (
    "employee_key",
    "employee_id",
    "department_name",
    "hire_date",
    "termination_date",
)
_TIMESHEET_COLUMNS = ("employee_key", "hours_logged", *_DATE_COLUMNS)
_TERM_COLUMNS = ("student_key", "program_key", "term_number", *TERM_MEASURES)
_OUTCOME_COLUMNS = ("student_key", "program_key", *OUTCOME_MEASURES)
_STUDENT_COLUMNS = (
    *_OUTCOME_COLUMNS,
    "student_id",
    *STUDENT_ATTRIBUTES,
    *(
        prefix + measure
        for prefix in TERM_PREFIXES.values()
        for measure in TERM_MEASURES
    ),
)


class StarSchema(ABC):
    """Read interface for facts and dimensions. Join keys are valid only within one instance. Dimensions exclude the
    Unknown member: a fact with an unmatched key belongs to it. The date columns of an undated fact are null.
    """

    @property
    @abstractmethod
    def days(self) -> DataFrame:
        """The date dimension."""

    @abstractmethod
    def gifts(self, *extra_columns: str) -> DataFrame:
        """Return one row per donation.

        ``extra_columns`` may name the campaign, payment method, recurring flag, source file and batch id columns.
        """

    def gift_donor_keys(self) -> DataFrame:
        """Return a cheap ``donor_key`` column that approximates the donations' key distribution, for skew detection."""
        return self.gifts().select("donor_key")

    @abstractmethod
    def donors(self) -> DataFrame:
        """Return one row per donor."""

    def donor_keys(self) -> DataFrame:
        """Return each donor's ``donor_key`` and ``donor_id``."""
        return self.donors().select("donor_key", "donor_id")

    @abstractmethod
    def employees(self) -> DataFrame:
        """Return one row per employee. ``department_name`` is ``Unknown`` if the employee has no department."""

    @abstractmethod
    def timesheets(self) -> DataFrame:
        """Return one row per employee key and date."""

    @abstractmethod
    def terms(self) -> DataFrame:
        """Return two rows per student, one per term. ``program_key`` is null for the Unknown program."""

    @abstractmethod
    def outcomes(self) -> DataFrame:
        """Return one row per student with an outcome. ``program_key`` is null for the Unknown program."""

    @abstractmethod
    def students(self) -> DataFrame:
        """Return one row per student: attributes, both terms pivoted, and the outcome with its program, if any.

        ``program_key`` is null for the Unknown program.
        """

    @abstractmethod
    def with_student_id(self, df: DataFrame) -> DataFrame:
        """Add ``student_id`` to rows whose ``student_key`` references a known student."""

    @abstractmethod
    def with_program_name(self, df: DataFrame) -> DataFrame:
        """Add ``program_name`` by looking up ``program_key``."""


class StoredStarSchema(StarSchema):
    """Star schema backed by the tables of a loaded warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @property
    def days(self) -> DataFrame:
        return self._warehouse.members(model.DIM_DATE)

    def gifts(self, *extra_columns: str) -> DataFrame:
        donations = self._warehouse.read(model.FACT_DONATION).withColumnRenamed(
            UPDATED_AT, LOADED_AT
        )
        return self._dated(donations).select(*_DONATION_COLUMNS, *extra_columns)

    def donors(self) -> DataFrame:
        return self._warehouse.members(model.DIM_DONOR).select(*_DONOR_COLUMNS)

    def employees(self) -> DataFrame:
        departments = self._warehouse.read(model.DIM_DEPARTMENT).select(
            "department_key", "department_name"
        )
        employees = self._warehouse.members(model.DIM_EMPLOYEE)
        return lookup(employees, departments, "department_key").select(
            *_EMPLOYEE_COLUMNS
        )

    def timesheets(self) -> DataFrame:
        return self._dated(self._warehouse.read(model.FACT_STAFF_HOURS)).select(
            *_TIMESHEET_COLUMNS
        )

    def terms(self) -> DataFrame:
        return self._without_unknown_program(
            self._warehouse.read(model.FACT_STUDENT_TERM)
        ).select(*_TERM_COLUMNS)

    def outcomes(self) -> DataFrame:
        return self._without_unknown_program(
            self._warehouse.read(model.FACT_STUDENT_OUTCOME)
        ).select(*_OUTCOME_COLUMNS)

    def students(self) -> DataFrame:
        terms = pivot_periods(
            self.terms(), "student_key", "term_number", TERM_PREFIXES, TERM_MEASURES
        )
        return (
            self._warehouse.members(model.DIM_STUDENT)
            .join(with_join_hint(self.outcomes()), "student_key", "left")
            .join(with_join_hint(terms), "student_key", "left")
            .select(*_STUDENT_COLUMNS)
        )

    def with_student_id(self, df: DataFrame) -> DataFrame:
        return lookup(
            df,
            self._warehouse.read(model.DIM_STUDENT).select("student_key", "student_id"),
            "student_key",
        )

    def with_program_name(self, df: DataFrame) -> DataFrame:
        program_names = self._warehouse.members(model.DIM_PROGRAM).select(
            "program_key", "program_name"
        )
        return lookup(df, program_names, "program_key").fillna(
            {"program_name": model.UNKNOWN_NAME}
        )

    def _dated(self, facts: DataFrame) -> DataFrame:
        return facts.join(broadcast(self.days), "date_key", "left")

    @staticmethod
    def _without_unknown_program(facts: DataFrame) -> DataFrame:
        return facts.withColumn("program_key", nullif("program_key", lit(UNKNOWN_KEY)))


class StagedStar(StarSchema):
    """Star schema derived from staging on read. Business keys replace surrogate keys, so facts need no lookups."""

    def __init__(self, staging: Staging, calendar: Calendar = Calendar()):
        self._staging = staging
        self._calendar = calendar

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "StagedStar":
        return cls(Staging.from_folder(spark, folder))

    @cached_property
    def days(self) -> DataFrame:
        return self._calendar.days(self._staging.spark)

    def gifts(self, *extra_columns: str) -> DataFrame:
        donations = conform.current_gifts(self._staging.rows(DONATIONS), *extra_columns)
        with_keys = donations.withColumns(
            {"donor_key": col("donor_id"), "source_donor_id": col("donor_id")}
        )
        return with_calendar(with_keys, "source_donation_date", self.days).select(
            *_DONATION_COLUMNS, *extra_columns
        )

    def gift_donor_keys(self) -> DataFrame:
        return self._staging.rows(DONATIONS).selectExpr("donor_id AS donor_key")

    def donors(self) -> DataFrame:
        donors = conform.current_donors(self._staging.rows(DONORS))
        return donors.withColumn("donor_key", col("donor_id")).select(*_DONOR_COLUMNS)

    def donor_keys(self) -> DataFrame:
        ids = (
            self._staging.rows(DONORS)
            .where(conform.is_member_id("donor_id"))
            .select("donor_id")
            .distinct()
        )
        return ids.selectExpr("donor_id AS donor_key", "donor_id")

    def employees(self) -> DataFrame:
        employees = conform.current_employees(self._staging.rows(EMPLOYEES))
        return employees.withColumn("employee_key", col("employee_id")).select(
            *_EMPLOYEE_COLUMNS
        )

    def timesheets(self) -> DataFrame:
        staged = self._staging.rows(STAFF_HOURS).dropna(subset="employee_id")
        with_dates = with_calendar(staged, "week_ending_date", self.days)
        latest = get_latest_records(
            with_dates, ["employee_id", *_DATE_COLUMNS], ["hours_logged"]
        )
        column_exprs = {
            "employee_key": col("employee_id"),
            "hours_logged": STAFF_HOURS.typed("hours_logged"),
        }
        return latest.withColumns(column_exprs).select(*_TIMESHEET_COLUMNS)

    def terms(self) -> DataFrame:
        term_results = self._keyed(
            conform.current_term_results(self._staging.rows(STUDENTS))
        )
        return conform.unpivot_terms(term_results, "student_key", "program_key")

    def outcomes(self) -> DataFrame:
        return self._keyed(
            conform.current_outcomes(self._staging.rows(STUDENTS))
        ).select(*_OUTCOME_COLUMNS)

    def students(self) -> DataFrame:
        return self._keyed(
            conform.build_student_records(self._staging.rows(STUDENTS))
        ).select(*_STUDENT_COLUMNS)

    def with_student_id(self, df: DataFrame) -> DataFrame:
        return df.withColumn("student_id", col("student_key"))

    def with_program_name(self, df: DataFrame) -> DataFrame:
        program_names = self._staging.courses().selectExpr(
            "course_code AS program_key", "program_name"
        )
        resolved_name = coalesce("program_name", "program_key", lit(model.UNKNOWN_NAME))
        return lookup(df, program_names, "program_key").withColumn(
            "program_name", resolved_name
        )

    @staticmethod
    def _keyed(students: DataFrame) -> DataFrame:
        program_key = when(conform.is_member_name("program_code"), col("program_code"))
        return students.withColumns(
            {"student_key": col("student_id"), "program_key": program_key}
        )
