"""Load the warehouse from staging: dimensions first, then facts, with independent tables loaded in parallel.

Each table is published independently and every merge is idempotent, so an interrupted load can safely be rerun.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, isnotnull, lit

from almoner.operators.constraints import recording_offenders
from almoner.operators.merge import Merge, Table
from almoner.operators.newest import LOADED_AT
from almoner.ops.run_log import WARNING, Run
from almoner.session import run_in_parallel
from almoner.sources import followers
from almoner.staging.feeds import (
    DONATIONS,
    DONORS,
    EMPLOYEES,
    STAFF_HOURS,
    STUDENTS,
    Feed,
)
from almoner.staging.tables import Staging
from almoner.warehouse import conform, dimensions, facts, model
from almoner.warehouse.repeats import (
    REPEATED_KEYS,
    record_duplicate_keys,
    find_duplicate_keys_per_load,
)
from almoner.warehouse.tables import Warehouse

ALL_DIMENSIONS = (model.DIM_DATE, *model.DIMENSIONS)
ALL_TABLES = (*ALL_DIMENSIONS, *model.FACTS)


@dataclass(frozen=True)
class _Step:
    """A single merge step in a warehouse load.

    Rows that fail the ``usable`` predicate are logged as rejected. For tables whose keys should be unique within a
    load, ``keys`` selects the load timestamp and business key of the valid rows so that duplicates can be recorded.
    """

    table: Table
    merge: Callable[[Warehouse, DataFrame], Merge]
    source: Callable[[Warehouse, Staging], DataFrame]
    usable: Callable[[], Column] = partial(lit, True)
    keys: Callable[[Warehouse, DataFrame], DataFrame] | None = None


def _make_staging_reader(feed: Feed) -> Callable[[Warehouse, Staging], DataFrame]:
    return lambda _, staging: staging.rows(feed)


def _make_key_selector(feed: Feed) -> Callable[[Warehouse, DataFrame], DataFrame]:
    return lambda _, df: df.select(LOADED_AT, *feed.key)


# Steps within a chain run sequentially; chains within a phase run in parallel.
_DIMENSION_CHAINS = (
    [
        _Step(
            model.DIM_DATE,
            dimensions.fill_calendar,
            lambda warehouse, _: warehouse.calendar.days(warehouse.spark),
        )
    ],
    [
        _Step(
            model.DIM_DEPARTMENT,
            dimensions.merge_departments,
            _make_staging_reader(EMPLOYEES),
        ),
        _Step(
            model.DIM_EMPLOYEE,
            dimensions.merge_employees,
            _make_staging_reader(EMPLOYEES),
            usable=partial(conform.is_member_id, "employee_id"),
            keys=_make_key_selector(EMPLOYEES),
        ),
    ],
    [
        _Step(
            model.DIM_DONOR,
            dimensions.merge_donors,
            _make_staging_reader(DONORS),
            usable=partial(conform.is_member_id, "donor_id"),
            keys=_make_key_selector(DONORS),
        )
    ],
    [
        _Step(
            model.DIM_PROGRAM, dimensions.merge_programs, _make_staging_reader(STUDENTS)
        ),
        _Step(
            model.DIM_PROGRAM,
            dimensions.relabel_programs,
            lambda _, staging: staging.courses(),
        ),
    ],
    [
        _Step(
            model.DIM_STUDENT, dimensions.merge_students, _make_staging_reader(STUDENTS)
        )
    ],
)
_FACT_CHAINS = (
    [
        _Step(
            model.FACT_STUDENT_TERM,
            facts.merge_student_terms,
            _make_staging_reader(STUDENTS),
        )
    ],
    [
        _Step(
            model.FACT_STUDENT_OUTCOME,
            facts.merge_student_outcomes,
            _make_staging_reader(STUDENTS),
            conform.is_outcome_row,
        )
    ],
    [
        _Step(
            model.FACT_DONATION,
            facts.merge_gifts,
            _make_staging_reader(DONATIONS),
            conform.is_gift_row,
        )
    ],
    [
        _Step(
            model.FACT_STAFF_HOURS,
            facts.merge_staff_hours,
            _make_staging_reader(STAFF_HOURS),
            usable=partial(isnotnull, "employee_id"),
            keys=facts.timesheet_keys,
        )
    ],
)


def load_tables(
    warehouse: Warehouse,
    staging: Staging,
    run: Run,
    tables: Collection[Table] = ALL_TABLES,
    resume: bool = False,
) -> None:
    """Create any missing tables and merge staging into ``tables``, logging each merge as a step of ``run``.

    If ``resume`` is set, tables already loaded from the current staging version are skipped.
    """
    warehouse.create_tables()

    def load_chain(chain: list[_Step]) -> None:
        last_steps = {step.table: step for step in chain}
        for step in chain:
            up_to_date = (
                resume
                and warehouse.store.snapshot(step.table.name).source
                == staging.version()
            )
            if step.table in tables and not up_to_date:
                _run_step(
                    step,
                    warehouse,
                    staging,
                    run,
                    completes_table=step is last_steps[step.table],
                )

    with followers.told_afterwards(warehouse.store.folder):
        for phase in (_DIMENSION_CHAINS, _FACT_CHAINS):
            chains = [
                chain for chain in phase if any(step.table in tables for step in chain)
            ]
            run_in_parallel(
                warehouse.spark,
                [staging.version, *(partial(load_chain, chain) for chain in chains)],
            )


def _run_step(
    step: _Step, warehouse: Warehouse, staging: Staging, run: Run, completes_table: bool
) -> None:
    def merge_and_count() -> tuple[Merge, dict[str, int]]:
        observation = Observation()
        metrics = (count("*").alias("read"), count_if(~step.usable()).alias("rejected"))
        result = step.merge(warehouse, source_df.observe(observation, *metrics))
        try:
            return result, observation.get
        except Py4JJavaError:
            # If part of the plan turns out to be empty, Spark prunes the scan below it and loses the observed metrics.
            return result, source_df.agg(*metrics).first().asDict()

    def report_duplicates() -> int:
        if not step.keys:
            return 0
        keys = step.keys(warehouse, source_df.where(step.usable()))
        return record_duplicate_keys(
            warehouse.store, find_duplicate_keys_per_load(keys, step.table.name)
        )

    target = f"dw.{step.table.name}"
    with run.step(step.merge.__name__, target) as step_log, recording_offenders(
        warehouse.store, run.batch_id
    ):
        source_df = step.source(warehouse, staging)
        (result, metrics), duplicate_count = run_in_parallel(
            warehouse.spark, [merge_and_count, report_duplicates]
        )
        warehouse.store.publish(
            replace(
                result.snapshot, source=staging.version() if completes_table else None
            )
        )
        step_log.rows_read, step_log.rows_rejected = (
            metrics["read"],
            metrics["rejected"],
        )
        step_log.rows_written = result.changed
        if duplicate_count:
            step_log.run_status = WARNING
            step_log.error_message = f"{duplicate_count} keys repeat within a load; {REPEATED_KEYS} lists them"
