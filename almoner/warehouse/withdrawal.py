"""Roll back bad loads from the warehouse.

Merges overwrite in place, so previous values exist only in the staging history. Every table is recomputed from that
history excluding the bad loads, and only the changed rows and their month partitions are written.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, struct, unix_micros

from almoner.operators.constraints import recording_offenders, require
from almoner.operators.lookup import lookup
from almoner.operators.merge import Merge, Table, restate
from almoner.operators.newest import LOADED_AT
from almoner.ops.run_log import Run
from almoner.session import run_in_parallel
from almoner.sources.tables import create_literal_df
from almoner.staging.courses import read_stored_courses
from almoner.staging.feeds import DONATIONS, DONORS, EMPLOYEES, STAFF_HOURS, STUDENTS
from almoner.staging.tables import Staging
from almoner.warehouse import dimensions, facts, model
from almoner.warehouse.tables import Warehouse

WITHDRAWN_LOADS = "withdrawn_loads"
WITHDRAWN_COLUMNS = {
    "loaded_from": "timestamp",
    "loaded_before": "timestamp",
    "load_batch_id": "string",
}

_COUNT_COLUMNS = ("rows_before", "removed", "added", "changed", "rows_after")

# Prefixes of lineage columns. Differences in these columns are not reported as changes.
_LINEAGE_PREFIXES = ("dw_", "source_", "src_", "load_batch_id")


def _get_referenced_programs(warehouse: Warehouse, staging: Staging) -> DataFrame:
    courses = (
        staging.courses()
        .select("course_code")
        .union(read_stored_courses(warehouse.store).select("course_code"))
    )
    codes = staging.rows(STUDENTS).select("course").union(courses).distinct()
    return warehouse.members(model.DIM_PROGRAM).join(
        codes.toDF("program_code"), "program_code"
    )


# Row builders per table, in dependency order: a table looks up keys only in tables from earlier phases.
_PHASES: tuple[dict[Table, Callable[[Warehouse, Staging], DataFrame]], ...] = (
    {
        model.DIM_DONOR: lambda _, staging: dimensions.build_donor_rows(
            staging.rows(DONORS)
        ),
        model.DIM_DEPARTMENT: lambda _, staging: dimensions.build_department_rows(
            staging.rows(EMPLOYEES)
        ),
        model.DIM_PROGRAM: _get_referenced_programs,
        model.DIM_STUDENT: lambda _, staging: dimensions.build_student_rows(
            staging.rows(STUDENTS)
        ),
    },
    {
        model.DIM_EMPLOYEE: lambda warehouse, staging: dimensions.employee_rows(
            warehouse, staging.rows(EMPLOYEES)
        ),
        model.FACT_STUDENT_TERM: lambda warehouse, staging: facts.build_term_rows(
            warehouse, staging.rows(STUDENTS)
        ),
        model.FACT_STUDENT_OUTCOME: lambda warehouse, staging: facts.build_outcome_rows(
            warehouse, staging.rows(STUDENTS)
        ),
        model.FACT_DONATION: lambda warehouse, staging: facts.gift_rows(
            warehouse, staging.rows(DONATIONS)
        ),
    },
    {
        model.FACT_STAFF_HOURS: lambda warehouse, staging: facts.build_timesheet_rows(
            warehouse, staging.rows(STAFF_HOURS)
        )
    },
)


def roll_back_loads(
    warehouse: Warehouse, history: Staging, start: datetime, end: datetime, run: Run
) -> DataFrame:
    """Restate every table without the loads in ``[start, end)`` and return the change counts per table.

    ``history`` must contain every load the warehouse has ingested, since data missing from it is also removed. Previous
    values are restored, later corrections are preserved, and facts whose donor or employee is removed map to the
    Unknown member. Remaining rows keep their surrogate keys. All tables are validated, then published together. The
    period is recorded so that a later rollback cannot reintroduce its loads.
    """
    store = warehouse.store
    store.create({WITHDRAWN_LOADS: WITHDRAWN_COLUMNS})
    period = create_literal_df(
        store.spark, [(start, end, run.batch_id)], WITHDRAWN_COLUMNS
    )
    periods = store.appending(WITHDRAWN_LOADS, period)
    is_retained = lit(True)
    for start_us, end_us in (
        store.scan(periods)
        .select(*map(unix_micros, ("loaded_from", "loaded_before")))
        .collect()
    ):
        is_retained &= ~unix_micros(LOADED_AT).between(start_us, end_us - 1)
    retained = history.where(is_retained, "without withdrawn loads")

    snapshots, report = [periods], []
    for phase in _PHASES:
        draft = warehouse.pinned(*snapshots)
        jobs = (
            partial(
                _restate_table,
                warehouse,
                draft,
                table,
                phase[table](draft, retained),
                run,
            )
            for table in phase
        )
        for table, (merge, counts) in zip(
            phase, run_in_parallel(store.spark, jobs), strict=True
        ):
            snapshots.append(merge.snapshot)
            report.append((table.name, *counts))
    store.publish(*snapshots)
    return create_literal_df(
        store.spark,
        report,
        {"table_name": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
    )


def _restate_table(
    stored: Warehouse, draft: Warehouse, table: Table, rows: DataFrame, run: Run
) -> tuple[Merge, list[int]]:
    store = stored.store
    is_fact = table in model.FACTS
    with run.step(
        f"withdraw_{table.name}", f"dw.{table.name}"
    ) as step, recording_offenders(store, run.batch_id):
        merge = restate(store, table, rows, keep_created=is_fact)
        rules = (
            facts.build_fact_rules(draft, table)
            if is_fact
            else dimensions.build_dimension_rules(draft, table)
        )
        validate = partial(
            require, table.name, store.scan(merge.snapshot), rules, table.grain
        )
        jobs = [
            validate,
            stored.members(table).count,
            _count_row_changes(stored, table, merge).first,
        ]
        _, rows_before, (removed, changed) = run_in_parallel(store.spark, jobs)
        counts = [
            rows_before,
            removed,
            merge.inserted,
            changed,
            rows_before - removed + merge.inserted,
        ]
        step.rows_read, step.rows_written, step.rows_rejected = (
            rows_before,
            merge.changed,
            removed,
        )
        step.error_message = ", ".join(
            f"{name} {count}"
            for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
        )
    return merge, counts


def _count_row_changes(stored: Warehouse, table: Table, merge: Merge) -> DataFrame:
    """Count the removed and changed rows. Facts are compared on program name instead of program key."""

    def select_for_comparison(rows: DataFrame, alias: str) -> DataFrame:
        if table in model.FACTS and "program_key" in table.columns:
            program_names = stored.read(model.DIM_PROGRAM).select(
                "program_key", "program_name"
            )
            rows = lookup(rows, program_names, "program_key").drop("program_key")
        value_columns = sorted(
            column
            for column in rows.columns
            if not column.startswith(_LINEAGE_PREFIXES)
        )
        return rows.select(table.key, struct(*value_columns).alias(alias))

    joined = select_for_comparison(merge.replaced, "was").join(
        select_for_comparison(merge.written, "now"), table.key, "left"
    )
    return joined.agg(count_if(isnull("now")), count_if(col("was") != col("now")))
