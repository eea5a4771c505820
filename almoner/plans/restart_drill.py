"""Recovery drill that checks whether an interrupted warehouse load can be resumed safely."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from almoner.functions.numbers import TOTAL_TYPE, total
from almoner.operators.lookup import with_join_hint
from almoner.operators.merge import Table
from almoner.operators.reshape import union_all
from almoner.staging.tables import Staging
from almoner.warehouse import model
from almoner.warehouse.load import ALL_DIMENSIONS, load_tables
from almoner.warehouse.tables import Warehouse

# Measure summed as the control total for each fact table.
_CONTROL_TOTALS = {
    model.FACT_STUDENT_TERM: "units_approved",
    model.FACT_STUDENT_OUTCOME: "is_dropout",
    model.FACT_DONATION: "amount",
    model.FACT_STAFF_HOURS: "hours_logged",
}


class SimulatedFailure(RuntimeError):
    """Raised to interrupt the drill's first run."""


def run_restart_drill(
    spark: SparkSession, warehouse_dir: str, staging: Staging
) -> DataFrame:
    """Interrupt a load into the empty ``warehouse_dir`` after the first fact table, resume it, then rerun it in full.

    Returns each table's row count, control total and number of rows whose surrogate key changed after the failure.
    Each run reopens the warehouse, so it relies only on persisted state.
    """
    initial_warehouse = Warehouse(spark, warehouse_dir)
    with suppress(SimulatedFailure), initial_warehouse.log.run("load_warehouse") as run:
        load_tables(initial_warehouse, staging, run, [*ALL_DIMENSIONS, model.FACTS[0]])
        raise SimulatedFailure(f"Stopped on purpose after {model.FACTS[0].name}")
    before_dfs = {
        table: initial_warehouse.members(table)
        for table in (*model.DIMENSIONS, *model.FACTS)
    }

    for resume in (True, False):
        warehouse = Warehouse(spark, warehouse_dir)
        with warehouse.log.run("load_warehouse") as run:
            load_tables(warehouse, staging, run, resume=resume)
    return union_all(
        _compare_table_states(table, df, warehouse.members(table))
        for table, df in before_dfs.items()
    )


def _compare_table_states(
    table: Table, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    old_keys_df = before_df.select(*table.grain, col(table.key).alias("old_key"))
    control_total = (
        total(_CONTROL_TOTALS[table])
        if table in _CONTROL_TOTALS
        else lit(None).cast(TOTAL_TYPE)
    )
    return after_df.join(with_join_hint(old_keys_df), list(table.grain), "left").agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        control_total.alias("total"),
        count_if(col(table.key) != col("old_key")).alias("keys_changed"),
    )
