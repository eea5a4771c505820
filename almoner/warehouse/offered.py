"""Validate and publish full dimension replacements built outside the regular loads, e.g. manually or by a migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from almoner.operators.constraints import (
    summarize_violations,
    find_violations,
    record_violations,
)
from almoner.operators.merge import Table, restate
from almoner.ops.run_log import FAILED, Run
from almoner.sources.scratch import materialize, temporary_folder
from almoner.sources.tables import create_literal_df
from almoner.warehouse import conform
from almoner.warehouse.dimensions import ID_NOT_NULL, build_dimension_rules
from almoner.warehouse.model import DIM_DEPARTMENT, DIM_EMPLOYEE
from almoner.warehouse.tables import Warehouse

_VALIDATION_RESULT_COLUMNS = {
    "table_name": "string",
    "rule_name": "string",
    "violating_rows": "bigint",
    "offending_keys": "bigint",
    "published": "boolean",
    "rows_after": "bigint",
}


def validate_and_publish_dimension(
    warehouse: Warehouse, table: Table, df: DataFrame, run: Run
) -> DataFrame:
    """Replace the dimension with ``df`` if it passes the regular load constraints, and return one result per rule.

    Employee rows must provide ``department_name``; null or blank values map to Unknown. Existing members keep their
    surrogate keys, and new members are assigned one. If validation fails, the table is unchanged, the step is logged
    as ``Failed``, and every violating key is recorded under the run's batch ID.
    """
    if table is DIM_EMPLOYEE:
        df = df.drop("department_key").withColumn(
            "department_name", conform.name_or_unknown("department_name")
        )
    rules = build_dimension_rules(warehouse, table, department="department_name")
    target = f"dw.{table.name}"
    with run.step(f"offer_{table.name}", target) as step, temporary_folder(
        warehouse.spark, "offer"
    ) as temp_dir:
        violations = materialize(find_violations(df, rules, table.grain), temp_dir)
        totals = violations.groupBy("rule_name").agg(
            F.sum("violating_rows"), count_if(col("rule_name") != ID_NOT_NULL)
        )
        if failed_rules := {name: counts for name, *counts in totals.collect()}:
            error_prefix = record_violations(
                warehouse.store,
                run.batch_id,
                violations.withColumn("refused", lit(table.name)),
            )
            step.run_status, step.error_message = (
                FAILED,
                error_prefix + summarize_violations(violations, per=()).first().message,
            )
        else:
            step.rows_written = _publish(warehouse, table, df)
    row_count = warehouse.members(table).count()
    results = [
        (
            table.name,
            rule.name,
            *failed_rules.get(rule.name, (0, 0)),
            not failed_rules,
            row_count,
        )
        for rule in rules
    ]
    return create_literal_df(warehouse.spark, results, _VALIDATION_RESULT_COLUMNS)


def _publish(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    (business_key,) = table.grain
    members = df.where(col(business_key) != table.unknown[business_key]).drop(table.key)
    if table is DIM_EMPLOYEE:
        members = warehouse.with_key(members, DIM_DEPARTMENT)
    result = restate(warehouse.store, table, members)
    warehouse.store.publish(result.snapshot)
    return result.changed
