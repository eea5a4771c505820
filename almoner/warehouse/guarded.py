"""Strict donor merge for sources whose invalid loads should be rejected rather than cleaned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    isnull,
    length,
    lit,
)

from almoner.functions.numbers import indicator
from almoner.operators.constraints import (
    RowRule,
    Unique,
    summarize_violations,
    find_violations,
    record_violations,
)
from almoner.operators.lookup import lookup
from almoner.operators.newest import LOADED_AT
from almoner.ops.run_log import Run
from almoner.sources.scratch import materialize, temporary_folder
from almoner.warehouse import conform
from almoner.warehouse.dimensions import merge_donors
from almoner.warehouse.model import DIM_DONOR
from almoner.warehouse.tables import Warehouse

# Maximum donor column lengths, in code points, enforced by the strict merge.
DONOR_MAX_LENGTHS = {"donor_id": 50, "donor_name": 200, "donor_type": 50, "region": 50}

_UNIQUE = "donor_id_unique"
_LENGTH = "donor_value_length"


def validate_and_merge_donors(
    warehouse: Warehouse, staged: DataFrame, run: Run
) -> DataFrame:
    """Merge valid donor loads, rejecting an entire load if it has a duplicate ID or a value over the length limit.

    Logs and returns one validation result per load, and records every violating ID. Validation does not depend on the
    existing dimension, so all loads are validated in one pass and the accepted ones are merged together.
    """
    exceeds_max_length = greatest(
        *(length(column) > limit for column, limit in DONOR_MAX_LENGTHS.items())
    )
    rules = [Unique(_UNIQUE, ["donor_id"]), RowRule(_LENGTH, exceeds_max_length)]
    rule_name = col("rule_name")
    step_name = concat(lit("merge_donors "), col(LOADED_AT).cast("string"))
    with temporary_folder(warehouse.spark, "offenders") as temp_dir:
        donors = staged.where(conform.is_member_id("donor_id"))
        violations = materialize(
            find_violations(donors, rules, ["donor_id"], per=[LOADED_AT]), temp_dir
        )
        error_prefix = record_violations(
            warehouse.store, run.batch_id, violations.withColumn("refused", step_name)
        )
        counts = violations.groupBy(LOADED_AT).agg(
            count_if(rule_name == _UNIQUE).alias("repeated_ids"),
            F.sum(indicator(rule_name == _LENGTH) * col("violating_rows")).alias(
                "overlong_rows"
            ),
        )
        validation_results = materialize(
            staged.groupBy(LOADED_AT)
            .agg(count("*").alias("staged_rows"))
            .join(
                counts.join(summarize_violations(violations, [LOADED_AT]), LOADED_AT),
                LOADED_AT,
                "left",
            )
            .fillna(0, ["repeated_ids", "overlong_rows"])
            .withColumn("accepted", isnull("message"))
        )

    accepted = lookup(
        staged, validation_results.where("accepted"), LOADED_AT, how="inner"
    ).select(staged.columns)
    warehouse.store.publish(merge_donors(warehouse, accepted).snapshot)
    steps = validation_results.select(
        step_name.alias("step_name"),
        col("staged_rows").alias("rows_read"),
        concat(lit(error_prefix), "message").alias("error_message"),
    )
    run.log_verdicts(steps, f"dw.{DIM_DONOR.name}")
    return validation_results.drop("message")
