"""The risk score history table. Each scoring run is appended atomically."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from almoner.operators import constraints
from almoner.operators.constraints import ForeignKey, Rule, Unique, in_range, not_null
from almoner.operators.lookup import lookup
from almoner.operators.merge import UNKNOWN_KEY
from almoner.ops.run_log import Run
from almoner.risk.metrics import PROBABILITY, predicted_class, risk_tier
from almoner.sources.scratch import materialize, temporary_folder
from almoner.sources.tables import read_table
from almoner.warehouse.model import DIM_STUDENT
from almoner.warehouse.tables import Warehouse

RUN_ID = "model_run_id"

_RUN_COLUMNS = {
    RUN_ID: "string",
    "model_version": "string",
    "model_algorithm": "string",
    "scored_at_utc": "timestamp",
}

# Schema of the raw model output.
MODEL_OUTPUT_COLUMNS = {
    "student_id": "string",
    **_RUN_COLUMNS,
    PROBABILITY: "decimal(7,6)",
}

SCORE_HISTORY = "fact_student_risk_score"
SCORE_COLUMNS = {
    "risk_score_key": "bigint",
    "student_key": "bigint",
    **_RUN_COLUMNS,
    PROBABILITY: "double",
    "predicted_probability": "decimal(6,4)",
    "predicted_class": "int",
    "risk_tier": "string",
    "unmatched_student_id": "string",
}


def read_model_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unvalidated output of past scoring runs from a folder of Parquet tables."""
    return read_table(spark, folder, "risk_score_raw", MODEL_OUTPUT_COLUMNS)


def classify_scores(model_output: DataFrame) -> DataFrame:
    """Add the rounded probability, predicted class and risk tier.

    Class and tier use the unrounded probability: 0.59996 rounds to 0.6000 but is still Medium.
    """
    return model_output.withColumns(
        {
            "predicted_probability": col(PROBABILITY).try_cast(
                SCORE_COLUMNS["predicted_probability"]
            ),
            "predicted_class": predicted_class(),
            "risk_tier": risk_tier(),
        }
    )


def read_score_history(warehouse: Warehouse) -> DataFrame:
    """Read all stored scores."""
    return warehouse.store.read_or_empty(SCORE_HISTORY, SCORE_COLUMNS)


def resolve_score_student_keys(warehouse: Warehouse) -> DataFrame:
    """Return the score history, resolving ``student_key`` on imported scores for late-arriving students."""
    history = read_score_history(warehouse)
    is_unmatched = isnotnull("unmatched_student_id")
    unmatched = (
        history.where(is_unmatched)
        .drop("student_key")
        .withColumn("student_id", col("unmatched_student_id"))
    )
    return history.where(~is_unmatched).unionByName(
        warehouse.with_key(unmatched, DIM_STUDENT).drop("student_id")
    )


def append_scores(warehouse: Warehouse, scores: DataFrame) -> int:
    """Append one run's scores, which must include ``student_key``, and return the row count.

    Raises ``ConstraintError`` and appends nothing unless every score is a valid probability, references an existing
    student and is that student's only score in the run.
    """
    rules = [
        not_null(PROBABILITY),
        in_range(PROBABILITY, 0, 1),
        not_null("student_key"),
        ForeignKey("student_key_fk", "student_key", warehouse.members(DIM_STUDENT)),
        Unique("one_score_per_student", ["student_key"], within=[RUN_ID]),
    ]
    return _append_to_history(warehouse, scores, rules)


def append_runs(warehouse: Warehouse, model_output: DataFrame, run: Run) -> None:
    """Append the scoring runs not yet in the history, and log a validation result for each.

    An entire run is rejected if any probability is outside 0 to 1 or any student is missing from the dimension. Every
    student with a violation is recorded. Runs are independent, so all are validated in a single pass.
    """
    rules = [
        in_range(PROBABILITY, 0, 1),
        ForeignKey("student_id_fk", "student_id", warehouse.members(DIM_STUDENT)),
    ]
    step_name = concat(lit("append_scores "), RUN_ID)
    with temporary_folder(warehouse.spark, "verdicts") as folder:
        violations = materialize(
            constraints.find_violations(
                model_output, rules, ["student_id"], per=[RUN_ID]
            ),
            f"{folder}/offenders",
        )
        error_prefix = constraints.record_violations(
            warehouse.store, run.batch_id, violations.withColumn("refused", step_name)
        )
        rejected_runs = constraints.summarize_violations(violations, per=[RUN_ID])
        run_results = materialize(
            _find_new_runs(warehouse, model_output).join(rejected_runs, RUN_ID, "left"),
            f"{folder}/runs",
        )
        _append_to_history(
            warehouse,
            _join_student_keys(
                warehouse, model_output, run_results.where(isnull("message"))
            ),
        )
        steps = run_results.withColumns(
            {
                "step_name": step_name,
                "error_message": concat(lit(error_prefix), "message"),
            }
        )
        run.log_verdicts(steps, f"dw.{SCORE_HISTORY}")


def import_runs(warehouse: Warehouse, model_output: DataFrame) -> None:
    """Import historical runs published elsewhere, without validation. Unmatched students map to the Unknown member."""
    with temporary_folder(warehouse.spark, "runs") as folder:
        _append_to_history(
            warehouse,
            _join_student_keys(
                warehouse,
                model_output,
                materialize(_find_new_runs(warehouse, model_output), folder),
            ),
        )


def _find_new_runs(warehouse: Warehouse, model_output: DataFrame) -> DataFrame:
    runs = model_output.groupBy(RUN_ID).agg(count("*").alias("rows_read"))
    return runs.join(
        read_score_history(warehouse).select(RUN_ID).distinct(), RUN_ID, "left_anti"
    )


def _join_student_keys(
    warehouse: Warehouse, model_output: DataFrame, runs: DataFrame
) -> DataFrame:
    run_scores = lookup(model_output, runs.select(RUN_ID), RUN_ID, how="inner")
    keyed_scores = warehouse.with_key(run_scores, DIM_STUDENT, profile=model_output)
    return keyed_scores.withColumn(
        "unmatched_student_id",
        when(col("student_key") == UNKNOWN_KEY, col("student_id")),
    )


def _append_to_history(
    warehouse: Warehouse, scores: DataFrame, rules: Sequence[Rule] = ()
) -> int:
    store = warehouse.store
    store.create({SCORE_HISTORY: SCORE_COLUMNS})
    last_key = store.snapshot(SCORE_HISTORY).last_key
    keyed_scores = classify_scores(scores).withColumn(
        "risk_score_key", monotonically_increasing_id() + last_key + 1
    )
    snapshot = store.appending(SCORE_HISTORY, keyed_scores)
    written_scores = store.scan(snapshot.last_added())
    if rules:
        constraints.require(SCORE_HISTORY, written_scores, rules, ["student_key"])
    row_count, max_key = written_scores.agg(count("*"), F.max("risk_score_key")).first()
    if row_count:
        store.publish(replace(snapshot, last_key=max_key))
    return row_count
