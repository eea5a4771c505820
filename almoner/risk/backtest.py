"""Point-in-time backtesting of the dropout model.

A random holdout overestimates performance on later cohorts. A backtest trains on the data available at a past cutoff,
scores the students enrolled at that time, and evaluates the predictions against their eventual outcomes.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from almoner.risk.features import LABEL, feature_columns, is_resolved
from almoner.risk.metrics import PROBABILITY, roc_auc
from almoner.risk.models import TrainingError, fit_logistic
from almoner.session import run_in_parallel
from almoner.sources.scratch import materialize, temporary_folder
from almoner.sources.tables import create_literal_df
from almoner.staging.tables import Staging
from almoner.warehouse.model import ENROLLED
from almoner.warehouse.star import StagedStar

_RESULT_COLUMNS = {
    "cutoff_date": "date",
    **dict.fromkeys(("trained", "scored", "dropouts", "graduates"), "bigint"),
    **dict.fromkeys(("mean_probability", "brier_score", "auc"), "double"),
}


def backtest(history: Staging, cutoffs: Sequence[date]) -> DataFrame:
    """Return one row of metrics per cutoff, for a logistic model trained only on rows loaded before that date.

    The metrics cover scored students who have since dropped out or graduated. They are null if there are no such
    students or if no model could be fitted.
    """
    resolved_df = (
        StagedStar(history).outcomes().where(is_resolved()).select("student_key", LABEL)
    )
    with temporary_folder(history.spark, "backtest") as folder:
        outcomes = materialize(resolved_df, f"{folder}/outcomes")
        tasks = (
            partial(_evaluate_cutoff, history, cutoff, outcomes, f"{folder}/{i}")
            for i, cutoff in enumerate(cutoffs)
        )
        return create_literal_df(
            history.spark, run_in_parallel(history.spark, tasks), _RESULT_COLUMNS
        )


def _evaluate_cutoff(
    history: Staging, cutoff: date, outcomes: DataFrame, folder: str
) -> tuple:
    snapshot, _ = history.split_at(datetime.combine(cutoff, time(), UTC))
    columns = ["student_key", *feature_columns(), "outcome_status", LABEL]
    students = materialize(StagedStar(snapshot).students().select(columns), folder)
    train_df = students.where(is_resolved()).drop("outcome_status")
    enrolled_df = students.where(col("outcome_status") == ENROLLED).drop(LABEL)
    try:
        predictions = fit_logistic(train_df).predict(enrolled_df)
    except TrainingError:
        predictions = enrolled_df.withColumn(PROBABILITY, lit(None).cast("double"))

    scored_df = predictions.select("student_key", PROBABILITY).join(
        outcomes, "student_key", "left"
    )
    label = col(LABEL)
    probability = col(PROBABILITY)
    metrics_row = scored_df.agg(
        count("*"),
        count_if(label == 1),
        count_if(label == 0),
        avg(when(label.isNotNull(), probability)),
        avg((probability - label) ** 2),
    ).first()
    auc_row = roc_auc(
        scored_df.dropna().withColumn("cutoff", lit(cutoff)), "cutoff"
    ).first()
    return cutoff, train_df.count(), *metrics_row, auc_row and auc_row.auc
