"""Job that trains the dropout risk model and scores all students."""

from pyspark.sql.functions import lit

from almoner.operators.constraints import recording_offenders
from almoner.ops.run_log import Run
from almoner.risk.features import LABEL, feature_columns, is_resolved
from almoner.risk.holdout import stratified_split
from almoner.risk.metrics import PROBABILITY, risk_tier
from almoner.risk.models import TREES, Selection, select_model
from almoner.risk.scores import RUN_ID, SCORE_HISTORY, append_scores
from almoner.sources.scratch import materialize, temporary_folder
from almoner.warehouse.star import StoredStarSchema
from almoner.warehouse.tables import Warehouse

MODEL_VERSION = "v2"


def train_and_score(warehouse: Warehouse, run: Run, trees: int = TREES) -> Selection:
    """Select the better of two classifiers, score all students and append the scores under the run's batch ID.

    Scores are appended last, so a failed run leaves only its log rows. Returns the selected model so it can be saved.
    """
    with temporary_folder(warehouse.spark, "dropout-risk") as temp_dir:
        with run.step("load_training", "rpt.vw_student_risk_training") as step:
            # Materialize the features shared by training and scoring so the warehouse tables are joined only once.
            columns = [
                "student_key",
                "student_id",
                *feature_columns(),
                "outcome_status",
                LABEL,
            ]
            students_df = materialize(
                StoredStarSchema(warehouse).students().select(columns),
                f"{temp_dir}/features",
            )
            split_df = stratified_split(
                students_df.where(is_resolved()).drop("outcome_status"),
                folder=f"{temp_dir}/split",
            )
            step.rows_read = step.rows_written = split_df.count()

        with run.step("load_scoring", "rpt.vw_student_risk_features") as step:
            scoring_df = students_df.drop("outcome_status", LABEL)
            step.rows_read = step.rows_written = student_count = scoring_df.count()

        with run.step("train_models") as step:
            selection = select_model(split_df, trees)
            auc = "undefined" if selection.auc is None else f"{selection.auc:.3f}"
            step.error_message = f"selected {selection.model.algorithm} AUC={auc}"

        with run.step("score_students") as step:
            predictions_df = selection.model.predict(scoring_df).select(
                "student_key", PROBABILITY
            )
            scores_df = materialize(predictions_df, f"{temp_dir}/scores")
            step.rows_read = step.rows_written = student_count
            tier_counts = scores_df.groupBy(risk_tier()).count().collect()
            step.error_message = ", ".join(
                sorted(f"{tier} risk: {count}" for tier, count in tier_counts)
            )

        target = f"dw.{SCORE_HISTORY}"
        with run.step("write_scores", target) as step, recording_offenders(
            warehouse.store, run.batch_id
        ):
            audit_columns = {
                RUN_ID: lit(run.batch_id),
                "model_version": lit(MODEL_VERSION),
                "model_algorithm": lit(selection.model.algorithm),
                "scored_at_utc": lit(step.started_at_utc),
            }
            step.rows_written = append_scores(
                warehouse, scores_df.withColumns(audit_columns)
            )
    return selection
