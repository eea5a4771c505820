"""Entry points for dropout risk jobs and reports over a directory of Parquet tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from almoner.risk import features, metrics, models, reports, scores
from almoner.risk.backtest import backtest
from almoner.risk.features import LABEL, SPLIT
from almoner.risk.holdout import TRAIN, stratified_split
from almoner.risk.scaling import Scaling
from almoner.risk.scores import RUN_ID
from almoner.session import run_in_parallel
from almoner.settings import BACKTEST_CUTOFFS
from almoner.sources.scratch import materialize, new_scratch_path, temporary_folder
from almoner.staging.tables import Staging
from almoner.warehouse.load import load_tables
from almoner.warehouse.model import DIM_STUDENT
from almoner.warehouse.star import StagedStar, StoredStarSchema
from almoner.warehouse.tables import Warehouse


def student_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 dropout features for every student, with defaults for missing values."""
    return features.build_scoring_set(_read_students(spark, data_dir))


def student_risk_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and dropout label for every student with an outcome, including those still enrolled."""
    return features.build_labelled_set(_read_students(spark, data_dir))


def student_risk_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and dropout label for students who dropped out or graduated."""
    return features.build_training_set(_read_students(spark, data_dir))


def label_balance_and_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the class balance of the dropout label and the coverage of the training set."""
    return features.label_balance_and_coverage(_read_students(spark, data_dir))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign resolved students to the train or test split, holding out 25% of each class."""
    star = StagedStar.from_folder(spark, data_dir)
    resolved_df = star.with_student_id(star.outcomes().where(features.is_resolved()))
    return stratified_split(resolved_df.select("student_id", LABEL))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every student's features to z-scores, using statistics from the training set only."""
    students = _read_students(spark, data_dir)
    df = materialize(
        students.select("student_id", *features.feature_columns(), "outcome_status")
    )
    return Scaling.fit(df.where(features.is_resolved()).drop("outcome_status")).apply(
        df.drop("outcome_status")
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's dropout odds ratio from a logistic model fitted on all resolved students."""
    with temporary_folder(spark, "training") as folder:
        model = models.fit_logistic(
            materialize(student_risk_training(spark, data_dir), folder)
        )
    return models.odds_ratios(spark, model)


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on the train split and predict each resolved student's dropout probability."""
    return _fit_and_predict(student_risk_training(spark, data_dir), models.fit_logistic)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the train split and predict each resolved student's dropout probability."""
    return _fit_and_predict(
        student_risk_training(spark, data_dir), models.fit_boosted_trees
    )


def select_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both classifiers on the same holdout and flag the one with the higher AUC."""
    with temporary_folder(spark, "split") as folder:
        return models.select_model(
            stratified_split(student_risk_training(spark, data_dir), folder=folder)
        ).comparison


def train_on_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both classifiers with three extra enrollment features, save them, and score with the reloaded models."""
    feature_exprs = [
        *features.feature_columns(),
        *features.attribute_feature_columns(*features.ENROLLMENT_ATTRIBUTES),
    ]
    label = when(features.is_resolved(), col(LABEL)).alias(LABEL)
    students = materialize(
        _read_students(spark, data_dir).select("student_id", *feature_exprs, label)
    )
    split_df = stratified_split(students.dropna(subset=LABEL))
    train_df = split_df.where(col(SPLIT) == TRAIN)
    fit_fns = {
        "logistic_probability": models.fit_logistic,
        "boosted_probability": models.fit_boosted_trees,
    }
    scored_df = split_df.unionByName(
        students.where(isnull(LABEL)), allowMissingColumns=True
    )
    for column, model in zip(
        fit_fns,
        run_in_parallel(spark, (partial(fit, train_df) for fit in fit_fns.values())),
    ):
        model.save(model_path := new_scratch_path(spark, "model"))
        scored_df = (
            models.RiskModel.load(model_path)
            .predict(scored_df)
            .withColumnRenamed(metrics.PROBABILITY, column)
        )
    return scored_df.select("student_id", LABEL, SPLIT, *fit_fns)


def backtest_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model at three past cutoffs against the eventual outcomes of students enrolled at each."""
    return backtest(Staging.from_folder(spark, data_dir), BACKTEST_CUTOFFS)


def append_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate historical runs, append the valid ones to a new warehouse, and return its score history."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.log.run("append_risk_scores") as run:
        load_tables(warehouse, Staging.from_folder(spark, data_dir), run, [DIM_STUDENT])
        scores.append_runs(warehouse, scores.read_model_output(spark, data_dir), run)
    return (
        StoredStarSchema(warehouse)
        .with_student_id(scores.read_score_history(warehouse))
        .select(
            RUN_ID,
            "student_id",
            "model_version",
            "model_algorithm",
            "scored_at_utc",
            "predicted_probability",
            "predicted_class",
            "risk_tier",
        )
    )


def student_risk_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's scores with each student's program and actual outcome."""
    return reports.student_risk_latest(
        StagedStar.from_folder(spark, data_dir),
        _read_historical_scores(spark, data_dir),
    )


def at_risk_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each program's enrolled high-risk students by priority for adviser outreach."""
    return reports.at_risk_outreach_list(
        StagedStar.from_folder(spark, data_dir),
        _read_historical_scores(spark, data_dir),
    )


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student count and observed dropout rate per run and risk tier."""
    return reports.risk_tier_distribution(
        StagedStar.from_folder(spark, data_dir),
        _read_historical_scores(spark, data_dir),
    )


def compare_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk tier transitions between the last two runs."""
    return reports.compare_scoring_runs(_read_historical_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each historical run."""
    return metrics.classification_metrics(
        _read_resolved_scores(spark, data_dir), RUN_ID
    )


def risk_metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fairness metrics for the latest run by student gender, origin, need and funding."""
    return reports.risk_metrics_by_group(
        StagedStar.from_folder(spark, data_dir),
        _read_historical_scores(spark, data_dir),
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed dropout rates for each historical run."""
    return metrics.calibration(_read_resolved_scores(spark, data_dir), RUN_ID)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each historical run."""
    return metrics.roc_auc(_read_resolved_scores(spark, data_dir), RUN_ID)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each historical run from quantile sketches."""
    return metrics.approx_roc_auc(_read_resolved_scores(spark, data_dir), RUN_ID)


def _read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return StagedStar.from_folder(spark, data_dir).students()


def _fit_and_predict(
    training: DataFrame, fit: Callable[[DataFrame], models.RiskModel]
) -> DataFrame:
    split_df = stratified_split(training)
    model = fit(split_df.where(col(SPLIT) == TRAIN))
    return model.predict(split_df).select(
        "student_id", LABEL, SPLIT, metrics.PROBABILITY
    )


def _read_historical_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and classify model output for joining to a ``StagedStar``, where ``student_key`` is the student ID."""
    return scores.classify_scores(
        scores.read_model_output(spark, data_dir)
    ).withColumnRenamed("student_id", "student_key")


def _read_resolved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resolved_scores(
        StagedStar.from_folder(spark, data_dir),
        _read_historical_scores(spark, data_dir),
    )
