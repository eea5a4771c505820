"""Tests for the holdout split, models (against an exact solver and on holdout data), metrics and score history."""

import random
from decimal import Decimal

import numpy
import pandas
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, expr, lit, sha2

from almoner.operators.constraints import ConstraintError
from almoner.plans.dropout_risk import train_and_score
from almoner.risk import metrics, models, queries, scores
from almoner.risk.features import FEATURES, LABEL
from almoner.risk.holdout import stratified_split
from almoner.risk.sql import (
    STUDENT_RISK_FEATURES_SQL,
    STUDENT_RISK_LABELLED_SQL,
    STUDENT_RISK_TRAINING_SQL,
)
from almoner.sources.scratch import materialize
from almoner.sources.tables import create_literal_df
from almoner.staging.tables import Staging
from almoner.streaming.queries import stream_score_students
from almoner.warehouse import model
from almoner.warehouse.load import load_tables
from almoner.warehouse.star import StoredStarSchema
from tests.compare import fetch_sql_rows, to_sorted_tuples
from tests.effort import measured
from tests.made_up import utc

STUDENT_TABLES = [
    model.DIM_STUDENT,
    model.FACT_STUDENT_TERM,
    model.FACT_STUDENT_OUTCOME,
]


class ExactLogisticRegression:
    """Reference L2-regularised logistic regression, fitted with Newton's method."""

    def __init__(self, training_pdf: pandas.DataFrame):
        values = training_pdf[list(FEATURES)].astype(float)
        self.mean = values.mean()
        self.deviation = values.std(ddof=0).where(values.nunique() > 1, 1.0)
        design = self._design(training_pdf)
        penalty = numpy.diag([1.0] * len(FEATURES) + [0.0])
        self.weights = numpy.zeros(len(FEATURES) + 1)
        for _ in range(30):
            predicted = self.predict(training_pdf)
            gradient = (
                design.T @ (predicted - training_pdf[LABEL].to_numpy())
                + penalty @ self.weights
            )
            self.weights -= numpy.linalg.solve(
                (design.T * (predicted * (1 - predicted))) @ design + penalty, gradient
            )

    def _design(self, pdf: pandas.DataFrame) -> numpy.ndarray:
        return (
            ((pdf[list(FEATURES)].astype(float) - self.mean) / self.deviation)
            .assign(one=1.0)
            .to_numpy()
        )

    def predict(self, pdf: pandas.DataFrame) -> numpy.ndarray:
        return (1 + numpy.tanh(self._design(pdf) @ self.weights / 2)) / 2


def pairwise_auc(labels, probabilities) -> float:
    labels = numpy.asarray(labels)
    probabilities = numpy.asarray(probabilities, dtype=float)
    margins = probabilities[labels == 1][:, None] - probabilities[labels == 0][None, :]
    return (numpy.sign(margins).mean() + 1) / 2


def query_to_pandas(
    data_dir: str, sql: str = STUDENT_RISK_TRAINING_SQL
) -> pandas.DataFrame:
    return pandas.DataFrame(fetch_sql_rows(data_dir, sql))


def test_holdout_is_a_quarter_of_each_class_and_independent_of_id_order(
    spark, medium_dir
):
    split_pdf = (
        queries.stratified_holdout(spark, medium_dir)
        .toPandas()
        .sort_values("student_id")
    )
    assert (
        len(split_pdf)
        == len(split_pdf.merge(query_to_pandas(medium_dir)))
        == len(query_to_pandas(medium_dir))
    )
    is_test = split_pdf["split"] == "test"
    assert all(
        abs(mask.sum() - len(mask) / 4) <= 0.5
        for _, mask in is_test.groupby(split_pdf[LABEL])
    )
    assert all(
        0.2 < half.mean() < 0.3 for half in numpy.array_split(is_test.to_numpy(), 2)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_holdout_depends_on_seed_but_not_partitioning(spark):
    students_df = spark.range(200).selectExpr(
        "CAST(id AS string) AS student_id", f"CAST(id < 30 AS int) AS {LABEL}"
    )
    baseline = to_sorted_tuples(stratified_split(students_df))
    assert baseline == to_sorted_tuples(
        stratified_split(
            students_df.repartition(7).sortWithinPartitions(desc("student_id"))
        )
    )
    assert baseline != to_sorted_tuples(stratified_split(students_df, seed=1))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_odds_ratios_match_exact_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = dict(
        zip(
            [*FEATURES, "intercept"],
            numpy.exp(ExactLogisticRegression(query_to_pandas(data_dir)).weights),
        )
    )
    assert dict(
        to_sorted_tuples(queries.logistic_odds_ratios(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-6)


def test_duplicate_feature_rows_all_count_and_constant_feature_has_no_effect(
    spark, tables
):
    samples = (
        [("1", "Dropout")] * 9
        + [("1", "Graduate")] * 3
        + [("0", "Dropout")] * 4
        + [("0", "Graduate")] * 20
    )
    students = [
        {"student_id": str(i), "debtor": debtor, "target": target, "gdp": "0.1"}
        for i, (debtor, target) in enumerate(samples)
    ]
    data_dir = tables(student_raw=students)
    odds_ratios = dict(to_sorted_tuples(queries.logistic_odds_ratios(spark, data_dir)))
    assert odds_ratios == pytest.approx(
        dict(
            zip(
                [*FEATURES, "intercept"],
                numpy.exp(ExactLogisticRegression(query_to_pandas(data_dir)).weights),
            )
        )
    )
    assert odds_ratios["gdp"] == 1


def test_logistic_model_matches_exact_solver_fitted_on_train_split(spark, medium_dir):
    predictions_pdf = (
        queries.fit_logistic_model(spark, medium_dir)
        .toPandas()
        .merge(query_to_pandas(medium_dir))
    )
    reference_model = ExactLogisticRegression(
        predictions_pdf[predictions_pdf["split"] == "train"]
    )
    assert predictions_pdf["probability"].to_numpy() == pytest.approx(
        reference_model.predict(predictions_pdf), rel=1e-5
    )


def test_boosted_trees_generalise_to_holdout(spark, medium_dir):
    training_pdf = query_to_pandas(medium_dir)
    predictions_pdf = (
        queries.fit_boosted_trees(spark, medium_dir).toPandas().merge(training_pdf)
    )
    assert (
        len(predictions_pdf) == len(training_pdf)
        and predictions_pdf["probability"].between(0, 1).all()
    )
    test_pdf = predictions_pdf[predictions_pdf["split"] == "test"]
    baseline_auc = pairwise_auc(
        test_pdf[LABEL], ExactLogisticRegression(training_pdf).predict(test_pdf)
    )
    assert pairwise_auc(test_pdf[LABEL], test_pdf["probability"]) > baseline_auc - 0.05
    assert test_pdf["probability"].mean() == pytest.approx(
        test_pdf[LABEL].mean(), abs=0.05
    )


def test_selects_boosted_trees_for_nonlinear_pattern(spark, tables, tmp_path):
    students = [
        {
            "student_id": str(i),
            "age_at_enrollment": str(age),
            "target": "Graduate" if 25 < age < 40 else "Dropout",
        }
        for i in range(240)
        for age in [18 + i % 30]
    ]
    split_df = stratified_split(
        queries.student_risk_training(spark, tables(student_raw=students))
    )
    selection = models.select_model(split_df, trees=3)
    assert to_sorted_tuples(
        selection.comparison.selectExpr(
            "model_algorithm", "selected", "tp + fn", "tn + fp"
        )
    ) == [
        ("gradient_boosting", True, 32, 28),
        ("logistic_regression", False, 32, 28),
    ]
    selection.model.save(str(tmp_path / "model"))
    loaded_model = models.RiskModel.load(str(tmp_path / "model"))
    assert to_sorted_tuples(loaded_model.predict(split_df)) == to_sorted_tuples(
        selection.model.predict(split_df)
    )


def test_model_selection_shuffles_students_once_and_matches_standalone_fit(spark):
    # The synthetic ids are long and compress poorly, so they dominate the shuffle size.
    row_count, id_bytes = 16_000, 1_024
    long_id = concat(
        *(
            sha2(concat(col("id").cast("string"), lit(f"/{salt}")), 512)
            for salt in range(8)
        )
    )
    label_expr = f"int(id BETWEEN 5000 AND 11000) AS {LABEL}"
    column_exprs = [
        "id / 7 AS gdp",
        label_expr,
        "if(id % 4 = 0, 'test', 'train') AS split",
    ]
    split_df = materialize(
        spark.range(0, row_count, 1, 2).select(
            long_id.alias("student_id"), *map(expr, column_exprs)
        )
    )
    with measured(spark) as job_metrics:
        selected_model = models.select_model(split_df, trees=3).model
    assert job_metrics.shuffled_bytes < row_count * id_bytes
    standalone_model = models.fit_boosted_trees(
        split_df.where("split = 'train'"), trees=3
    )
    expected = dict(
        to_sorted_tuples(standalone_model.predict(split_df), "gdp", "probability")
    )
    assert dict(
        to_sorted_tuples(selected_model.predict(split_df), "gdp", "probability")
    ) == pytest.approx(expected, abs=1e-12)


def test_boosted_trees_are_independent_of_parallelism_and_input_order(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 5_000)
    # Use enough rows that MLlib computes the feature bins from a sample.
    replicated_df = queries.student_risk_training(spark, medium_dir).withColumn(
        "copy", explode(lit([1, 2, 3, 4]))
    )
    training_df = materialize(
        replicated_df.withColumn(
            "gdp", col("gdp") + col(LABEL) + F.hash("student_id", "copy") / 2**31
        )
    )

    def fit_and_predict(parallelism: int) -> list[float]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        fitted_model = models.fit_boosted_trees(
            training_df.repartition(parallelism), trees=4
        )
        return [
            row[-1]
            for row in to_sorted_tuples(
                fitted_model.predict(training_df), "student_id", "copy", "probability"
            )
        ]

    assert fit_and_predict(2) == pytest.approx(fit_and_predict(7), abs=1e-12)


def test_extra_feature_is_learned_and_resolved_by_name_after_loading(spark, tmp_path):
    training_df = spark.range(200).selectExpr(
        "string(id) AS student_id", "id % 7 AS gdp", "id % 2 AS `late fee`"
    )
    training_df = training_df.withColumn(LABEL, col("late fee"))
    for fitted_model in (
        models.fit_logistic(training_df),
        models.fit_boosted_trees(training_df, trees=2),
    ):
        fitted_model.save(str(tmp_path / fitted_model.algorithm))
        loaded_model = models.RiskModel.load(str(tmp_path / fitted_model.algorithm))
        assert loaded_model.features == ["gdp", "late fee"]
        scored_df = loaded_model.predict(training_df.select(training_df.columns[::-1]))
        assert all(round(row.probability) == row[LABEL] for row in scored_df.collect())
        with pytest.raises(ValueError, match="lack the features late fee"):
            loaded_model.predict(training_df.drop("late fee"))


def test_backtest_trains_only_on_data_loaded_before_cutoff(
    spark, medium_dir, tables, empty_dir
):
    outcomes_pdf = query_to_pandas(medium_dir)[["student_id", LABEL]]
    for row in queries.backtest_dropout_model(spark, medium_dir).collect():
        snapshot_dir = tables(
            student_raw=fetch_sql_rows(
                medium_dir,
                f"FROM student_raw WHERE loaded_at_utc < '{row.cutoff_date}'",
            )
        )
        training_pdf = query_to_pandas(snapshot_dir)
        labelled_pdf = query_to_pandas(snapshot_dir, STUDENT_RISK_LABELLED_SQL)
        enrolled_pdf = labelled_pdf[
            ~labelled_pdf["student_id"].isin(training_pdf["student_id"])
        ].drop(columns=LABEL)
        resolved_pdf = enrolled_pdf.merge(outcomes_pdf)
        labels = resolved_pdf[LABEL]
        predicted = ExactLogisticRegression(training_pdf).predict(resolved_pdf)
        expected_metrics = (
            predicted.mean(),
            ((predicted - labels) ** 2).mean(),
            pairwise_auc(labels, predicted),
        )
        assert row[1:] == pytest.approx(
            (
                len(training_pdf),
                len(enrolled_pdf),
                labels.sum(),
                (1 - labels).sum(),
                *expected_metrics,
            )
        )
    assert {
        row[1:] for row in queries.backtest_dropout_model(spark, empty_dir).collect()
    } == {(0,) * 4 + (None,) * 3}


def test_scoring_job_appends_one_score_per_student_and_logs_steps(
    spark, warehouse, medium_dir
):
    with warehouse.log.run("load") as run:
        load_tables(
            warehouse, Staging.from_folder(spark, medium_dir), run, STUDENT_TABLES
        )
        scores.append_runs(warehouse, scores.read_model_output(spark, medium_dir), run)
    initial_count = scores.read_score_history(warehouse).count()
    with warehouse.log.run("train") as run:
        selection = train_and_score(warehouse, run, trees=5)

    history_pdf = (
        StoredStarSchema(warehouse)
        .with_student_id(scores.read_score_history(warehouse))
        .toPandas()
    )
    scored_pdf = history_pdf[history_pdf["model_run_id"] == run.batch_id]
    assert sorted(scored_pdf["student_id"]) == sorted(
        query_to_pandas(medium_dir, STUDENT_RISK_FEATURES_SQL)["student_id"]
    )
    assert (
        len(history_pdf) - len(scored_pdf) == initial_count > 0
        and history_pdf["risk_score_key"].is_unique
    )
    resolved_pdf = scored_pdf.merge(query_to_pandas(medium_dir))
    baseline_auc = pairwise_auc(
        resolved_pdf[LABEL], ExactLogisticRegression(resolved_pdf).predict(resolved_pdf)
    )
    assert (
        pairwise_auc(resolved_pdf[LABEL], resolved_pdf["predicted_probability"])
        > baseline_auc - 0.03
    )

    log_rows = (
        warehouse.log.read()
        .where("job_name = 'train'")
        .orderBy("run_log_key")
        .collect()
    )
    expected_steps = [
        "load_training",
        "load_scoring",
        "train_models",
        "score_students",
        "write_scores",
        "job_finished",
    ]
    assert [row.step_name for row in log_rows] == expected_steps
    assert (
        log_rows[2].error_message
        == f"selected {selection.model.algorithm} AUC={selection.auc:.3f}"
    )


def test_single_class_training_logs_failure_and_writes_no_scores(warehouse, staged):
    staging = staged(
        student_raw=[
            {"student_id": student_id, "target": "Dropout"} for student_id in "abcd"
        ]
    )
    with pytest.raises(models.TrainingError), warehouse.log.run("train") as run:
        load_tables(warehouse, staging, run, STUDENT_TABLES)
        train_and_score(warehouse, run)
    assert scores.read_score_history(warehouse).count() == 0
    failed_steps = to_sorted_tuples(
        warehouse.log.read().where("run_status = 'Failed'"), "step_name"
    )
    assert failed_steps == [("job_failure",), ("train_models",)]


def test_model_runs_are_validated_logged_and_appended_idempotently(
    spark, warehouse, staged
):
    def make_model_output(*rows):
        output_rows = [
            (student_id, run_id, "v1", "any", utc(2025, 1, 1), Decimal(probability))
            for run_id, student_id, probability in rows
        ]
        return create_literal_df(spark, output_rows, scores.MODEL_OUTPUT_COLUMNS)

    with warehouse.log.run("append") as run:
        load_tables(
            warehouse,
            staged(student_raw=[{"student_id": "S"}]),
            run,
            [model.DIM_STUDENT],
        )
        scores.append_runs(
            warehouse,
            make_model_output(
                ("good", "S", "0.59996"), ("bad", "S", "1"), ("bad", "X", "1")
            ),
            run,
        )
        scores.append_runs(
            warehouse,
            make_model_output(("good", "S", "0.59996"), ("next", "S", "0.6")),
            run,
        )
    duplicates_df = make_model_output(
        ("twice", "S", "0.1"), ("twice", "S", "0.2")
    ).withColumn("student_key", lit(1))
    with pytest.raises(ConstraintError, match="one_score_per_student"):
        scores.append_scores(warehouse, duplicates_df)
    assert to_sorted_tuples(
        scores.read_score_history(warehouse),
        "model_run_id",
        "predicted_probability",
        "risk_tier",
    ) == [
        ("good", Decimal("0.6000"), "Medium"),
        ("next", Decimal("0.6000"), "High"),
    ]
    failed_steps = to_sorted_tuples(
        warehouse.log.read().where("run_status = 'Failed'"),
        "step_name",
        "error_message",
    )
    message_prefix = f"All keys are in refused_keys under {run.batch_id}."
    assert failed_steps == [
        ("append_scores bad", f"{message_prefix} student_id_fk: X (1 rows)")
    ]


def test_exact_and_approximate_auc_match_pairwise_auc(spark):
    rng = random.Random(2)
    samplers = {
        "spread": lambda label: rng.betavariate(2 + label, 3),
        "tied": lambda label: rng.choice([0.2, 0.5, 0.5, 0.5 + label / 4]),
        "bunched": lambda label: 0.5 + rng.gauss(label, 1) * 1e-9,
    }
    labels = [int(rng.random() < 0.3) for _ in range(5_000)]
    scores_by_run = {
        name: [sampler(label) for label in labels] for name, sampler in samplers.items()
    }
    rows = [
        (name, *pair)
        for name, values in scores_by_run.items()
        for pair in zip(labels, values)
    ] + [("one class", 1, 0.5)]
    scored_df = create_literal_df(
        spark, rows, {"run": "string", LABEL: "int", "probability": "double"}
    )
    expected = {
        name: pairwise_auc(labels, values) for name, values in scores_by_run.items()
    } | {"one class": None}
    assert dict(
        to_sorted_tuples(metrics.roc_auc(scored_df, "run"), "run", "auc")
    ) == pytest.approx(expected, abs=1e-12)
    estimates_df = metrics.approx_roc_auc(scored_df, "run").select(
        "run", col("auc_estimate").cast("double")
    )
    assert dict(to_sorted_tuples(estimates_df)) == pytest.approx(expected, abs=0.002)


def test_stream_scores_each_row_independently(spark, small_dir, tables):
    rows = fetch_sql_rows(
        small_dir,
        "SELECT * REPLACE (student_id || load_batch_id AS student_id) FROM student_raw",
    )
    features_pdf = query_to_pandas(tables(student_raw=rows), STUDENT_RISK_FEATURES_SQL)
    expected = dict(
        zip(
            features_pdf["student_id"],
            ExactLogisticRegression(query_to_pandas(small_dir)).predict(features_pdf),
        )
    )
    scored_rows = stream_score_students(spark, small_dir).collect()
    assert len(scored_rows) == len(rows)
    assert {
        row.student_id + row.load_batch_id: row.probability for row in scored_rows
    } == pytest.approx(expected, rel=1e-5)
    expected_tiers = [
        (
            "High"
            if row.probability >= 0.6
            else "Medium" if row.probability >= 0.3 else "Low"
        )
        for row in scored_rows
    ]
    assert [row.risk_tier for row in scored_rows] == expected_tiers
