"""MLlib training and model selection for the two dropout classifiers."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, lit

from almoner.operators.reshape import union_all
from almoner.risk.features import LABEL, SPLIT, feature_names
from almoner.risk.holdout import SEED, TEST, TRAIN
from almoner.risk.metrics import PROBABILITY, classification_metrics, roc_auc
from almoner.risk.scaling import Scaling
from almoner.session import run_in_parallel
from almoner.sources.scratch import materialize, get_scratch_root, temporary_folder
from almoner.sources.tables import create_literal_df

LOGISTIC_REGRESSION = "logistic_regression"
GRADIENT_BOOSTING = "gradient_boosting"

MAX_ITERATIONS = 1_000
TREES, TREE_DEPTH, LEARNING_RATE = 200, 3, 0.1

# Training makes hundreds of passes, so partitions must be large enough to amortize task overhead.
ROWS_PER_PARTITION = 250_000

# Maximum partition count and minimum partition size for smaller datasets, where splitting still speeds up training.
_FEW_PARTITIONS, _FEW_ROWS = 4, 5_000

_SCALED_PREFIX = "_scaled_"
_ALGORITHM = "model_algorithm"
_COMPARISON_COLUMNS = (
    _ALGORITHM,
    "auc",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "tn",
    "fp",
    "fn",
    "tp",
)

# The training DataFrame and row count returned by ``_repartition_deterministically``.
_Layout = tuple[DataFrame, int]


class TrainingError(ValueError):
    """Raised when a model cannot be fitted on the training data."""


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier together with the order and scaling of its features."""

    fitted: PipelineModel

    @property
    def algorithm(self) -> str:
        return (
            LOGISTIC_REGRESSION
            if isinstance(self.fitted.stages[-1], LogisticRegressionModel)
            else GRADIENT_BOOSTING
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in training set column order."""
        return [
            name.removeprefix(_SCALED_PREFIX)
            for name in self.fitted.stages[-2].getInputCols()
        ]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the dropout ``probability`` to a batch or streaming DataFrame. Feature columns may be in any order."""
        if missing := [name for name in self.features if name not in rows.columns]:
            raise ValueError(
                f"The rows to score lack the features {', '.join(missing)}"
            )
        if self.algorithm == GRADIENT_BOOSTING:
            probability = vector_to_array("class_probabilities")[1]
            return self.fitted.transform(rows).select(
                *rows.columns, probability.alias(PROBABILITY)
            )
        # MLlib's transform serializes the training summary and its session, which fails once the session has observed
        # metrics, so compute the probability directly.
        scaler, assembler, lr_model = self.fitted.stages
        weights = lr_model.coefficients.toArray().tolist()
        terms = (
            col(name) * weight
            for name, weight in zip(assembler.getInputCols(), weights)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(lr_model.intercept))))
        return scaler.transform(rows).select(
            *rows.columns, probability.alias(PROBABILITY)
        )

    def save(self, folder: str) -> None:
        self.fitted.save(folder)

    @classmethod
    def load(cls, folder: str) -> "RiskModel":
        return cls(PipelineModel.load(folder))


@dataclass(frozen=True)
class Selection:
    """The selected model, its holdout AUC, and both models' holdout metrics."""

    model: RiskModel
    auc: float | None
    comparison: DataFrame


def fit_logistic(training: DataFrame, layout: _Layout | None = None) -> RiskModel:
    """Fit an L2-regularized logistic regression on standardized features.

    The objective is the summed log loss plus half the sum of squared coefficients. MLlib minimizes the mean loss, so
    ``regParam`` must be ``1 / row_count`` to reach the same optimum.
    """
    prep_tasks = [
        lambda: layout or _repartition_deterministically(training),
        partial(Scaling.fit, training),
    ]
    (partitioned_df, row_count), scaling = run_in_parallel(
        training.sparkSession, prep_tasks
    )
    feature_cols = feature_names(training)
    z_score_sql = ", ".join(
        f"{scaling.sql(name)} AS `{_SCALED_PREFIX}{name}`" for name in feature_cols
    )
    scaler = SQLTransformer(statement=f"SELECT *, {z_score_sql} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[_SCALED_PREFIX + name for name in feature_cols], outputCol="features"
    )
    classifier = LogisticRegression(
        labelCol=LABEL,
        probabilityCol="class_probabilities",
        regParam=1 / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-10,
    )
    lr_model = classifier.fit(assembler.transform(scaler.transform(partitioned_df)))
    return RiskModel(PipelineModel([scaler, assembler, lr_model]))


def fit_boosted_trees(
    training: DataFrame, trees: int = TREES, layout: _Layout | None = None
) -> RiskModel:
    """Fit gradient-boosted trees with log loss on the unscaled features."""
    partitioned_df, _ = layout or _repartition_deterministically(training)
    assembler = VectorAssembler(inputCols=feature_names(training), outputCol="features")
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=trees,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        seed=SEED,
    )
    # Each tree level runs a job that serializes the lineage, so checkpoint here. MLlib also does so as it adds trees.
    get_scratch_root(training.sparkSession)
    gbt_model = classifier.fit(
        assembler.transform(partitioned_df).select("features", LABEL).checkpoint()
    )
    return RiskModel(
        PipelineModel([assembler, gbt_model.setProbabilityCol("class_probabilities")])
    )


def select_model(split_df: DataFrame, trees: int = TREES) -> Selection:
    """Fit both classifiers on the train rows of a ``stratified_split`` and select the one with the higher test AUC.

    Ties go to logistic regression, which is more interpretable. The selected model is not refitted.
    """
    spark = split_df.sparkSession
    train_df, test_df = (split_df.where(col(SPLIT) == name) for name in (TRAIN, TEST))
    # Count, repartition and sort once for both fits. The checkpoint preserves partitioning and row order.
    partitioned_df, row_count = _repartition_deterministically(train_df)
    get_scratch_root(spark)
    feature_exprs = [
        col(f"`{name}`").cast("double").alias(name) for name in feature_names(train_df)
    ]
    layout = partitioned_df.select(*feature_exprs, LABEL).checkpoint(), row_count
    fit_tasks = [
        partial(fit_logistic, train_df, layout),
        partial(fit_boosted_trees, train_df, trees, layout),
    ]
    models = run_in_parallel(spark, fit_tasks)
    scored_df = union_all(
        model.predict(test_df).withColumn(_ALGORITHM, lit(model.algorithm))
        for model in models
    )
    with temporary_folder(spark, "holdout") as folder:
        scored_df = materialize(
            scored_df.select(_ALGORITHM, LABEL, PROBABILITY), folder
        )
        metrics = classification_metrics(scored_df, _ALGORITHM).join(
            roc_auc(scored_df, _ALGORITHM), _ALGORITHM
        )
        metrics = metrics.select(*_COMPARISON_COLUMNS)
        metrics_by_algorithm = {row[_ALGORITHM]: row for row in metrics.collect()}
    auc_by_algorithm = {
        algorithm: row.auc for algorithm, row in metrics_by_algorithm.items()
    }
    best_model = max(
        models, key=lambda model: auc_by_algorithm.get(model.algorithm) or 0.0
    )
    rows = [
        (*row, algorithm == best_model.algorithm)
        for algorithm, row in metrics_by_algorithm.items()
    ]
    comparison = create_literal_df(
        spark, rows, {**dict(metrics.dtypes), "selected": "boolean"}
    )
    return Selection(best_model, auc_by_algorithm.get(best_model.algorithm), comparison)


def odds_ratios(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return a logistic model's dropout odds ratio for a one-standard-deviation increase in each feature."""
    lr_model = model.fitted.stages[-1]
    terms = [
        *zip(model.features, lr_model.coefficients.toArray()),
        ("intercept", lr_model.intercept),
    ]
    rows = [(term, math.exp(coefficient)) for term, coefficient in terms]
    return create_literal_df(spark, rows, {"term": "string", "odds_ratio": "double"})


def _repartition_deterministically(training: DataFrame) -> tuple[DataFrame, int]:
    """Repartition and sort the training data by row content alone, and return it with its row count.

    MLlib samples each partition to bin the features, so the fitted trees could otherwise vary with cluster size.
    """
    row_count, dropout_count = training.agg(
        count("*"), count_if(col(LABEL) == 1)
    ).first()
    if not 0 < dropout_count < row_count:
        raise TrainingError(
            "A dropout model needs both dropouts and graduates to learn from"
        )
    # Exclude surrogate keys, as they depend on how the warehouse was loaded.
    partition_cols = [column for column in training.columns if column != "student_key"]
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_PARTITION),
        min(row_count // _FEW_ROWS, _FEW_PARTITIONS),
    )
    return (
        training.repartition(num_partitions, *partition_cols).sortWithinPartitions(
            partition_cols
        ),
        row_count,
    )
