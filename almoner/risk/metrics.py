"""Per-group classification metrics, computed from a ``probability`` column and the true label.

The metrics are plain aggregations, so any number of models or runs can be evaluated in one pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from almoner.functions.numbers import indicator, ratio_or_zero
from almoner.risk.features import LABEL

PROBABILITY = "probability"

# Inclusive probability thresholds for predicting dropout and assigning risk tiers.
DROPOUT_THRESHOLD = 0.5
MEDIUM_RISK_FROM, HIGH_RISK_FROM = 0.30, 0.60
LOW, MEDIUM, HIGH = "Low", "Medium", "High"

# Probability bucket resolutions for counting AUC pairs, from fine to coarse. The last level is a single bucket.
_BUCKETS_PER_UNIT = (10_000, 0)

# Number of quantiles per class for the approximate AUC, and the inverse of their relative rank error.
_QUANTILES, _QUANTILE_ACCURACY = 1_000, 5_000


def predicted_class() -> Column:
    return indicator(col(PROBABILITY) >= DROPOUT_THRESHOLD)


def risk_tier(probability_col: str = PROBABILITY) -> Column:
    """Map an unrounded probability to its risk tier, preserving nulls."""
    value = col(probability_col)
    return (
        when(value >= HIGH_RISK_FROM, HIGH)
        .when(value >= MEDIUM_RISK_FROM, MEDIUM)
        .when(value.isNotNull(), LOW)
    )


def classification_metrics(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, and dropout precision, recall and F1. Undefined metrics are 0."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    confusion_matrix = scored_df.groupBy(group_col).agg(
        *(
            count_if((col(LABEL) == actual) & (predicted_class() == predicted)).alias(
                cell
            )
            for cell, (actual, predicted) in cells.items()
        )
    )
    tn, fp, fn, tp = map(col, cells)
    return confusion_matrix.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(tp * 2, tp * 2 + fp + fn),
        }
    )


def calibration(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compare the mean predicted probability with the observed dropout rate in ten equal-width bins.

    The fixed risk tier thresholds are only meaningful if the model is calibrated. ``band`` 0 covers probabilities below
    0.1, and ``band`` 9 covers 0.9 and above.
    """
    band = least(greatest(floor(col(PROBABILITY) * 10), lit(0)), lit(9)).cast("int")
    return scored_df.groupBy(group_col, band.alias("band")).agg(
        count("*").alias("students"),
        (F.sum(PROBABILITY).cast("double") / count("*")).alias("mean_probability"),
        avg(LABEL).alias("dropout_share"),
    )


def roc_auc(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``dropouts`` and ``graduates`` counts and the exact ``auc``, which is null if either class is empty.

    AUC is the fraction of dropout-graduate pairs in which the dropout scores higher, with ties counting as half. To
    avoid a cross join or a full sort of each group, rows are counted per probability and rolled up into progressively
    coarser buckets. Each level adds the concordant pairs (``wins``) between a sub-bucket's dropouts and the graduates
    in lower sub-buckets of the same bucket.
    """
    buckets = scored_df.groupBy(group_col, col(PROBABILITY).alias("lowest")).agg(
        count_if(col(LABEL) == 1).alias("dropouts"),
        count_if(col(LABEL) == 0).alias("graduates"),
    )
    dropouts = col("dropouts").cast("double")
    graduates = col("graduates")
    buckets = buckets.withColumn("wins", dropouts * graduates / 2)
    graduates_below = (
        F.sum(graduates).over(Window.partitionBy(group_col, "range").orderBy("lowest"))
        - graduates
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("dropouts", "graduates", "wins")]
    for buckets_per_unit in _BUCKETS_PER_UNIT:
        buckets = (
            buckets.withColumn(
                "range", floor(col("lowest").cast("double") * buckets_per_unit)
            )
            .withColumn("wins", col("wins") + dropouts * graduates_below)
            .groupBy(group_col, "range")
            .agg(F.min("lowest").alias("lowest"), *sum_exprs)
        )
    return buckets.select(
        group_col,
        "dropouts",
        "graduates",
        try_divide("wins", dropouts * graduates).alias("auc"),
    )


def approx_roc_auc(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the ``resolved`` row count and an ``auc_estimate`` within 0.002, in one pass that shuffles only sketches.

    Each class is summarized by evenly spaced quantiles, and the estimate is the exact AUC of those quantiles. Unlike
    fixed bins, quantiles keep the error bounded even when the probabilities are skewed or tied.
    """
    midpoints = expr(
        f"array({', '.join(f'{(index + 0.5) / _QUANTILES}D' for index in range(_QUANTILES))})"
    )
    sketches = scored_df.groupBy(group_col, LABEL).agg(
        count("*").alias("rows"),
        percentile_approx(
            col(PROBABILITY).cast("double"), midpoints, _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    group_with_count = struct(
        group_col, F.sum("rows").over(Window.partitionBy(group_col)).alias("resolved")
    )
    quantiles_df = sketches.withColumn("sized_group", group_with_count).withColumn(
        PROBABILITY, explode("quantiles")
    )
    return roc_auc(quantiles_df, "sized_group").select(
        "sized_group.*", col("auc").cast("decimal(5,4)").alias("auc_estimate")
    )
