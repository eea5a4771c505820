"""Reports on scoring runs. ``scores`` holds classified scores whose ``student_key`` references the given star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from almoner.functions.numbers import percentage
from almoner.operators.lookup import lookup
from almoner.operators.newest import get_latest_batch
from almoner.operators.numbering import rank_within_group
from almoner.risk.features import LABEL, is_resolved
from almoner.risk.metrics import HIGH, PROBABILITY, classification_metrics, risk_tier
from almoner.risk.scores import RUN_ID
from almoner.warehouse.model import ENROLLED, UNKNOWN_NAME
from almoner.warehouse.star import StarSchema

AUDITED_ATTRIBUTES = (
    "gender",
    "is_international",
    "is_displaced",
    "has_special_needs",
    "is_scholarship_holder",
)


def with_label(star: StarSchema, scores: DataFrame) -> DataFrame:
    """Add the ground-truth label to each score. The label is null unless the student's outcome is resolved."""
    labels = star.outcomes().where(is_resolved()).select("student_key", LABEL)
    return lookup(scores, labels, "student_key")


def resolved_scores(star: StarSchema, scores: DataFrame) -> DataFrame:
    """Return the labelled scores of students with a final outcome."""
    return with_label(star, scores).where(isnotnull(LABEL))


def student_risk_latest(star: StarSchema, scores: DataFrame) -> DataFrame:
    """Return each student's score from the latest run, with their program and actual outcome.

    Students not scored in that run are excluded; there is no fallback to older runs.
    """
    students = star.students().select(
        "student_key", "student_id", "program_key", "outcome_status", LABEL
    )
    scored_students = lookup(
        _get_latest_run(scores), students, "student_key", profile=scores, how="inner"
    )
    return star.with_program_name(scored_students).select(
        "student_id",
        when(isnotnull("outcome_status"), col("program_name")).alias("program_name"),
        col("predicted_probability").alias("dropout_probability"),
        "risk_tier",
        col("predicted_class").alias("predicted_dropout"),
        col(LABEL).alias("actual_dropout"),
        col("outcome_status").alias("actual_outcome"),
        col("batch_time").alias("score_generated_at"),
        "model_version",
    )


def at_risk_outreach_list(star: StarSchema, scores: DataFrame) -> DataFrame:
    """Return all enrolled students rated high risk in the latest run, ranked within their program."""
    enrolled = (
        star.outcomes()
        .where(col("outcome_status") == ENROLLED)
        .select("student_key", "program_key")
    )
    at_risk = (
        _get_latest_run(scores)
        .where(col("risk_tier") == HIGH)
        .select("student_key", PROBABILITY)
    )
    outreach = lookup(at_risk, enrolled, "student_key", profile=scores, how="inner")
    outreach = star.with_student_id(star.with_program_name(outreach)).select(
        "student_id", "program_name", PROBABILITY
    )
    return rank_within_group(
        outreach, "program_name", [desc(PROBABILITY), asc("student_id")]
    )


def risk_tier_distribution(star: StarSchema, scores: DataFrame) -> DataFrame:
    """Count students per run and risk tier, with the dropout rate among those who have a final outcome."""
    resolved_count = count(LABEL)
    dropout_count = count_if(col(LABEL) == 1)
    return (
        with_label(star, scores)
        .groupBy(RUN_ID, "risk_tier")
        .agg(
            count("*").alias("students"),
            resolved_count.alias("resolved"),
            dropout_count.alias("dropouts"),
            percentage(dropout_count, resolved_count).alias("dropout_rate_pct"),
        )
    )


def risk_metrics_by_group(
    star: StarSchema, scores: DataFrame, attributes: Sequence[str] = AUDITED_ATTRIBUTES
) -> DataFrame:
    """Compute the latest run's classification metrics per attribute value, grouping nulls as ``Unknown``.

    Lower recall for a group means that its dropouts are flagged to advisers less often.
    """
    students = (
        star.students().where(is_resolved()).select("student_key", LABEL, *attributes)
    )
    scored_students = lookup(
        _get_latest_run(scores), students, "student_key", profile=scores, how="inner"
    )
    values = {
        attr: coalesce(col(attr).cast("string"), lit(UNKNOWN_NAME))
        for attr in attributes
    }
    groups = (
        struct(lit(attr).alias("trait"), value.alias("trait_value"))
        for attr, value in values.items()
    )
    metrics = classification_metrics(
        scored_students.withColumn("group", explode(array(*groups))), "group"
    )
    return metrics.select("group.*", *metrics.columns[1:])


def compare_scoring_runs(scores: DataFrame) -> DataFrame:
    """Summarize tier transitions from the previous run to the latest. Students missing from a run are ``Unscored``."""
    latest_first = [desc("finished_at"), desc(RUN_ID)]
    last_two_runs = (
        scores.groupBy(RUN_ID)
        .agg(F.max("scored_at_utc").alias("finished_at"))
        .orderBy(latest_first)
        .limit(2)
    )
    ranked_runs = last_two_runs.select(
        RUN_ID, row_number().over(Window.orderBy(latest_first)).alias("age")
    )
    run_ranks = {"previous": 2, "latest": 1}
    per_student = (
        scores.join(broadcast(ranked_runs), RUN_ID)
        .groupBy("student_key")
        .agg(
            *(
                F.max(when(col("age") == rank, col(PROBABILITY))).alias(run)
                for run, rank in run_ranks.items()
            )
        )
    )
    tiers = (
        coalesce(risk_tier(run), lit("Unscored")).alias(f"{run}_tier")
        for run in run_ranks
    )
    total_change = F.sum(col("latest") - col("previous")).cast("double")
    return per_student.groupBy(*tiers).agg(
        count("*").alias("students"), (total_change / count("*")).alias("mean_change")
    )


def _get_latest_run(scores: DataFrame) -> DataFrame:
    return get_latest_batch(scores, RUN_ID, "scored_at_utc")
