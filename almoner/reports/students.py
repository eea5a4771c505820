"""Reports on student performance and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide, when

from almoner.functions.numbers import percentage
from almoner.staging.feeds import TERM_PREFIXES
from almoner.warehouse.conform import ECONOMIC_INDICATORS
from almoner.warehouse.star import StarSchema


def student_summary(star: StarSchema) -> DataFrame:
    """Return one wide row per student. The program comes from the outcome record and is null if there is none."""
    term_measures = ("units_enrolled", "units_approved", "units_grade", "approval_rate")
    return star.with_program_name(star.students()).select(
        "student_id",
        "gender",
        "age_at_enrollment",
        "marital_status",
        "nationality",
        "is_international",
        "is_scholarship_holder",
        "is_debtor",
        "tuition_fees_up_to_date",
        "attendance_type",
        when(isnotnull("outcome_status"), col("program_name")).alias("program_name"),
        "outcome_status",
        "is_dropout",
        *(
            prefix + measure
            for prefix in TERM_PREFIXES.values()
            for measure in term_measures
        ),
        (col("sem2_approval_rate") - col("sem1_approval_rate")).alias(
            "approval_rate_delta"
        ),
        *ECONOMIC_INDICATORS,
    )


def dropout_rate_by_program(star: StarSchema) -> DataFrame:
    """Compute the dropout rate for each known program. The denominator includes students who are still enrolled."""
    outcomes = star.with_program_name(star.outcomes().where(isnotnull("program_key")))
    return outcomes.groupBy("program_name").agg(
        count("*").alias("total_students"),
        F.sum("is_dropout").alias("dropout_count"),
        percentage(F.sum("is_dropout"), count("*")).alias("dropout_rate_pct"),
    )


def program_term_performance(star: StarSchema) -> DataFrame:
    """Compute unit totals, mean pass rate and mean grade per program and term."""
    units_enrolled = col("units_enrolled")
    return (
        star.with_program_name(star.terms())
        .groupBy("program_name", "term_number")
        .agg(
            count("*").alias("students"),
            F.sum(units_enrolled).alias("units_enrolled"),
            F.sum("units_approved").alias("units_approved"),
            avg(when(units_enrolled > 0, col("units_approved") / units_enrolled)).alias(
                "avg_approval_rate"
            ),
            try_divide(F.sum("units_grade").cast("double"), count("units_grade")).alias(
                "avg_grade"
            ),
        )
    )
