"""Feature and label definitions for the dropout model.

Features use only data available by the end of the first term, to allow early intervention.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnotnull, lit

from almoner.functions.numbers import indicator, percentage
from almoner.settings import DAYTIME, MALE
from almoner.warehouse.model import RESOLVED_OUTCOMES

LABEL = "is_dropout"
SPLIT = "split"

# Training set columns excluded from the model inputs. Every other column is a feature.
_NON_FEATURE_COLUMNS = ("student_key", "student_id", LABEL, SPLIT)

# Attributes known at enrollment that can extend the standard feature set.
ENROLLMENT_ATTRIBUTES = ("admission_grade", "previous_qual_grade", "has_special_needs")

# The standard features in model input order, with their data types.
FEATURES = {
    "age_at_enrollment": "int",
    "is_male": "int",
    "is_international": "int",
    "is_displaced": "int",
    "is_scholarship_holder": "int",
    "is_debtor": "int",
    "tuition_fees_up_to_date": "int",
    "is_daytime_attendance": "int",
    "sem1_units_enrolled": "int",
    "sem1_units_approved": "int",
    "sem1_units_grade": "decimal(6,3)",
    "sem1_approval_rate": "decimal(15,10)",
    "sem1_units_without_evals": "int",
    "unemployment_rate": "decimal(6,2)",
    "inflation_rate": "decimal(6,2)",
    "gdp": "decimal(8,2)",
}

# Values used to impute nulls. All other features default to 0.
FEATURE_DEFAULTS = {"age_at_enrollment": 20, "tuition_fees_up_to_date": 1}


def feature_columns(
    male_value: str = MALE, daytime_value: str = DAYTIME
) -> list[Column]:
    """Build the feature expressions for ``StarSchema.students``.

    Override ``male_value`` or ``daytime_value`` for feeds that encode gender or attendance differently.
    """
    indicators = {
        "is_male": indicator(col("gender") == male_value),
        "is_daytime_attendance": indicator(col("attendance_type") == daytime_value),
    }
    return [
        (
            indicators[name].alias(name)
            if name in indicators
            else expr(
                f"coalesce(CAST({name} AS {dtype}), CAST({FEATURE_DEFAULTS.get(name, 0)} AS {dtype})) AS {name}"
            )
        )
        for name, dtype in FEATURES.items()
    ]


def attribute_feature_columns(*attributes: str) -> list[Column]:
    """Build extra features from numeric and boolean columns of ``StarSchema.students``, filling nulls with 0."""
    return [
        coalesce(col(attribute).cast("double"), lit(0.0)).alias(attribute)
        for attribute in attributes
    ]


def feature_names(training: DataFrame) -> list[str]:
    """Return the feature names of a training set, in column order."""
    return [column for column in training.columns if column not in _NON_FEATURE_COLUMNS]


def is_resolved() -> Column:
    """Return a predicate that is true when a student's outcome is final."""
    return col("outcome_status").isin(*RESOLVED_OUTCOMES)


def build_scoring_set(students: DataFrame) -> DataFrame:
    """Return the features for every student."""
    return students.select("student_id", *feature_columns())


def build_labelled_set(students: DataFrame) -> DataFrame:
    """Return the features and label for students with an outcome. Enrolled students are labelled as non-dropouts."""
    return students.where(isnotnull("outcome_status")).select(
        "student_id", *feature_columns(), LABEL
    )


def build_training_set(students: DataFrame) -> DataFrame:
    """Return the features and label for students with a resolved outcome."""
    return build_labelled_set(students.where(is_resolved()))


def label_balance_and_coverage(students: DataFrame) -> DataFrame:
    """Return one row with the dropout rate among labelled students and training set coverage of the scoring set."""
    labelled_count = count(LABEL)
    dropout_count = count_if(col(LABEL) == 1)
    total_count = count("*")
    resolved_count = count_if(is_resolved())
    return students.agg(
        labelled_count.alias("total_students"),
        dropout_count.alias("dropouts"),
        percentage(dropout_count, labelled_count).alias("dropout_rate_pct"),
        total_count.alias("features_total"),
        resolved_count.alias("training_total"),
        (total_count - resolved_count).alias("enrolled_not_in_training"),
    )
