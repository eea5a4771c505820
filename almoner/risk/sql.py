"""DuckDB reference SQL for the dropout-risk queries that do not depend on a fitted model."""

from almoner.risk.features import FEATURES
from almoner.sql_terms import OUTCOMES, STUDENTS, percent, risk_tier

_FEATURES = f"""{STUDENTS}, {OUTCOMES},
features AS (
    SELECT student_id, coalesce(age_at_enrollment, 20)::INTEGER AS age_at_enrollment,
           coalesce(gender = 'Male', false)::INTEGER AS is_male,
           coalesce(international, false)::INTEGER AS is_international,
           coalesce(displaced, false)::INTEGER AS is_displaced,
           coalesce(scholarship_holder, false)::INTEGER AS is_scholarship_holder,
           coalesce(debtor, false)::INTEGER AS is_debtor,
           coalesce(tuition_fees_up_to_date, true)::INTEGER AS tuition_fees_up_to_date,
           coalesce(attendance_type = 'Daytime', false)::INTEGER AS is_daytime_attendance,
           coalesce(sem1_units_enrolled, 0)::INTEGER AS sem1_units_enrolled,
           coalesce(sem1_units_approved, 0)::INTEGER AS sem1_units_approved,
           coalesce(sem1_units_grade, 0)::DECIMAL(6,3) AS sem1_units_grade,
           coalesce(sem1_approval_rate, 0)::DECIMAL(15,10) AS sem1_approval_rate,
           coalesce(sem1_units_without_evaluations, 0)::INTEGER AS sem1_units_without_evals,
           coalesce(outcomes.unemployment_rate, 0)::DECIMAL(6,2) AS unemployment_rate,
           coalesce(outcomes.inflation_rate, 0)::DECIMAL(6,2) AS inflation_rate,
           coalesce(outcomes.gdp, 0)::DECIMAL(8,2) AS gdp, is_dropout, outcome_status <> 'Enrolled' AS resolved
    FROM students LEFT JOIN outcomes USING (student_id)
)"""

STUDENT_RISK_FEATURES_SQL = (
    f"WITH {_FEATURES} SELECT * EXCLUDE (is_dropout, resolved) FROM features"
)

STUDENT_RISK_LABELLED_SQL = f"WITH {_FEATURES} SELECT * EXCLUDE (resolved) FROM features WHERE is_dropout IS NOT NULL"

STUDENT_RISK_TRAINING_SQL = (
    f"WITH {_FEATURES} SELECT * EXCLUDE (resolved) FROM features WHERE resolved"
)

LABEL_BALANCE_AND_COVERAGE_SQL = f"""
WITH {_FEATURES}
SELECT count(is_dropout) AS total_students, count(*) FILTER (is_dropout = 1) AS dropouts,
       {percent("dropouts", "total_students")} AS dropout_rate_pct, count(*) AS features_total,
       count(*) FILTER (resolved) AS training_total, features_total - training_total AS enrolled_not_in_training
FROM features
"""

_Z_SCORE_EXPRS = (
    f"""({name}::DOUBLE - (SELECT avg({name}) FROM features WHERE resolved))
    / (SELECT if(count(DISTINCT {name}) = 1, 1, stddev_pop({name})) FROM features WHERE resolved) AS {name}"""
    for name in FEATURES
)

STANDARDIZE_FEATURES_SQL = (
    f"WITH {_FEATURES} SELECT student_id, {', '.join(_Z_SCORE_EXPRS)} FROM features"
)

APPEND_RISK_SCORES_SQL = f"""
SELECT model_run_id, student_id, model_version, model_algorithm, scored_at_utc,
       round(probability, 4)::DECIMAL(6,4) AS predicted_probability, (probability >= 0.5)::INTEGER AS predicted_class,
       {risk_tier("probability")} AS risk_tier
FROM risk_score_raw
WHERE model_run_id NOT IN (
    SELECT model_run_id FROM risk_score_raw
    WHERE probability NOT BETWEEN 0 AND 1 OR student_id NOT IN (SELECT student_id FROM student_raw)
)
"""

_RUNS = """runs AS (
    SELECT model_run_id, max(scored_at_utc) AS finished_at,
           row_number() OVER (ORDER BY max(scored_at_utc) DESC, model_run_id DESC) AS recency
    FROM risk_score_raw GROUP BY model_run_id
),
scores AS (FROM risk_score_raw JOIN runs USING (model_run_id))"""

STUDENT_RISK_LATEST_SQL = f"""
WITH {_RUNS}, {OUTCOMES}
SELECT student_id, program_name, round(probability, 4)::DECIMAL(6,4) AS dropout_probability,
       {risk_tier("probability")} AS risk_tier, (probability >= 0.5)::INTEGER AS predicted_dropout,
       is_dropout AS actual_dropout, outcome_status AS actual_outcome, finished_at AS score_generated_at, model_version
FROM scores LEFT JOIN outcomes USING (student_id)
WHERE recency = 1 AND student_id IN (SELECT student_id FROM student_raw)
"""

AT_RISK_OUTREACH_LIST_SQL = f"""
WITH {_RUNS}, {OUTCOMES}
SELECT student_id, program_name, probability,
       row_number() OVER (PARTITION BY program_name ORDER BY probability DESC, student_id) AS position
FROM scores JOIN outcomes USING (student_id) WHERE recency = 1 AND outcome_status = 'Enrolled' AND probability >= 0.60
"""

COMPARE_SCORING_RUNS_SQL = f"""
WITH {_RUNS}
SELECT coalesce({risk_tier("p.probability")}, 'Unscored') AS previous_tier,
       coalesce({risk_tier("l.probability")}, 'Unscored') AS latest_tier,
       count(*) AS students, avg(l.probability - p.probability)::DOUBLE AS mean_change
FROM (FROM scores WHERE recency = 1) l FULL JOIN (FROM scores WHERE recency = 2) p USING (student_id) GROUP BY 1, 2
"""

_LABELLED = f"""{OUTCOMES},
labelled AS (
    SELECT model_run_id, probability, is_dropout
    FROM risk_score_raw LEFT JOIN (FROM outcomes WHERE outcome_status <> 'Enrolled') USING (student_id)
)"""

RISK_TIER_DISTRIBUTION_SQL = f"""
WITH {_LABELLED}
SELECT model_run_id, {risk_tier("probability")} AS risk_tier, count(*) AS students, count(is_dropout) AS resolved,
       count(*) FILTER (is_dropout = 1) AS dropouts, {percent("dropouts", "resolved")} AS dropout_rate_pct
FROM labelled GROUP BY 1, 2
"""

_METRICS = """
       count(*) FILTER (is_dropout = 0 AND probability < 0.5) AS tn,
       count(*) FILTER (is_dropout = 0 AND probability >= 0.5) AS fp,
       count(*) FILTER (is_dropout = 1 AND probability < 0.5) AS fn,
       count(*) FILTER (is_dropout = 1 AND probability >= 0.5) AS tp, (tp + tn) / count(*) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_LABELLED} SELECT model_run_id, {_METRICS} FROM labelled WHERE is_dropout IS NOT NULL GROUP BY model_run_id
"""

RISK_METRICS_BY_GROUP_SQL = f"""
WITH {_RUNS}, {STUDENTS}, {OUTCOMES},
memberships AS (
    SELECT probability, is_dropout,
           unnest(['gender', 'is_international', 'is_displaced', 'has_special_needs',
                   'is_scholarship_holder']) AS trait,
           unnest([gender, international::VARCHAR, displaced::VARCHAR, educational_special_needs::VARCHAR,
                   scholarship_holder::VARCHAR]) AS text
    FROM scores JOIN students USING (student_id) JOIN outcomes USING (student_id)
    WHERE recency = 1 AND outcome_status <> 'Enrolled'
)
SELECT trait, coalesce(text, 'Unknown') AS trait_value, {_METRICS} FROM memberships GROUP BY 1, 2
"""

RISK_CALIBRATION_SQL = f"""
WITH {_LABELLED}
SELECT model_run_id, len([edge FOR edge IN range(1, 10) IF edge <= probability * 10])::INTEGER AS band,
       count(*) AS students, avg(probability)::DOUBLE AS mean_probability, avg(is_dropout) AS dropout_share
FROM labelled WHERE is_dropout IS NOT NULL GROUP BY 1, 2
"""

# ROC AUC computed with the rank-sum (Mann-Whitney U) formula.
ROC_AUC_BY_RUN_SQL = f"""
WITH {_LABELLED},
ranked AS (
    SELECT *, (rank() OVER run + count(*) OVER run) / 2 AS mean_rank FROM labelled WHERE is_dropout IS NOT NULL
    WINDOW run AS (PARTITION BY model_run_id ORDER BY probability)
)
SELECT model_run_id, count(*) FILTER (is_dropout = 1) AS dropouts, count(*) FILTER (is_dropout = 0) AS graduates,
       (sum(mean_rank * is_dropout) - dropouts * (dropouts + 1) / 2) / nullif(dropouts * graduates, 0) AS auc
FROM ranked GROUP BY model_run_id
"""
